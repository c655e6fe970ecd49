"""Language-model scoring with a probabilistic suffix tree.

Texts are sequences of words between a start and an end.  The tree holds
contexts of up to ``depth`` preceding words.  A context is a candidate once it
was seen a fixed number of times, so the tree grows with the corpus.  It is kept
if the words after it diverge from those after its parent by more than chance
explains, and its distribution is smoothed towards its parent's.  What is
discounted from single words is the chance of an unknown one.

Nearly every word sequence of a corpus is rare, so a table of them all is larger
than the texts.  The tree is therefore never written down.  Texts stay in blocks,
and each block works out the chances of its own words.  What it needs to know
about the whole corpus it asks for: it sends its distinct sequences to the tasks
that add them up, and gets back one array of sums in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import id_and_text, id_out

#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: A block works on about so many words at once, which bounds its memory however texts are dealt.
WORDS_AT_ONCE = 1 << 20
DISCOUNT = 0.6
SEED = 42
START_CODE, END_CODE = (np.uint64(xxhash.xxh64_intdigest(x, SEED)) for x in (b" start", b" end"))  # no word has a space
STEP = np.uint64(0x9E3779B97F4A7C15)

#: Keys and how often each was learned here, to be summed over all blocks.  Or contexts with two sums over the words
#: after them, to learn whether those diverge.
Question = tuple[np.ndarray, list[np.ndarray]]
#: How one and two values are sent: counts are exact.
SUMS = {1: np.uint32, 2: np.float32}


def _own_block(block: int) -> int:
    """Blocks are numbered like the partitions that hold them."""
    return block


def _bytes_apart(array: np.ndarray) -> np.ndarray:
    """One row for the first bytes of all numbers, one for the second ones, and so on; most of these are alike."""
    return np.ascontiguousarray(array.view(np.uint8).reshape(len(array), -1).T)


def _bytes_joined(rows: np.ndarray, kind: type) -> np.ndarray:
    whole = np.zeros((rows.shape[1], np.dtype(kind).itemsize), np.uint8)
    whole[:, :len(rows)] = rows.T
    return whole.view(kind).ravel()


def _small(rows: np.ndarray) -> bytes:
    return pa.compress(rows.tobytes(), codec="zstd", asbytes=True)


def _rows(packed: bytes, n: int, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n * size, codec="zstd"), np.uint8).reshape(n, size)


def _in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in ascending order, and where each distinct one starts there."""
    bits = np.uint64(len(keys).bit_length())
    # Sorting numbers is much faster than sorting their places, so the places stand in the lowest bits.
    order = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    found = keys[order]
    if (found[1:] < found[:-1]).any():  # some differ in the lowest bits alone
        order = order[np.argsort(found, kind="stable")]
        found = keys[order]
    return order, np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), found[1:] != found[:-1]]))


def _for_each(found: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What was found for distinct keys, for each key as first given."""
    each = np.empty(len(order), found.dtype)
    each[order] = np.repeat(found, np.diff(starts, append=len(order)))
    return each


def _pack_texts(batches: Iterator[pa.RecordBatch], blocks: int, tasks: int) -> Iterator[pa.RecordBatch]:
    """Texts in pieces dealt over the blocks.  A piece has its distinct words as hashes, and texts as places among them."""
    task, number = TaskContext.get().partitionId(), 0

    def packed(texts: pa.Table) -> pa.RecordBatch:
        found = pc.ascii_split_whitespace(pc.ascii_lower(texts["text"].combine_chunks().view(pa.string())))
        words = found.flatten().dictionary_encode()
        at, names = words.indices.to_numpy(), words.dictionary.view(pa.binary())
        real = at != pc.index(names, b"").as_py()  # white space at either end leaves an empty word
        sizes = np.bincount(np.repeat(np.arange(len(found)), found.value_lengths())[real], minlength=len(found)) + 2
        ends = np.cumsum(sizes)
        symbols = np.full(ends[-1], 2, np.uint32)
        symbols[ends - sizes], symbols[ends - 1] = 0, 1
        symbols[symbols == 2] = at[real] + 2
        codes = [START_CODE, END_CODE, *(xxhash.xxh64_intdigest(w, SEED) for w in names.to_pylist())]
        columns = [np.array(c, kind).tobytes() for c, kind in (
            (codes, np.uint64), (sizes, np.int64), (texts["doc_id"], np.int64), (texts["learned"].fill_null(False), bool))]
        return pa.RecordBatch.from_arrays(
            [pa.array([(task * blocks // tasks + number) % blocks], pa.int32()), pa.array([task << 32 | number], pa.int64())]
            + [pa.array([c], pa.binary()) for c in (_small(_bytes_apart(symbols)), *columns)],
            names=["block", "piece", "symbols", "words", "sizes", "ids", "learned"])

    held, room = [], BLOCK_BYTES
    for batch in batches:
        ends, start = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = min(len(ends), int(np.searchsorted(ends, before + room)) + 1)
            held.append(batch.slice(start, end - start))
            room -= ends[end - 1] - before
            start = end
            if room <= 0:
                yield packed(pa.Table.from_batches(held))
                held, room, number = [], BLOCK_BYTES, number + 1
    if held:
        yield packed(pa.Table.from_batches(held))


def _at_once(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Pieces that are worked on together, always the same ones in the same order, as answers are."""
    group, n_words = [], 0
    for piece in sorted(pieces):
        size = int(np.frombuffer(piece[3], np.int64).sum())
        if group and n_words + size > WORDS_AT_ONCE:
            yield group
            group, n_words = [], 0
        group.append(piece)
        n_words += size
    if group:
        yield group


class _Texts:
    """Texts of a block: all words in a row as places among the distinct ones, and where each text starts."""

    def __init__(self, pieces: list[tuple]):
        at, words, n_words, columns = [], [], 0, ([], [], [])
        for _, symbols, codes, *more in pieces:
            for column, kind, packed in zip(columns, (np.int64, np.int64, bool), more):
                column.append(np.frombuffer(packed, kind))
            at.append(_bytes_joined(_rows(symbols, 4, columns[0][-1].sum()), np.uint32) + np.uint32(n_words))
            words.append(np.frombuffer(codes, np.uint64))
            n_words += len(words[-1])
        self.sizes, self.ids, learned = (np.concatenate(c) for c in columns)
        distinct = pa.array(np.concatenate(words)).dictionary_encode()
        self.words, self.at = distinct.dictionary.to_numpy(), distinct.indices.to_numpy()[np.concatenate(at)]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.learned = np.repeat(learned, self.sizes)


def _key_bytes(number: int) -> int:
    """Words go whole.  Of other keys six bytes do, which tell apart the few millions that meet in one task."""
    return 6 if number else 8


class _Dealt:
    """Distinct keys in order, dealt over the blocks that add up their values: the first has the smallest keys."""

    def __init__(self, keys: np.ndarray, blocks: int):
        self.order, self.starts = _in_order(keys)
        keys = keys[self.order[self.starts]]
        goes_to = (keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        self.ends = np.searchsorted(goes_to, np.arange(blocks, dtype=np.uint64), "right")
        self.rest = keys * np.uint64(blocks)  # still in order within each block, and spread over all numbers

    def sent(self, block: int, group: int, number: int, values: list[np.ndarray]) -> Iterator[tuple]:
        """Keys go as steps from one to the next, which are small."""
        width = _key_bytes(number)
        rest = self.rest >> np.uint64(64 - 8 * width)
        steps, firsts = np.diff(rest, prepend=np.uint64(0)), self.ends[self.ends < len(rest)]
        steps[firsts] = rest[firsts]
        sums = [np.add.reduceat(v[self.order], self.starts, dtype=float).astype(SUMS[len(values)]) for v in values]
        rows = np.concatenate([_bytes_apart(steps)[:width], *map(_bytes_apart, sums)])
        for other, (start, end) in enumerate(zip([0, *self.ends], self.ends)):
            if start < end:
                yield other, (number, block, group, len(sums), int(end - start), _small(rows[:, start:end]))

    def answered(self, answers: list[tuple]) -> np.ndarray:
        """The answer for each key as first given."""
        sizes = np.diff(self.ends, prepend=0)
        found = np.concatenate([_bytes_joined(_rows(packed, 8, sizes[other]), np.int64) for other, packed in sorted(answers)])
        return _for_each(found.astype(float), self.order, self.starts)


def _read_questions(rows: Iterator[tuple]) -> dict[int, tuple[list[tuple], np.ndarray, np.ndarray]]:
    """For each question who asked for how many keys, all the keys, and their values."""
    questions = {}
    for own, (number, block, group, n, size, packed) in rows:
        asked, keys, values = questions.setdefault(number, ([], [], []))
        width = _key_bytes(number)
        found = _rows(packed, width + 4 * n, size)
        keys.append(np.cumsum(_bytes_joined(found[:width], np.uint64)) << np.uint64(64 - 8 * width))
        values.append([_bytes_joined(v, SUMS[n]) for v in found[width:].reshape(n, 4, size)])
        asked.append((own, block, group, size))
    return {number: (asked, np.concatenate(keys), np.concatenate(values, axis=1))
            for number, (asked, keys, values) in questions.items()}


def _add_up(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Answer all that asked, in the order of their keys."""
    for number, (asked, keys, values) in _read_questions(rows).items():
        order, starts = _in_order(keys)
        sums = [np.add.reduceat(v[order], starts, dtype=float) for v in values]
        found = _diverges(*sums) if len(sums) == 2 else sums[0]
        found, start = _for_each(found.astype(np.int64), order, starts), 0
        for own, block, group, size in asked:
            yield block, ("answer", number, group, own, _small(_bytes_apart(found[start:start + size])))
            start += size


def _corpus_size(rows: Iterator[tuple], blocks: int) -> Iterator[np.ndarray]:
    """Learned words, distinct ones, and learned texts, of the words that one task adds up."""
    start, end = np.array([START_CODE, END_CODE]) * np.uint64(blocks)  # as they were sent
    for _, keys, values in _read_questions(rows).values():
        order, starts = _in_order(keys)
        n, keys = np.add.reduceat(values[0][order], starts, dtype=float), keys[order[starts]]
        word = (keys != start) & (keys != end)
        yield np.array([n[word].sum(), np.count_nonzero(n[word]), n[keys == end].sum()])


def _diverges(ratio: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Twice the log-likelihood ratio is about chi-square with one degree per choice if nothing diverges."""
    choices = np.rint(choices)
    return 2 * ratio > choices + 4 * np.sqrt(2 * choices)


def _chances(texts: _Texts, size: tuple[int, int, int] | None, depth: int, least: int,
             pull: float) -> Generator[list[Question], list[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """How often each word of the texts was learned, and its chance after the words before it.

    Yields questions about the corpus and is sent the answers.  ``size`` is that
    of the corpus; it may be missing until the first question is answered.
    """
    learned, words = texts.learned, texts.words
    known, = yield [(words, [np.bincount(texts.at, learned, len(words))])]
    n_words, distinct, n_texts = size
    chance = np.where(known > 0, known - DISCOUNT, DISCOUNT * (distinct + 1))  # unknown words share what was discounted
    chance[words == END_CODE] = max(n_texts, DISCOUNT)
    chance = (chance / (max(1, n_words + n_texts) + DISCOUNT))[texts.at]
    words, known = words[texts.at], known[texts.at]

    last, codes, seen = np.arange(len(words)), words, known  # where each sequence ends, its hash and how often it was seen
    shorter_ones, smoothed, here = [], None, None
    for _ in range(depth):
        frequent = (seen >= least) & (words[last] != END_CODE)
        following, contexts, total = last[frequent] + 1, codes[frequent], seen[frequent]
        use, codes = learned[following], words[following] + contexts * STEP
        seen, *kept = yield [(codes, [use]), *shorter_ones]
        if kept:
            chance[here] = np.where(kept[0] > 0, smoothed, chance[here])
        here = last = following
        before, often = chance[here], np.maximum(seen, 1)
        smoothed = (seen + pull * before) / (total + pull)
        shorter_ones = [(contexts, [np.where(use, np.log(often / (total * before)), 0.0), use / often])]
    if shorter_ones:
        kept, = yield shorter_ones
        chance[here] = np.where(kept > 0, smoothed, chance[here])
    return known, chance


def score_texts(docs: DataFrame, learned: Column, depth: int = 3, id_column: str = "doc_id", text_column: str = "text",
                least: int = 30, pull: float = 50.0) -> DataFrame:
    """Score every whole text; the model learns from the rows for which ``learned`` (on ``doc_id``) holds.

    Tokens are runs of characters other than ASCII white space, A-Z in lower
    case, and one end per text.  Returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in learned texts), ``train_tokens``, ``base_score`` (add-one
    smoothed token frequencies) and ``score`` (the model), both log10
    probabilities of the whole text in which all unknown words are one token.
    A null or empty text has its end alone; rows that repeat an id, or have
    none, are scored each by itself.

    Contexts have up to ``depth`` words and were learned ``least`` times or more;
    their parent's distribution weighs as much as ``pull`` occurrences.  Words and
    sequences are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_column, text_column)
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(n_bytes / BLOCK_BYTES))
    texts = texts.select("doc_id", "text", learned.alias("learned"))
    tasks = texts.rdd.getNumPartitions()
    packed = texts.mapInArrow(
        lambda batches: _pack_texts(batches, blocks, tasks),
        "block int, piece long, symbols binary, words binary, sizes binary, ids binary, learned binary")

    def dealt(rows):
        return rows.partitionBy(blocks, _own_block).mapPartitions(iter, preservesPartitioning=True)

    def replayed(own: _Texts, answers: dict[int, list[tuple]], size: tuple | None,
                 *place: int) -> tuple[Iterable[tuple], tuple | None]:
        """Go through texts with the answers there are, up to the next questions or the result."""
        number, asking = 0, _chances(own, size, depth, least, pull)
        questions = next(asking)
        try:
            while True:
                sent, found = [], []
                for keys, values in questions:
                    if not len(keys):  # without frequent contexts there are no longer ones either
                        found.append(np.zeros(0))
                    else:
                        # At most one in ``least`` sequences is a frequent context, so fewer tasks add them up.
                        dealt_keys = _Dealt(keys, -(-blocks // least) if len(values) == 2 else blocks)
                        if number in answers:
                            found.append(dealt_keys.answered(answers.pop(number)))
                        else:
                            sent.append(dealt_keys.sent(*place, number, values))
                    number += 1
                if sent:
                    return chain(*sent), None
                questions = asking.send(found)
        except StopIteration as end:
            return [], end.value

    def next_of_each(rows: Iterator[tuple], size: tuple | None, result: Callable | None = None) -> Iterator[tuple]:
        """The next questions of a block, or its results; it works on some of its texts after the others."""
        pieces, answers, block = [], {}, None
        for block, (kind, number, *row) in rows:
            if kind == "text":
                pieces.append((number, *row))
            else:
                group, *answer = row
                answers.setdefault(group, {}).setdefault(number, []).append(tuple(answer))
        for group, together in enumerate(_at_once(pieces)):
            own = _Texts(together)
            questions, found = replayed(own, answers.pop(group, {}), size, block, group)
            yield from result(own, *found) if result else questions

    heard, size = dealt(packed.rdd.map(lambda row: (row.block, ("text", row.piece, *map(bytes, row[2:]))))), None
    for _ in range(depth + 2 if depth else 1):
        asked = dealt(heard.mapPartitions(lambda rows, size=size: next_of_each(rows, size)))
        if not size:
            size = tuple(int(x) for x in asked.mapPartitions(lambda rows: _corpus_size(rows, blocks)).fold(np.zeros(3), np.add))
        heard = heard.union(dealt(asked.mapPartitions(_add_up)))
    n_words, distinct, n_texts = size
    tokens, types = n_words + n_texts, distinct + (n_texts > 0)
    base = math.log10(tokens + types + 1)

    def score(own: _Texts, known: np.ndarray, chance: np.ndarray) -> Iterator[tuple]:
        known[own.starts], chance[own.starts] = 0, 1  # a start is no token
        n_tokens = own.sizes - 1
        sums = [np.add.reduceat(c, own.starts) for c in ((known > 0).astype(np.int64), np.log10(known + 1.0), np.log10(chance))]
        return zip(*(c.tolist() for c in (own.ids, n_tokens, sums[0], sums[1] - n_tokens * base, sums[2])))

    scored = spark.createDataFrame(
        heard.mapPartitions(lambda rows: next_of_each(rows, size, score)),
        "doc_id long, n_tokens long, n_known long, base_score double, score double", verifySchema=False)
    return scored.select(id_out(), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
