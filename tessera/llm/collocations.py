"""Mining of phrases whose words keep closer company than chance would have it.

Counting goes length by length.  Texts are cut into blocks of some megabytes;
each block counts its own phrases, sends the counts by hash to the tasks that add
them up, and learns which phrases are frequent over all blocks.  Only a phrase whose two inner parts are both frequent can be
frequent itself, so a block needs to count few longer phrases.  No table of all
words or phrases ever sits in one place.

Scoring follows the layout of external language-model estimation.  The frequent
phrases are kept as two sorted streams: in prefix order every phrase comes
right after its own beginnings, in suffix order right after its own endings.
One pass over each stream, with a stack of the phrases just read, gives the
counts of all beginnings, of all endings and of the most frequent extension on
either side.  Merging both streams gives the counts on both sides of every cut.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import Replaced, stored

BLOCK_BYTES = 5_000_000
#: A block gathers texts of one language; so many times its size are held while the blocks of all languages fill.
BLOCKS_HELD = 8
#: One task at a time adds up about as many phrases as this number of blocks have.
BLOCKS_ADDED = 4
#: Bytes of a phrase's hash that are sent: enough to tell apart all the phrases of any corpus.
KEY_BYTES = 12
BREAK, SPACE = 10, 32
#: Lower-cases A-Z, ends a piece at punctuation and line ends, and makes tabs blanks.
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")

BLOCKS = "block long, lang string, content binary"
STREAM = "lang string, words array<string>, n long, parts array<long>, extension long"


class Block(NamedTuple):
    """The phrases of one length in a block of text."""

    places: np.ndarray  # for each word, the number of the phrase that begins there, or -1
    phrases: pa.Array
    counts: np.ndarray  # of new words those in this block; else those in all blocks, or 0 where another block tells


class Longer(NamedTuple):
    """What a block may keep next: its words, or the phrases one word longer than those it has."""

    places: np.ndarray
    pairs: np.ndarray | None  # the two phrases that overlap in all but one word, as one number
    codes: np.ndarray  # hashes of language and phrase, in two 64-bit halves
    counts: np.ndarray  # in this block

    def order(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases in order of the part of all hashes that each belongs to, and where parts end."""
        part = ((self.codes[:, 0] >> np.uint64(20)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
        return np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))


def _words(data: bytes) -> Block:
    """The words of normalised text."""
    text = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], (text != SPACE) & (text != BREAK), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = text[inside[1:-1]].tobytes()
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    found, words = words.indices.to_numpy(), words.dictionary
    piece = np.searchsorted(np.flatnonzero(text == BREAK), starts)
    new_piece = np.concatenate([[0], np.diff(piece) > 0]).astype(np.int64)[:len(found)]
    places = np.full(len(found) + int(new_piece.sum()), -1, np.int32)
    places[np.arange(len(found)) + np.cumsum(new_piece)] = found
    return Block(places, words, np.bincount(found, minlength=len(words)).astype(np.int32))


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    code = first * np.uint64(0x9E3779B97F4A7C15) + second
    code = (code ^ (code >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return code ^ (code >> np.uint64(32))


def _longer(block: Block, lang: str, length: int) -> Longer:
    """Phrases that overlap in all but one word make a longer one."""
    seed = xxhash.xxh64_intdigest(lang)
    codes = b"".join(xxhash.xxh3_128_digest(phrase, seed) for phrase in block.phrases.to_pylist())
    codes = np.frombuffer(codes, np.uint64).reshape(-1, 2)
    if length == 1:
        return Longer(block.places, None, codes, block.counts)
    first, second = block.places[:-1], block.places[1:]
    both, size = np.flatnonzero((first >= 0) & (second >= 0)), max(1, len(block.phrases))
    pairs, which, counts = np.unique(first[both] * np.int64(size) + second[both], return_inverse=True, return_counts=True)
    places = np.full(len(block.places), -1, np.int32)
    places[both] = which
    return Longer(places, pairs, _mixed(codes[pairs // size], codes[pairs % size]), counts)


def _only(block: Block, longer: Longer, kept: np.ndarray, counts: np.ndarray) -> Block:
    """The frequent ones of ``longer``, with their ``counts``."""
    if longer.pairs is None:
        phrases = block.phrases.take(pa.array(kept))
    else:
        first, second = np.divmod(longer.pairs[kept], max(1, len(block.phrases)))
        last_words = pa.array([p.rsplit(" ", 1)[-1] for p in block.phrases.take(pa.array(second)).to_pylist()], pa.string())
        phrases = pc.binary_join_element_wise(block.phrases.take(pa.array(first)), last_words, " ")
    number = np.full(len(longer.counts) + 1, -1, np.int32)  # the last entry is for words where no phrase begins
    number[kept] = np.arange(len(kept))
    places = number[longer.places]
    there = places >= 0
    gaps = np.concatenate([[False], there[:-1]])[:len(there)]  # one gap is as good as many
    return Block(places[there | gaps], phrases, counts)


def _add_up(asked: pa.Table, least: int) -> pa.Table:
    """Answer each block for the phrases it sent: 0 if one is rare, else its count over all blocks.

    Only the first block that has the phrase is told the count; others get -1.
    """
    asked = asked.sort_by("block").combine_chunks()
    keys = pa.py_buffer(b"".join(asked["keys"].to_pylist()))
    size = len(keys) // KEY_BYTES
    at = pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY_BYTES), size, [None, keys]).dictionary_encode().indices.to_numpy()
    counts = np.concatenate([np.frombuffer(zstandard.decompress(n), np.int32) for n in asked["counts"].to_pylist()])
    totals = np.bincount(at, counts).astype(np.int64)  # exact up to 2**53
    first = np.diff(np.maximum.accumulate(at), prepend=-1) > 0  # phrases are numbered as they come
    answer = np.where(totals[at] < least, 0, np.where(first, totals[at], -1))
    ends = np.cumsum([len(k) // KEY_BYTES for k in asked["keys"].to_pylist()])
    answers = [zstandard.compress(a.tobytes(), 1) for a in np.split(answer, ends[:-1])]
    return pa.table({"block": asked["block"], "part": asked["part"], "answer": pa.array(answers, pa.binary())})


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Gather texts by language into blocks; a piece of text never spans two."""
    number, held, texts, sizes = TaskContext.get().partitionId() << 31, 0, {}, {}

    def flush(lang: str) -> Iterator[pa.RecordBatch]:
        nonlocal number, held
        data, start = b"\n".join(texts.pop(lang)).translate(NORMAL), 0
        held -= sizes.pop(lang)
        while start <= len(data):
            end = data.rfind(b"\n", start, start + block_bytes) if len(data) - start > block_bytes else len(data)
            end = end if end >= 0 else data.find(b"\n", start)
            end = end if end >= 0 else len(data)
            yield _packed(number, lang, _words(data[start:end]))
            pa.default_memory_pool().release_unused()
            number, start = number + 1, end + 1

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts.setdefault(lang, []).append(text.as_py())
            size = len(texts[lang][-1]) + 1
            sizes[lang], held = sizes.get(lang, 0) + size, held + size
            if sizes[lang] > block_bytes:
                yield from flush(lang)
            elif held > BLOCKS_HELD * block_bytes:
                yield from flush(max(sizes, key=sizes.get))
    for lang in [*texts]:
        yield from flush(lang)


def _packed(number: int, lang: str, block: Block) -> pa.RecordBatch:
    content = zstandard.compress(pickle.dumps(tuple(block), 5), 1)
    return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([lang]), pa.array([content])],
                                      names=["block", "lang", "content"])


def phrase_counts(docs: DataFrame, longest: int, least: int,
                  block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Occurrences of all words by ``lang``, and of every phrase of up to ``longest`` words that has ``least``.

    Blocks send hashes and counts, packed, to the tasks that add them up.  The
    first block with a frequent phrase is told its count and puts it in words.
    """
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(docs["text"].cast("binary"), F.lit(b"")).alias("text"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, Block]]:
        for batch in batches:
            for number, lang, content in zip(*batch.columns):
                yield number.as_py(), lang.as_py(), Block(*pickle.loads(zstandard.decompress(content.as_buffer())))
                pa.default_memory_pool().release_unused()  # a worker lives on after its task

    def word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lang, block in contents(batches):
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([int(block.counts.sum())])], names=["lang", "n"])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, lang, block in contents(batches):
            own = _longer(block, lang, length)
            order, ends = own.order(parts)
            keys, counts = own.codes[order].view(np.uint8).reshape(-1, 16)[:, :KEY_BYTES], own.counts[order].astype(np.int32)
            sent = [(part, keys[start:end].tobytes(), zstandard.compress(counts[start:end].tobytes(), 1))
                    for part, (start, end) in enumerate(zip([0, *ends], ends)) if start < end]
            columns = zip(*sent) if sent else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(sent), pa.int64()),
                 *(pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.binary(), pa.binary())))],
                names=["block", "part", "keys", "counts"])

    def keep(own: pa.Table, answers: pa.Table) -> pa.Table:
        told = [np.frombuffer(zstandard.decompress(a), np.int64) for a in answers.sort_by("part")["answer"].to_pylist()]
        batches = []
        for number, lang, block in contents(own.combine_chunks().to_batches()):
            longer = _longer(block, lang, length)
            answer = np.zeros(len(longer.counts), np.int64)
            answer[longer.order(parts)[0]] = np.concatenate([np.zeros(0, np.int64), *told])
            kept = np.flatnonzero(answer)
            batches.append(_packed(number, lang, _only(block, longer, kept, np.maximum(answer[kept], 0))))
        return pa.Table.from_batches(batches, own.schema)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lang, block in contents(batches):
            own = np.flatnonzero(block.counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), block.phrases.take(pa.array(own)),
                                              pa.array(block.counts[own])], names=["lang", "phrase", "n"])

    table = Replaced("phrase-blocks")
    blocks = table.store(texts.mapInArrow(lambda batches: _blocks(batches, block_bytes), BLOCKS))
    totals = blocks.mapInArrow(word_totals, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("words_read"))
    totals = stored(totals, "word-totals")
    parts, found = max(docs.sparkSession.sparkContext.defaultParallelism, -(-blocks.count() // BLOCKS_ADDED)), None
    for length in range(1, longest + 1):  # the functions above take the length as it is when a step is planned
        answers = (blocks.mapInArrow(report, "block long, part int, keys binary, counts binary").groupBy("part")
                   .applyInArrow(lambda asked: _add_up(asked, least), "block long, part int, answer binary"))
        blocks = table.store(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(keep, BLOCKS))
        counts = stored(blocks.mapInArrow(exact, "lang string, phrase string, n long"), "phrase-counts")
        found = counts if found is None else found.union(counts)
    return totals, found


def _read_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the beginnings of the current phrase on a stack; a phrase leaves once all its extensions were read."""
    open_phrases: list[list] = []  # part, lang, words, count, counts of the beginnings, best extension

    def as_batch(done: list[list]) -> pa.RecordBatch:
        types = [pa.string(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.int64()), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*done))[1:], types)],
                                          names=["lang", "words", "n", "parts", "extension"])

    for batch in batches:
        done = []
        for part, lang, words, n in zip(*(c.to_pylist() for c in batch.columns)):
            while open_phrases and ([part, lang] != open_phrases[-1][:2]
                                    or words[:len(open_phrases[-1][2])] != open_phrases[-1][2]):
                done.append(open_phrases.pop())
            if open_phrases:
                open_phrases[-1][5] = max(open_phrases[-1][5], n)
            open_phrases.append([part, lang, words, n, [p[3] for p in open_phrases], 0])
        if done:
            yield as_batch(done)
    if open_phrases:
        yield as_batch(open_phrases)


def in_stream_order(counts: DataFrame) -> DataFrame:
    """For each phrase in ``counts(lang, words, n)`` the counts of its beginnings and of its best extension.

    The sorted stream is cut into ranges, one task each.  A range also gets the
    beginnings of its first phrase, which lie in ranges before it: at most one
    row less than the phrase has words.
    """
    ranges = stored(counts.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")
                    .select(F.spark_partition_id().alias("part"), "lang", "words", "n"), "phrase-stream")
    first = ranges.groupBy("part").agg(F.min(F.struct("lang", "words")).alias("first")).where(F.size("first.words") > 1)
    beginnings = F.transform(F.sequence(F.lit(1), F.size("first.words") - 1), lambda i: F.slice("first.words", 1, i))
    before = first.select("part", "first.lang", F.explode(beginnings).alias("words")).join(
        ranges.select("lang", "words", "n"), ["lang", "words"])
    read = (ranges.unionByName(before).repartition("part").sortWithinPartitions("part", "lang", "words")
            .mapInArrow(_read_stream, STREAM))
    return read.groupBy("lang", "words").agg(F.max("n").alias("n"), F.max("parts").alias("parts"),
                                             F.max("extension").alias("extension"))


def find_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2_000,
                      absorbed: int = 100, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` phrases of each language in ``docs(lang, text)`` by how far they exceed chance.

    Words are runs without blanks, lower-cased in A-Z; a phrase of 2 to
    ``longest`` words never crosses punctuation or a line end, and needs
    ``least`` occurrences ``a``.  Cut in two, with ``l`` and ``r`` occurrences of
    the parts among ``n`` words, it scores ``floor(1000 * a * n / (l * r))``; the
    lowest-scoring cut counts, of equal ones the first.  A phrase is left out if
    one that holds it occurs at least ``absorbed`` percent as often.

    Returns ``lang``, ``rank`` (from 1; by score, then ``a``, then the phrase),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  Null texts are empty, a
    null language is ``und``; repeated rows count each time; a table without
    frequent phrases gives an empty result; other columns stay behind.
    """
    totals, counts = phrase_counts(docs, longest, least, block_bytes)
    counts = stored(counts.select("lang", F.split("phrase", " ").alias("words"), "n"), "phrase-counts")
    prefix = in_stream_order(counts).select(
        "lang", "words", F.col("n").alias("a"), F.col("parts").alias("lefts"), F.col("extension").alias("after"))
    suffix = in_stream_order(counts.select("lang", F.reverse("words").alias("words"), "n")).select(
        "lang", F.reverse("words").alias("words"), F.col("parts").alias("rights"), F.col("extension").alias("before"))
    both = (prefix.where(F.size("words") > 1).hint("merge").join(suffix, ["lang", "words"])
            .where(F.greatest("before", "after") * 100 < F.col("a") * absorbed)
            .join(totals.withColumnRenamed("words_read", "n"), "lang"))

    def cut(k):
        left, right = F.get("lefts", k - 1), F.get("rights", F.size("words") - k - 1)
        exact = [F.lit(1000), F.col("a"), F.col("n"), left, right]
        thousand, a, n, l, r = (x.cast("decimal(38,0)") for x in exact)
        return F.struct(F.call_function("div", thousand * a * n, l * r).alias("score"), k.alias("k"),
                        left.alias("l"), right.alias("r"))

    best = F.array_min(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut))
    scored = both.select("lang", F.array_join("words", " ").alias("phrase"), "a", "n", best.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
