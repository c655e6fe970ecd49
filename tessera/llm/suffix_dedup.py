"""Removal of repeated passages with a logarithmic family of suffix arrays.

Every string of ``SPAN`` bytes is assigned to an anchor inside it: the position
whose ``GRAM``-byte hash is smallest.  Equal strings have equal anchors, so they
can be compared by whoever owns the anchor's hash, and only one position in
about sixteen has to be sent anywhere.

1. Texts are joined into chunks, compressed and stored.
2. Owners find the anchor hashes that occur more than once.
3. Chunks send the bytes around these anchors, once per distinct surrounding.
4. Owners index them.  Each new batch gets a suffix array, sorted by the first
   ``SPAN`` bytes, which is merge-scanned against the arrays before it: of equal
   strings only the one of the smallest document stays unmarked.  Arrays of
   similar size merge, so there are never more than a logarithmic number.
5. Chunks cut the marked strings out of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.common import id_and_text, id_out, stored

SPAN, GRAM = 50, 20
CHOICES = SPAN - GRAM + 1  # anchor positions in a string, and at most as many strings of one anchor: fits 32 bits
AROUND = SPAN + CHOICES - 1
CHUNK_BYTES, OWNER_BYTES = 3 << 19, 8 << 20
TEXT_LEVEL = 7  # texts are stored once and shuffled twice
BATCH = 1 << 16
PLACE_BITS = np.uint64(31)


def _pack(values: np.ndarray | bytes, level: int = 3) -> bytes:
    return zstandard.compress(values if isinstance(values, bytes) else np.ascontiguousarray(values).tobytes(), level)


def _unpack(packed: bytes, dtype: str = "u1") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), dtype)


def gram_hashes(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on."""
    def power(n: int) -> np.uint64:
        return np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64))

    block, width, out, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    while size:
        if size & 1:  # append this block to what is hashed so far
            count = len(data) - done - width + 1
            out = block[:count] if out is None else out[:count] * power(width) + block[done:done + count]
            done += width
        size >>= 1
        if size:
            block, width = block[:-width] * power(width) + block[width:], 2 * width
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def find_anchors(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings that lie within one text.

    ``data`` has the texts in a row.  Returns for each anchor the first of its
    strings, their number (consecutive positions), its hash and its text.
    """
    if len(data) < SPAN:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    hashes = gram_hashes(data)
    best = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= CHOICES:
        best, width = np.minimum(best[:-width], best[width:]), 2 * width
    best = np.minimum(best[:len(data) - SPAN + 1], best[CHOICES - width:])
    ends = np.cumsum(lengths)
    whole = np.ones(len(best), bool)
    for end in ends[:-1]:  # strings that would run into the next text
        whole[max(0, end - SPAN + 1):end] = False
    first = np.flatnonzero(whole)
    anchor = (best[first] & np.uint64((1 << 31) - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(first) != 1)])[:len(first)])
    count = np.diff(np.append(new, len(first)))
    return first[new], count, hashes[anchor[new]], np.searchsorted(ends, first[new], "right")


class SuffixFamily:
    """Sorted arrays of fixed-length suffix prefixes, each at least twice as long as the next."""

    def __init__(self, size: int):
        self.marked = np.zeros(size, bool)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, strings: np.ndarray, docs: np.ndarray, slots: np.ndarray) -> None:
        """Index a batch; ``slots`` says where in ``marked`` each string reports."""
        level = self._merged((strings, docs, slots))
        while self.levels and len(self.levels[-1][0]) < 2 * len(level[0]):
            level = self._merged(self.levels.pop(), level)
        self.levels.append(level)

    def finish(self) -> np.ndarray:
        while len(self.levels) > 1:
            self.levels.append(self._merged(self.levels.pop(), self.levels.pop()))
        return self.marked

    def _merged(self, *parts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge sorted arrays; of equal strings those of the smallest document stay, the others are marked."""
        strings, docs, slots = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(strings, kind="stable")
        strings, docs, slots = strings[order], docs[order], slots[order]
        if not len(strings):
            return strings, docs, slots
        start = np.flatnonzero(np.concatenate([[True], strings[1:] != strings[:-1]]))
        smallest = np.repeat(np.minimum.reduceat(docs, start), np.diff(np.append(start, len(docs))))
        later = docs > smallest
        self.marked[slots[later]] = True
        return strings[~later], docs[~later], slots[~later]


def _same_around(around: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal surroundings: each entry's representative, which has the group's smallest document, and
    whether the entry's own document is a later one."""
    order = np.lexsort((docs, around))
    new = np.concatenate([[True], around[order][1:] != around[order][:-1]])[:len(order)]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
    rep = np.empty(len(order), np.int64)
    rep[order] = head
    return rep, docs > docs[rep]


def _to_ipc(parts: list[pa.Array]) -> bytes:
    table, sink = pa.table({"row": pa.chunked_array(parts)}), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return _pack(sink.getvalue().to_pybytes())


def _from_ipc(packed: bytes) -> pa.Array:
    return pa.concat_arrays(pa.ipc.open_stream(zstandard.decompress(packed)).read_all()["row"].chunks)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 31
    ids, texts, others, size = [], [], [], 0

    def as_batch() -> pa.RecordBatch:
        lengths = np.array([len(t) for t in texts], np.int64)
        columns = ([number], [np.array(ids, np.int64).tobytes()], [lengths.tobytes()],
                   [_pack(b"".join(texts), TEXT_LEVEL)], [_to_ipc(others)])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                          names=["chunk", "ids", "lengths", "data", "others"])

    for batch in batches:
        start = 0
        for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1)), 1):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size > CHUNK_BYTES or i == batch.num_rows:
                others.append(batch.column(2).slice(start, i - start))
                start = i
            if size > CHUNK_BYTES:
                yield as_batch()
                number, ids, texts, others, size = number + 1, [], [], [], 0
    if ids:
        yield as_batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, each copied only when it is its turn: a chunk is large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def _by_owner(hashes: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the hashes by owner, the owners present, and where each one's part begins."""
    owner = (hashes & np.uint64(owners - 1)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    present, start = np.unique(owner[order], return_index=True)
    return order, present, start


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte of a string of 50 bytes that also begins in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``starts`` and ``ends`` of the removed
    runs, and ``kept``, the other bytes in order.  The columns named in
    ``carry`` come along as the struct ``row``.  Strings are judged on the
    texts as given and never span two texts.  Texts under 50 bytes and null
    texts (empty) lose nothing; rows that repeat an id count as one document.
    """
    row = F.struct(*carry) if carry else F.lit(None).cast("boolean")
    texts = id_and_text(docs.withColumn("_row", row), id_column, text_column, "_row")
    out = (StructType.fromDDL("doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")
           .add("row", texts.schema["_row"].dataType))
    chunks = stored(texts.mapInArrow(
        _chunks, "chunk long, ids binary, lengths binary, data binary, others binary"), "text-chunks")
    total = chunks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    owners = 1 << max(6, (3 * total // OWNER_BYTES).bit_length())

    def distinct_anchors(data: bytes, lengths: bytes) -> tuple:
        text, sizes = _unpack(data), np.frombuffer(lengths, np.int64)
        first, count, hashes, doc = find_anchors(text, sizes)
        distinct, which, often = np.unique(hashes, return_inverse=True, return_counts=True)
        order, present, start = _by_owner(distinct, owners)
        return text, first, count, hashes, doc, distinct, which, often, order, present, start

    def send_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, data, lengths in _rows(batches):
            *_, distinct, _, _, order, present, start = distinct_anchors(data, lengths)
            # Part of the hash is enough to find candidates; a false one is compared in full later.
            short = (distinct[order] >> np.uint64(32)).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk] * len(present), pa.int64()), pa.array(present, pa.int64()),
                 pa.array([x.tobytes() for x in np.split(short, start[1:])][:len(present)], pa.binary())],
                names=["chunk", "owner", "hashes"])

    def repeated(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, "<u4") for x in table["hashes"].to_pylist()]
        _, which, often = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        flags = np.split(often[which] > 1, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"chunk": table["chunk"], "owner": table["owner"],
                         "flags": pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())})

    flags = stored(chunks.select("chunk", "data", "lengths")
                   .mapInArrow(send_hashes, "chunk long, owner long, hashes binary")
                   .groupBy("owner").applyInArrow(repeated, "chunk long, owner long, flags binary")
                   .groupBy("chunk").agg(F.collect_list(F.struct("owner", "flags")).alias("found")), "repeated-anchors")

    def send_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each owner the distinct surroundings of its anchors; under owner -1 what the chunk needs later."""
        for chunk, data, lengths, ids, found in _rows(batches):
            text, first, count, hashes, doc, distinct, which, often, order, present, start = \
                distinct_anchors(data, lengths)
            flag = {f["owner"]: np.frombuffer(f["flags"], np.uint8) for f in found or []}
            sizes = np.diff(np.append(start, len(order)))
            again = often > 1
            for owner, at, size in zip(present.tolist(), start, sizes):
                again[order[at:at + size]] |= np.unpackbits(flag[owner], count=size).astype(bool)
            chosen = np.flatnonzero(again[which])
            first, count, hashes = first[chosen], count[chosen], hashes[chosen]
            docs_of = np.frombuffer(ids, np.int64)[doc[chosen]]
            padded = np.concatenate([text, np.zeros(AROUND, np.uint8)])
            around = np.lib.stride_tricks.sliding_window_view(padded, AROUND)[first]
            around = np.where(np.arange(AROUND) < (count + SPAN - 1)[:, None], around, 0).astype(np.uint8)
            around = np.ascontiguousarray(np.column_stack([around, count.astype(np.uint8)]))
            around = around.view(f"S{AROUND + 1}").ravel()
            rep, later = _same_around(around, docs_of)
            reps = np.unique(rep)
            order, present, start = _by_owner(hashes[reps], owners)
            reps = reps[order]
            number = np.empty(len(rep), np.int32)
            number[reps] = np.arange(len(reps))
            rows = [(chunk, -1, _pack(np.diff(first, prepend=0).astype("<i4")), _pack(count.astype(np.uint8)),
                     _pack(number[rep]), _pack(later))]
            for owner, own in zip(present.tolist(), np.split(reps, start[1:])):
                rows.append((chunk, owner, _pack(docs_of[own]), _pack((hashes[own] >> np.uint64(32)).astype("<u4")), _pack(around[own]), b""))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             names=["chunk", "owner", "a", "b", "c", "d"])

    kinds = "chunk long, owner long, a binary, b binary, c binary, d binary"
    sent = stored(chunks.join(flags, "chunk", "left").select("chunk", "data", "lengths", "ids", "found")
                  .mapInArrow(send_surroundings, kinds), "passages")

    def index(table: pa.Table) -> pa.Table:
        """Which strings of each surrounding begin in an earlier document too, as one bit for each."""
        docs_of = [_unpack(x, "<i8") for x in table["a"].to_pylist()]
        ends, docs_of = np.cumsum([len(x) for x in docs_of])[:-1], np.concatenate(docs_of)
        hashes = np.concatenate([_unpack(x, "<u4") for x in table["b"].to_pylist()])
        around = np.concatenate([_unpack(x, f"S{AROUND + 1}") for x in table["c"].to_pylist()])
        rep, later = _same_around(around, docs_of)
        reps = np.unique(rep)
        _, which, often = np.unique(hashes[reps], return_inverse=True, return_counts=True)
        shared = reps[often[which] > 1]  # an anchor with a single surrounding has nothing else to equal
        family = SuffixFamily(len(docs_of) * CHOICES)
        for at in range(0, len(shared), BATCH):
            own = shared[at:at + BATCH]
            rows = np.frombuffer(around[own].tobytes(), np.uint8).reshape(-1, AROUND + 1)
            entry, offset = np.nonzero(np.arange(CHOICES) < rows[:, -1:])
            strings = np.lib.stride_tricks.sliding_window_view(rows, SPAN, axis=1)[entry, offset]
            family.add(np.ascontiguousarray(strings).view(f"S{SPAN}").ravel(), docs_of[own][entry],
                       own[entry] * CHOICES + offset)
        bits = family.finish().reshape(-1, CHOICES) @ (1 << np.arange(CHOICES, dtype=np.int64))
        marks = np.where(later, (1 << CHOICES) - 1, bits[rep]).astype("<u4")
        return pa.table({"chunk": table["chunk"], "owner": table["owner"],
                         "marks": pa.array([_pack(m) for m in np.split(marks, ends)], pa.binary())})

    marks = (sent.where("owner >= 0").groupBy("owner").applyInArrow(index, "chunk long, owner long, marks binary")
             .groupBy("chunk").agg(F.collect_list(F.struct("owner", "marks")).alias("found")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, lengths, ids, first, count, number, later, found, others in _rows(batches):
            text, sizes = _unpack(data), np.frombuffer(lengths, np.int64)
            parts = [_unpack(f["marks"], "<u4") for f in sorted(found or [], key=lambda f: f["owner"])]
            of_rep = np.concatenate([*parts, np.zeros(0, "<u4")])
            own = np.where(_unpack(later, "?"), (1 << CHOICES) - 1, of_rep[_unpack(number, "<i4")])
            entry, offset = np.nonzero((own[:, None] >> np.arange(CHOICES) & 1).astype(bool)
                                       & (np.arange(CHOICES) < _unpack(count)[:, None]))
            at = np.cumsum(_unpack(first, "<i4"), dtype=np.int64)[entry] + offset
            step = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + SPAN, minlength=len(text) + 1)
            gone = np.cumsum(step)[:-1] > 0
            rows, start = [], 0
            for doc_id, size in zip(np.frombuffer(ids, np.int64).tolist(), sizes.tolist()):
                cut_here, own_text = gone[start:start + size], text[start:start + size]
                turns = np.flatnonzero(np.diff(np.concatenate([[False], cut_here, [False]]).astype(np.int8)))
                rows.append((doc_id, size, turns[::2].tolist(), turns[1::2].tolist(),
                             own_text[~cut_here].tobytes()))
                start += size
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(zip(*rows), types)), _from_ipc(others)],
                names=["doc_id", "n_bytes", "starts", "ends", "kept", "row"])

    plans = sent.where("owner = -1").select("chunk", "a", "b", "c", "d")
    return (chunks.join(plans.join(marks, "chunk", "left"), "chunk")
            .select("data", "lengths", "ids", "a", "b", "c", "d", "found", "others")
            .mapInArrow(cut, out).withColumn("doc_id", id_out()).drop(*([] if carry else ["row"])))
