"""SimHash near-duplicate detection by meet-in-the-middle ball hashing.

Two fingerprints within ``2h`` bits of each other have a common variant at most
``h`` bits from both.  So every distinct fingerprint emits all its variants
within half the radius, equal variants meet in one task, and pairs that meet
are verified.  For an odd radius ``2h + 1`` one more bit may differ: the 64
bits are cut into four blocks, and variants are emitted once with each block
blanked.  One of the differing bits lies in some block, and with that block
blanked the rest meet.

A group of fingerprints that share a variant is linked by a spanning tree of
verified pairs, never by all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import id_and_text, id_out, row_key, rows_with_keys, stored
from tessera.operators.graph import connected_components

SEED = 42
SHINGLES_AT_ONCE = 1 << 17


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash over word shingles, repeats included; a bit is set if over half the hashes set it."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined, hashed = b" ".join(tokens), xxhash.xxh64_intdigest
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    width = min(words, len(tokens))
    count = len(tokens) - width + 1
    ends, votes = ends[width - 1:], np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        stop = min(count, at + SHINGLES_AT_ONCE)
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[at:stop], ends[at:stop])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > count, bitorder="little").tobytes(), "little")


def variant_masks(distance: int) -> list[tuple[int, int, np.ndarray]]:
    """For each view of a fingerprint: the bits it keeps, a tag set in the blanked bits, and the flips to apply."""
    half = distance // 2
    blocks = [range(b, b + 16) for b in range(0, 64, 16)] if distance % 2 else [range(0)]
    views = []
    for number, blank in enumerate(blocks):
        open_bits = [b for b in range(64) if b not in blank]
        flips = [sum(1 << b for b in chosen) for size in range(half + 1) for chosen in combinations(open_bits, size)]
        views.append((sum(1 << b for b in open_bits), number << blank.start if len(blank) else 0,
                      np.array(flips, np.uint64)))
    return views


def _runs_to_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> list[np.ndarray]:
    """Verified links inside each run of equal keys: one for a pair, a spanning forest for more."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
    size = ends - starts
    pair = starts[size == 2]
    close = np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= distance
    links = [np.stack([prints[pair][close], prints[pair + 1][close]])]
    for start, end in zip(starts[size > 2], ends[size > 2]):
        rest = prints[start:end]
        frontier = []
        while len(rest):
            if not frontier:
                frontier, rest = [rest[0]], rest[1:]
                continue
            middle = frontier.pop()
            near = np.bitwise_count(rest ^ middle) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append(np.stack([np.full(len(found), middle), found]))
                frontier.extend(found)
    return links


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct ``prints(fingerprint)`` within ``distance`` bits.

    Two fingerprints are in one component of the links exactly if a chain of
    steps of at most ``distance`` bits joins them.
    """
    views = variant_masks(distance)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(own), 4096):
                some = own[at:at + 4096]
                for kept, tag, flips in views:
                    keys = (((some & np.uint64(kept)) | np.uint64(tag))[:, None] ^ flips).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(np.repeat(some, len(flips)).view(np.int64))],
                        names=["variant", "fingerprint"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, own = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            own = np.concatenate([own, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # its run may go on
            if last:
                yield as_batch(keys[:last], own[:last])
                keys, own = keys[last:], own[last:]
        if len(keys):
            yield as_batch(keys, own)

    def as_batch(keys: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        links = np.concatenate(_runs_to_links(keys, own, distance), axis=1).astype(np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(links.min(axis=0)), pa.array(links.max(axis=0))],
                                          names=["src", "dst"])

    return (prints.select("fingerprint").mapInArrow(variants, "variant long, fingerprint long")
            .repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(meet, "src long, dst long").distinct())


def near_copies(docs: DataFrame, words: int = 3, distance: int = 3, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links lead to.  Texts without a
    word, null ones included, have fingerprint zero and link like any other.
    """
    return _label(docs, words, distance, id_column, text_column).select(
        id_out(), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), id_out("component_id"))


def _label(docs: DataFrame, words: int, distance: int, id_column: str, text_column: str,
           row: Column | None = None) -> DataFrame:
    """``doc_id``, ``fingerprint``, the binary column ``row`` if given, ``component`` and its smallest id ``component_id``."""
    more = [] if row is None else [row.alias("row")]
    names = ["doc_id", "fingerprint", *(["row"] if more else [])]

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.view(np.int64)), *batch.columns[2:]],
                                             names=names)

    rows = stored(id_and_text(docs, id_column, text_column, *more)
                  .mapInArrow(prints_of, "doc_id long, fingerprint long" + ", row binary" * len(more)), "fingerprints")
    first = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    component = connected_components(near_links(first, distance)).withColumnRenamed("id", "fingerprint")
    joined = first.join(component, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    joined = stored(joined, "fingerprint-components")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(joined.join(smallest, "component").select("fingerprint", "component", "component_id"),
                    "fingerprint-labels")
    return rows.join(labels, "fingerprint")


def keep_one_of_each(docs: DataFrame, words: int = 3, distance: int = 3, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate component: that with the smallest id, any if it repeats."""
    found = _label(docs, words, distance, id_column, text_column, row_key(docs, id_column, text_column))
    first = found.where("doc_id = component_id").groupBy("component").agg(F.min("row").alias("row"))
    return rows_with_keys(docs, stored(first.select("row"), "kept-rows"), id_column, text_column)
