"""Exact deduplication with an extendible-hash index on shared files.

Every task first maps the copies it sees itself to one leader, so a text with
any number of copies sends a few rows to the index instead of one per copy.
The leaders are stored in the shared folder under the 64-bit hash of their
text.  A directory over the leading hash bits doubles until no bucket holds
more than ``bucket_bytes`` of text; the owner of a bucket then reads its keys
in order, chains the texts that share a key and compares their bytes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import discard, id_and_text, id_out, row_key, rows_with_keys, stored

ENTRY = "row long, leader long, doc_id long, key long, copies long, sha binary, text binary, own binary"
ROWS_AT_ONCE = 2_000
LINK = "leader long, keep_row long, keep_id long, group_size long"


def squeeze(text: bytes) -> bytes:
    """Replace each run of ASCII white space by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per row; of equal texts among some rows only the leader carries the text."""
    for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
        ids, rows = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        texts = [squeeze(x) for x in batch.column(1).to_pylist()]
        groups: dict[bytes, list[int]] = {}
        for i, text in enumerate(texts):
            groups.setdefault(text, []).append(i)
        size = len(ids)
        leader, key, copies, sha, kept = [0] * size, [0] * size, [0] * size, [b""] * size, [None] * size
        for text, members in groups.items():
            first = min(members, key=ids.__getitem__)
            h, digest = xxhash.xxh64_intdigest(text) - 2**63, hashlib.sha256(text).digest()
            for i in members:
                leader[i], key[i], sha[i] = rows[first], h, digest
            copies[first], kept[first] = len(members), text
        columns = [batch.column(2), pa.array(leader, pa.int64()), batch.column(0),
                   pa.array(key, pa.int64()), pa.array(copies, pa.int64()), pa.array(sha, pa.binary()),
                   pa.array(kept, pa.binary()), batch.column(3)]
        yield pa.RecordBatch.from_arrays(
            columns, names=["row", "leader", "doc_id", "key", "copies", "sha", "text", "own"])


def split_buckets(weights: list[int], capacity: int) -> list[int]:
    """Directory of an extendible hash: a bucket number for each hash prefix.

    ``weights`` has the bytes under each of 2**depth prefixes.  A bucket over
    ``capacity`` splits in two until it fits or covers a single prefix.
    """
    directory, bucket = [0] * len(weights), 0
    todo = [(0, len(weights))]
    while todo:
        start, end = todo.pop()
        if end - start > 1 and sum(weights[start:end]) > capacity:
            middle = (start + end) // 2
            todo += [(middle, end), (start, middle)]
        else:
            directory[start:end] = [bucket] * (end - start)
            bucket += 1
    return directory


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link leaders, which arrive in key order, to the row that stays of their text."""
    key: int | None = None
    chain: dict[bytes, list[tuple[int, int, int]]] = {}

    def links(out: list) -> None:
        for members in chain.values():
            keep_id, keep_row, _ = min(members)
            total = sum(m[2] for m in members)
            out.extend((row, keep_row, keep_id, total) for _, row, _ in members)

    def as_batch(out: list) -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["leader", "keep_row", "keep_id", "group_size"])

    for batch in batches:
        out: list[tuple[int, int, int, int]] = []
        for k, doc_id, row, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
            if k != key:
                links(out)
                key, chain = k, {}
            # Equal hashes lead to the same slot of the chain only if every byte agrees.
            chain.setdefault(text, []).append((doc_id, row, copies))
        yield as_batch(out)
    out = []
    links(out)
    yield as_batch(out)


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                bucket_bytes: int = 16 << 20) -> DataFrame:
    """Group rows whose texts are equal once each run of ASCII white space is one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id of
    the group), ``group_size``, ``kept`` (true for one row of each group) and
    ``text_sha256`` of the normalised text.  Null texts are equal to empty
    ones; of rows that repeat an id and a text exactly one is kept; an empty
    table gives an empty result.
    """
    return _find(docs, F.lit(None), id_column, text_column, bucket_bytes)[0].drop("row")


def _find(docs: DataFrame, own: Column, id_column: str, text_column: str,
          bucket_bytes: int = 16 << 20) -> tuple[DataFrame, DataFrame]:
    """What ``find_copies`` returns, with the binary column ``own`` as ``row``; and the stored index."""
    spark = docs.sparkSession
    texts = id_and_text(docs, id_column, text_column, F.monotonically_increasing_id().alias("row"),
                        own.cast("binary").alias("own"))
    entries = stored(texts.mapInArrow(_entries, ENTRY), "copy-index")
    leaders = entries.where("text is not null").select("key", "doc_id", "row", "copies", "text")

    total = leaders.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    depth = max(4, math.ceil(math.log2(total / bucket_bytes + 1)) + 3)
    prefix = F.shiftrightunsigned("key", 64 - depth)
    found = {r.prefix: r.n for r in
             leaders.groupBy(prefix.alias("prefix")).agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    directory = split_buckets([found.get(i, 0) for i in range(2**depth)], bucket_bytes)
    # A few bytes for each bucket_bytes / 8 of text: small enough for every task.
    owners = F.broadcast(spark.createDataFrame(list(enumerate(directory)), "prefix long, bucket long"))

    links = (leaders.withColumn("prefix", prefix).join(owners, "prefix")
             .repartition("bucket").sortWithinPartitions("key")
             .select("key", "doc_id", "row", "copies", "text")
             .mapInArrow(_chains, LINK))
    found = entries.select("row", "leader", "doc_id", "sha", "own").join(links, "leader").select(
        F.col("own").alias("row"), id_out(), id_out("keep_id"), "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
    return found, entries


def keep_first_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each text: that with the smallest id, whether ids repeat or are missing."""
    found, index = _find(docs, row_key(docs, id_column, text_column), id_column, text_column)
    kept = stored(found.where("kept").select("row"), "kept-rows")
    discard(index)
    return rows_with_keys(docs, kept, id_column, text_column)
