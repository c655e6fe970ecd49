"""Exact top-k search by distributed histogram selection.

Queries are taken in blocks of bounded size.  For a block every task scores all
its rows against all queries and sends a histogram of the scores; the summed
histograms show in which bin each query's k-th best score lies, and the next
round cuts that bin more finely until the value is known.  A last pass keeps
the rows at or above it, ties in order of id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import NO_ID, id_out, stored
from tessera.session import scratch_path

ROWS_AT_ONCE = 512


def quantized(vectors: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``(vec_id, v)`` with each component x as floor(scale * x); rows with a missing or non-finite one left out."""
    wide = vectors.select(F.coalesce(vectors[id_column].cast("long"), F.lit(NO_ID)).alias("vec_id"),
                          vectors[vector_column].cast("array<double>").alias("x"))
    bad = F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (wide.where(F.col("x").isNotNull() & ~bad)
            .select("vec_id", F.transform("x", lambda x: F.floor(x * scale)).alias("v")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows as float64, which holds these sums exactly below 2**53; shorter vectors end in zeros."""
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy())
    if len(ends) and len(flat) == width * len(ends) and (np.diff(ends, prepend=0) == width).all():
        return flat.reshape(len(ends), width).astype(np.float64)
    out = np.zeros((len(ends), width))
    for row, (start, end) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends)):
        out[row, :min(width, end - start)] = flat[start:end][:width]
    return out


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best entries of each query, smaller ids first among equal scores."""
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], score[keep], ids[keep]


class Block:
    """A bounded block of queries with the score range that holds each k-th value."""

    def __init__(self, first: int, ids: np.ndarray, matrix: np.ndarray, largest_norm: float, k: int, bins: int):
        self.first, self.ids, self.matrix, self.k, self.bins = first, ids, matrix, k, bins
        bound = np.ceil(np.sqrt((matrix**2).sum(axis=1)) * largest_norm).astype(np.int64) + 1
        self.low, self.high, self.need = -bound, bound, np.full(len(ids), k, np.int64)

    @property
    def width(self) -> np.ndarray:
        return -(-(self.high - self.low + 1) // self.bins)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, scores (rows x queries) and which of them count: all but a query's own row."""
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                score = (_matrix(part.column(1), self.matrix.shape[1]) @ self.matrix.T).astype(np.int64)
                yield ids, score, ids[:, None] != self.ids[None, :]

    def histogram(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(self.ids) * self.bins, np.int64)
        base, width = np.arange(len(self.ids)) * self.bins, self.width
        for _, score, counted in self.scores(batches):
            inside = counted & (score >= self.low) & (score <= self.high)
            counts += np.bincount((base + (score - self.low) // width)[inside], minlength=len(counts))
        table = counts.reshape(len(self.ids), self.bins)
        above = table[:, ::-1].cumsum(axis=1)[:, ::-1] - table
        # A bin with enough rows above it in this task alone cannot hold the k-th value.
        query, bin_ = np.nonzero((table > 0) & (above < self.need[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bin_), pa.array(table[query, bin_])],
                                         names=["query", "bin", "n"])

    def refine(self, rows: DataFrame) -> None:
        """One round: find the bin of each k-th value and make it the new range."""
        downward = Window.partitionBy("query").orderBy(F.desc("bin"))
        summed = (rows.mapInArrow(self.histogram, "query long, bin long, n long")
                  .groupBy("query", "bin").agg(F.sum("n").alias("n"))
                  .withColumn("upto", F.sum("n").over(downward)))
        need = F.lit(self.k) if (self.need == self.k).all() else F.element_at(
            F.lit([int(n) for n in self.need]), (F.col("query") + 1).cast("int"))
        hit = summed.where((F.col("upto") >= need) & (F.col("upto") - F.col("n") < need)).toArrow()
        query, bin_ = hit["query"].to_numpy(), hit["bin"].to_numpy()
        above = hit["upto"].to_numpy() - hit["n"].to_numpy()
        found = np.zeros(len(self.ids), bool)
        found[query] = True
        width = self.width[query]
        self.low[query] += bin_ * width
        self.high[query] = np.minimum(self.high[query], self.low[query] + width - 1)
        self.need[query] -= above
        self.high[~found] = self.low[~found]  # fewer than k rows in all: every row counts

    def winners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for ids, score, counted in self.scores(batches):
            row, query = np.nonzero(counted & (score >= self.low))
            held.append(_best(query, score[row, query], ids[row], self.k))
            if len(held) == 64:
                held = [_best(*map(np.concatenate, zip(*held)), self.k)]
        if held:
            query, score, ids = _best(*map(np.concatenate, zip(*held)), self.k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.first + query), pa.array(self.ids[query]), pa.array(ids), pa.array(score)],
                names=["query", "query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_column: str = "vec_id",
            vector_column: str = "embedding", block_rows: int = 1024, bins: int = 1024) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id, and a query with fewer than ``k`` other rows gets them
    all.  ``is_query`` is a condition on the id column.  Null vectors and those
    with a null or non-finite component take no part; a shorter vector counts
    as if it ended in zeros.  Rows that repeat an id and its vector count once;
    queries that share an id but not the vector are ranked each by itself.  Each block of about ``block_rows`` queries reads
    the table a few times, so the work is the queries times the rows.
    """
    spark = vectors.sparkSession
    given = quantized(vectors, scale, id_column, vector_column)
    with_id = given.where(F.col("vec_id") != NO_ID).dropDuplicates(["vec_id", "v"])
    rows = stored(with_id.union(given.where(F.col("vec_id") == NO_ID)), "vectors")
    queries = rows.where(F.coalesce(is_query, F.lit(False)) & (F.col("vec_id") != NO_ID))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    largest, width = rows.agg(F.max(norm), F.max(F.size("v"))).first()
    blocks = math.ceil(queries.count() / block_rows)
    path = scratch_path(spark, "nearest")
    result, done = "query long, query_id long, vec_id long, score long", 0
    spark.createDataFrame([], result).write.parquet(path)
    for number in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        if not table.num_rows:
            continue
        block = Block(done, table["vec_id"].to_numpy(), _matrix(table["v"].combine_chunks(), width), largest, k, bins)
        done += table.num_rows
        while (block.high > block.low).any():
            block.refine(rows)
        rows.mapInArrow(block.winners, result).write.mode("append").parquet(path)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(result).parquet(path).withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k).select("query_id", "rank", id_out("vec_id"), "score"))
