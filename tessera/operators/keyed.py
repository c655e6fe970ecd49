"""Keyed-collection operators as DataFrame plans.

A keyed collection is a DataFrame with a key column and a value column; keys
may repeat.  Aggregates use Spark's partial (map-side) aggregation, so a hot
key ships one partial row per task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import jvm_split


def to_pairs(df: DataFrame, key: str, value: Column | None = None) -> DataFrame:
    """Map each row to ``(key, value)``; the value defaults to 1."""
    return df.select(F.col(key).alias("key"), (value if value is not None else F.lit(1)).alias("value"))


def reduce_by_key(pairs: DataFrame, key: str = "key", value: str = "value",
                  reducer=F.sum, name: str = "value") -> DataFrame:
    """Combine all values per key with an associative aggregate (sum by default)."""
    return pairs.groupBy(key).agg(reducer(value).alias(name))


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; null keys form their own group.  Stays distributed."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_by_key(pairs: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """All values per key, duplicates kept, sorted ascending to fix the order.

    Repeated (key, value) pairs are counted before the shuffle, so copies
    travel as one row.  Each key's list is one output value and is as large as
    the key's group; use ``reduce_by_key`` when only an aggregate is wanted.
    """
    counted = pairs.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(value, "_n"))).alias("_v"))
    return grouped.select(key, F.flatten(F.transform("_v", lambda x: F.array_repeat(x[value], x["_n"].cast("int"))))
                          .alias(name))


def join_by_key(left: DataFrame, right: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Inner equi-join on ``key``; m and n rows on one key give m x n rows."""
    if not null_safe:
        return left.join(right, key, "inner")
    joined = left.alias("l").join(right.alias("r"), F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")), "inner")
    return joined.select(F.col(f"l.{key}").alias(key),
                         *[F.col(f"l.{c}") for c in left.columns if c != key],
                         *[F.col(f"r.{c}") for c in right.columns if c != key])


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row with the total row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def reduce_all(df: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """Sum every value into one row; null when there is no row."""
    return df.agg(F.sum(value).alias(name))


def word_count(lines: DataFrame, column: str = "line", delimiter: str = ",", name: str = "word") -> DataFrame:
    """Count tokens cut by ``delimiter`` (JVM split rules), no trimming or case folding."""
    tokens = lines.select(F.explode(jvm_split(column, delimiter)).alias(name))
    return tokens.groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def first_rows(df: DataFrame, order: Sequence[Column], n: int, position: str | None = "position") -> DataFrame:
    """The first ``n`` rows under an explicit order (planned as a top-k).

    With ``position`` set, rows carry their 1-based place in that order; the
    numbering runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    if position is None:
        return top
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sorted_with_sequence(df: DataFrame, order: Sequence[Column], name: str = "seq", seed: int = 7) -> DataFrame:
    """Globally sort ``df`` and number rows 1..N without a single-task window.

    The sort is range-partitioned and checkpointed so that every later pass
    sees the same partitions; rows are then numbered by the count of rows in
    earlier partitions plus their place within their own partition.  Only one
    row per partition reaches the offset computation.  Rows equal in ``order``
    are interchangeable, so a seeded random tie-breaker lets the range
    partitioner split a heavily repeated key over several tasks.
    """
    sorted_df = df.orderBy(*order, F.rand(seed)).checkpoint(eager=True)
    tagged = sorted_df.select("*", F.spark_partition_id().alias("_part"),
                              F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)) + 1)
        .alias(name),
        *[F.col(c) for c in df.columns],
    )
    return numbered


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` to ``per_key``, which has one row for each key.

    Keys with more than half a task's share of the rows are split: their rows
    are dealt over several tasks by the other columns, and each of those tasks
    gets a copy of the key's row.  A key is split into pieces of an eighth of a
    task's share, so all copies together stay below nine for each task.
    ``rows`` should be stored, because it is counted first.
    """
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = F.lit(rows.count())
    hot = (counts.where(F.col(key).isNotNull() & (F.col("_n") * (2 * parts) > total))
           .select(key, F.ceil(F.col("_n") * (8 * parts) / total).alias("_pieces")).collect())
    if not hot:
        return rows.join(per_key, key)
    # At most 2 * parts keys can hold so large a share.
    pieces = F.broadcast(spark.createDataFrame(hot, f"{key} {dict(rows.dtypes)[key]}, _pieces long"))
    count = F.coalesce("_pieces", F.lit(1))
    others = [c for c in rows.columns if c != key]
    dealt = rows.join(pieces, key, "left").withColumn("_piece", F.pmod(F.xxhash64(*others), count)).drop("_pieces")
    copied = per_key.join(pieces, key, "left").withColumn("_piece", F.explode(F.sequence(F.lit(0), count - 1)))
    return dealt.join(copied.drop("_pieces"), [key, "_piece"]).drop("_piece")
