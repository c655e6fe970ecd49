"""Word counts that reset every batch interval.

Lines carry the time they arrived (a file's landing time, a socket line's
receive time).  A batch is the interval ``[t, t + interval)`` with ``t`` a
multiple of the interval since the epoch.  Counts are per batch, never
running totals.

Each micro-batch is counted on its own -- no state store is involved -- and
its partial counts are written once to their own ``batch_id`` folder.  A
batch interval whose lines span two micro-batches has two partial rows, which
the reader adds up, so the result does not depend on how input was cut into
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import jvm_split
from tessera.streaming.sinks import batch_partition_writer, run_to_end


def interval_counts(lines: DataFrame, time_col: str, text_col: str, delimiter: str, interval: str) -> DataFrame:
    """Counts per (batch_start, word) of the given lines (static or one micro-batch)."""
    batch_start = F.window(time_col, interval).start
    tokens = lines.select(batch_start.alias("batch_start"), F.explode(jvm_split(text_col, delimiter)).alias("word"))
    return tokens.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def run_batch_counts(stream: DataFrame, time_col: str, text_col: str, delimiter: str, interval: str,
                     output: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Count words of a line stream per batch interval into ``output``."""
    def counts(batch: DataFrame) -> DataFrame:
        return interval_counts(batch, time_col, text_col, delimiter, interval)

    run_to_end(stream.select(time_col, text_col), checkpoint,
               sink=batch_partition_writer(output, counts), trigger=trigger)


def read_batch_counts(spark: SparkSession, output: str) -> DataFrame:
    """Final per-batch counts: partial rows of one batch interval are added up."""
    parts = spark.read.schema("batch_start timestamp, word string, count long").parquet(output)
    return parts.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))


def preview(counts: DataFrame, rows: int = 10) -> DataFrame:
    """At most ``rows`` rows of each batch, as a console preview would show."""
    from pyspark.sql import Window
    ranked = counts.withColumn("_n", F.row_number().over(Window.partitionBy("batch_start").orderBy("word")))
    return ranked.where(F.col("_n") <= rows).drop("_n")
