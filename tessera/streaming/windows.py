"""Sliding-window word counts over a message topic, by message time.

Messages are identified by (topic, partition, offset); a redelivered copy is
dropped by streaming deduplication.  Windows are ``[s, s + length)`` for every
``s`` that is a multiple of ``slide`` since the epoch, so with a 2-minute
length and a 10-second slide each token counts in 12 windows.

Counting is done per pane: the slide-sized tumbling interval ``[p, p +
slide)``.  A token falls in exactly one pane, so the stream keeps one state
row per pane and word instead of one per each of the 12 overlapping windows,
and tokens are not copied 12 times before aggregating.  A window's count is
the sum of its 12 panes, taken when the result is read (Li et al., "No pane,
no gain", SIGMOD Record 2005).  The aggregation runs in update mode: each
micro-batch emits the current count of the panes it touched and writes them
to its own ``batch_id`` folder; the reader keeps the latest value per pane and
word.
Offsets, the deduplication keys and the window state live in the checkpoint,
so a restarted job continues exactly where it stopped.

Every message counts however late it arrives, so state is kept for all panes
and keys; use a RocksDB state store for long-running topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import jvm_split
from tessera.streaming.sinks import batch_partition_writer, run_to_end

MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]


def unique_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies of a message (same topic, partition and offset)."""
    return messages.dropDuplicates(MESSAGE_KEY)


def message_tokens(messages: DataFrame) -> DataFrame:
    """One row per space-separated token of each unique message."""
    return unique_messages(messages).select("kafka_partition", "msg_offset", "ts", F.explode(jvm_split("value", " ")).alias("word"))


def window_counts(tokens: DataFrame, length: str = "2 minutes", slide: str = "10 seconds") -> DataFrame:
    """Counts per sliding window and word (works on static and streaming tokens)."""
    w = F.window("ts", length, slide)
    return (tokens.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"))


def pane_counts(tokens: DataFrame, slide: str = "10 seconds") -> DataFrame:
    """Counts per slide-sized pane and word (works on static and streaming tokens)."""
    pane = F.window("ts", slide)
    return (tokens.groupBy(pane.alias("p"), "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("p.start").alias("pane_start"), "word", "count"))


def covering_windows(panes: DataFrame, length_seconds: int = 120, slide_seconds: int = 10) -> DataFrame:
    """Each pane row once for every window that contains it, with ``window_start`` and ``window_end``.

    The copies are of aggregated panes, not of tokens.
    """
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    back = F.explode(F.sequence(F.lit(0), F.lit(length_seconds // slide_seconds - 1)))
    start = F.unix_micros("pane_start") - F.col("_back") * F.lit(slide_seconds * 1_000_000)
    return (panes.withColumn("_back", back).withColumn("window_start", F.timestamp_micros(start))
            .withColumn("window_end", F.timestamp_micros(start + F.lit(length_seconds * 1_000_000)))
            .drop("_back", "pane_start"))


def windows_from_panes(panes: DataFrame, length_seconds: int = 120, slide_seconds: int = 10) -> DataFrame:
    """Sliding-window counts as sums of the panes each window covers."""
    return (covering_windows(panes, length_seconds, slide_seconds)
            .groupBy("window_start", "window_end", "word").agg(F.sum("count").cast("bigint").alias("count")))


def pane_sketches(tokens: DataFrame, slide: str = "10 seconds", log_buckets: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the words of each slide-sized pane."""
    pane = F.window("ts", slide)
    return (tokens.groupBy(pane.alias("p")).agg(F.hll_sketch_agg("word", log_buckets).alias("sketch"))
            .select(F.col("p.start").alias("pane_start"), "sketch"))


def run_window_job(messages: DataFrame, aggregate, output: str, checkpoint: str,
                   trigger: dict | None = None) -> None:
    """Run ``aggregate(tokens)`` over a message stream in update mode into ``output``."""
    run_to_end(aggregate(message_tokens(messages)), checkpoint, output_mode="update",
               sink=batch_partition_writer(output), trigger=trigger)


def latest(spark: SparkSession, output: str, key: str, values: str) -> DataFrame:
    """The most recent value per key across all written micro-batches (a hash aggregate).

    ``key`` and ``values`` are column lists with types, so an output without rows can be read too.
    """
    rows = spark.read.schema(f"{key}, {values}, batch_id long").parquet(output)
    names = [[c.split()[0] for c in part.split(", ")] for part in (key, values)]
    return rows.groupBy(*names[0]).agg(*[F.max_by(c, "batch_id").alias(c) for c in names[1]])


def read_window_counts(spark: SparkSession, output: str) -> DataFrame:
    got = latest(spark, output, "window_start timestamp, word string", "window_end timestamp, count long")
    return got.select("window_start", "window_end", "word", "count")


def read_pane_windows(spark: SparkSession, output: str, length_seconds: int = 120,
                      slide_seconds: int = 10) -> DataFrame:
    """Final sliding-window counts from the latest pane counts written by a stream."""
    panes = latest(spark, output, "pane_start timestamp, word string", "count long")
    return windows_from_panes(panes, length_seconds, slide_seconds)


def read_window_distinct(spark: SparkSession, output: str) -> DataFrame:
    """Estimated distinct words per window, from the merged sketches of its panes."""
    panes = latest(spark, output, "pane_start timestamp", "sketch binary")
    return (covering_windows(panes).groupBy("window_start", "window_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words")))


def top_words(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words per window; ties go to the smaller word."""
    order = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= k).select("window_start", "window_end", "position", "word", "count")


def run_landing(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Land each unique message once into a Parquet table (exactly-once file sink)."""
    run_to_end(unique_messages(messages), checkpoint, path=output, trigger=trigger)
