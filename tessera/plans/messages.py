"""Streaming jobs over recorded feeds: a word topic, a watched folder and a socket.

Each job reads its table as a file stream (files already present are picked
up), runs to the end of the available input and returns the landed result.
Output and checkpoint folders are created below the session's checkpoint
folder, one new pair per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import jvm_split
from tessera.session import scratch_path
from tessera.sources.tables import read_table, stream_table
from tessera.sources.topics import as_messages, publish
from tessera.streaming import batches, windows
from tessera.streaming.sinks import batch_partition_writer, run_to_end


def _run_folders(spark: SparkSession, kind: str) -> tuple[str, str]:
    base = scratch_path(spark, kind)
    return f"{base}/output", f"{base}/checkpoint"


# ------------------------------------------------------------------ word topic

def kafka_message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each unique message of the word topic, landed by a stream."""
    output, checkpoint = _run_folders(spark, "message-tokens")
    tokens = windows.message_tokens(stream_table(spark, data_dir, "word_messages"))
    run_to_end(tokens, checkpoint, path=output)
    return spark.read.parquet(output).select("kafka_partition", "msg_offset", "ts", "word")


def kafka_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over 2-minute windows sliding every 10 seconds, by message time.

    Every message counts, however late it arrives.
    """
    output, checkpoint = _run_folders(spark, "window-counts")
    windows.run_window_job(stream_table(spark, data_dir, "word_messages"), windows.pane_counts, output, checkpoint)
    return windows.read_pane_windows(spark, output)


def window_counts_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the same sliding windows by the time each record was received, repeats included."""
    output, checkpoint = _run_folders(spark, "arrival-counts")
    tokens = stream_table(spark, data_dir, "word_arrivals").select(
        F.col("arrived_at").alias("ts"), F.explode(jvm_split("value", " ")).alias("word"))
    run_to_end(windows.pane_counts(tokens), checkpoint, output_mode="update", sink=batch_partition_writer(output))
    return windows.read_pane_windows(spark, output)


def window_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent words of every sliding window."""
    return windows.top_words(kafka_window_counts(spark, data_dir), 3)


def window_distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per sliding window from a HyperLogLog sketch."""
    output, checkpoint = _run_folders(spark, "window-distinct")
    windows.run_window_job(stream_table(spark, data_dir, "word_messages"), windows.pane_sketches,
                           output, checkpoint)
    return windows.read_window_distinct(spark, output)


def kafka_ingest_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word topic landed once per message, restart-safe."""
    output, checkpoint = _run_folders(spark, "topic-landing")
    windows.run_landing(stream_table(spark, data_dir, "word_messages"), output, checkpoint)
    return spark.read.parquet(output).select("topic", "kafka_partition", "msg_offset", "msg_key", "value", "ts")


def total_message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of space-separated tokens over unique messages (null without messages)."""
    unique = read_table(spark, data_dir, "word_messages").dropDuplicates(windows.MESSAGE_KEY)
    return unique.agg(F.sum(F.when(F.col("value").isNull(), 0).otherwise(F.size(jvm_split("value", " ")))).cast("bigint").alias("tokens"))


# ------------------------------------------------------------------ watched folder and socket

def file_stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot-separated word counts per 2-second landing batch of the watched folder."""
    output, checkpoint = _run_folders(spark, "file-batches")
    batches.run_batch_counts(stream_table(spark, data_dir, "drop_files"), "modified_at", "line", ".",
                             "2 seconds", output, checkpoint)
    return batches.read_batch_counts(spark, output)


def file_stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten count rows of every file batch."""
    return batches.preview(file_stream_batch_counts(spark, data_dir), 10)


def socket_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated word counts per 1-second batch of socket lines."""
    output, checkpoint = _run_folders(spark, "socket-batches")
    batches.run_batch_counts(stream_table(spark, data_dir, "socket_lines"), "received_at", "line", " ",
                             "1 second", output, checkpoint)
    return batches.read_batch_counts(spark, output)


def socket_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socket lines as keyless text messages, ready to publish."""
    return as_messages(read_table(spark, data_dir, "socket_lines"), "line")


def publish_socket_lines(spark: SparkSession, data_dir: str, brokers: str, topic: str) -> None:
    """Write the socket lines to a topic, one keyless message per line."""
    publish(socket_messages(spark, data_dir), brokers, topic)


# ------------------------------------------------------------------ delivery

def topic_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a live consumer received of each topic partition: missing, repeated and delayed messages.

    Stored messages and arrivals are first brought together by message, in one
    shuffle whose keys are spread evenly, and then summed up by partition.
    """
    message, partition = ["topic", "kafka_partition", "msg_offset"], ["topic", "kafka_partition"]
    none = F.lit(None).cast("timestamp")
    held = read_table(spark, data_dir, "word_messages").select(*message, "ts", none.alias("arrived_at"))
    arrived = read_table(spark, data_dir, "word_arrivals").select(*message, none.alias("ts"), "arrived_at")
    delay = F.unix_micros(F.min("arrived_at")) - F.unix_micros(F.min("ts"))
    messages = held.union(arrived).groupBy(*message).agg(
        F.count("arrived_at").alias("arrivals"), F.count("ts").alias("held"), (delay / 1e6).alias("delay"))
    came = F.col("arrivals") > 0
    # Missing messages lie between the first and the last that came; the bounds are one row for each partition.
    bounds = messages.where(came).groupBy(*partition).agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"))
    return (messages.join(F.broadcast(bounds), partition)
            .where(F.col("msg_offset").between(F.col("first_offset"), F.col("last_offset")))
            .groupBy(*partition, "first_offset", "last_offset")
            .agg(F.count_if(came).alias("received"), F.sum(F.greatest(F.col("arrivals") - 1, F.lit(0))).alias("repeated"),
                 F.count_if(~came).alias("missing"), F.avg("delay").alias("mean_delay"), F.max("delay").alias("max_delay")))


# ------------------------------------------------------------------ reference SQL (DuckDB)

# JVM split of a value on single spaces: trailing empty tokens dropped.
TOKENS_CTE = r"""uniq AS (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) * FROM word_messages),
tokens AS (
  SELECT kafka_partition, msg_offset, ts,
         unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
  FROM uniq)"""
MESSAGE_TOKENS_SQL = f"WITH {TOKENS_CTE} SELECT kafka_partition, msg_offset, ts, word FROM tokens"
TOTAL_TOKENS_SQL = f"WITH {TOKENS_CTE} SELECT CAST(count(*) AS BIGINT) AS tokens FROM tokens"
WINDOW_COUNTS_SQL = f"""WITH {TOKENS_CTE},
starts AS (SELECT word, time_bucket(INTERVAL 10 SECOND, ts) AS b FROM tokens),
expanded AS (SELECT word, b - INTERVAL (10 * k) SECOND AS window_start FROM starts, range(12) r(k))
SELECT window_start, window_start + INTERVAL 120 SECOND AS window_end, word, CAST(count(*) AS BIGINT) AS count
FROM expanded GROUP BY window_start, word"""
ARRIVAL_COUNTS_SQL = """WITH tokens AS (
  SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS b,
         unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
  FROM word_arrivals),
expanded AS (SELECT word, b - INTERVAL (10 * k) SECOND AS window_start FROM tokens, range(12) r(k))
SELECT window_start, window_start + INTERVAL 120 SECOND AS window_end, word, CAST(count(*) AS BIGINT) AS count
FROM expanded GROUP BY window_start, word"""
WINDOW_TOP_WORDS_SQL = f"""WITH c AS ({WINDOW_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS position FROM c)
SELECT window_start, window_end, CAST(position AS INTEGER) AS position, word, count FROM r WHERE position <= 3"""
INGEST_DEDUP_SQL = """SELECT DISTINCT ON (topic, kafka_partition, msg_offset)
       topic, kafka_partition, msg_offset, msg_key, value, ts FROM word_messages"""
FILE_BATCH_COUNTS_SQL = r"""WITH tokens AS (
  SELECT time_bucket(INTERVAL 2 SECOND, modified_at) AS batch_start,
         unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '\.+$', '') = '' THEN []
                     ELSE string_split(regexp_replace(line, '\.+$', ''), '.') END) AS word
  FROM drop_files)
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY batch_start, word"""
SOCKET_BATCH_COUNTS_SQL = r"""WITH tokens AS (
  SELECT time_bucket(INTERVAL 1 SECOND, received_at) AS batch_start,
         unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []
                     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word
  FROM socket_lines)
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY batch_start, word"""
PUBLISH_SQL = "SELECT CAST(NULL AS VARCHAR) AS key, line AS value FROM socket_lines"
DELIVERY_SQL = """WITH held AS (
  SELECT topic, kafka_partition, msg_offset, min(ts) AS ts FROM word_messages GROUP BY ALL),
came AS (
  SELECT topic, kafka_partition, msg_offset, min(arrived_at) AS came_at, count(*) AS n FROM word_arrivals GROUP BY ALL),
parts AS (
  SELECT topic, kafka_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
         count(*) AS received, CAST(sum(n) - count(*) AS BIGINT) AS repeated FROM came GROUP BY ALL),
lost AS (
  SELECT p.topic, p.kafka_partition, count(h.msg_offset) AS missing FROM parts p
  LEFT JOIN (FROM held ANTI JOIN came USING (topic, kafka_partition, msg_offset)) h
    ON h.topic = p.topic AND h.kafka_partition = p.kafka_partition
   AND h.msg_offset BETWEEN p.first_offset AND p.last_offset GROUP BY ALL),
delays AS (
  SELECT topic, kafka_partition, avg((epoch_us(came_at) - epoch_us(ts)) / 1e6) AS mean_delay,
         max((epoch_us(came_at) - epoch_us(ts)) / 1e6) AS max_delay
  FROM came JOIN held USING (topic, kafka_partition, msg_offset) GROUP BY ALL)
SELECT topic, kafka_partition, first_offset, last_offset, received, repeated, missing, mean_delay, max_delay
FROM parts JOIN lost USING (topic, kafka_partition) LEFT JOIN delays USING (topic, kafka_partition)"""
