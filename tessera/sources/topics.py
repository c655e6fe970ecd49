"""Message topics: reading a topic as a stream and publishing rows as messages.

The topic connector (``spark-sql-kafka``) must be on the classpath to read or
write a real topic; the message shaping below does not need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to ``topic`` and expose the word-message columns.

    Output columns match the landed message table: topic, kafka_partition,
    msg_offset, msg_key, value (UTF-8 text) and ts (the producer time).
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"))


def as_messages(rows: DataFrame, column: str) -> DataFrame:
    """One keyless message per row, the value being the text unchanged."""
    return rows.select(F.lit(None).cast("string").alias("key"), F.col(column).cast("string").alias("value"))


def publish(messages: DataFrame, brokers: str, topic: str) -> None:
    """Write ``(key, value)`` messages to ``topic``."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", brokers)
     .option("topic", topic)
     .save())


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket as a stream of ``(line, received_at)``.

    The socket source reads on the driver and cannot replay after a failure;
    use it for demonstrations, and a topic or a watched folder in production.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.col("value").alias("line"), F.current_timestamp().alias("received_at"))
