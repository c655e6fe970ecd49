"""Replay-safe micro-batch sinks and helpers to run bounded streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def batch_partition_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/batch_id=<n>``.

    Only that batch's folder is replaced (dynamic partition overwrite), so a
    batch replayed after a failure rewrites the same rows instead of adding
    them twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        (out.selectExpr("*", f"CAST({int(batch_id)} AS BIGINT) AS batch_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path))
    return write


def start(stream: DataFrame, checkpoint: str, output_mode: str = "append",
          sink: Callable[[DataFrame, int], None] | None = None, path: str | None = None,
          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` function or a Parquet file sink.

    The default trigger processes what is available now and stops, the way a
    scheduled job runs; pass ``{"processingTime": "2 seconds"}`` to keep
    running.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def run_to_end(stream: DataFrame, checkpoint: str, **kwargs) -> None:
    """Run a bounded stream to completion and surface any failure."""
    query = start(stream, checkpoint, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def console_preview(stream: DataFrame, rows: int = 10, output_mode: str = "update",
                    trigger: dict | None = None) -> StreamingQuery:
    """Print up to ``rows`` rows of every micro-batch to the console, unordered."""
    writer = stream.writeStream.outputMode(output_mode).format("console").option("numRows", rows).option(
        "truncate", "false")
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()
