"""Streaming jobs against reference SQL, per-batch reset and restart from a checkpoint."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera.plans import messages, students
from tessera.streaming import batches, windows
from tests.conftest import assert_same_rows, duck

CASES = [
    (messages.kafka_message_tokens, messages.MESSAGE_TOKENS_SQL),
    (messages.total_message_tokens, messages.TOTAL_TOKENS_SQL),
    (messages.kafka_window_counts, messages.WINDOW_COUNTS_SQL),
    (messages.window_top_words, messages.WINDOW_TOP_WORDS_SQL),
    (messages.window_counts_by_arrival, messages.ARRIVAL_COUNTS_SQL),
    (students.students_in_name_order, students.STUDENTS_IN_NAME_ORDER_SQL),
    (messages.kafka_ingest_dedup, messages.INGEST_DEDUP_SQL),
    (messages.file_stream_batch_counts, messages.FILE_BATCH_COUNTS_SQL),
    (messages.socket_batch_counts, messages.SOCKET_BATCH_COUNTS_SQL),
    (messages.socket_messages, messages.PUBLISH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[j.__name__ for j, _ in CASES[:3]])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_distinct_estimate_within_error(spark, sf001):
    exact = {r[0].replace(tzinfo=None): r[1] for r in duck(sf001).execute(
        f"SELECT window_start, count(*) FROM ({messages.WINDOW_COUNTS_SQL}) c GROUP BY window_start").fetchall()}
    got = messages.window_distinct_words_approx(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[r.window_start]
        assert abs(r.distinct_words - want) <= 0.05 * want


def test_preview_rows_are_batch_rows(spark, sf001):
    shown = messages.file_stream_preview(spark, sf001)
    assert shown.groupBy("batch_start").count().where("count > 10").count() == 0
    full = messages.file_stream_batch_counts(spark, sf001)
    assert shown.join(full, ["batch_start", "word", "count"], "left_anti").count() == 0


def _stage(spark, folder, rows, name):
    df = spark.createDataFrame(rows, "line string, at timestamp")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_counts_reset_between_batches(spark):
    """'x y x' then 'x' in the next interval: x=2, y=1, then x=1 (not a running 3)."""
    src = tempfile.mkdtemp(prefix="tessera-src-")
    out = tempfile.mkdtemp(prefix="tessera-out-")
    schema = "line string, at timestamp"
    _stage(spark, src, [("x.y.x", datetime(2026, 3, 2, 0, 0, 0))], "a")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    batches.run_batch_counts(stream, "at", "line", ".", "2 seconds", out + "/counts", out + "/ckpt")
    _stage(spark, src, [("x.", datetime(2026, 3, 2, 0, 0, 2))], "b")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    batches.run_batch_counts(stream, "at", "line", ".", "2 seconds", out + "/counts", out + "/ckpt")
    got = {(r.batch_start.second, r.word): r["count"] for r in batches.read_batch_counts(spark, out + "/counts").collect()}
    assert got == {(0, "x"): 2, (0, "y"): 1, (2, "x"): 1}


def test_window_counts_survive_restart(spark, sf001):
    """Stop after part of the topic, restart from the checkpoint, equal the full run."""
    src = tempfile.mkdtemp(prefix="tessera-topic-")
    out = tempfile.mkdtemp(prefix="tessera-win-")
    table = spark.read.parquet(f"{sf001}/word_messages.parquet")
    cut = table.approxQuantile("msg_offset", [0.5], 0.0)[0]
    table.where(F.col("msg_offset") < cut).write.parquet(src + "/part=1")
    schema = table.schema
    stream = spark.readStream.schema(schema).parquet(src + "/*")
    windows.run_window_job(stream, windows.window_counts, out + "/counts", out + "/ckpt")
    table.where(F.col("msg_offset") >= cut).write.parquet(src + "/part=2")
    stream = spark.readStream.schema(schema).parquet(src + "/*")
    windows.run_window_job(stream, windows.window_counts, out + "/counts", out + "/ckpt")
    batches_written = spark.read.parquet(out + "/counts").select("batch_id").distinct().count()
    assert batches_written >= 2
    assert_same_rows(windows.read_window_counts(spark, out + "/counts"), duck(sf001), messages.WINDOW_COUNTS_SQL)


def test_pane_sums_equal_direct_windows(spark, sf001, odd):
    from tessera.sources.tables import read_table
    for folder in (sf001, odd):
        tokens = windows.message_tokens(read_table(spark, folder, "word_messages"))
        direct = windows.window_counts(tokens)
        panes = windows.windows_from_panes(windows.pane_counts(tokens))
        assert direct.exceptAll(panes).count() == 0 and panes.exceptAll(direct).count() == 0


def test_pane_windows_survive_restart(spark, sf001):
    src = tempfile.mkdtemp(prefix="tessera-topic-")
    out = tempfile.mkdtemp(prefix="tessera-pane-")
    table = spark.read.parquet(f"{sf001}/word_messages.parquet")
    cut = table.approxQuantile("msg_offset", [0.3], 0.0)[0]
    table.where(F.col("msg_offset") < cut).write.parquet(src + "/part=1")
    stream = spark.readStream.schema(table.schema).parquet(src + "/*")
    windows.run_window_job(stream, windows.pane_counts, out + "/counts", out + "/ckpt")
    table.where(F.col("msg_offset") >= cut).write.parquet(src + "/part=2")
    stream = spark.readStream.schema(table.schema).parquet(src + "/*")
    windows.run_window_job(stream, windows.pane_counts, out + "/counts", out + "/ckpt")
    assert_same_rows(windows.read_pane_windows(spark, out + "/counts"), duck(sf001), messages.WINDOW_COUNTS_SQL)


def test_late_and_redelivered_messages_over_several_batches(spark):
    """A message two days late counts, a copy in a later batch does not."""
    src, out = tempfile.mkdtemp(prefix="tessera-topic-"), tempfile.mkdtemp(prefix="tessera-late-")
    schema = "topic string, kafka_partition int, msg_offset long, value string, ts timestamp"
    first = ("words", 0, 0, "on time", datetime(2026, 3, 4))
    for number, row in enumerate([first, ("words", 0, 1, "late", datetime(2026, 3, 2)), first]):
        spark.createDataFrame([row], schema).write.parquet(f"{src}/part={number}")
        stream = spark.readStream.schema(schema).parquet(src + "/*")
        windows.run_window_job(stream, windows.pane_counts, out + "/counts", out + "/ckpt")
    totals = windows.read_pane_windows(spark, out + "/counts").groupBy("word").agg(F.sum("count")).collect()
    assert dict(map(tuple, totals)) == {"on": 12, "time": 12, "late": 12}


EMPTY_CASES = [
    ("word_messages", messages.kafka_window_counts), ("word_messages", messages.window_top_words),
    ("word_messages", messages.window_distinct_words_approx), ("word_arrivals", messages.window_counts_by_arrival),
    ("drop_files", messages.file_stream_preview), ("socket_lines", messages.socket_batch_counts)]


@pytest.mark.parametrize("table,job", EMPTY_CASES, ids=[j.__name__ for _, j in EMPTY_CASES])
def test_empty_source_gives_no_rows(spark, sf001, table, job):
    folder = tempfile.mkdtemp(prefix="tessera-empty-")
    spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert job(spark, folder).collect() == []
