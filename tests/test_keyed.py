"""Keyed operators on small built rows: splitting rules, nulls, empty input and a hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import jvm_split
from tessera.operators import keyed

SPLIT_CASES = [
    ("a,b,,", ["a", "b"]),
    (",a,,b", ["", "a", "", "b"]),
    ("", [""]),
    (",,", []),
    ("a,\n", ["a", "\n"]),
    (None, None),
]


def test_jvm_split_rules(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLIT_CASES], "s string")
    got = [r.t for r in df.select(jvm_split("s", ",").alias("t")).collect()]
    assert got == [t for _, t in SPLIT_CASES]


def test_dot_split_is_literal(spark):
    df = spark.createDataFrame([("a.b..",), ("...",), ("a..b",)], "s string")
    assert [r.t for r in df.select(jvm_split("s", ".").alias("t")).collect()] == [["a", "b"], [], ["a", "", "b"]]


def test_word_count_sums_to_token_total(spark):
    lines = spark.createDataFrame([("a,b,,",), (",a,,b",), ("",), (",,",), ("a,b",), ("a,b",)], "line string")
    counts = {r.word: r["count"] for r in keyed.word_count(lines).collect()}
    assert counts == {"a": 4, "b": 4, "": 3}


def test_sequence_with_a_hot_key(spark):
    """A third of the rows share one key; numbering stays gapless and ordered."""
    rows = [(5, 5)] * 600 + [(i % 97, i) for i in range(1200)]
    df = spark.createDataFrame(rows, "src bigint, dst bigint").repartition(7)
    out = keyed.sorted_with_sequence(df, [F.col("src"), F.col("dst")]).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(1, len(rows) + 1))
    pairs = [(r.src, r.dst) for r in out]
    assert pairs == sorted(rows)


def test_group_by_key_keeps_duplicates_and_sorts(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (1, 3), (2, 9), (1, 2)], "k bigint, v bigint")
    got = {r.k: r.vs for r in keyed.group_by_key(df, "k", "v", "vs").collect()}
    assert got == {1: [1, 2, 3, 3], 2: [9]}


def test_join_by_key_nulls(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n"), (1, "b")], "key int, l string")
    right = spark.createDataFrame([(1, "x"), (None, "m")], "key int, r string")
    assert keyed.join_by_key(left, right, "key").count() == 2
    assert keyed.join_by_key(left, right, "key", null_safe=True).count() == 3


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "value int")
    assert keyed.reduce_all(empty, F.col("value")).first().value is None
    assert keyed.first_rows(empty, [F.col("value")], 1, position=None).count() == 0
    assert keyed.count_rows(empty).first()["count"] == 0


def test_count_by_key_keeps_null_group(spark):
    df = spark.createDataFrame([(None,), (None,), (3,)], "age bigint")
    got = {r.age: r["count"] for r in keyed.count_by_key(df, "age").collect()}
    assert got == {None: 2, 3: 1}


def test_top_k_keeps_duplicates(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 5]], "value int")
    top = keyed.first_rows(df, [F.col("value").desc()], 2)
    assert [(r.position, r.value) for r in top.orderBy("position").collect()] == [(1, 5), (2, 5)]


@pytest.mark.parametrize("n", [1, 3, 1000])
def test_generated_records(spark, n):
    from tessera.sources.tables import generate_records
    df = generate_records(spark, n)
    assert df.count() == n
    assert df.where("key = 1").first().value == "val_1"


def test_hot_key_is_spread_over_tasks(spark):
    """Nine tenths of the rows share a key; no task gets more than twice the mean."""
    rows = spark.range(100_000).select(F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("k"), "id")
    per_key = rows.groupBy("k").agg(F.max("id").alias("top"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = keyed.join_per_key(rows, per_key, "k")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert joined.exceptAll(rows.join(per_key, "k").select(joined.columns)).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 100_000 and max(sizes) <= 2 * 100_000 / 8
