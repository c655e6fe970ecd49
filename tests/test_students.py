"""Refreshing the student table: reruns, contradictions and rows without an id; all students are made up."""

from __future__ import annotations

import uuid

from tessera.plans import students
from tests.conftest import spark

SCHEMA = "id bigint, name string, gender string, age int"


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_second_refresh_changes_nothing(spark):
    table = f"students_{uuid.uuid4().hex}"
    old = [(1, "Ada", "F", 20), (1, "Ada", "F", 20), (2, "Bo", "M", 21), (2, "Bob", "M", 22), (3, None, None, None),
           (None, "Cy", "M", 23)]
    new = [(2, "Bo", "M", 30), (2, "Bo", "M", 30), (3, "Di", "F", 24), (3, "Dy", "F", 24), (4, None, "F", 25),
           (None, "Ed", "M", 26)]
    spark.createDataFrame(old, SCHEMA).write.saveAsTable(table)
    want = sorted([old[0], old[1], new[0], old[4], old[5], new[4]], key=repr)
    for _ in range(2):
        refreshed = students.refresh(spark, table, spark.createDataFrame(new, SCHEMA), f"{table}_aside")
        assert rows_of(refreshed) == rows_of(spark.table(table)) == want
        assert rows_of(spark.table(f"{table}_aside")) == sorted([new[2], new[3], new[5]], key=repr)
