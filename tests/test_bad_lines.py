"""A malformed line fails the job whichever columns are read; odd JSON lines stay visible."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tessera.operators.features import chi_square_log_p_value
from tessera.sources import lines
from tessera.sources.json_lines import parse_json_lines
from tests.conftest import spark


@pytest.mark.parametrize("parse, good, bad", [
    (lines.edge_list, "1 2", "3 x"), (lines.edge_list, "# note", "y 4"), (lines.id_names, "1,ann", "2"),
    (lines.name_age, "Ann, 5", "Bob, old"), (lines.student_rows, "1 Ann F 20", "2 Bob M"),
    (lines.measurements_with_class, "1,2,3,4,", "1,2,3,NaN,rose")])
def test_bad_line_fails_even_a_count(spark, parse, good, bad):
    schema = "line string"
    parse(spark.createDataFrame([(good,)], schema)).collect()
    with pytest.raises(PySparkException, match="malformed"):
        parse(spark.createDataFrame([(good,), (bad,)], schema)).count()


def test_only_whole_objects_are_records(spark):
    odd = ["123", "[1]", '"x"', '{"name":"B","age":4} junk', '{"name":"C"']  # broken on purpose
    rows = parse_json_lines(spark.createDataFrame([(x,) for x in ['{"name":"A","age":3}', *odd]], "line string"))
    assert rows.columns == ["_corrupt_record", "age", "name"]
    assert sorted(r._corrupt_record for r in rows.where("name is null and age is null").collect()) == sorted(odd)
    assert [(r.name, r.age, r._corrupt_record) for r in rows.where("name is not null").collect()] == [("A", 3, None)]


def test_log_p_values_tell_large_statistics_apart():
    assert chi_square_log_p_value(30_000, 80) < chi_square_log_p_value(20_000, 80) < -9_000
