"""Profile, roster and student jobs against reference SQL, plus strictness checks."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from tessera.plans import people, students
from tessera.sources.json_lines import parse_json_lines
from tessera.sources.lines import name_age, student_rows
from tests.conftest import assert_same_rows, duck, plan_text

CASES = [
    (people.profile_json_ingest, people.PROFILES_SQL),
    (people.profile_age_next, people.PROFILE_AGE_NEXT_SQL),
    (people.profile_over_21, people.PROFILE_OVER_21_SQL),
    (people.profile_age_counts, people.PROFILE_AGE_COUNTS_SQL),
    (people.profile_names_shared_view, people.PROFILE_NAMES_SQL),
    (people.profile_as_person, people.PROFILE_AS_PERSON_SQL),
    (people.roster_typed_ingest, people.ROSTER_TYPED_SQL),
    (people.roster_teenagers, people.ROSTER_TEENAGERS_SQL),
    (people.line_contains_filter, people.LINE_CONTAINS_SQL),
    (people.line_word_count, people.LINE_WORD_COUNT_SQL),
    (students.student_lines_ingest, students.STUDENT_LINES_SQL),
    (students.mean_age_by_gender, students.MEAN_AGE_BY_GENDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_json_schema_and_corrupt_lines(spark):
    lines = spark.createDataFrame(
        [('{"name": "A", "age": 3}',), ('{"age": null, "name": "B\\u00e9", "tags": ["x"]}',),
         ('{"name": "C", "ag',), ('{"city": "Z"}',)], "line string")
    df = parse_json_lines(lines)
    assert df.columns == ["_corrupt_record", "age", "city", "name", "tags"]
    rows = {r.name: r for r in df.collect() if r.name}
    assert rows["Bé"].tags == ["x"] and rows["Bé"].age is None
    bad = [r for r in df.collect() if r._corrupt_record]
    assert len(bad) == 1 and bad[0].name is None


def test_conform_requires_columns(spark):
    df = spark.createDataFrame([("a",)], "name string")
    with pytest.raises(ValueError):
        people.conform(df, people.PERSON)


@pytest.mark.parametrize("line", ["Ana", "Ana, x", "Ana,"])
def test_roster_rejects_malformed_lines(spark, line):
    with pytest.raises(PySparkException):
        name_age(spark.createDataFrame([(line,)], "line string")).collect()


def test_roster_trims_age_only(spark):
    rows = name_age(spark.createDataFrame([("Bo , \t 12\r",)], "line string")).collect()
    assert rows[0].name == "Bo " and rows[0].age == 12


@pytest.mark.parametrize("line", ["1 Ann F", "x Ann F 3", "1 Ann F 3.5"])
def test_student_lines_reject_malformed(spark, line):
    with pytest.raises(PySparkException):
        student_rows(spark.createDataFrame([(line,)], "line string")).collect()


def test_append_is_plain_and_visible_to_earlier_read(spark, sf001):
    table = f"students_{uuid.uuid4().hex}"
    spark.read.parquet(f"{sf001}/students.parquet").write.saveAsTable(table)
    before = spark.table(table).count()
    new = students.student_lines_ingest(spark, sf001)
    rows = students.append_and_read(spark, table, new)
    assert rows.count() == before + new.count()
    students.append_and_read(spark, table, new)
    assert spark.table(table).count() == before + 2 * new.count()
    conflicts = students.id_conflicts(spark.table(table))
    assert conflicts.where("rows < 2").count() == 0


def test_append_matches_reference_sql(spark, sf001):
    table = f"students_{uuid.uuid4().hex}"
    spark.read.parquet(f"{sf001}/students.parquet").write.saveAsTable(table)
    rows = students.append_and_read(spark, table, students.student_lines_ingest(spark, sf001))
    assert_same_rows(rows, duck(sf001), students.STUDENT_APPEND_SQL)
    assert_same_rows(students.id_conflicts(rows), duck(sf001), students.STUDENT_ID_CONFLICTS_SQL)


def test_missing_table_fails(spark):
    with pytest.raises(AnalysisException):
        spark.table("no_such_students_table").count()


@pytest.mark.parametrize("slices,lower,upper", [(4, None, None), (3, 0, 10), (5, 10**13, 10**13 + 5), (1, 5, 5)])
def test_slices_read_every_row_once(spark, odd, slices, lower, upper):
    table = f"students_{uuid.uuid4().hex}"
    spark.read.parquet(f"{odd}/students.parquet").write.saveAsTable(table)
    rows = students.read_table_in_slices(spark, table, slices, lower, upper)
    assert_same_rows(rows, duck(odd), students.STUDENTS_SQL)


def test_slice_predicates_reach_the_scan(spark, sf001):
    from tessera.sources.tables import read_in_slices
    df = read_in_slices(spark.read.parquet(f"{sf001}/students.parquet"), "id", 0, 100, 2)
    plan = plan_text(df)
    assert "GreaterThanOrEqual(id," in plan and "LessThan(id," in plan


@pytest.mark.parametrize("lower,upper,slices", [(0, 100, 4), (5, 5, 3), (0, 2, 8), (-50, 50, 1), (10, 0, 3)])
def test_slice_bounds_cover_everything(lower, upper, slices):
    from tessera.sources.tables import slice_bounds
    bounds = slice_bounds(lower, upper, slices)
    assert bounds[0][0] is None and bounds[-1][1] is None
    assert 1 <= len(bounds) <= max(1, slices)
    for (_, hi), (lo, _) in zip(bounds, bounds[1:]):
        assert hi == lo


def test_directory_does_not_depend_on_files(spark, tmp_path):
    """Made-up people in one or several files; a line that is no JSON object is set aside."""
    profiles = ['{"name": "Ada ", "age": 36}', '{"age": 36, "name": "Ada"}', '{"name": "Ada"}', '{"name": "Bo", "ag',
                '{"age": null, "city": "Rome"}', "[1]"]
    roster = ["Ada, 36", "Ada,36 ", " Cy,\t9", ",1"]
    want = {("Ada", 36, 2, 2), ("Ada", None, 1, 0), (None, None, 1, 0), ("Cy", 9, 0, 1), ("", 1, 0, 1)}
    for files in (1, 3):
        folder = tmp_path / str(files)
        for name, lines in (("profiles", profiles), ("roster", roster)):
            (folder / name).mkdir(parents=True)
            for i in range(files):
                (folder / name / f"{i}.txt").write_text("".join(f"{x}\n" for x in lines[i::files]))
        found = people.merge_people(spark, str(folder / "profiles"), str(folder / "roster"), str(folder / "bad"))
        assert {tuple(r) for r in found.collect()} == want
        assert sorted(r.line for r in spark.read.parquet(str(folder / "bad")).collect()) == sorted([profiles[3], "[1]"])


def test_profile_jobs_without_their_fields(spark, tmp_path):
    spark.createDataFrame([('{"name": "Ada"}',), ("{}",)], "line string").write.parquet(str(tmp_path / "profile_json.parquet"))
    folder = str(tmp_path)
    assert people.profile_over_21(spark, folder).columns == ["name", "age", "city", "tags"]
    assert people.profile_over_21(spark, folder).collect() == []
    assert {tuple(r) for r in people.profile_age_next(spark, folder).collect()} == {("Ada", None), (None, None)}
    assert [tuple(r) for r in people.profile_age_counts(spark, folder).collect()] == [(None, 2)]
    assert people.profile_as_person(spark, folder).count() == 2
    assert people.profile_names_shared_view(spark, folder).count() == 2
