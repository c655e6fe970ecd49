"""Jobs over the student table and new student lines.

New rows arrive as space-separated lines, are typed under the table's schema
and appended to the stored table with no key check; the table is then read
back, and ids stored on more than one row are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import keyed
from tessera.session import checkpoint_root
from tessera.sources.lines import student_rows
from tessera.sources.tables import read_table, replace_table

STUDENT_COLUMNS = ["id", "name", "gender", "age"]


def student_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """New student lines typed as (id, name, gender, age)."""
    return student_rows(read_table(spark, data_dir, "student_lines"))


def students_in_name_order(spark: SparkSession, data_dir: str, gender: str = "F") -> DataFrame:
    """Ids of the students with one gender code, numbered in the order of their names."""
    chosen = read_table(spark, data_dir, "students").where(F.col("gender") == gender).select("name", "id")
    checkpoint_root(spark)
    order = [F.col("name").asc_nulls_first(), F.col("id").asc_nulls_first()]
    return keyed.sorted_with_sequence(chosen, order, "position").select("position", "id")


def append_and_read(spark: SparkSession, table: str, new_rows: DataFrame) -> DataFrame:
    """Insert ``new_rows`` into catalog table ``table`` and return the table's rows.

    The read is defined before the insert and planned lazily, so it sees the
    new rows.  Inserting is a plain append: no upsert and no key check, so an
    id already stored gains a second row and running twice inserts twice.
    """
    stored = spark.table(table)
    new_rows.select(*STUDENT_COLUMNS).write.insertInto(table)
    return stored.select(*STUDENT_COLUMNS)


def refresh(spark: SparkSession, table: str, new_rows: DataFrame, quarantine: str) -> DataFrame:
    """Bring catalog table ``table`` up to date with ``new_rows`` and return its rows.

    A new row replaces all stored rows with its id; repeated new rows count
    once.  If the new rows of an id differ, or have no id, nobody knows which is
    right: they make up the table ``quarantine``, and what is stored stays.  Both
    tables are replaced as a whole, so running the job again changes nothing.
    """
    new = new_rows.select(*STUDENT_COLUMNS).distinct()
    per_id = new.groupBy("id").agg(F.min(F.struct(*STUDENT_COLUMNS)).alias("row"), F.count(F.lit(1)).alias("variants"))
    written = per_id.where((F.col("variants") == 1) & F.col("id").isNotNull()).select("row.*")
    set_aside = new.join(written.select("id"), "id", "left_anti").select(*STUDENT_COLUMNS)
    kept = spark.table(table).select(*STUDENT_COLUMNS).join(written.select("id"), "id", "left_anti")
    replace_table(spark, quarantine, set_aside)
    replace_table(spark, table, kept.select(*STUDENT_COLUMNS).unionByName(written))
    return spark.table(table)


def read_table_in_slices(spark: SparkSession, table: str, slices: int = 4,
                         lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Read catalog table ``table`` in ``slices`` parallel id ranges.

    Without bounds, the id range of the table is used (one small aggregate).
    Rows with null or out-of-bound ids are still read, each exactly once.
    """
    from tessera.sources.tables import read_in_slices
    stored = spark.table(table).select(*STUDENT_COLUMNS)
    if lower is None or upper is None:
        lo, hi = stored.agg(F.min("id"), F.max("id")).first()
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None or upper is None:
        return stored
    return read_in_slices(stored, "id", int(lower), int(upper), slices)


def id_conflicts(rows: DataFrame) -> DataFrame:
    """Non-null ids on two or more rows, with the number of distinct records among them."""
    return (rows.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct("name", "gender", "age")).alias("variants"))
            .where(F.col("rows") > 1))


def mean_age_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-null age and row count per gender code as stored (null is a group)."""
    students = read_table(spark, data_dir, "students")
    sums = students.groupBy("gender").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("age").alias("age_sum"),
        F.count("age").alias("age_rows"))
    return sums.select("gender", "students",
                       (F.col("age_sum") / F.col("age_rows")).cast("double").alias("mean_age"))


def students_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per gender code; a small round trip used by reports."""
    return keyed.count_by_key(read_table(spark, data_dir, "students"), "gender", "students")


# ------------------------------------------------------------------ reference SQL (DuckDB)

STUDENT_LINES_SQL = r"""SELECT CAST(f[1] AS BIGINT) AS id, trim(f[2]) AS name, trim(f[3]) AS gender,
       CAST(f[4] AS INTEGER) AS age
FROM (SELECT string_split(line, ' ') AS f FROM student_lines) t"""
MEAN_AGE_BY_GENDER_SQL = """SELECT gender, CAST(count(*) AS BIGINT) AS students, avg(age) AS mean_age
FROM students GROUP BY gender"""
STUDENT_APPEND_SQL = f"""SELECT id, name, gender, age FROM students
UNION ALL SELECT * FROM ({STUDENT_LINES_SQL}) n"""
STUDENT_ID_CONFLICTS_SQL = f"""WITH r AS ({STUDENT_APPEND_SQL})
SELECT id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (coalesce(name, '<null>'), coalesce(gender, '<null>'), coalesce(CAST(age AS VARCHAR), '<null>'))) AS BIGINT) AS variants
FROM r WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""
STUDENTS_BY_GENDER_SQL = "SELECT gender, CAST(count(*) AS BIGINT) AS students FROM students GROUP BY gender"
STUDENTS_SQL = "SELECT id, name, gender, age FROM students"
STUDENTS_IN_NAME_ORDER_SQL = """SELECT row_number() OVER (ORDER BY name NULLS FIRST, id NULLS FIRST) AS position, id
FROM students WHERE gender = 'F'"""
STUDENT_REFRESH_SQL = f"""WITH new AS (SELECT DISTINCT * FROM ({STUDENT_LINES_SQL}) n),
written AS (SELECT * FROM new WHERE id IN (SELECT id FROM new GROUP BY id HAVING count(*) = 1))
SELECT id, name, gender, age FROM students WHERE id IS NULL OR id NOT IN (SELECT id FROM written)
UNION ALL SELECT * FROM written"""
