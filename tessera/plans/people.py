"""Jobs over people files: profile JSON Lines and a comma-separated roster.

Profiles are read with an inferred schema and queried through projections,
filters, grouping, a typed view and an application-wide view; roster lines are
typed under an explicit schema and queried with SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tessera.functions.text import jvm_trim
from tessera.operators import keyed
from tessera.sources.json_lines import CORRUPT, parse_json_lines
from tessera.sources.lines import name_age
from tessera.sources.tables import read_lines, read_table

PERSON = StructType([StructField("name", StringType(), True), StructField("age", LongType(), True)])
PROFILE = StructType([*PERSON.fields, StructField("city", StringType(), True),
                      StructField("tags", ArrayType(StringType()), True)])
DEFAULT_NEEDLE = "ö"


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with an inferred schema; fields of a profile that no line has are null."""
    return parse_json_lines(read_table(spark, data_dir, "profile_json"), expected=PROFILE)


def profile_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with an inferred schema; malformed lines kept in ``_corrupt_record``."""
    return profiles(spark, data_dir)


def profile_age_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's name and age plus one (null stays null)."""
    return profiles(spark, data_dir).select("name", (F.col("age") + 1).alias("age_plus_one"))


def profile_over_21(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles older than 21."""
    return profiles(spark, data_dir).where(F.col("age") > 21).select("name", "age", "city", "tags")


def profile_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles per age; a missing age forms its own group."""
    return keyed.count_by_key(profiles(spark, data_dir), "age")


def profile_names_shared_view(spark: SparkSession, data_dir: str, view: str = "people") -> DataFrame:
    """Register profiles application-wide and read names from a second session."""
    profiles(spark, data_dir).createOrReplaceGlobalTempView(view)
    other = spark.newSession()
    database = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return other.sql(f"SELECT name FROM {database}.{view}")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """View ``df`` as the record type ``schema``, matching columns by name.

    Other columns are dropped; a missing column fails instead of becoming null.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the record type: {missing}")
    return df.to(schema)


def profile_as_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles as typed (name, age) person records."""
    return conform(profiles(spark, data_dir), PERSON)


def roster_typed_ingest(spark: SparkSession, data_dir: str, view: str = "people") -> DataFrame:
    """Typed (name, age) roster rows, also registered as session view ``people``."""
    people = name_age(read_table(spark, data_dir, "roster_lines"))
    people.createOrReplaceTempView(view)
    return people


def roster_teenagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greeting lines for roster people aged 13 to 19, found with SQL."""
    roster_typed_ingest(spark, data_dir, "people")
    teens = spark.sql("SELECT name, age FROM people WHERE age BETWEEN 13 AND 19")
    return teens.select(F.format_string("Name: %s", "name").alias("text"))


def line_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated token counts over roster lines, cached for reuse."""
    return keyed.word_count(read_table(spark, data_dir, "roster_lines"), "line", ",").cache()


def line_contains_filter(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Roster lines containing ``needle`` literally and case-sensitively."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    return read_table(spark, data_dir, "roster_lines").where(F.col("line").contains(needle)).select("line")


def merge_people(spark: SparkSession, profile_files: str, roster_files: str, quarantine: str) -> DataFrame:
    """One directory of all people in JSON files and comma-separated text files, with the lines each source has.

    A person is a name, without white space around it, and an age; null equals
    only null.  Profile lines that are not JSON objects are appended to the
    Parquet folder ``quarantine`` instead.  Lines are counted per person before
    the sources meet, so a person who fills a source travels as one row a task.
    """
    parsed = parse_json_lines(read_lines(spark, profile_files), schema=PERSON)
    parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line")).write.mode("append").parquet(quarantine)
    profile, roster = F.col("source") == "profile", F.col("source") == "roster"
    people = (parsed.where(F.col(CORRUPT).isNull()).select("name", "age", F.lit("profile").alias("source"))
              .unionByName(name_age(read_lines(spark, roster_files)).withColumn("source", F.lit("roster"))))
    return (people.groupBy(jvm_trim(F.col("name")).alias("name"), "age")
            .agg(F.count_if(profile).alias("in_profiles"), F.count_if(roster).alias("in_roster")))


# ------------------------------------------------------------------ reference SQL (DuckDB)

# Roster lines typed as (name, age): field 1 as written, field 2 trimmed.
ROSTER_CTE = r"""roster AS (
  SELECT f[1] AS name, CAST(trim(f[2], chr(32) || chr(9) || chr(13) || chr(10)) AS BIGINT) AS age
  FROM (SELECT string_split(line, ',') AS f FROM roster_lines) t)"""
ROSTER_TYPED_SQL = f"WITH {ROSTER_CTE} SELECT name, age FROM roster"
ROSTER_TEENAGERS_SQL = f"WITH {ROSTER_CTE} SELECT 'Name: ' || name AS text FROM roster WHERE age BETWEEN 13 AND 19"
LINE_CONTAINS_SQL = "SELECT line FROM roster_lines WHERE contains(line, 'ö')"
# JVM split on ',' keeps leading and inner empty tokens and drops trailing ones.
LINE_WORD_COUNT_SQL = r"""WITH tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS word
  FROM roster_lines)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word"""

# Profiles decoded field by field; a line that is not a valid JSON object is corrupt.
PROFILES_SQL = r"""SELECT CASE WHEN ok THEN NULL ELSE line END AS _corrupt_record,
       CASE WHEN ok THEN CAST(json_extract(line, '$.age') AS BIGINT) END AS age,
       CASE WHEN ok THEN json_extract_string(line, '$.city') END AS city,
       CASE WHEN ok THEN json_extract_string(line, '$.name') END AS name,
       CASE WHEN ok THEN CAST(json_extract(line, '$.tags') AS VARCHAR[]) END AS tags
FROM (SELECT line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok FROM profile_json) t"""
PROFILE_AGE_NEXT_SQL = f"SELECT name, age + 1 AS age_plus_one FROM ({PROFILES_SQL}) p"
PROFILE_OVER_21_SQL = f"SELECT name, age, city, tags FROM ({PROFILES_SQL}) p WHERE age > 21"
PROFILE_AGE_COUNTS_SQL = f"SELECT age, CAST(count(*) AS BIGINT) AS count FROM ({PROFILES_SQL}) p GROUP BY age"
PROFILE_NAMES_SQL = f"SELECT name FROM ({PROFILES_SQL}) p"
PROFILE_AS_PERSON_SQL = f"SELECT name, age FROM ({PROFILES_SQL}) p"

DIRECTORY_SQL = rf"""WITH {ROSTER_CTE}, people AS (
  SELECT name, age, 1 AS p, 0 AS r FROM ({PROFILES_SQL}) x WHERE _corrupt_record IS NULL
  UNION ALL SELECT name, age, 0, 1 FROM roster)
SELECT regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, age,
       CAST(sum(p) AS BIGINT) AS in_profiles, CAST(sum(r) AS BIGINT) AS in_roster
FROM people GROUP BY 1, 2"""
