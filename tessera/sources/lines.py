"""Typed tables from delimited text lines.

Every reader takes a DataFrame with a string column ``line`` (from
``spark.read.text`` or a stored table) and returns typed rows.  Malformed
lines fail the job with the line in the message; nothing is dropped quietly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import is_finite_number, is_integer, jvm_split, jvm_trim, token_at


def _line() -> Column:
    return F.col("line")


def _well_formed(lines: DataFrame, ok: Column, what: str, skipped: Column | None = None) -> DataFrame:
    """Lines that are ``ok``; any other fails the job, except ``skipped`` ones, which are left out.

    The check is part of the row filter, so it also runs when a query reads
    only some of the parsed columns, or none.
    """
    bad = F.raise_error(F.concat(F.lit(f"malformed {what} line: "), F.coalesce(_line(), F.lit("<missing>"))))
    checked = F.when(ok, F.lit(True)).otherwise(bad.cast("boolean"))
    return lines.where(checked if skipped is None else F.when(skipped, F.lit(False)).otherwise(checked))


def edge_list(lines: DataFrame) -> DataFrame:
    """Parse an edge-list export into ``(src, dst)`` rows.

    Empty lines and lines starting with ``#`` are skipped.  Other lines are cut
    at runs of whitespace; the first two fields are the endpoints and further
    fields are ignored.  Duplicate edges and self-loops are kept.  A short line,
    a line with a leading blank or a non-integer endpoint fails the job.
    """
    fields = F.split(_line(), r"\s+")
    src, dst = token_at(fields, 0), token_at(fields, 1)
    skipped = (F.length(_line()) == 0) | _line().startswith("#")
    return _well_formed(lines, is_integer(src) & is_integer(dst), "edge", skipped).select(
        src.try_cast("bigint").alias("src"), dst.try_cast("bigint").alias("dst"))


def id_names(lines: DataFrame) -> DataFrame:
    """Parse ``ID,NAME[,...]`` lines into ``(id, username)``.

    The name is kept exactly as written (an empty name stays empty); a line
    with fewer than two fields or a non-integer id fails the job.
    """
    fields = jvm_split(_line(), ",")
    key, name = token_at(fields, 0), token_at(fields, 1)
    return _well_formed(lines, is_integer(key) & name.isNotNull(), "user").select(
        key.try_cast("bigint").alias("id"), name.alias("username"))


def name_age(lines: DataFrame) -> DataFrame:
    """Parse ``NAME, AGE`` lines into ``(name, age)``.

    The name is field 1 as written; the age is field 2 with JVM trimming, read
    as an integer.  Short lines and non-integer ages fail the job.
    """
    fields = jvm_split(_line(), ",")
    age = jvm_trim(token_at(fields, 1))
    return _well_formed(lines, is_integer(age, "int"), "roster").select(
        token_at(fields, 0).alias("name"), age.try_cast("int").cast("bigint").alias("age"))


def student_rows(lines: DataFrame) -> DataFrame:
    """Parse ``ID NAME GENDER AGE[ extra]`` lines under the student schema."""
    fields = jvm_split(_line(), " ")
    key, name, gender, age = (token_at(fields, i) for i in range(4))
    ok = is_integer(key) & name.isNotNull() & gender.isNotNull() & is_integer(age, "int")
    return _well_formed(lines, ok, "student").select(
        key.try_cast("bigint").alias("id"), jvm_trim(name).alias("name"), jvm_trim(gender).alias("gender"),
        age.try_cast("int").alias("age"))


def measurements_with_class(lines: DataFrame, measures: int = 4) -> DataFrame:
    """Parse ``m1,...,mN,CLASS`` lines into ``(features array<double>, label)``.

    A field ends at every comma, so the class may be empty but not missing.
    """
    fields = F.split(_line(), ",", -1)
    values, label = [token_at(fields, i) for i in range(measures)], token_at(fields, measures)
    ok = label.isNotNull()
    for value in values:
        ok = ok & is_finite_number(value)
    return _well_formed(lines, ok, "measurement").select(
        F.array(*[jvm_trim(v).try_cast("double") for v in values]).alias("features"), label.alias("label"))
