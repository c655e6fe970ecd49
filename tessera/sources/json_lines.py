"""JSON Lines stored as text, parsed with an inferred schema.

The schema is inferred in one distributed aggregate: each line is parsed to a
variant and ``schema_of_variant_agg`` merges the per-line schemas, so only the
schema string reaches the driver.  Lines are then decoded with ``from_json`` in
permissive mode: a line that is not a complete JSON object gives nulls in all
fields and keeps its text in the corrupt-record column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def _as_reader_types(ddl: str) -> str:
    """Map variant schema names onto the JSON reader's inferred types."""
    ddl = ddl.replace("OBJECT<", "STRUCT<")
    ddl = re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", ddl)
    return re.sub(r"\bVARIANT\b", "STRING", ddl)


def is_json_object(column: str) -> Column:
    """True if the whole line is one JSON object: in brackets it makes an array of a single element."""
    whole = F.json_array_length(F.concat(F.lit("["), F.col(column), F.lit("]"))) == 1
    return F.coalesce(F.col(column).rlike(r"\A\s*\{") & whole, F.lit(False))


def infer_schema(lines: DataFrame, column: str = "line") -> StructType:
    """The union of all fields seen in lines that hold an object, sorted by name."""
    lines = lines.where(is_json_object(column))
    ddl = lines.select(F.schema_of_variant_agg(F.try_parse_json(column))).first()[0]
    if not ddl or not ddl.startswith("OBJECT<") or ddl == "OBJECT<>":
        return StructType([])
    parsed = DataType.fromDDL(_as_reader_types(ddl))
    return StructType(sorted(parsed.fields, key=lambda f: f.name))


def parse_json_lines(lines: DataFrame, column: str = "line", schema: StructType | None = None,
                     corrupt_column: str = CORRUPT, expected: StructType | None = None) -> DataFrame:
    """One row per line with the inferred (or given) fields plus the corrupt-record column.

    Fields that are ``expected`` but occur in no line are there too, as nulls.
    """
    schema = schema if schema is not None else infer_schema(lines, column)
    schema = StructType([*schema.fields, *[f for f in expected or [] if f.name not in schema.names]])
    fields = [f for f in schema.fields if f.name != corrupt_column]
    full = StructType(sorted([StructField(corrupt_column, StringType(), True), *fields], key=lambda f: f.name))
    parsed = F.from_json(F.col(column), full, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt_column})
    rows = lines.select(parsed.alias("_r"), is_json_object(column).alias("_good"), F.col(column).alias("_line"))
    return rows.select(*[
        F.when(F.col("_good"), F.col("_r")[f.name]).otherwise(
            F.col("_line") if f.name == corrupt_column else F.lit(None)).alias(f.name) for f in full.fields])
