"""Named Parquet tables in a data folder, and line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, **options: str) -> DataFrame:
    """Read table ``name`` as a file stream.

    A file source needs a folder or a glob; the single-character class in the
    glob matches exactly the table's file, so only it is watched.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(glob)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``; column ``line``.  Only a line feed ends a line."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing earlier output by default."""
    df.write.mode(mode).parquet(path)


def from_rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A distributed table from local rows under a DDL schema (small inputs only)."""
    return spark.createDataFrame(rows, schema)


def generate_records(spark: SparkSession, n: int) -> DataFrame:
    """Rows ``(key, value)`` = ``(i, 'val_i')`` for i from 1 to n, generated on the executors."""
    from pyspark.sql import functions as F
    return spark.range(1, n + 1).select(F.col("id").cast("int").alias("key"),
                                        F.concat(F.lit("val_"), F.col("id").cast("string")).alias("value"))


def replace_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Make ``rows`` the content of catalog table ``table`` in one step; the table is created if it is missing.

    The rows are written to a new folder first, and the table then points there.
    Readers see the old content or the new, and a job that dies half-way
    changes nothing.  The old folder stays, so a reader that began before can
    finish; remove it when no one needs it any more.
    """
    folder = scratch_path(spark, "table-version")
    rows.write.parquet(folder)
    if spark.catalog.tableExists(table):
        location = folder.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=folder, source="parquet")


def slice_bounds(lower: int, upper: int, slices: int) -> list[tuple[int | None, int | None]]:
    """Half-open id ranges covering everything: the first is open below, the last above."""
    slices = max(1, slices)
    step = max(1, (upper - lower) // slices) if upper > lower else 1
    cuts = [lower + step * i for i in range(1, slices)]
    cuts = sorted({c for c in cuts if lower < c <= upper})
    edges = [None, *cuts, None]
    return list(zip(edges[:-1], edges[1:]))


def read_in_slices(df: DataFrame, column: str, lower: int, upper: int, slices: int) -> DataFrame:
    """Read ``df`` as one range-filtered scan per slice of ``column``, unioned.

    Each slice's predicate reaches the scan, so slices read disjoint parts in
    parallel.  Nulls go to the first slice; values outside the bounds go to the
    first or last, so every row is read exactly once whatever the bounds.
    """
    from pyspark.sql import functions as F
    from functools import reduce
    c = F.col(column)
    parts = []
    for i, (lo, hi) in enumerate(slice_bounds(lower, upper, slices)):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c < hi)
        if i == 0:
            cond = cond | c.isNull()
        parts.append(df.where(cond))
    return reduce(DataFrame.unionByName, parts)
