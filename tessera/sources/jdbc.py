"""Database tables over JDBC: parallel slices by key range and plain appends.

Credentials and the driver class are parameters, never constants.  Reads are
lazy: a read defined before an append and run after it sees the new rows, so
a scan is never cached implicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def connection(user: str, password: str, driver: str | None = None, **extra: str) -> dict[str, str]:
    props = {"user": user, "password": password, **extra}
    if driver:
        props["driver"] = driver
    return props


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               column: str | None = None, lower: int | None = None, upper: int | None = None,
               slices: int = 1) -> DataFrame:
    """Read ``table``; with ``column`` set, in ``slices`` parallel range queries.

    The bounds only shape the slices: the first slice also takes values below
    ``lower`` and nulls, the last takes values from ``upper`` up, so every
    stored row is read exactly once whatever the bounds.
    """
    if column is None or slices <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=slices, properties=properties)


def append_rows(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Insert ``rows`` as they are: no upsert and no key check, so it is not idempotent."""
    rows.write.jdbc(url, table, mode="append", properties=properties)
