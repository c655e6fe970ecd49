"""Jobs over single sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quantity that each product sells on a day with sales.

    Lines are summed by product and day before they are shuffled, so a product
    that sells very often costs no more than one row a day from each task.
    Lines without a product, a day or a quantity are left out.
    """
    lines = read_table(spark, data_dir, "lineitem").dropna(subset=["l_partkey", "l_shipdate", "l_quantity"])
    daily = (lines.groupBy(F.col("l_partkey").alias("part_key"), F.to_date("l_shipdate").alias("day"))
             .agg(F.sum("l_quantity").alias("sold")))
    means = daily.groupBy("part_key").agg(F.count(F.lit(1)).alias("days"), F.avg("sold").alias("mean_daily"))
    names = read_table(spark, data_dir, "part").select(F.col("p_partkey").alias("part_key"), F.col("p_name").alias("name"))
    return means.join(names, "part_key", "left").select("part_key", "name", "days", "mean_daily")


PRODUCT_SALES_SQL = """WITH daily AS (
  SELECT l_partkey AS part_key, CAST(l_shipdate AS DATE) AS day, sum(l_quantity) AS sold FROM lineitem
  WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_quantity IS NOT NULL GROUP BY ALL)
SELECT part_key, any_value(p_name) AS name, count(*) AS days, avg(sold) AS mean_daily
FROM daily LEFT JOIN part ON p_partkey = part_key GROUP BY part_key"""
