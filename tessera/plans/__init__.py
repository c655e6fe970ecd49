"""End-to-end jobs over named tables in a data folder.

Every job is a function ``job(spark, data_dir) -> DataFrame``; ``data_dir`` is
the folder holding the tables as ``<name>.parquet``.  Where a job's result can
be stated in SQL, the module keeps that SQL beside the job as a constant named
for what it computes; the tests run it in DuckDB and compare.
"""
