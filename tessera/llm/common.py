"""Shared pieces of the text operators: column views, stored tables and group numbering."""

from __future__ import annotations

import os
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

#: Stands for a null id while an operator runs, so that such rows rank last.
NO_ID = 2**63 - 1


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                *more: str | Column) -> DataFrame:
    """``(doc_id long, text binary)`` of every row, and ``more``; other columns stay behind, so none can clash."""
    return docs.select(
        F.coalesce(docs[id_column].cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(docs[text_column].cast("binary"), F.lit(b"")).alias("text"), *more)


def id_out(column: str = "doc_id") -> Column:
    """The id as the caller gave it: null again where it was null."""
    return F.when(F.col(column) != NO_ID, F.col(column)).alias(column)


#: Where ``stored`` put the tables that are still in use.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(rows: DataFrame, kind: str) -> DataFrame:
    """Write rows once to the shared checkpoint folder and read them back.

    What follows neither repeats the work nor depends on the executors that did
    it, and Spark knows the table's size when it plans a join with it.
    """
    path = scratch_path(rows.sparkSession, kind)
    rows.write.option("compression", "zstd").parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned.  Results that need them must have been stored before."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


class Replaced:
    """A stored table that a loop replaces round by round; each new version removes the one before it."""

    def __init__(self, kind: str):
        self.kind, self.table = kind, None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the next version.  Results that need the present one must have been stored before."""
        old, self.table = self.table, stored(rows, self.kind)
        if old is not None:
            discard(old)
        return self.table


def row_key(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A digest of a row's id and text, equal only for rows that agree in both."""
    own_id = F.coalesce(docs[id_column].cast("string"), F.lit("")).cast("binary")
    text = F.coalesce(docs[text_column].cast("binary"), F.lit(b""))
    return F.unhex(F.md5(F.concat(own_id, F.lit(b" "), text)))


def rows_with_keys(docs: DataFrame, kept: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``kept(row)``, once each however often they repeat."""
    name = max(docs.columns, key=len) + "_key"  # longer than the others, so it clashes with none
    once = docs.withColumn(name, row_key(docs, id_column, text_column)).dropDuplicates([name])
    return once.join(kept.select(F.col("row").alias(name)), name, "left_semi").drop(name)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def numbered_in_groups(rows: DataFrame, group: str, order: list[str], name: str,
                       rows_per_cell: int = 1_000) -> DataFrame:
    """Number the rows of each of a few groups from 0 without gaps, whatever a group's size.

    A group's rows are dealt by a hash of ``order`` over cells of about
    ``rows_per_cell``; each cell is numbered by itself and starts where the
    cells before it end.  ``rows`` should be a stored table, because it is read
    three times; the number of groups must not grow with the data.
    """
    cells = F.ceil(F.count(F.lit(1)) / rows_per_cell).alias("_cells")
    dealt = (rows.join(F.broadcast(rows.groupBy(group).agg(cells)), group)
             .withColumn("_cell", F.pmod(F.xxhash64(*order), F.col("_cells"))).drop("_cells"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_size"))
              .select(group, "_cell", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_cell").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(within) - 1)
            .join(starts, [group, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_place"))
            .drop("_cell", "_start", "_place"))
