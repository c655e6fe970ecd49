"""Feature preparation: vectors, label indices, keyed splits and text features.

Vectors are stored as ``array<double>`` in results and converted to ML vectors
only where an estimator needs them; every conversion is a built-in column
function, so no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import jvm_split

TRAIN, TEST = "train", "test"


def with_vector(df: DataFrame, array_col: str = "features", vector_col: str = "vec") -> DataFrame:
    """Add an ML vector column built from an ``array<double>`` column."""
    return df.withColumn(vector_col, array_to_vector(F.col(array_col)))


def as_array(vector: str) -> Column:
    return vector_to_array(F.col(vector))


def require_equal_lengths(df: DataFrame, array_col: str) -> DataFrame:
    """Fail unless every array in ``array_col`` has the same length."""
    lengths = df.agg(F.min(F.size(array_col)).alias("lo"), F.max(F.size(array_col)).alias("hi")).first()
    if lengths.lo != lengths.hi:
        raise ValueError(f"vectors differ in length: {lengths.lo} to {lengths.hi}")
    return df


def label_indexer(df: DataFrame, label: str = "label", output: str = "label_index") -> StringIndexerModel:
    """Index labels by falling frequency; equal frequencies in ascending label order."""
    return StringIndexer(inputCol=label, outputCol=output, stringOrderType="frequencyDesc").fit(df)


def label_decoder(indexer: StringIndexerModel, index_col: str, output: str) -> IndexToString:
    """Map indices back to the labels ``indexer`` learned (fractions are truncated)."""
    return IndexToString(inputCol=index_col, outputCol=output, labels=indexer.labels)


def split_fraction(columns: list[str], seed: int) -> Column:
    """A uniform number in [0, 1) fixed by the row's content and ``seed``.

    It depends on neither partitioning nor row order, so the same input and
    seed always give the same split; identical rows land on the same side.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(1_000_000)) / 1_000_000.0


def keyed_split(df: DataFrame, columns: list[str], seed: int, train_share: float = 0.7,
                name: str = "part_name") -> DataFrame:
    """Tag rows 'train' or 'test' by a seeded hash of ``columns``."""
    return df.withColumn(name, F.when(split_fraction(columns, seed) < train_share, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-case, then cut at every whitespace character (JVM split rules)."""
    text = F.col(text) if isinstance(text, str) else text
    return jvm_split(F.lower(text), r"\s", regex=True)


def hashed_counts(df: DataFrame, tokens: str, output: str, buckets: int) -> DataFrame:
    """Term counts over ``buckets`` hash buckets (collisions add up); null tokens count nothing."""
    safe = df.withColumn("_tokens", F.coalesce(F.col(tokens), F.array().cast("array<string>")))
    hashed = HashingTF(inputCol="_tokens", outputCol=output, numFeatures=buckets).transform(safe)
    return hashed.drop("_tokens")


def chi_square_by_slot(df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """Chi-square independence statistic of every slot's values against the label.

    Each distinct slot value is a category.  With O a non-empty (value, label)
    cell count and E = value total x label total / N, the statistic is
    sum(O^2 / E) - N: cells that never occur add nothing, so the contingency
    table is never built and no slot is gathered into one task.  Returns one
    row per slot: slot, statistic, dof = (values - 1) x (labels - 1).
    """
    cells = (df.select(F.posexplode(features).alias("slot", "value"), F.col(label).alias("y"))
             .groupBy("slot", "value", "y").agg(F.count(F.lit(1)).alias("o")))
    by_value = cells.groupBy("slot", "value").agg(F.sum("o").alias("rv"))
    by_label = cells.groupBy("slot", "y").agg(F.sum("o").alias("cl"))
    sizes = cells.groupBy("slot").agg(F.sum("o").alias("n"), F.countDistinct("value").alias("values"),
                                      F.countDistinct("y").alias("labels"))
    terms = (cells.join(by_value, ["slot", "value"]).join(by_label, ["slot", "y"]).join(sizes, "slot")
             .select("slot", (F.col("o") * F.col("o") * F.col("n") / (F.col("rv") * F.col("cl"))).alias("t")))
    stats = terms.groupBy("slot").agg(F.sum("t").alias("s"))
    return stats.join(sizes, "slot").select(
        "slot", (F.col("s") - F.col("n")).alias("statistic"),
        ((F.col("values") - 1) * (F.col("labels") - 1)).alias("dof"))


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Upper tail of the chi-square distribution: Q(dof / 2, statistic / 2)."""
    return math.exp(chi_square_log_p_value(statistic, dof))


def chi_square_log_p_value(statistic: float, dof: int) -> float:
    """Natural logarithm of the upper tail, which still tells large statistics apart."""
    if dof <= 0:
        return 0.0
    a, x = dof / 2.0, max(statistic, 0.0) / 2.0
    if x == 0.0:
        return 0.0
    log_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        # Series for the lower tail P(a, x), then Q = 1 - P.
        term = total = 1.0 / a
        k = a
        while abs(term) > abs(total) * 1e-16:
            k += 1.0
            term *= x / k
            total += term
        return math.log(max(5e-324, 1.0 - math.exp(log_front) * total))
    # Continued fraction for the upper tail Q(a, x) (modified Lentz).
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-16:
            break
    return log_front + math.log(h)
