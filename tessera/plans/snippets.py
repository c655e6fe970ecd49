"""Jobs over short labelled texts: tokens, hashed term counts, TF-IDF,
word vectors, a learned vocabulary and a text classifier.

Tokenizing is a column expression (lower-case, then JVM-style split at each
whitespace character), so texts never pass through Python.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, Word2Vec
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.features import as_array, hashed_counts, split_fraction, whitespace_tokens
from tessera.operators.keyed import join_per_key
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 42
BUCKETS = 1000


def snippet_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    snippets = read_table(spark, data_dir, "snippets")
    return snippets.select("snippet_id", whitespace_tokens("text").alias("tokens"), "label")


def snippet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens of each snippet (null text gives null tokens)."""
    return snippet_token_rows(spark, data_dir).select("snippet_id", "tokens")


def snippet_hashing_tf(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Term counts of each snippet over ``buckets`` hash buckets."""
    hashed = hashed_counts(snippet_token_rows(spark, data_dir), "tokens", "tf", buckets)
    return hashed.select("snippet_id", as_array("tf").alias("counts"))


def snippet_tf_idf(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Hashed term counts weighted by ln((N + 1) / (df + 1)), not normalized."""
    hashed = hashed_counts(snippet_token_rows(spark, data_dir), "tokens", "tf", buckets)
    model = IDF(inputCol="tf", outputCol="tf_idf").fit(hashed)
    return model.transform(hashed).select("snippet_id", as_array("tf_idf").alias("tf_idf"))


def fit_word2vec(rows: DataFrame, size: int = 3, partitions: int | None = None):
    """Fit word vectors on ``tokens``; returns the model and each row's mean vector.

    Training runs in ``partitions`` tasks (the session's default parallelism
    unless given) rather than in a single task.
    """
    spark = rows.sparkSession
    parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    model = Word2Vec(vectorSize=size, minCount=0, seed=SEED, inputCol="tokens", outputCol="vector",
                     numPartitions=parts).fit(rows)
    return model, model.transform(rows).select("snippet_id", as_array("vector").alias("vector"))


def snippet_word2vec(spark: SparkSession, data_dir: str, size: int = 3, partitions: int | None = None) -> DataFrame:
    """Three-dimensional word vectors; each snippet is the mean of its words' vectors."""
    no_words = F.array().cast("array<string>")  # a snippet without text gets the zero vector
    rows = snippet_token_rows(spark, data_dir).withColumn("tokens", F.coalesce("tokens", no_words))
    return fit_word2vec(rows, size, partitions)[1]


def snippet_term_counts(spark: SparkSession, data_dir: str, vocab_size: int = 3, min_df: int = 2) -> DataFrame:
    """Counts per snippet of the ``vocab_size`` most frequent terms found in ``min_df`` snippets.

    Ties on total count go to the smaller term.  Per-snippet counts are
    aggregated first; the vocabulary is at most ``vocab_size`` rows, so it is
    broadcast to pick the counted terms.
    """
    tokens = snippet_token_rows(spark, data_dir).select("snippet_id", F.explode("tokens").alias("term"))
    per_snippet = tokens.groupBy("snippet_id", "term").agg(F.count(F.lit(1)).alias("count"))
    per_term = per_snippet.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("total"))
    vocabulary = (per_term.where(F.col("df") >= min_df)
                  .orderBy(F.col("total").desc(), F.col("term").asc()).limit(vocab_size).select("term"))
    return per_snippet.join(F.broadcast(vocabulary), "term").select("snippet_id", "term", "count")


def _classifier(buckets: int) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets),
        LogisticRegression(featuresCol="tf", labelCol="label", maxIter=10, regParam=0.01),
    ])


def held_out_accuracy(labelled: DataFrame, buckets: int = BUCKETS, share: float = 0.2) -> float:
    """Accuracy on the labelled snippets held out by a hash of their id."""
    fraction = split_fraction(["snippet_id"], SEED)
    train, test = labelled.where(fraction >= share), labelled.where(fraction < share)
    scored = _classifier(buckets).fit(train).transform(test)
    return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                             metricName="accuracy").evaluate(scored)


def snippet_classifier(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Train on labelled snippets, score the unlabelled ones; held-out accuracy is logged."""
    rows = snippet_token_rows(spark, data_dir).withColumn(
        "tokens", F.coalesce("tokens", F.array().cast("array<string>")))
    labelled = rows.where(F.col("label").isNotNull()).cache()
    accuracy = held_out_accuracy(labelled, buckets)
    log.info("snippet classifier held-out accuracy %.4f", accuracy)
    model = _classifier(buckets).fit(labelled)
    scored = model.transform(rows.where(F.col("label").isNull()))
    return scored.select("snippet_id", as_array("probability")[1].alias("probability"), "prediction")


def snippet_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` terms that characterise each snippet: frequent in it, rare elsewhere.

    Terms weigh their count in the snippet times ``ln((N + 1) / (df + 1))``.  The
    vocabulary with its document counts stays distributed, and terms that most
    snippets use are split over tasks.
    """
    tokens = snippet_token_rows(spark, data_dir).where(F.col("tokens").isNotNull())
    total = tokens.count()
    checkpoint_root(spark)
    terms = (tokens.select("snippet_id", F.explode("tokens").alias("term")).where(F.col("term") != "")
             .groupBy("snippet_id", "term").agg(F.count(F.lit(1)).alias("uses")).checkpoint(eager=True))
    spread = terms.groupBy("term").agg(F.count(F.lit(1)).alias("snippets"))
    weight = F.round(F.col("uses") * F.log(F.lit(total + 1) / (F.col("snippets") + 1)), 6)
    order = Window.partitionBy("snippet_id").orderBy(F.desc("weight"), "term")
    return (join_per_key(terms, spread, "term").withColumn("weight", weight)
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("snippet_id", "position", "term", "weight"))


# ------------------------------------------------------------------ reference SQL (DuckDB)

# Lower-cased text cut at each whitespace character; trailing empty tokens dropped.
TOKENS_CTE = r"""tok AS (
  SELECT snippet_id,
         CASE WHEN text IS NULL THEN NULL
              WHEN lower(text) = '' THEN ['']
              WHEN regexp_replace(lower(text), '\s+$', '') = '' THEN []
              ELSE regexp_split_to_array(regexp_replace(lower(text), '\s+$', ''), '\s') END AS tokens
  FROM snippets)"""
SNIPPET_TOKENS_SQL = f"WITH {TOKENS_CTE} SELECT snippet_id, tokens FROM tok"
SNIPPET_TERM_COUNTS_SQL = f"""WITH {TOKENS_CTE},
t AS (SELECT snippet_id, unnest(tokens) AS term FROM tok),
ps AS (SELECT snippet_id, term, count(*) AS count FROM t GROUP BY snippet_id, term),
pt AS (SELECT term, count(*) AS df, sum(count) AS total FROM ps GROUP BY term),
v AS (SELECT term FROM pt WHERE df >= 2 ORDER BY total DESC, term LIMIT 3)
SELECT snippet_id, term, CAST(count AS BIGINT) AS count FROM ps WHERE term IN (SELECT term FROM v)"""
SNIPPET_KEYWORDS_SQL = f"""WITH tokens AS (SELECT * FROM ({SNIPPET_TOKENS_SQL}) t WHERE tokens IS NOT NULL),
terms AS (
  SELECT snippet_id, term, count(*) AS uses FROM (SELECT snippet_id, unnest(tokens) AS term FROM tokens) u
  WHERE term <> '' GROUP BY ALL),
spread AS (SELECT term, count(*) AS snippets FROM terms GROUP BY term),
weighed AS (
  SELECT snippet_id, term, round(uses * ln(((SELECT count(*) FROM tokens) + 1) / (snippets + 1)), 6) AS weight
  FROM terms JOIN spread USING (term))
SELECT snippet_id, CAST(row_number() OVER (PARTITION BY snippet_id ORDER BY weight DESC, term) AS INTEGER) AS position,
       term, weight
FROM weighed QUALIFY position <= 5"""
