"""Jobs over flower measurements: feature preparation, models and metrics.

Lines are ``sepal length, sepal width, petal length, petal width, class``.
Models are ``pyspark.ml`` pipelines trained on a seeded, partition-independent
70/30 split; every stage that learns from data is fitted on training rows
only.  Quality figures are logged and returned next to the predictions.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tessera.functions.text import numeric_tokens
from tessera.operators.features import (
    TEST,
    chi_square_by_slot,
    chi_square_log_p_value,
    TRAIN,
    as_array,
    keyed_split,
    label_decoder,
    label_indexer,
    require_equal_lengths,
    with_vector,
)
from tessera.sources.lines import measurements_with_class
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 42
MAX_CATEGORIES = 4
# The fixed petal-length rule: below 2.5 is setosa, below 4.8 versicolor, else virginica.
RULE_THRESHOLDS = ((2.5, "Iris-setosa"), (4.8, "Iris-versicolor"))
RULE_DEFAULT = "Iris-virginica"
DROPPED_CLASS = "Iris-setosa"


@dataclass
class Fitted:
    """Predictions on held-out rows plus the fitted model and quality figures."""
    predictions: DataFrame
    model: object
    metrics: dict = field(default_factory=dict)
    rules: str | None = None


def flower_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return measurements_with_class(read_table(spark, data_dir, "flower_lines"))


def split_rows(rows: DataFrame, seed: int = SEED) -> DataFrame:
    return keyed_split(rows, ["features", "label"], seed)


# ------------------------------------------------------------------ features

def flower_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(features, label) per line; malformed lines fail."""
    return flower_rows(spark, data_dir)


def flower_numeric_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of every numeric-looking field; all vectors must have one length."""
    lines = read_table(spark, data_dir, "flower_lines")
    vectors = lines.select(numeric_tokens(F.split("line", ",", -1)).alias("features"))
    return require_equal_lengths(vectors, "features")


def flower_class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class names indexed by falling frequency and decoded back."""
    rows = flower_rows(spark, data_dir)
    indexer = label_indexer(rows)
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    decoded = label_decoder(indexer, "label_index", "decoded").transform(indexer.transform(counts))
    return decoded.select("label", "label_index", "rows", "decoded")


def index_vector_slots(df: DataFrame, max_categories: int = MAX_CATEGORIES, column: str = "features") -> DataFrame:
    """Re-code slots with at most ``max_categories`` distinct values as category positions.

    A categorical slot's value becomes its position among the slot's distinct
    values, 0.0 first when present and the rest ascending; other slots keep
    their values.  Adds ``indexed`` and ``categorical_slots``.
    """
    rows = with_vector(df, column)
    model = VectorIndexer(inputCol="vec", outputCol="idx", maxCategories=max_categories).fit(rows)
    slots = sorted(model.categoryMaps.keys())
    slot_array = F.array(*[F.lit(s) for s in slots]).cast("array<int>")
    return model.transform(rows).select(*df.columns, as_array("idx").alias("indexed"),
                                        slot_array.alias("categorical_slots"))


def flower_vector_index(spark: SparkSession, data_dir: str, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Slots with few distinct values re-coded as categories; others unchanged."""
    rows = flower_rows(spark, data_dir).select("features")
    return index_vector_slots(rows, max_categories)


def flower_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Rows tagged train or test, about 70/30, by a seeded hash."""
    return split_rows(flower_rows(spark, data_dir), seed).select("features", "label", "part_name")


def select_slots_by_chi_square(rows: DataFrame, k: int = 1) -> tuple[list[int], list[tuple]]:
    """The ``k`` slots with the lowest chi-square p-value against the label.

    P-values are compared as logarithms, because small ones round to zero.

    Statistics are computed by distributed aggregation; only one row per slot
    reaches the driver, where the p-values are evaluated.  Ties go to the
    lower slot.
    """
    stats = chi_square_by_slot(rows, "features", "label").collect()
    scored = sorted((chi_square_log_p_value(r.statistic, r.dof), r.slot, r.statistic, r.dof) for r in stats)
    return sorted(slot for _, slot, _, _ in scored[:k]), scored


def flower_feature_select(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` slots most dependent on the class by chi-square test."""
    rows = flower_rows(spark, data_dir)
    slots, _ = select_slots_by_chi_square(rows, k)
    picked = F.array(*[F.col("features")[s] for s in slots])
    return rows.select("label", F.lit(slots[0]).cast("int").alias("slot"), picked.alias("selected"))


# ------------------------------------------------------------------ models

def _classifier_pipeline(train: DataFrame, learner) -> tuple[Pipeline, object]:
    """Label index, slot index, ``learner``, label decoding.

    Both indexers are fitted once on the training rows and enter the pipeline
    as fitted stages, so a parameter search refits only the learner.
    """
    indexer = label_indexer(train)
    slots = VectorIndexer(inputCol="vec", outputCol="indexed", maxCategories=MAX_CATEGORIES).fit(train)
    stages = [indexer, slots, learner, label_decoder(indexer, "prediction", "predicted_label")]
    return Pipeline(stages=stages), indexer


def _evaluate(predictions: DataFrame, metric: str, label: str = "label_index") -> float:
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction",
                                             metricName=metric).evaluate(predictions)


def _majority_share(rows: DataFrame) -> float:
    counts = rows.groupBy("label").count()
    top = counts.agg(F.max("count"), F.sum("count")).first()
    return top[0] / top[1] if top[1] else 0.0


def fit_logistic_binary(rows: DataFrame, seed: int = SEED) -> Fitted:
    """Elastic-net logistic regression on all classes but one, scored on held-out rows."""
    two = split_rows(with_vector(rows.where(F.col("label") != DROPPED_CLASS)), seed).cache()
    train, test = two.where(F.col("part_name") == TRAIN), two.where(F.col("part_name") == TEST)
    learner = LogisticRegression(featuresCol="indexed", labelCol="label_index", maxIter=10,
                                 regParam=0.3, elasticNetParam=0.8)
    pipeline, _ = _classifier_pipeline(train, learner)
    model = pipeline.fit(train)
    scored = model.transform(test)
    metrics = {"weighted_f1": _evaluate(scored, "f1"), "majority_share": _majority_share(test)}
    log.info("binary logistic regression, held-out: %s", metrics)
    out = scored.select("features", "label", "predicted_label", as_array("probability")[1].alias("probability"))
    return Fitted(out, model, metrics)


def flower_logistic_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a two-class elastic-net logistic regression."""
    return fit_logistic_binary(flower_rows(spark, data_dir)).predictions


def fit_logistic_multinomial(rows: DataFrame, seed: int = SEED) -> Fitted:
    """Multinomial logistic regression; coefficients exported as rows."""
    spark = rows.sparkSession
    split = split_rows(with_vector(rows), seed).cache()
    train, test = split.where(F.col("part_name") == TRAIN), split.where(F.col("part_name") == TEST)
    indexer = label_indexer(rows)
    learner = LogisticRegression(featuresCol="vec", labelCol="label_index", maxIter=10,
                                 regParam=0.3, elasticNetParam=0.8, family="multinomial")
    model = learner.fit(indexer.transform(train))
    scored = model.transform(indexer.transform(test))
    metrics = {"accuracy": _evaluate(scored, "accuracy"), "majority_share": _majority_share(test)}
    log.info("multinomial logistic regression, held-out: %s", metrics)
    matrix = model.coefficientMatrix.toArray()
    weights = [(c, s, float(matrix[c][s])) for c in range(matrix.shape[0]) for s in range(matrix.shape[1])]
    weights += [(c, None, float(b)) for c, b in enumerate(model.interceptVector.toArray())]
    schema = StructType([StructField("class_index", IntegerType(), False), StructField("slot", IntegerType(), True),
                         StructField("weight", DoubleType(), False)])
    return Fitted(spark.createDataFrame(weights, schema), model, metrics)


def flower_logistic_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient matrix and intercepts of a three-class logistic regression."""
    return fit_logistic_multinomial(flower_rows(spark, data_dir)).predictions


def fit_tree_classifier(rows: DataFrame, seed: int = SEED) -> Fitted:
    """Gini decision tree (depth 5, 32 bins) with decoded predictions and rules."""
    split = split_rows(with_vector(rows), seed).cache()
    train, test = split.where(F.col("part_name") == TRAIN), split.where(F.col("part_name") == TEST)
    learner = DecisionTreeClassifier(featuresCol="indexed", labelCol="label_index", impurity="gini",
                                     maxDepth=5, maxBins=32, seed=seed)
    pipeline, _ = _classifier_pipeline(train, learner)
    model: PipelineModel = pipeline.fit(train)
    scored = model.transform(test)
    metrics = {"accuracy": _evaluate(scored, "accuracy")}
    metrics["test_error"] = 1.0 - metrics["accuracy"]
    rules = model.stages[2].toDebugString
    log.info("decision tree, held-out: %s\n%s", metrics, rules)
    return Fitted(scored.select("features", "label", "predicted_label"), model, metrics, rules)


def flower_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out class predictions of a decision tree, with names decoded."""
    return fit_tree_classifier(flower_rows(spark, data_dir)).predictions


def fit_tree_regressor(rows: DataFrame, seed: int = SEED) -> Fitted:
    """Variance regression tree (depth 5, 32 bins) on the label index."""
    split = split_rows(with_vector(rows), seed).cache()
    train, test = split.where(F.col("part_name") == TRAIN), split.where(F.col("part_name") == TEST)
    indexer = label_indexer(rows)
    learner = DecisionTreeRegressor(featuresCol="vec", labelCol="label_index", impurity="variance",
                                    maxDepth=5, maxBins=32, seed=seed)
    model = learner.fit(indexer.transform(train))
    scored = model.transform(indexer.transform(test))
    rmse = RegressionEvaluator(labelCol="label_index", predictionCol="prediction", metricName="rmse").evaluate(scored)
    log.info("regression tree, held-out rmse %.4f\n%s", rmse, model.toDebugString)
    return Fitted(scored.select("features", "label_index", "prediction"), model, {"rmse": rmse},
                  model.toDebugString)


def flower_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a regression tree on the label index."""
    return fit_tree_regressor(flower_rows(spark, data_dir)).predictions


def fit_kmeans(vectors: DataFrame, k: int = 3, seed: int = SEED) -> Fitted:
    """k-means (Euclidean, at most 20 rounds); each row with its cluster and centre."""
    spark = vectors.sparkSession
    if k == 1:
        return _single_cluster(vectors)
    data = with_vector(vectors)
    model = KMeans(featuresCol="vec", predictionCol="cluster", k=k, maxIter=20, seed=seed).fit(data)
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, center array<double>")
    assigned = model.transform(data).join(F.broadcast(centres), "cluster")
    return Fitted(assigned.select("features", "cluster", "center"), model,
                  {"cost": model.summary.trainingCost, "k": k})


def _single_cluster(vectors: DataFrame) -> Fitted:
    """One cluster: its centre is the mean vector and its cost the total squared deviation."""
    spark = vectors.sparkSession
    dims = vectors.select(F.size("features")).first()[0]
    mean = [float(x) for x in vectors.agg(*[F.avg(F.col("features")[i]) for i in range(dims)]).first()]
    centre = F.array(*[F.lit(x) for x in mean])
    squared = F.aggregate(F.zip_with("features", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                          lambda acc, x: acc + x)
    cost = vectors.agg(F.sum(squared)).first()[0] or 0.0
    assigned = vectors.select("features", F.lit(0).alias("cluster"), centre.alias("center"))
    return Fitted(assigned, None, {"cost": float(cost), "k": 1})


def flower_kmeans(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each flower vector with its cluster and the cluster's centre."""
    return fit_kmeans(flower_numeric_vectors(spark, data_dir), k).predictions


def flower_kmeans_cost(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Sum of squared distances from each vector to its nearest centre."""
    fitted = fit_kmeans(flower_numeric_vectors(spark, data_dir), k)
    return spark.createDataFrame([(k, float(fitted.metrics["cost"]))], "k int, cost double")


def fit_grid_search(rows: DataFrame, seed: int = SEED, parallelism: int = 4) -> Fitted:
    """3-fold search over elastic-net mixing x regularization by mean weighted F1."""
    spark = rows.sparkSession
    split = split_rows(with_vector(rows), seed).cache()
    train, test = split.where(F.col("part_name") == TRAIN), split.where(F.col("part_name") == TEST)
    learner = LogisticRegression(featuresCol="indexed", labelCol="label_index", maxIter=10)
    pipeline, _ = _classifier_pipeline(train, learner)
    grid = (ParamGridBuilder()
            .addGrid(learner.elasticNetParam, [0.2, 0.8])
            .addGrid(learner.regParam, [0.001, 0.1, 0.5])
            .build())
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", predictionCol="prediction",
                                                  metricName="f1")
    search = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                            numFolds=3, seed=seed, parallelism=parallelism)
    model = search.fit(train)
    best_at = max(range(len(grid)), key=lambda i: model.avgMetrics[i])
    test_f1 = evaluator.evaluate(model.bestModel.transform(test))
    rows_out = []
    for i, params in enumerate(grid):
        rows_out.append((float(params[learner.elasticNetParam]), float(params[learner.regParam]),
                         float(model.avgMetrics[i]), i == best_at, test_f1 if i == best_at else None))
    best_lr = model.bestModel.stages[2]
    log.info("grid search best: %s", best_lr.explainParam("regParam") + "; " +
             best_lr.explainParam("elasticNetParam"))
    table = spark.createDataFrame(rows_out, "elastic_net double, reg double, avg_f1 double, best boolean, "
                                            "test_f1 double")
    return Fitted(table, model, {"test_f1": test_f1})


def flower_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated scores of six settings, the winner refit and scored held-out."""
    return fit_grid_search(flower_rows(spark, data_dir)).predictions


# ------------------------------------------------------------------ rule-based metrics

def rule_predictions(rows: DataFrame) -> DataFrame:
    """Predict a class from petal length (slot 3) with the fixed thresholds."""
    petal = F.col("features")[2]
    predicted = F.lit(RULE_DEFAULT)
    for threshold, name in reversed(RULE_THRESHOLDS):
        predicted = F.when(petal < threshold, F.lit(name)).otherwise(predicted)
    return rows.withColumn("predicted", predicted)


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and test error of the petal rule over all rows."""
    p = rule_predictions(flower_rows(spark, data_dir))
    agg = p.agg(F.count(F.lit(1)).alias("rows"),
                F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
    return agg.select("rows", "accuracy", (1.0 - F.col("accuracy")).alias("test_error"))


def rule_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class F1 of the petal rule, and the frequency-weighted F1 (label null)."""
    p = rule_predictions(flower_rows(spark, data_dir))
    pairs = p.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    per_true = pairs.groupBy("label").agg(
        F.sum("n").alias("n_true"),
        F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"))
    per_pred = pairs.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("n_pred"))
    joined = per_true.join(per_pred, "label", "left")
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    recall = F.col("tp") / F.col("n_true")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    everything = Window.partitionBy()
    per_class = joined.select("label", (F.col("n_true") / F.sum("n_true").over(everything)).alias("share"),
                              f1.alias("f1"))
    weighted = per_class.agg(F.lit(None).cast("string").alias("label"), F.lit(1.0).alias("share"),
                             F.sum(F.col("share") * F.col("f1")).alias("f1"))
    return per_class.unionByName(weighted)


def rule_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the petal rule's class index against the true class index."""
    rows = rule_predictions(flower_rows(spark, data_dir))
    indexer = label_indexer(rows)
    true_idx = indexer.transform(rows)
    both = indexer.copy().setInputCol("predicted").setOutputCol("predicted_index").setHandleInvalid(
        "error").transform(true_idx)
    return both.agg(F.sqrt(F.avg(F.pow(F.col("predicted_index") - F.col("label_index"), 2))).alias("rmse"))


# ------------------------------------------------------------------ reference SQL (DuckDB)

# Flower lines typed as four measurements and a class.
FLOWERS_CTE = r"""flowers AS (
  SELECT [CAST(trim(f[1]) AS DOUBLE), CAST(trim(f[2]) AS DOUBLE), CAST(trim(f[3]) AS DOUBLE),
          CAST(trim(f[4]) AS DOUBLE)] AS features, f[5] AS label
  FROM (SELECT string_split(line, ',') AS f FROM flower_lines) t),
ruled AS (
  SELECT *, CASE WHEN features[3] < 2.5 THEN 'Iris-setosa' WHEN features[3] < 4.8 THEN 'Iris-versicolor'
                 ELSE 'Iris-virginica' END AS predicted FROM flowers),
classes AS (
  SELECT label, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS idx
  FROM flowers GROUP BY label)"""
FLOWER_VECTORS_SQL = f"WITH {FLOWERS_CTE} SELECT features, label FROM flowers"
FLOWER_NUMERIC_SQL = f"WITH {FLOWERS_CTE} SELECT features FROM flowers"
FLOWER_CLASS_INDEX_SQL = f"""WITH {FLOWERS_CTE}
SELECT label, idx AS label_index, CAST(n AS BIGINT) AS rows, label AS decoded FROM classes"""
RULE_ACCURACY_SQL = f"""WITH {FLOWERS_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS test_error FROM ruled"""
RULE_WEIGHTED_F1_SQL = f"""WITH {FLOWERS_CTE},
per AS (SELECT c.label, c.n AS n_true,
               (SELECT count(*) FROM ruled r WHERE r.label = c.label AND r.predicted = c.label) AS tp,
               (SELECT count(*) FROM ruled r WHERE r.predicted = c.label) AS n_pred
        FROM classes c),
f AS (SELECT label, n_true * 1.0 / (SELECT sum(n_true) FROM per) AS share,
             CASE WHEN n_pred = 0 OR tp = 0 THEN 0.0
                  ELSE 2.0 * (tp * 1.0 / n_pred) * (tp * 1.0 / n_true) / ((tp * 1.0 / n_pred) + (tp * 1.0 / n_true))
             END AS f1 FROM per)
SELECT label, share, f1 FROM f UNION ALL SELECT NULL, 1.0, sum(share * f1) FROM f"""
RULE_RMSE_SQL = f"""WITH {FLOWERS_CTE}
SELECT sqrt(avg(power(p.idx - t.idx, 2))) AS rmse
FROM ruled r JOIN classes t ON r.label = t.label JOIN classes p ON r.predicted = p.label"""
