"""Feature and model jobs: SQL-checkable parts, laws and held-out quality."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import PySparkException

from tessera.functions.text import numeric_tokens, jvm_split
from tessera.plans import flowers, snippets
from tests.conftest import assert_same_rows, duck

CASES = [
    (flowers.flower_vectors, flowers.FLOWER_VECTORS_SQL),
    (flowers.flower_numeric_vectors, flowers.FLOWER_NUMERIC_SQL),
    (flowers.flower_class_index, flowers.FLOWER_CLASS_INDEX_SQL),
    (flowers.rule_accuracy, flowers.RULE_ACCURACY_SQL),
    (flowers.rule_weighted_f1, flowers.RULE_WEIGHTED_F1_SQL),
    (flowers.rule_rmse, flowers.RULE_RMSE_SQL),
    (snippets.snippet_tokens, snippets.SNIPPET_TOKENS_SQL),
    (snippets.snippet_term_counts, snippets.SNIPPET_TERM_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_numeric_tokens_reject_digitless_match(spark):
    df = spark.createDataFrame([("1.5,.,x",)], "line string")
    with pytest.raises(PySparkException):
        df.select(numeric_tokens(jvm_split("line", ","))).collect()


def test_split_is_partition_independent(spark, sf001):
    a = sorted((tuple(r.features), r.label, r.part_name) for r in flowers.flower_split(spark, sf001).collect())
    b = sorted((tuple(r.features), r.label, r.part_name) for r in flowers.split_rows(
        flowers.flower_rows(spark, sf001).repartition(3)).collect())
    assert a == b
    share = flowers.flower_split(spark, sf001).where("part_name = 'train'").count() / \
        flowers.flower_split(spark, sf001).count()
    assert abs(share - 0.7) < 0.03


def test_binary_logistic_beats_majority(spark, sf001):
    fitted = flowers.fit_logistic_binary(flowers.flower_rows(spark, sf001))
    assert fitted.metrics["weighted_f1"] > fitted.metrics["majority_share"]
    labels = {r.predicted_label for r in fitted.predictions.select("predicted_label").distinct().collect()}
    assert labels <= {"Iris-versicolor", "Iris-virginica"}


def test_multinomial_shape_and_quality(spark, sf001):
    fitted = flowers.fit_logistic_multinomial(flowers.flower_rows(spark, sf001))
    assert fitted.predictions.count() == 3 * 4 + 3
    assert fitted.metrics["accuracy"] > fitted.metrics["majority_share"]


def test_tree_classifier_accuracy(spark, sf001):
    fitted = flowers.fit_tree_classifier(flowers.flower_rows(spark, sf001))
    assert fitted.metrics["accuracy"] >= 0.85
    assert "If (feature" in fitted.rules


def test_tree_regressor_rmse(spark, sf001):
    fitted = flowers.fit_tree_regressor(flowers.flower_rows(spark, sf001))
    assert fitted.metrics["rmse"] < 0.5


def test_kmeans_laws(spark, sf001):
    rows = flowers.flower_kmeans(spark, sf001).collect()
    centres = {tuple(r.center) for r in rows}
    assert len(centres) == 3
    for r in rows[:200]:
        d = {c: sum((a - b) ** 2 for a, b in zip(r.features, c)) for c in centres}
        assert d[tuple(r.center)] <= min(d.values()) + 1e-9


def test_kmeans_cost_at_one_cluster(spark, sf001):
    cost = flowers.flower_kmeans_cost(spark, sf001, k=1).first().cost
    want = duck(sf001).execute(
        f"WITH {flowers.FLOWERS_CTE} SELECT sum(power(features[1] - (SELECT avg(features[1]) FROM flowers), 2)"
        " + power(features[2] - (SELECT avg(features[2]) FROM flowers), 2)"
        " + power(features[3] - (SELECT avg(features[3]) FROM flowers), 2)"
        " + power(features[4] - (SELECT avg(features[4]) FROM flowers), 2)) FROM flowers").fetchall()[0][0]
    assert cost == pytest.approx(want, rel=1e-6)
    assert flowers.flower_kmeans_cost(spark, sf001, k=3).first().cost <= cost


def test_grid_search_picks_best(spark, sf001):
    rows = flowers.flower_grid_search(spark, sf001).collect()
    assert len(rows) == 6
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].avg_f1 == max(r.avg_f1 for r in rows)
    assert best[0].test_f1 is not None


def test_feature_select_and_vector_index(spark, sf001):
    sel = flowers.flower_feature_select(spark, sf001)
    assert sel.select("slot").distinct().count() == 1
    idx = flowers.flower_vector_index(spark, sf001).first()
    assert len(idx.indexed) == 4


def test_hashing_tf_laws(spark, sf001):
    counts = snippets.snippet_hashing_tf(spark, sf001).join(snippets.snippet_tokens(spark, sf001), "snippet_id")
    for r in counts.limit(300).collect():
        assert len(r.counts) == 1000
        assert sum(r.counts) == len(r.tokens or [])


def test_tf_idf_weights(spark, sf001):
    import math
    tf = {r.snippet_id: r.counts for r in snippets.snippet_hashing_tf(spark, sf001).collect()}
    n = len(tf)
    df = [sum(1 for v in tf.values() if v[b] > 0) for b in range(1000)]
    for r in snippets.snippet_tf_idf(spark, sf001).limit(50).collect():
        for b in range(1000):
            assert r.tf_idf[b] == pytest.approx(tf[r.snippet_id][b] * math.log((n + 1) / (df[b] + 1)), abs=1e-9)


def test_word2vec_shape(spark, sf001):
    rows = snippets.snippet_word2vec(spark, sf001).limit(20).collect()
    assert all(len(r.vector) == 3 for r in rows)


def test_classifier_accuracy(spark, sf001):
    rows = snippets.snippet_token_rows(spark, sf001)
    from pyspark.sql import functions as F
    labelled = rows.where("label IS NOT NULL").withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))
    assert snippets.held_out_accuracy(labelled) >= 0.85
    scored = snippets.snippet_classifier(spark, sf001)
    assert scored.count() == rows.where("label IS NULL").count()


def test_word_vectors_are_means_of_word_vectors(spark, sf001):
    rows = snippets.snippet_token_rows(spark, sf001).where("tokens IS NOT NULL")
    model, vectors = snippets.fit_word2vec(rows)
    words = {r.word: list(r.vector) for r in model.getVectors().collect()}
    tokens = {r.snippet_id: r.tokens for r in rows.limit(40).collect()}
    for r in vectors.where(vectors.snippet_id.isin(list(tokens))).collect():
        toks = tokens[r.snippet_id]
        mean = [sum(words[t][i] for t in toks) / len(toks) for i in range(3)]
        assert r.vector == pytest.approx(mean, abs=1e-6)


def test_selected_slot_has_lowest_p_value(spark, sf001):
    from pyspark.ml.stat import ChiSquareTest
    from tessera.operators.features import label_indexer, with_vector
    rows = with_vector(flowers.flower_rows(spark, sf001))
    indexed = label_indexer(rows).transform(rows)
    p_values = list(ChiSquareTest.test(indexed, "vec", "label_index").first().pValues)
    slot = flowers.flower_feature_select(spark, sf001).first().slot
    assert p_values[slot] == min(p_values)


def test_slot_indexing_on_built_rows(spark):
    rows = spark.createDataFrame(
        [([0.0, 5.5, 2.0],), ([3.0, 6.1, 2.0],), ([1.0, 7.7, 9.0],), ([3.0, 8.2, 2.0],), ([0.0, 9.9, 9.0],)],
        "features array<double>")
    out = flowers.index_vector_slots(rows, 3).collect()
    assert out[0].categorical_slots == [0, 2]
    by_input = {tuple(r.features): r.indexed for r in out}
    assert by_input[(0.0, 5.5, 2.0)] == [0.0, 5.5, 0.0]
    assert by_input[(1.0, 7.7, 9.0)] == [1.0, 7.7, 1.0]
    assert by_input[(3.0, 6.1, 2.0)] == [2.0, 6.1, 0.0]


def test_chi_square_matches_spark(spark, sf001):
    from pyspark.ml.stat import ChiSquareTest
    from tessera.operators.features import label_indexer, with_vector
    rows = flowers.flower_rows(spark, sf001)
    _, scored = flowers.select_slots_by_chi_square(rows, 4)
    indexed = label_indexer(with_vector(rows)).transform(with_vector(rows))
    want = ChiSquareTest.test(indexed, "vec", "label_index").first()
    for log_p_value, slot, statistic, dof in scored:
        assert statistic == pytest.approx(want.statistics[slot], rel=1e-9)
        assert dof == want.degreesOfFreedom[slot]
        assert math.exp(log_p_value) == pytest.approx(want.pValues[slot], rel=1e-6, abs=1e-12)


def test_binary_model_scores_after_pagerank(spark, sf0001):
    """A graph job leaves the session fit for models that carry it in their training summary."""
    from tessera.plans import follows
    assert follows.vertex_pagerank(spark, sf0001).count() > 0
    assert flowers.flower_logistic_binary(spark, sf0001).collect()


def _tail_closed_form(stat, dof):
    """Independent forms: erfc for one degree of freedom, a Poisson sum for even ones."""
    import math
    x = stat / 2.0
    if dof == 1:
        return math.erfc(math.sqrt(x))
    term, total = 1.0, 1.0
    for i in range(1, dof // 2):
        term *= x / i
        total += term
    return math.exp(-x) * total


@pytest.mark.parametrize("stat,dof", [(3.0, 1), (0.75, 1), (10.0, 4), (250.0, 200), (150.0, 200), (40.0, 2),
                                      (0.5, 6), (900.0, 1000)])
def test_chi_square_tail(stat, dof):
    from tessera.operators.features import chi_square_p_value
    assert chi_square_p_value(stat, dof) == pytest.approx(_tail_closed_form(stat, dof), rel=1e-9, abs=1e-300)
