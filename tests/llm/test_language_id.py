"""Language prediction against a plain naive Bayes over the same buckets; the texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import language_id
from tests.conftest import spark

WORD = 2**32


def buckets(text: str | None) -> list[int]:
    """Buckets of all 1- to 3-grams of letters, one at a time."""
    points = [ord(c) if c.isalpha() else 0 for c in f"  {(text or '').lower()} "] + [0, 0]
    out = []
    for a, b, c in zip(points, points[1:], points[2:]):
        one, second, third = (x * 2654435761 % WORD for x in (a, b, c))
        two = ((one ^ 0x9E3779B9) * 31 + second) * 2246822519 % WORD
        out += [x >> 16 for x in (one, two, (two * 31 + third) * 3266489917 % WORD)]
    return out


def test_predictions_depend_on_the_text_alone(spark):
    rng = random.Random(6)
    words = {"en": "the and of nothing while said water".split(), "fr": "le la été où garçon eaux pain".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(1, 30))), lang)
            for i, lang in enumerate(["en", "fr"] * 60)]
    rows += [(200 + i, t, None) for i, t in enumerate(["la", "a", "e", "", None, "12 !", "LA", "eau " * 400_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    langs, weights = language_id.learn_languages(docs, F.lit(True))

    counts = {lang: Counter(b for _, t, x in rows if x == lang for b in buckets(t)) for lang in langs}
    size = {lang: sum(c.values()) + 2**15 for lang, c in counts.items()}
    want = {}
    for i, text, _ in rows[:-1]:
        logs = [sum(math.log((counts[x][b] + 0.5) / size[x]) for b in buckets(text)) for x in langs]
        best = max(range(len(langs)), key=logs.__getitem__)
        some = any(c.isalpha() for c in text or "")
        want[i] = (langs[best], 1 / sum(math.exp(x - logs[best]) for x in logs)) if some else ("und", 0)
    found = [{r.doc_id: (r.lang_pred, r.score) for r in language_id.predict_languages(part, langs, weights).collect()}
             for part in (docs.coalesce(1), docs.orderBy(F.desc("doc_id")).coalesce(1), docs.repartition(40))]
    assert found[0] == found[1] == found[2]
    assert found[0].pop(207)[0] == "fr"
    assert {i: x for i, (x, _) in found[0].items()} == {i: x for i, (x, _) in want.items()}
    for i, (_, score) in want.items():
        assert found[0][i][1] == pytest.approx(score, abs=1e-3)
