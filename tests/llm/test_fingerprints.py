"""Fingerprints against plain sets of paragraphs; the texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tessera.llm import fingerprints as fp
from tests.conftest import spark


def parts(text: str | None) -> set[str]:
    return set(re.findall(fp.PARAGRAPH, text or ""))


def test_changes_and_likeness_equal_sets(spark):
    rng = random.Random(2)
    words = ["One", "two.", "three", "four!", "five\n", "é ", "six?\n\n"]
    pairs = [(None, None), ("", None), ("a", ""), ("Same. Text.", "Same. Text."), ("Same. Text.", "Text. Same."),
             ("x. " * 500, "x.")]
    for size in [1, 3, 10, 30, 100, 400] * 6:
        text = "".join(f"{rng.choice(words)}{rng.randint(0, size)}{rng.choice('. !')} " for _ in range(size))
        other = text[:len(text) // rng.choice([1, 2, 3])] + rng.choice(["", " New end.", text[:40] * 3])
        pairs += [(text, other), (other, text), (text, "".join(rng.choices(words, k=size)))]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").repartition(4)
    rows = rows.select("i", "a", "b", *[fp.paragraph_digests(F.col(c)).alias(f"d{c}") for c in "ab"])
    rows = rows.select("*", *[fp.fingerprint(F.col(f"d{c}")).alias(f"f{c}") for c in "ab"])
    rows = rows.withColumn("changed", fp.changed_paragraphs(*map(F.col, ("da", "db", "fa", "fb"))))
    digest = {r.p: r.d for r in spark.createDataFrame(
        [(p,) for p in {p for pair in pairs for t in pair for p in parts(t)}], "p string")
        .select("p", F.xxhash64("p").alias("d")).collect()}
    for r in rows.select("i", "changed", fp.likeness(*map(F.col, ("da", "db", "changed"))).alias("near"),
                         fp.as_text(F.col("fa")).alias("ta"), fp.as_text(F.col("fb")).alias("tb")).collect():
        a, b = map(parts, pairs[r.i])
        want = {(1, digest[p]) for p in a - b} | {(-1, digest[p]) for p in b - a}
        assert {(c.n, c.key) for c in r.changed} == want and len(r.changed) == len(want)
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-12
        assert len(r.ta) == 12 * 24 and (r.ta == r.tb) == (a == b)


def test_small_changes_need_only_the_fingerprint(spark):
    text = "\n".join(f"Sentence {i}." for i in range(5_000))
    row = spark.createDataFrame([(text, text.replace("Sentence 77.", "Another one."))], "a string, b string").select(
        *[fp.fingerprint(fp.paragraph_digests(F.col(c))).alias(c) for c in "ab"])
    nothing = F.array().cast("array<bigint>")  # without the digests there is nothing to retry with
    assert [c.n for c in row.select(fp.changed_paragraphs(nothing, nothing, F.col("a"), F.col("b")).alias("c"))
            .first().c] in ([1, -1], [-1, 1])
