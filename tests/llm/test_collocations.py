"""Phrase mining against plain counting of every phrase; the texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import zstandard

from tessera.llm import collocations
from tests.conftest import spark

SCHEMA = "lang string, text string, phrase string, words string, n string"


def plain(rows: list[tuple], longest: int, least: int, top: int, absorbed: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent, found = {p: a for p, a in own.items() if a >= least}, []
        for p, a in frequent.items():
            if len(p) < 2 or any(len(q) > len(p) and 100 * b >= absorbed * a
                                 and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def invented(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "city", "été", "\x01x", "a", "a\x01", "b", "don't", "zz\x00", "ß"]
    rows = [(None, None), ("en", ""), ("fr", " \t\n"), ("en", "new york city hall " * 2_000)]
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r", "?!"])
                       for _ in range(rng.randint(1, 80)))
        rows.append((rng.choice(["en", "en", "fr", None]), text + rng.choice(["", "new york city hall", "a b a b a b"])))
    return rows


def test_phrases_equal_plain_counting(spark):
    rows = invented(4)
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(5)
    for least, top, absorbed in ((20, 50, 100), (5, 1_000, 60)):
        found = collocations.find_collocations(docs, least=least, top=top, absorbed=absorbed, block_bytes=3_000)
        assert sorted(map(tuple, found.collect())) == plain(rows, 5, least, top, absorbed)


def test_stream_parts_do_not_depend_on_ranges(spark):
    rng = random.Random(8)
    phrases = {tuple(rng.choice("abc") for _ in range(rng.randint(1, 5))) for _ in range(300)}
    phrases |= {p[:i] for p in phrases for i in range(1, len(p))}
    counts = {p: 1_000 - 100 * len(p) + rng.randint(0, 99) for p in phrases}
    rows = spark.createDataFrame([("x", list(p), n) for p, n in counts.items()], "lang string, words array<string>, n long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {tuple(r.words): (r.n, r.parts, r.extension) for r in collocations.in_stream_order(rows).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for p, n in counts.items():
        longer = [m for q, m in counts.items() if len(q) == len(p) + 1 and q[:len(p)] == p]
        assert found.pop(p) == (n, [counts[p[:i]] for i in range(1, len(p))], max(longer, default=0))
    assert not found


def test_one_block_is_told_the_count_of_a_frequent_phrase():
    keys = {phrase: phrase * collocations.KEY_BYTES for phrase in (b"a", b"b", b"c")}
    sent = [(7, b"ab", [2, 4]), (3, b"bc", [3, 9]), (5, b"ca", [1, 1])]
    asked = pa.table({"block": [block for block, _, _ in sent], "part": pa.array([0] * 3, pa.int32()),
                      "keys": [b"".join(keys[bytes([p])] for p in phrases) for _, phrases, _ in sent],
                      "counts": [zstandard.compress(np.array(n, np.int32).tobytes()) for _, _, n in sent]})
    answers = {row["block"]: np.frombuffer(zstandard.decompress(row["answer"]), np.int64).tolist()
               for row in collocations._add_up(asked, least=5).to_pylist()}
    assert answers == {3: [7, 10], 5: [-1, 0], 7: [0, -1]}


def test_nothing_frequent(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations.find_collocations(empty).collect() == []
    assert collocations.find_collocations(spark.createDataFrame([("en", "a b", "", "", "")], SCHEMA)).collect() == []
