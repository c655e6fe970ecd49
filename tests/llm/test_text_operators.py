"""Text operators against brute force, round trips and held-out rows, on small tables built here."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import (byte_bpe, exact_dedup, html_text, language_id, packing, sharding, simhash, suffix_dedup,
                         suffix_model, top_k)
from tessera.llm.common import tokenizer_file
from tests.conftest import spark

SCHEMA = "doc_id long, text string, lang string, leader string, shard string, score string"


def invented_texts(count: int = 120, seed: int = 5) -> list[tuple[int, str | None]]:
    """Made-up texts with copies, shared passages, odd white space, nulls, empty and long ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randint(1, 8))) for _ in range(400)] + ["Été,", "x y"]
    passage = " ".join(rng.choices(words, k=30))
    texts: list[str | None] = [None, "", " ", "\t\n", "a", "<|endoftext|> end", " ".join(rng.choices(words, k=9000))]
    while len(texts) < count:
        text = rng.choice([" ", "  ", "\n"]).join(rng.choices(words, k=rng.randint(1, 200)))
        texts.append(rng.choice([text, f"{text} {passage} {text[:40]}", rng.choice(texts)]))
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "aa", "x", "y", "z") for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_copies_equal_brute_force(docs, texts):
    plain = {i: re.sub(rb"[\x20\x09-\x0D]+", b" ", (t or "").encode()) for i, t in texts}
    for row in exact_dedup.find_copies(docs, bucket_bytes=2_000).collect():
        same = [i for i, t in plain.items() if t == plain[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same), row.doc_id == min(same))
        assert row.text_sha256 == hashlib.sha256(plain[row.doc_id]).hexdigest()


def test_repeated_rows_and_null_ids_keep_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.find_copies(rows).collect()
    assert sorted((r.doc_id is None, r.group_size, r.kept) for r in found) == [
        (False, 3, False), (False, 3, True), (True, 1, True), (True, 3, False)]


def test_rows_loaded_twice_stay_once(spark):
    one, two = "a few words that make up a text", "something else entirely, without a word in common"
    rows = [(1, one), (1, one), (1, two), (None, one), (None, two), (None, "third one"), (None, "third one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [(1, one), (1, two), (None, "third one")]
    for keep in (exact_dedup.keep_first_copies, simhash.keep_one_of_each):
        assert sorted(map(tuple, keep(docs).collect()), key=str) == sorted(left, key=str)


def test_shards_are_minimal_and_whole(docs, texts):
    rows = sharding.shard_by_size(docs, shards=7).collect()
    assert len(rows) == len(texts)
    by_text: dict[str, set[int]] = {}
    sizes, slots = [0] * 7, [[] for _ in range(7)]
    for r in rows:
        by_text.setdefault(dict(texts)[r.doc_id] or "", set()).add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    groups: dict[str, int] = {}
    for _, t in texts:
        groups[t or ""] = groups.get(t or "", 0) + len((t or "").encode()) + 16
    ordered = [n for _, n in sorted((hashlib.md5(t.encode()).hexdigest(), n) for t, n in groups.items())]

    def fits(capacity: int) -> bool:
        used, left = 1, capacity
        for n in ordered:
            if n > left:
                used, left = used + 1, capacity
            left -= n
            if left < 0:
                return False
        return used <= 7
    assert fits(max(sizes)) and not fits(max(sizes) - 1)


def test_packing_places_every_token(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_pieces(packing.token_pieces(docs, path, length=64), capacity=64).collect()
    own: dict[int, dict[int, list[int]]] = {}
    sequences: dict[int, list[tuple[int, int]]] = {}
    for p in pieces:
        own.setdefault(p.doc_id, {})[p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, t in texts:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert sum((own[i][s] for s in sorted(own[i])), []) == ids
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0, *(n for _, n in placed[:-1])]).tolist()
        assert sum(n for _, n in placed) <= 64
    assert len(sequences) <= 1.05 * sum(p.length for p in pieces) / 64 + 1


def test_encoding_equals_the_public_library_and_decodes_back(docs, texts):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        coder = byte_bpe._coder(file.read(), byte_bpe.SPLIT)
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=coder.ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    for r in rows:
        text = dict(texts)[r.doc_id] or ""
        assert r.ids == public.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_pieces_merged_together_equal_pieces_merged_alone():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        coder = byte_bpe._coder(file.read(), byte_bpe.SPLIT)
    rng = random.Random(3)
    pieces = [bytes(rng.choice(b"aabbe \xc3\xa9\xff\x000n") for _ in range(rng.randint(1, 64))) for _ in range(3_000)]
    assert coder.merge_short(pieces) == [coder.merge(piece) for piece in pieces]


def test_passages_equal_brute_force(docs, texts):
    rows = {r.doc_id: r for r in suffix_dedup.cut_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i, t in sorted(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        own = [data[j:j + 50] for j in range(len(data) - 49)]
        for j, string in enumerate(own):
            if string in seen:
                gone[j:j + 50] = True
        seen.update(own)
        assert bytes(rows[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert sum(e - s for s, e in zip(rows[i].starts, rows[i].ends)) == gone.sum()


def test_near_copies_equal_brute_force(docs, texts):
    rows = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    prints = {}
    for i, t in texts:
        words = (t or "").encode().lower().split()
        shingles = [b" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[i].fingerprint == f"{prints[i]:016x}"
    for i in prints:
        reached, todo = {i}, [i]
        while todo:
            at = todo.pop()
            new = {j for j in prints if (prints[j] ^ prints[at]).bit_count() <= 3} - reached
            reached |= new
            todo += new
        assert rows[i].component_id == min(reached)


def test_links_reach_three_bits_and_no_further(spark):
    base = 0x0123456789ABCDEF
    far = [base ^ 0b111, base ^ (1 << 5 | 1 << 25 | 1 << 60), base ^ (1 << 1 | 1 << 20 | 1 << 40 | 1 << 61)]
    rows = spark.createDataFrame([(x,) for x in [base, *far]], "fingerprint long")
    links = {frozenset((r.src, r.dst)) for r in simhash.near_links(rows).collect()}
    assert links == {frozenset((base, far[0])), frozenset((base, far[1]))}


def test_languages_are_recognised_on_held_out_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": "aeioubd", "bb": "xzqwkjy"}  # two made-up languages
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=5)) for _ in range(8)), lang)
            for i, lang in enumerate(["aa", "bb"] * 100)] + [(900, None, "aa"), (901, "12 .", None), (902, "", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    langs, weights = language_id.learn_languages(docs, F.col("doc_id") % 3 != 1)
    found = {r.doc_id: r for r in language_id.predict_languages(docs, langs, weights).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:200])
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3


def test_top_k_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 4)) / 4.0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (500, [float("nan")] * 4), (600, [None] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_k.nearest(table, F.col("vec_id") % 100 == 0, k=10, block_rows=2, bins=8).collect()
    whole = np.floor(vectors * 1024).astype(np.int64)
    for q in (0, 100, 200):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:10]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q) == [
            (n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert len(found) == 30


def test_top_k_of_rows_loaded_twice(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    one, two = (sorted(map(tuple, top_k.nearest(t, F.col("vec_id") < 2, k=4).collect())) for t in (once, once.union(once)))
    assert one == two and len(one) == 8
    other = once.union(spark.createDataFrame([(0, [1.0, 0.0])], once.schema))  # the same id with another vector
    found = top_k.nearest(other, F.col("vec_id") == 0, k=2).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 1), (1, 7), (2, 2), (2, 6)]


def test_model_beats_token_frequencies_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = suffix_model.score_texts(docs, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").collect()
    assert np.mean([r.score > r.base_score for r in rows]) > 0.9


def test_rows_that_share_an_id_are_scored_each_by_itself(spark):
    rows = [(1, "one two"), (1, "one two three"), (None, "one"), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = suffix_model.score_texts(docs, F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 1), (0, 2), (1, 3), (1, 4)]


def test_contexts_count_however_large_the_corpus(spark):
    filler = " ".join(f"w{i % 97}" for i in range(6_000))
    rows = [(i, filler) for i in range(100)] + [(1000 + i, "left right") for i in range(50)]
    rows += [(2000 + i, "other") for i in range(50)] + [(1, "left right"), (2, "left other")]
    docs = spark.createDataFrame([(i + 10 * (i > 2 or len(t) > 99), t) for i, t in rows], "doc_id long, text string")
    found = {r.doc_id: r.score for r in suffix_model.score_texts(docs, F.col("doc_id") > 2).where("doc_id < 3").collect()}
    assert found[1] > found[2] + 0.5


def test_scoring_stores_no_table_of_word_sequences(spark):
    def stored_bytes():
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
        return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()

    words = np.random.default_rng(1).integers(0, 300, (200, 200))
    docs = spark.createDataFrame([(i, " ".join(map(str, w))) for i, w in enumerate(words.tolist())], "doc_id long, text string")
    before = stored_bytes()
    assert suffix_model.score_texts(docs, F.col("doc_id") % 7 != 2).count() == 200
    assert stored_bytes() == before


def test_a_block_scores_few_texts_at_once():
    def piece(number, n_words):
        return number, b"", b"", np.array([n_words]).tobytes(), b"", b""

    sizes = [suffix_model.WORDS_AT_ONCE // 4] * 9 + [3 * suffix_model.WORDS_AT_ONCE, 5]
    groups = list(suffix_model._at_once([piece(i, n) for i, n in enumerate(sizes)][::-1]))
    assert [[number for number, *_ in group] for group in groups] == [[0, 1, 2, 3], [4, 5, 6, 7], [8], [9], [10]]


def test_keys_that_differ_in_their_lowest_bits_are_told_apart():
    keys = np.array([9, 8, 9, 1 << 63, 8, 10, 9], np.uint64)
    order, starts = suffix_model._in_order(keys)
    assert keys[order].tolist() == sorted(keys.tolist())
    assert keys[order[starts]].tolist() == [8, 9, 10, 1 << 63]


def test_tokens_end_at_ascii_white_space_alone(spark):
    texts = ["", "  ", " a\tB\x0b\x0ca\r\n", "a\x1cb\u00a0c \u2003 \u00c4", None, "\x00 a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_tokens, r.n_known) for r in suffix_model.score_texts(docs, F.col("doc_id") == 2).collect()}
    assert found == {0: (1, 1), 1: (1, 1), 2: (4, 4), 3: (4, 1), 4: (1, 1), 5: (3, 2)}


def test_main_text():
    page = """<html><head><title>no</title></head><body><nav><a href=/>no</a></nav><main><article><h1>Title</h1>
        <p>One<br>line &amp; <b>bo</b>ld<p>Two<aside>no</aside><div class="comments"><p>no</p></div></article></main>
        <form>no <input></form><footer>no</footer>"""  # made up for the test
    assert html_text.main_text(page) == "Title\nOne line & bold\nTwo"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


def test_attribute_values_of_any_length():
    value = '<p class="menu">no</p>' * 500  # made up for the test
    page = f"<nav data-a='{value}'>no</nav><article data-b='{value}'><p>One</p></article>"
    assert html_text.main_text(page) == "One"
    assert html_text.main_text('<article><p>1 <b and "c</p><p title="x>Two</p></article>') == '1 <b and "c\nTwo'


def test_marks_around_an_article_do_not_lose_it():
    prose = "A sentence that is long enough to be part of an article, and then a little longer."  # made up for the test
    body = f"<h2>Title</h2><p>{prose}</p><p>Short.</p>"
    want = f"Title\n{prose}\nShort."
    for page in (f"<html><head><meta charset=utf-8><title>no</title><body>{body}", f"<head><title>no</title>{body}",
                 f'<div class="layout has-sidebar"><article>{body}</article><div class="sidebar">no</div></div>',
                 f'<article class="post category-search">{body}</article>', f'<div class="widget"><main>{body}</main></div>',
                 f'<div class="social widget"><article>{body}</article></div>', f"<aside><main>{body}</main></aside>"):
        assert html_text.main_text(page) == want, page


def test_text_and_links_count_besides_marks():
    prose = "A sentence that is long enough to be part of an article, and then a little longer."  # made up for the test
    page = f'<h1 class="entry-title">Title</h1><div class="body-text">{prose}</div><div class="body-text">{prose}</div>'
    assert html_text.main_text(page) == f"Title\n{prose}\n{prose}"
    links = "".join(f"<li><a href=/{i}>Another page {i}</a></li>" for i in range(9))
    assert html_text.main_text(f"<article><p>{prose}</p><ul>{links}</ul></article>") == prose


def test_minimum_cut_smooths_a_weak_block():
    assert html_text.minimum_cut([3.0, -0.5, 3.0, -4.0], [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 0.1)]) == [
        True, True, True, False]


def test_empty_tables(nothing):
    jobs = [exact_dedup.find_copies(nothing), sharding.shard_by_size(nothing), suffix_dedup.cut_repeats(nothing),
            simhash.near_copies(nothing), packing.pack_documents(nothing, tokenizer_file("byte_bpe_50k.json")),
            suffix_model.score_texts(nothing, F.lit(True)),
            language_id.predict_languages(nothing, *language_id.learn_languages(nothing, F.lit(True)))]
    assert [df.collect() for df in jobs] == [[]] * len(jobs)


def test_rows_without_an_id_keep_their_own_texts(spark):
    shared = "a passage of more than fifty bytes that two of the documents have in common"  # made up for the test
    rows = [(1, f"one {shared}", 0), (None, f"two {shared}", 0), (None, "three", 0), (4, None, 0), (4, "four", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    left = {(r.doc_id, r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert left == {(1, f"one {shared}", len(shared) + 4), (None, "two", 3), (None, "three", 5), (4, "", 0), (4, "four", 4)}


def test_texts_with_letters_stay_whatever_their_labels(spark):
    rows = [(1, "some words", None), (2, "12 .", None), (3, None, "aa"), (None, "más", None), (None, "7", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.text for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {"some words", "más"}
    labelled = docs.withColumn("lang", F.lit("und"))
    assert {r.text for r in corpus_pipeline.keep_known_languages(spark, labelled, "").collect()} == {"some words", "más"}


def test_marks_of_broken_characters_stay(spark):
    """Cutting a passage splits a character of the second text; its own marks are no broken characters."""
    shared = "\xa9 a passage that both of the made-up documents hold, longer than fifty bytes"
    rows = [(1, f"é{shared}", 0), (2, f"old \ufffd mark \x01b \x01 é\u0169{shared[1:]}", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert left == {1: rows[0][1], 2: "old \ufffd mark \x01b \x01 é"}


def test_pipeline_packs_what_is_left(spark, odd):
    packed = corpus_pipeline.run(spark, odd).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = {}
    for p in sorted(packed, key=lambda p: (p.doc_id, p.start)):
        assert len(p.ids) == 4 * p.length
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    whole = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    kept = [i for i, own in ids.items() if tokenizer.decode(own[:-1], skip_special_tokens=False) == whole[i]]
    assert len(kept) > len(ids) / 4 and all(own[-1] == 2 for own in ids.values())
    rows = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert 0 < len({p.doc_id for p in packed}) < rows.count()
    assert all(p.offset + p.length <= 1024 for p in packed)


def test_one_row_stays_of_copies_whatever_their_ids_and_columns(spark):
    rows = [(1, "one two three four", 7), (1, "one two three four", 8), (2, "one  two three four", 9),
            (None, "five six seven eight", 1), (None, "five six seven eight", 2), (None, "nine ten eleven", 3), (3, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long")
    for keep in (exact_dedup.keep_first_copies, simhash.keep_one_of_each):
        kept = keep(docs)
        assert kept.columns == docs.columns
        found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
        assert found == [(1, "one two three four"), (3, None), (None, "five six seven eight"), (None, "nine ten eleven")]
        assert keep(docs.limit(0)).count() == 0
