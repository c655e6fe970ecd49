"""Text-corpus jobs: each applies one operator to its whole table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (byte_bpe, collocations, exact_dedup, html_text, language_id, packing, sharding, simhash,
                         suffix_dedup, suffix_model, top_k)
from tessera.llm.common import tokenizer_file
from tessera.sources.tables import read_table


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat an earlier one up to white space, and which copy stays."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, copies of a text in the same shard."""
    placed = sharding.shard_by_size(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenized and packed into as few 1024-token sequences as best fit finds."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks)
    decimal = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return byte_bpe.decode_ids(tokens, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    langs, weights = language_id.learn_languages(docs, ~held_out)
    return language_id.predict_languages(docs, langs, weights).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"), words=3, distance=3)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page, without the furniture around it."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by exact inner product, of every hundredth embedding."""
    return top_k.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of the documents is never learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scored = suffix_model.score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what is left."""
    cut = suffix_dedup.cut_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that occur together far more often than their parts would by chance."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"), least=100, top=2_000)
