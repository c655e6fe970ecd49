"""Prepare the documents table for training.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and returns the documents it keeps, with the columns it got; the last returns
packed sequences.  Between stages the table is written to the shared checkpoint
folder and read again, so a lost executor never reaches back beyond one stage.
Rows that repeat an id, or have none, are judged one by one, each by its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, language_id, packing, simhash, suffix_dedup
from tessera.llm.common import stored, tokenizer_file
from tessera.sources.tables import read_table

#: What stands for a broken character, and a character to escape it with.
MARK, ESCAPE = "\ufffd", "\x01"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: those with no text or no letter in it.

    The others carry the predicted language where they had none.  Where no
    document has a label to learn from, every text with a letter stays as it is.
    """
    langs, weights = language_id.learn_languages(docs, F.lit(True))
    if not langs:
        return docs.where(docs.text.rlike(r"\p{L}"))
    found = language_id.predict_languages(docs, langs, weights, carry=tuple(docs.columns))
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.where("score > 0").select(*[lang if c == "lang" else f"row.{c}" for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is equal up to white space."""
    return exact_dedup.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, words=3, distance=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of each text that an earlier document has; a character cut in half goes entirely.

    Repairing a text marks its broken characters with U+FFFD.  Marks that the
    text had before are escaped meanwhile, so they stay.
    """
    cut = suffix_dedup.cut_repeats(docs, carry=tuple(c for c in docs.columns if c not in ("text", "n_chars")))
    text = F.col("kept").cast("string")
    repaired = text
    for old, new in ((ESCAPE, f"{ESCAPE}a"), (MARK, f"{ESCAPE}b"), (None, None), (MARK, ""), (f"{ESCAPE}b", MARK),
                     (f"{ESCAPE}a", ESCAPE)):
        repaired = F.replace(repaired, F.lit(old), F.lit(new)) if old else F.make_valid_utf8(repaired)
    whole = F.when(F.is_valid_utf8(text), text).otherwise(repaired)
    return (cut.select("row.*", whole.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into 1024-token sequences.

    Each row is a piece of a document with its place and its ``ids``, as
    little-endian 32-bit numbers; a sequence is its pieces in order of ``offset``.
    """
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 1024, 2), 1024)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
