"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts become sequences of letters, everything else a gap.  Each n-gram of one
to three letters is hashed into a fixed number of buckets, so the model is a
matrix of log-probabilities (buckets x languages) of known size, which every
task gets.  Scoring is one table lookup per n-gram, summed per text in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.common import NO_ID, id_out

BUCKET_BITS = 16
UNKNOWN = "und"
CHUNK_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """For each code point: the code point if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def _parts(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Letters of many texts at a time: the letters, where each text's part starts, and its row.

    Each part begins with two gaps and ends with one, so an n-gram that runs on
    into the next part meets nothing but gaps: a text's n-grams depend on it
    alone.  A text longer than a chunk comes in several parts.
    """
    table, letters, starts, rows, size = _letter_table(), [], [], [], 0
    for row, text in enumerate(batch.column(column)):
        text = (text.as_py() or "").lower()
        for at in range(0, len(text), CHUNK_CHARS):
            points = np.frombuffer(f"  {text[at:at + CHUNK_CHARS]} ".encode("utf-32-le", "replace"), np.uint32)
            letters.append(table[points])
            starts.append(size)
            rows.append(row)
            size += len(points)
            if size > CHUNK_CHARS:
                yield np.concatenate(letters), np.array(starts), np.array(rows)
                letters, starts, rows, size = [], [], [], 0
    if rows:
        yield np.concatenate(letters), np.array(starts), np.array(rows)


def _buckets(letters: np.ndarray) -> list[np.ndarray]:
    """Bucket of the 1-, 2- and 3-gram that begins at each letter; gaps follow the last."""
    shift = np.uint32(32 - BUCKET_BITS)
    padded = np.concatenate([letters, np.zeros(2, np.uint32)]) * np.uint32(2654435761)
    one = padded[:-2]
    two = ((one ^ np.uint32(0x9E3779B9)) * np.uint32(31) + padded[1:-1]) * np.uint32(2246822519)
    three = (two * np.uint32(31) + padded[2:]) * np.uint32(3266489917)
    return [one >> shift, two >> shift, three >> shift]


def learn_languages(docs: DataFrame, usable: Column, per_language: int = 5_000, text_column: str = "text",
                    id_column: str = "doc_id", label_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix, learned from labelled rows.

    Learns from the rows that match ``usable`` and have a text and a label; of
    a language with more than ``per_language`` such rows, from about that many,
    chosen by a hash of the id.  A few thousand texts settle the frequencies of
    letter n-grams, so the model's quality does not depend on the table's size.
    Labels are few: each is a column of the matrix, which every task gets.
    """
    rows = (docs.where(usable).where(docs[text_column].isNotNull() & docs[label_column].isNotNull())
            .select(docs[id_column].alias("doc_id"), docs[label_column].cast("string").alias("lang"),
                    docs[text_column].alias("text")))
    share = rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    # One row per language; a shuffle would send all texts of a common language to one task.
    sample = rows.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for letters, starts, parts in _parts(batch, 1):
                for letters_of, row in zip(np.split(letters, starts[1:]), parts):
                    total = counts.setdefault(langs[row], np.zeros(1 << BUCKET_BITS, np.int64))
                    for found in _buckets(letters_of):
                        total += np.bincount(found, minlength=1 << BUCKET_BITS)
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array(total[used])],
                names=["lang", "bucket", "n"])

    table = (sample.mapInArrow(count, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    langs = sorted(set(table["lang"]))
    counts = np.full((1 << BUCKET_BITS, len(langs)), 0.5)
    at = {lang: i for i, lang in enumerate(langs)}
    np.add.at(counts, (table["bucket"], [at[x] for x in table["lang"]]), table["n"])
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32) if langs else counts


def predict_languages(docs: DataFrame, langs: list[str], weights: np.ndarray, text_column: str = "text",
                      id_column: str = "doc_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every whole text.

    A null text, a text without a letter and any text under an empty model get
    ``und`` with score 0.  Languages that tie rank in alphabetical order.  The
    columns named in ``carry`` come along as the struct ``row``.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, seen = np.zeros((batch.num_rows, len(langs))), np.zeros(batch.num_rows, np.int64)
            for letters, starts, rows in _parts(batch, 1):
                one, two, three = _buckets(letters)
                each = weights[one] + weights[two] + weights[three]
                np.add.at(sums, rows, np.add.reduceat(each, starts, axis=0, dtype=np.float64))
                np.add.at(seen, rows, np.add.reduceat(letters > 0, starts, dtype=np.int64))
            names, score = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if langs:
                best = sums.argmax(axis=1)
                odds = np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                names = [langs[i] if n else UNKNOWN for i, n in zip(best, seen)]
                score = np.where(seen > 0, 1 / odds, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(score), *batch.columns[2:]],
                                             names=out.names)

    texts = docs.select(F.coalesce(docs[id_column].cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        docs[text_column].alias("text"), *([F.struct(*carry).alias("row")] if carry else []))
    out = StructType.fromDDL("doc_id long, lang_pred string, score double")
    for field in texts.schema.fields[2:]:
        out.add(field)
    return texts.mapInArrow(predict, out).withColumn("doc_id", id_out())
