"""Best-fit packing of tokenized documents into fixed-length sequences.

The plan works on a histogram of piece lengths instead of the pieces: lengths
are placed from the longest down, each into the open sequences with the least
room that still takes it, many equal sequences at a time.  The result is a
short list of slot ranges per length, whose size depends on the sequence
length only.  Pieces are then numbered within their length, and a piece's rank
names its slot.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.byte_bpe import SPLIT
from tessera.llm.common import id_and_text, id_out, numbered_in_groups, stored

PIECE = "doc_id long, piece int, start long, length long, ids binary"
FLUSH_BYTES = 8 << 20


def byte_ranks(tokenizer: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes by rank, if a tokenizer file describes plain byte-level BPE whose
    merges come in the order of their ids; else None."""
    split, model = tokenizer["pre_tokenizer"] or {}, tokenizer["model"]
    plain = (model["type"] == "BPE" and not tokenizer["normalizer"] and split.get("type") == "ByteLevel"
             and split.get("use_regex") and not split.get("add_prefix_space"))
    if not plain:
        return None
    vocab = model["vocab"]
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    merged = [vocab["".join(pair)] for pair in pairs]
    if merged != sorted(merged):
        return None
    # Visible Latin-1 characters stand for their own byte, those from 256 up for the other bytes in turn.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in tokenizer["added_tokens"]}
    return {bytes(byte[c] for c in token): rank for token, rank in vocab.items() if token not in special}


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Function from a text to its packed 32-bit ids; built once for each worker process.

    The names of special tokens are ordinary text in a document.  Byte-level
    files run through their ranks, several times faster than and equal to the
    general tokenizer that serves all other files.
    """
    ranks = byte_ranks(json.loads(tokenizer_json))
    if ranks is not None:
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda text: np.array(encode(text), "<u4").tobytes()
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and cut it into pieces of at most ``length``.

    Of a document with several pieces all but the first are full.  Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).  A null or empty
    text gives one piece holding only ``end_id``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_json)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py().decode("utf-8", "replace")) + end
                total = len(ids) // 4
                start, piece = 0, 0
                stop = total % length or min(length, total)
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                    start, stop, piece = stop, stop + length, piece + 1
                held += len(ids)
                if held > FLUSH_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
            if rows:
                yield as_batch(rows)

    def as_batch(rows: list) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=["doc_id", "piece", "start", "length", "ids"])

    return id_and_text(docs, id_column, text_column).mapInArrow(cut, PIECE)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Best-fit decreasing over a length histogram.

    Returns slot ranges ``(length, first_rank, first_sequence, offset)``: the
    piece of that length and rank r at or after ``first_rank`` goes into
    sequence ``first_sequence + r - first_rank``, at ``offset``.
    """
    room: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences)
    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(room, (length, -1, -1))
            if i < len(room):
                free, first, many = room.pop(i)
            else:
                free, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = free // length  # once a sequence has taken one it is the tightest for the next
            if left < each:
                each = left
            used = min(many, left // each)
            for k in range(each):
                slots.append((length, rank, first, capacity - free + k * length))
                rank += used
            left -= used * each
            if free > each * length:
                insort(room, (free - each * length, first, used))
            if many > used:
                insort(room, (free, first + used, many - used))
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give each piece a place: ``sequence_id`` and ``offset``, gapless from 0 in every sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    its other columns are carried along.  Repeated rows are packed as often as
    they occur; an empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = np.array(sorted(plan_slots(counts, capacity)), np.int64).reshape(-1, 4)
    slot_key = (slots[:, 0] << 44) + slots[:, 1]
    ranked = numbered_in_groups(pieces, "length", ["doc_id", "piece"], "rank")
    out = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            slot = slots[np.searchsorted(slot_key, (length << 44) + rank, "right") - 1]
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                names=[*kept, "sequence_id", "offset"])

    return ranked.mapInArrow(place, out).withColumn("doc_id", id_out())


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize and pack; each row also has the checksum ``ids_crc32`` of its piece's ids."""
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(checked, capacity)
