"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern.  A minimal
perfect hash over the vocabulary resolves every pre-token that is itself a
token with one probe; the rest are merged pair by pair over linked bytes, lowest
rank first.  Short ones, which are nearly all, are merged many at a time; long
ones keep their pairs in a heap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tessera.llm.common import id_and_text, id_out
from tessera.llm.units import UnitMemo

#: The split pattern that belongs to the public byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded together up to so many bytes.
TEXT_BYTES = 1 << 20
#: Longer pre-tokens are merged one by one.
SHORT = 64
#: Ranks sort pairs of parts above their places; this one stands for no token.
PLACE_BITS, NO_TOKEN = 32, 1 << 30


class PerfectHash:
    """Minimal perfect hash by displacement: n keys fill exactly n slots.

    Keys share small buckets; the largest bucket first, each looks for a step
    and a shift that send all its keys to free slots.
    """

    def __init__(self, keys: dict[bytes, int]):
        self.size = n = len(keys)
        self.buckets = n // 2 + 1  # many single-key buckets, which fill the last free slots at once
        self.step, self.shift = [0] * self.buckets, [0] * self.buckets
        self.slots: list[tuple[bytes, int] | None] = [None] * n
        by_bucket: dict[int, list[tuple[int, int, bytes]]] = {}
        for key in keys:
            b, x, y = self._hash(key)
            by_bucket.setdefault(b, []).append((x, y, key))
        free = 0
        for b, members in sorted(by_bucket.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:  # any free slot will do
                while self.slots[free] is not None:
                    free += 1
                step, shift = 0, (free - members[0][0]) % n
                places = [free]
            else:
                for attempt in range(64 * n):
                    step, shift = attempt % 64, attempt // 64
                    places = [(x + step * y + shift) % n for x, y, _ in members]
                    if all(self.slots[p] is None for p in places) and len({*places}) == len(places):
                        break
                else:
                    raise ValueError("no displacement found; a token may be listed twice")
            self.step[b], self.shift[b] = step, shift
            for p, (_, _, key) in zip(places, members):
                self.slots[p] = (key, keys[key])

    def _hash(self, key: bytes) -> tuple[int, int, int]:
        h = xxhash.xxh3_128_intdigest(key)
        return (h >> 96) % self.buckets, (h & 0xFFFFFFFF) % self.size, (h >> 32 & 0xFFFFFFFF) % self.size

    def get(self, key: bytes) -> int | None:
        b, x, y = self._hash(key)
        found = self.slots[(x + self.step[b] * y + self.shift[b]) % self.size]
        return found[1] if found[0] == key else None


class ByteBpe:
    """Encoder for one set of ranks; ids come packed as little-endian unsigned 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.whole, self.split = ranks, PerfectHash(ranks), regex.compile(pattern)
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.memo = UnitMemo(self.encode, 300_000)
        self.known: dict[str, bytes] = {}  # a word comes with and without a comma after it
        self.letters = np.array([ranks.get(bytes([b]), NO_TOKEN) for b in range(256)], np.int64)
        pairs = sorted((ranks[token[:i]] << PLACE_BITS | ranks[token[i:]], rank) for token, rank in ranks.items()
                       if len(token) <= SHORT for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.joined = np.array([*pairs, ((1 << 63) - 1, NO_TOKEN)], np.int64).T.copy()

    def encode(self, units: list[str]) -> list[bytes]:
        cut = list(map(self.split.findall, units))
        if len(self.known) > 100_000:
            self.known.clear()
        new = [token for token in {*chain.from_iterable(cut)} if token not in self.known]
        self.known.update(zip(new, self.look_up([token.encode() for token in new])))
        ids = self.known.__getitem__
        found = [b"".join(map(ids, tokens)) for tokens in cut]
        for token in new:
            if len(token) >= SHORT:
                del self.known[token]
        return found

    def look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pre-tokens: their own if they are in the vocabulary, else those of their merged parts."""
        ranks = list(map(self.whole.get, pieces))
        short = [piece for piece, rank in zip(pieces, ranks) if rank is None and len(piece) <= SHORT]
        merged = iter(self.merge_short(short))
        return [rank.to_bytes(4, "little") if rank is not None else next(merged) if len(piece) <= SHORT
                else self.merge(piece) for piece, rank in zip(pieces, ranks)]

    def ranks_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens joined, or ``NO_TOKEN``."""
        pairs = first << PLACE_BITS | second
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], NO_TOKEN)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """What ``merge`` does, for many pieces at once: every round joins one pair in each."""
        if not pieces:
            return []
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        starts, n = ends - sizes, int(ends[-1])
        tokens = self.letters[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before, there = np.arange(1, n + 1), np.arange(-1, n - 1), np.ones(n, bool)
        ranks = np.full(n, NO_TOKEN)
        ranks[:-1] = self.ranks_of(tokens[:-1], tokens[1:])
        ranks[ends - 1] = NO_TOKEN
        pairs = ranks << PLACE_BITS | np.arange(n)
        while True:
            lowest = np.minimum.reduceat(pairs, starts)  # leftmost among equals
            going = np.flatnonzero(lowest >> PLACE_BITS < NO_TOKEN)
            if not len(going):
                break
            at = lowest[going] & (1 << PLACE_BITS) - 1
            gone = after[at]
            end = after[gone]
            tokens[at], after[at], there[gone] = lowest[going] >> PLACE_BITS, end, False
            pairs[at] = pairs[gone] = NO_TOKEN << PLACE_BITS
            inner = end < ends[going]
            left, right = at[inner], end[inner]
            before[right] = left
            pairs[left] = self.ranks_of(tokens[left], tokens[right]) << PLACE_BITS | left
            right = at[at > starts[going]]
            left = before[right]
            pairs[left] = self.ranks_of(tokens[left], tokens[right]) << PLACE_BITS | left
        if NO_TOKEN in tokens[there]:
            raise ValueError("the vocabulary lacks a byte of the text")
        ids = tokens[there].astype("<u4").tobytes()
        cuts = 4 * np.cumsum(np.add.reduceat(there, starts, dtype=np.int64))
        return [ids[a:b] for a, b in zip([0, *cuts.tolist()], cuts.tolist())]

    def merge(self, piece: bytes) -> bytes:
        """Join neighbouring parts, lowest rank first and leftmost among equals, until no pair is a token.

        A heap entry is one number: the pair's rank, where it starts and where it ends.
        """
        get, size = self.ranks.get, len(piece)
        bits = size.bit_length()
        mask, high = (1 << bits) - 1, 2 * bits
        after, before = list(range(1, size + 2)), list(range(-1, size + 1))
        heap = [rank << high | i << bits | i + 2 for i in range(size - 1)
                if (rank := get(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i, end = entry >> bits & mask, entry & mask
            middle = after[i]  # 0 once the part has been joined to the one before it
            if not middle or middle >= size or after[middle] != end:
                continue  # one of the two parts has grown meanwhile
            after[middle], after[i] = 0, end
            if end < size:
                before[end] = i
                if (rank := get(piece[i:after[end]])) is not None:
                    heappush(heap, rank << high | i << bits | after[end])
            if i and (rank := get(piece[before[i]:end])) is not None:
                heappush(heap, rank << high | before[i] << bits | end)
        ids, i = [], 0
        while i < size:
            ids.append(self.packed[piece[i:after[i]]])
            i = after[i]
        return b"".join(ids)


def _ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def _coder(rank_lines: bytes, pattern: str) -> ByteBpe:
    """One encoder for each worker process."""
    return ByteBpe(_ranks(rank_lines), pattern)


@lru_cache(maxsize=2)
def _tokens(rank_lines: bytes) -> dict[int, bytes]:
    """The bytes of each rank, once for each worker process."""
    return {rank: token for token, rank in _ranks(rank_lines).items()}


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text; a null or empty text has no ids.

    The names of special tokens are ordinary text.
    """
    rank_lines = Path(ranks_path).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _coder(rank_lines, pattern).memo
        for batch in batches:
            start, held, texts = 0, 0, []
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py().decode("utf-8", "replace"))
                held += len(texts[-1])
                if held > TEXT_BYTES or i == batch.num_rows - 1:
                    packed = memo.packed_texts(texts)
                    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(packed)), ids],
                                                     names=["doc_id", "ids"])
                    start, held, texts = i + 1, 0, []

    return (id_and_text(docs, id_column, text_column).mapInArrow(encode, "doc_id long, ids array<int>")
            .withColumn("doc_id", id_out()))


def decode_ids(tokens: DataFrame, ranks_path: str, ids_column: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for as column ``name``; null ids give no bytes."""
    rank_lines = Path(ranks_path).read_bytes()
    out = StructType([*tokens.schema.fields]).add(name, "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(rank_lines).__getitem__
        for batch in batches:
            texts = [b"".join(map(token, row.values.to_numpy().tolist())) if row.is_valid else b""
                     for row in batch.column(ids_column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, name])

    return tokens.mapInArrow(decode, out)
