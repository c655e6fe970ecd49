"""Balanced sharding by minimax contiguous partition.

Rows with equal texts form one atomic group.  Groups are ordered by the digest
of their text, and the ordered groups are cut into contiguous shards such that
the largest shard is as small as any such cut allows.  Because the order is the
digest's own order, a shard is a digest range: placing a row is a comparison
with the cut digests and needs no join.

The search works on sums per digest prefix.  It finds the smallest capacity by
binary search with a greedy check, once as if prefixes could be cut anywhere
and once as if they could not be cut at all; prefixes in which the two answers
differ are summed again at a finer prefix until both agree.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import NO_ID, id_out, numbered_in_groups, stored

ROW_BYTES = 16


class Cells:
    """Sums over adjacent digest ranges; an atomic range holds a single group."""

    def __init__(self, cells: list[tuple[str, int, bool]]):
        self.prefix, self.size, self.atomic = zip(*sorted(cells))
        self.edge = [0, *accumulate(self.size)]

    def greedy(self, capacity: int, shards: int, whole: bool) -> tuple[bool, set[int]]:
        """Whether ``shards`` shards of ``capacity`` suffice, and which divisible ranges were cut.

        With ``whole`` no range may be cut, else only atomic ones may not.
        """
        at, cut = 0, set()
        for _ in range(shards):
            if at + capacity >= self.edge[-1]:
                return True, cut
            i = bisect_right(self.edge, at + capacity) - 1
            if whole or self.atomic[i] or self.edge[i] == at + capacity:
                if self.edge[i] <= at:
                    return False, cut
                at = self.edge[i]
            else:
                at += capacity
                cut.add(i)
        return at >= self.edge[-1], cut

    def smallest(self, shards: int, whole: bool) -> int:
        low, high = -(-self.edge[-1] // shards), self.edge[-1]
        while low < high:
            middle = (low + high) // 2
            if self.greedy(middle, shards, whole)[0]:
                high = middle
            else:
                low = middle + 1
        return low

    def cuts(self, capacity: int, shards: int) -> list[str]:
        """First digest prefix of each shard but the first.

        No shard exceeds ``capacity``; within that, each takes as near to an
        even share of what is left as the groups allow.
        """
        latest, at = [len(self.size)], self.edge[-1]
        for _ in range(shards - 1):  # the earliest range from which so many shards hold the rest
            i = bisect_left(self.edge, at - capacity)
            latest.append(i)
            at = self.edge[i]
        out, i = [], 0
        for left in range(shards, 1, -1):
            goal = self.edge[i] + (self.edge[-1] - self.edge[i]) / left
            j = bisect_left(self.edge, goal)
            if j > i and goal - self.edge[j - 1] < self.edge[j] - goal:
                j -= 1
            most = bisect_right(self.edge, self.edge[i] + capacity) - 1
            i = min(max(j, latest[left - 1]), most)
            out.append(self.prefix[i] if i < len(self.prefix) else "g")  # beyond every hexadecimal digest
        return out


def _sums(rows: DataFrame, digits: int) -> list[tuple[str, int, bool]]:
    found = (rows.groupBy(F.substring("digest", 1, digits).alias("prefix"))
             .agg(F.sum("size").alias("size"), (F.min("digest") == F.max("digest")).alias("one")))
    return [(r.prefix, r.size, r.one) for r in found.collect()]


def shard_cuts(rows: DataFrame, shards: int, digits: int = 4, finer: int = 2) -> list[str]:
    """Cut digests for ``rows(digest, size)``; at most 16**digits sums travel to the driver at first,
    then 16**finer for each of the few ranges that still matter."""
    cells = _sums(rows, digits)
    while cells:
        now = Cells(cells)
        low, high = now.smallest(shards, whole=False), now.smallest(shards, whole=True)
        if low == high:
            return now.cuts(high, shards)
        open_ranges = {now.prefix[i] for i in now.greedy(low, shards, whole=False)[1]}
        split: list[tuple[str, int, bool]] = []
        for length in {len(p) for p in open_ranges}:
            here = [p for p in open_ranges if len(p) == length]
            split += _sums(rows.where(F.substring("digest", 1, length).isin(here)), length + finer)
        cells = [c for c in cells if c[0] not in open_ranges] + split
    return []


def shard_by_size(docs: DataFrame, shards: int = 40, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes, equal texts together.

    A row's size is its text's UTF-8 bytes plus 16.  Returns ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0, without
    gaps in each shard).  Null and empty texts form one group; repeated rows
    each get a slot; an empty table gives an empty result.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.coalesce(docs[id_column].cast("long"), F.lit(NO_ID)).alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest")), "shard-sizes")
    shard = F.lit(0)
    for cut in shard_cuts(rows.select("digest", "size"), shards):
        shard = shard + (F.col("digest") >= cut).cast("int")
    placed = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"))
    return (numbered_in_groups(placed, "shard", ["doc_id"], "slot")
            .select(id_out(), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")))
