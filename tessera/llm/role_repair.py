"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation follows a small grammar: an optional system turn, then
pairs of a user turn and an assistant turn.  A generalised LR parser reads the
turns as they are and tries every edit at every turn: keep it, give it another
role, delete it, or insert an empty turn before it.  All attempts live in one
graph-structured stack, in which they share their tails; attempts whose stack
tops are equal merge, and the cheaper one, then the one with the smaller audit,
stays.  There are only as many tops as parser states, so a turn costs the same
however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rules over role initials; the start symbol T stands for a whole conversation.
GRAMMAR = (("T", ""), ("T", "B"), ("B", "sua"), ("B", "ua"), ("B", "Bua"))
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: White space that leaves a text blank, and what ends a sentence.
SPACE, SENTENCE_ENDS = " \t\n\x0b\x0c\r", ".!?"

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")

Items = frozenset[tuple[str, str, int]]
Stack = tuple[Items, "Stack | None"]


def _closure(items: set[tuple[str, str, int]]) -> Items:
    """Add the rules that can begin where an item stands."""
    while True:
        heads = {body[at] for _, body, at in items if at < len(body)}
        more = items | {(head, body, 0) for head, body in GRAMMAR if head in heads}
        if more == items:
            return frozenset(items)
        items = more


START: Stack = (_closure({(head, body, 0) for head, body in GRAMMAR if head == "T"}), None)


def _push(stack: Stack, symbol: str) -> Stack | None:
    moved = {(head, body, at + 1) for head, body, at in stack[0] if body[at:at + 1] == symbol}
    return (_closure(moved), stack) if moved else None


@cache
def shift(stack: Stack, role: str) -> Stack | None:
    """The stack after reading a turn's role initial and reducing what it completes; None if it can't follow."""
    stack = _push(stack, role)
    while stack and (done := [(head, body) for head, body, at in stack[0] if at == len(body) and head != "T"]):
        (head, body), = done
        for _ in body:
            stack = stack[1]
        stack = _push(stack, head)
    return stack


def accepts(stack: Stack) -> bool:
    return any(head == "T" and at == len(body) for head, body, at in stack[0])


@cache
def with_insertions(stack: Stack) -> list[tuple[Stack, str]]:
    """The stack as it is, and after inserting one or two turns; more never pay off in pairs of two roles."""
    found, last = [(stack, "")], [(stack, "")]
    for _ in range(2):
        last = [(after, roles + role) for before, roles in last for role in ROLES if (after := shift(before, role))]
        found += last
    return found


class Attempt:
    """The cheapest way to one stack top: its cost, its edits as a linked list, and a digest of the turns so far."""

    __slots__ = ("cost", "edits", "digest", "turns")

    def __init__(self, cost: int, edits: tuple | None, digest, turns: int):
        self.cost, self.edits, self.digest, self.turns = cost, edits, digest, turns

    def extended(self, cost: int, letters: str, lines: list[str]) -> Attempt:
        if not lines:
            return Attempt(cost, (letters, self.edits), self.digest, self.turns)
        digest = self.digest.copy()
        digest.update(("\n" * bool(self.turns) + "\n".join(lines)).encode())
        return Attempt(cost, (letters, self.edits), digest, self.turns + len(lines))

    def audit(self) -> str:
        letters, edits = [], self.edits
        while edits:
            letters.append(edits[0])
            edits = edits[1]
        return "".join(reversed(letters))


class Repair:
    """Reads the turns of one conversation in order and knows its cheapest repair."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.turns, self.first_turn, self.last_turn, self.last_role = 0, None, None, None
        # Ordered by audit, so an attempt's place tells how its audit compares with the others'.
        self.tops: dict[Stack, Attempt] = {START: Attempt(0, None, hashlib.sha256(), 0)}

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None:
            self.first_turn = turn if self.turns == 0 else self.first_turn
            self.turns += turn != self.last_turn
            self.last_turn = turn
        if self.last_role is not None and self.last_role + role[:1] not in SOUND_PAIRS:
            self.counts["illegal"] += 1
        self.last_role = role[:1]
        seen = text.rstrip(SPACE)
        fault = "blank" if not seen else "duplicate" if repeated else "truncated" if seen[-1] not in SENTENCE_ENDS else ""
        if fault:
            self.counts[fault] += 1
        edits = [("D", DELETE, None, None)]
        if fault in ("", "truncated"):
            kept = TRUNCATED if fault else 0
            edits += [("K", kept, role[:1], f"{role}:{text}")]
            edits += [("R", kept + REROLE, initial, f"{name}:{text}") for initial, name in ROLES.items()]
        self._advance(edits)

    def _advance(self, edits: list[tuple[str, int, str | None, str | None]]) -> None:
        best: dict[Stack, tuple] = {}
        for place, (stack, attempt) in enumerate(self.tops.items()):
            for top, inserted in with_insertions(stack):
                for letter, cost, initial, line in edits:
                    after = shift(top, initial) if initial else top if letter == "D" else None
                    if after is None:
                        continue
                    key = (attempt.cost + INSERT * len(inserted) + cost, place, "I" * len(inserted) + letter)
                    if after not in best or key < best[after][0]:
                        best[after] = key, attempt, inserted, line
        self.tops = {
            after: attempt.extended(key[0], key[2], [f"{ROLES[r]}:" for r in inserted] + [line] * (line is not None))
            for after, (key, attempt, inserted, line) in sorted(best.items(), key=lambda found: found[1][0][1:])}

    def result(self) -> tuple:
        (cost, _, letters), attempt, inserted = min(
            ((attempt.cost + INSERT * len(inserted), place, "I" * len(inserted)), attempt, inserted)
            for place, (stack, attempt) in enumerate(self.tops.items())
            for top, inserted in with_insertions(stack) if accepts(top))
        end = attempt.extended(cost, letters, [f"{ROLES[r]}:" for r in inserted])
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.counts.values(), cost, end.audit(), end.digest.hexdigest())


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation and turn; at most one conversation is open, and none of its texts is held."""
    names = [part.split()[0] for part in RESULT.split(", ")]
    types = [pa.string() if part.endswith("string") else pa.int64() for part in RESULT.split(", ")]
    now: Repair | None = None
    for batch in batches:
        done = []
        columns = [column.to_pylist() for column in batch.columns[:-2]]
        for conv_id, there, turn, repeated, role, text in zip(*columns, *batch.columns[-2:]):
            if now is None or conv_id != now.conv_id:
                done += [now.result()] if now else []
                now = Repair(conv_id)
            if there:
                now.read(turn, role.as_py(), text.as_py(), repeated)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(now.result(), types)], names=names)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Diagnose and repair every conversation in ``turns(conv_id, turn, role, text)``.

    Returns one row per conversation: ``gaps`` in its turn numbers; how many
    turns are ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (no sentence end), each turn counted under its first fault;
    ``illegal`` neighbouring roles; the ``cost`` of the cheapest repair; its
    ``audit``, one letter per edit (Keep, Rerole, Delete, Insert); and the
    digest of the repaired ``role:text`` lines.

    Turns are read by number, nulls first, and equal numbers by role, then
    text.  A null role or text counts as one space.  Repeated rows are
    duplicates.  Other columns stay behind.  A conversation that only
    ``conversations(conv_id)`` names has no turns: zeros and an empty audit.
    An empty table gives an empty result.

    The digest covers a conversation's lines in order, so one task reads them,
    as a stream: however long the conversation, only a few attempts are held.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("there"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.select("conv_id", "there", "turn", (F.row_number().over(same) > 1).alias("repeated"), "role", "text")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(named.withColumn("there", F.lit(False)), allowMissingColumns=True)
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text", "repeated")]
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repairs, RESULT)
