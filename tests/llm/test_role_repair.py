"""Conversation repair against a search through every edit of small conversations; all turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

from tessera.llm.role_repair import repair_conversations
from tests.conftest import spark

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place string"


def brute_force(turns: list[tuple]) -> tuple:
    """Cheapest edits by uniform-cost search over (turn, roles so far); returns counts, cost, audit and digest."""
    rows = sorted(((t is not None, t or 0), r if r is not None else " ", x if x is not None else " ")
                  for t, r, x in turns)
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles) in done or not re.fullmatch("(s?(ua)*u?)?", roles) or len(roles) > len(rows) + 2:
            continue
        done.add((at, roles))
        for initial, name in (("u", "user"), ("a", "assistant")):
            heappush(heap, (cost + 5, audit + "I", at, roles + initial, (*lines, f"{name}:")))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heappush(heap, (cost + 2, audit + "D", at + 1, roles, lines))
        if faults[at] in ("", "truncated"):
            extra = 5 if faults[at] else 0
            if role[:1] in ("s", "u", "a"):
                heappush(heap, (cost + extra, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
            for initial, name in (("u", "user"), ("a", "assistant")):
                heappush(heap, (cost + extra + 1, audit + "R", at + 1, roles + initial, (*lines, f"{name}:{text}")))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_a_full_search(spark):
    rng = random.Random(3)
    talks = {1: [(0, "user", "Hi.")], 2: [(None, None, None)], 3: [(5, "tool", "Done."), (5, "tool", "Done.")],
             4: [(0, "system", "Be kind."), (1, "assistant", "Yes.")], 5: [(1, "", "Word.")]}
    for conv_id in range(10, 130):
        talks[conv_id] = [(rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "user", "assistant", "system", None]),
                           rng.choice(["Yes.", "No!", "Why?", "cut off", "", " \t", None, "More. ", "É."]))
                          for _ in range(rng.randint(1, 6))]
    rows = [(c, *turn, "x", "y") for c, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    found = {r.conv_id: tuple(r)[1:] for r in
             repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert found == {c: brute_force(turns) for c, turns in talks.items()}


def test_sound_conversations_stay(spark):
    lines = [(i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(3_000)]
    row, = repair_conversations(spark.createDataFrame([(7, *x, "", "") for x in lines], SCHEMA)).collect()
    assert (row.cost, row.audit, row.gaps, row.illegal) == (0, "K" * 3_000, 0, 0)
    text = "\n".join(f"{role}:{text}" for _, role, text in lines)
    assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).collect() == []
    named = spark.createDataFrame([(4,), (4,), (9,)], "conv_id long")
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert sorted(map(tuple, repair_conversations(none, named).collect())) == [(4, *empty), (9, *empty)]
