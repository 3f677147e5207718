"""Dialogue repair against an exhaustive search over all edits, on invented dialogues."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from hashlib import sha256

from metroflow.llm.conversation_repair import missing_turns, repair_conversations, summarize_repairs

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults_of(turns: list[tuple]) -> list[str | None]:
    found, seen = [], set()
    for _, role, text in turns:
        visible = text.strip(" \t\n\r\x0b\x0c")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        found.append(fault)
    return found


def cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """Dijkstra's search over (turns read, last role), ordered by cost and then by the list of edits."""
    faults, queue, done = faults_of(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, sha256("\n".join(out).encode()).hexdigest()
        steps = [(3, "I", at, symbol, name, "") for symbol, name in NAMES.items()]
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, out))
            if faults[at] in (None, "truncated"):
                extra = 3 if faults[at] else 0
                steps.append((extra, "K", at + 1, role[:1], role, text))
                steps += [(3 + extra, "R", at + 1, symbol, name, text) for symbol, name in NAMES.items()]
        for price, edit, to, symbol, role, text in steps:
            if (last, symbol) in NEXT:
                heapq.heappush(queue, (cost + price, audit + edit, to, NEXT[last, symbol], (*out, f"{role}:{text}")))


def invented(seed: int) -> list[tuple]:
    """Made-up dialogues with missing, blank, repeated, cut off and misplaced turns, and nulls in every column."""
    rng = random.Random(seed)
    rows = []
    for conv in [*range(150), None]:
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "cut off", "", " \n", None, f"Turn {turn}?", "Done. \n", "한."])
            rows += [(conv, rng.choice([turn, turn, turn + 1, None]), role, text)] * rng.choice([1, 1, 1, 2])
    return rows


def test_repairs_equal_an_exhaustive_search(spark):
    rows = invented(1)
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn long, role string, text string, fault string, step int")
    by_id = defaultdict(list)
    for conv, turn, role, text in rows:
        by_id[conv].append((turn, role or "", text or ""))
    want = {}
    for conv, found in by_id.items():
        found.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults = faults_of(found)
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
        want[conv] = (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, *cheapest(found))
    got = {row[0]: tuple(row)[1:] for row in summarize_repairs(repair_conversations(turns)).collect()}
    assert got == want
    gaps = {row["conv_id"]: row["gaps"] for row in missing_turns(turns).collect()}
    used = {conv: {turn for turn, *_ in found if turn is not None} for conv, found in by_id.items()}
    assert gaps == {conv: max(t) - min(t) + 1 - len(t) if t else 0 for conv, t in used.items()}


def test_a_long_dialogue_is_repaired_as_it_streams(spark):
    """An invented dialogue of thousands of turns whose faults are far apart, with one very long text."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(6_000)]
    rows[10] = (1, 10, "user", "long " * 100_000 + ".")
    del rows[4_001], rows[999]
    edits = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("step").collect()
    assert [row["step"] for row in edits] == list(range(len(edits)))
    kept = [row for row in edits if row["edit"] != "D"]
    assert [row["role"] for row in kept] == ["user", "assistant"] * (len(kept) // 2)
    assert [(row["edit"], row["step"]) for row in edits if row["edit"] != "K"] == [("I", 999), ("I", 4_001)]


def test_empty_tables(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(turns).collect() == summarize_repairs(repair_conversations(turns)).collect() == missing_turns(turns).collect() == []
