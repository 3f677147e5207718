"""Repair of dialogues whose turns are missing, repeated, cut off or out of order.

A sound dialogue follows a small grammar: nothing, or an optional system turn
and then pairs of a user's and an assistant's turn.  A generalised LR parser reads
each dialogue, and where a turn does not fit it may delete it, give it another
role or insert an empty one, at a cost.  All ways to go on are kept in one
graph-structured stack; stacks that have the same top are merged into the one with
the least cost and, of equal ones, the least list of edits.

Dialogues are streamed in order through their tasks.  A turn is written as soon
as all remaining ways agree on it, so a dialogue of any length takes little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflow.llm.common import text_or_empty

# The grammar's LR automaton:  dialogue -> (nothing) | turns | s turns;  turns -> u a | turns u a
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
REDUCE = {5: 2, 7: 3}  # complete pairs: how many symbols ``turns`` replaces
GOTO_TURNS = {0: 3, 1: 4}
ACCEPTING = {0, 3, 4}

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
MUST_GO = ("blank", "duplicate")
PENDING = 64
ROWS_OUT = 5_000
EDITS = "conv_id long, step long, turn long, edit string, role string, text string, fault string, illegal boolean, cost long"
SUMMARY = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Stack(NamedTuple):
    """One way to read the turns so far; ``below`` leads down the stack, which other ways may share."""

    cost: int
    audit: str
    top: int
    below: Stack | None

    def shifted(self, symbol: str, cost: int, edit: str) -> Stack | None:
        """The stack after one more symbol, with complete pairs reduced; None if the grammar has no such turn here."""
        top = SHIFT.get((self.top, symbol))
        if top is None:
            return None
        if top in REDUCE:
            under = self
            for _ in range(REDUCE[top] - 1):
                under = under.below
            return Stack(self.cost + cost, self.audit + edit, GOTO_TURNS[under.top], under)
        return Stack(self.cost + cost, self.audit + edit, top, self)


def merged(stacks: list[Stack | None]) -> dict[int, Stack]:
    """The best stack of every top, also counting those that inserted turns lead to."""
    best: dict[int, Stack] = {}
    while stacks:
        stack = stacks.pop()
        if stack and (stack.top not in best or stack[:2] < best[stack.top][:2]):
            best[stack.top] = stack
            stacks += [stack.shifted(symbol, INSERT, "I") for symbol in ROLES]
    return best


def read_turn(tops: dict[int, Stack], initial: str, fault: str | None) -> dict[int, Stack]:
    """All ways to take in one more turn."""
    found = [stack._replace(cost=stack.cost + DELETE, audit=stack.audit + "D") for stack in tops.values()]
    if fault not in MUST_GO:
        extra = TRUNCATED if fault else 0
        for stack in tops.values():
            found.append(stack.shifted(initial, extra, "K"))
            found += [stack.shifted(symbol, REROLE + extra, "R") for symbol in ROLES]
    return merged(found)


class Repair:
    """The repair of one dialogue, giving out edits as soon as they are certain."""

    def __init__(self) -> None:
        self.tops = merged([Stack(0, "", 0, None)])
        self.waiting: list[tuple] = []
        self.steps, self.expected, self.before = 0, "u", None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        illegal = self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.tops = read_turn(self.tops, role[:1], fault)
        self.waiting.append((turn, role, text, fault, illegal))
        if len(self.waiting) >= PENDING:
            certain = commonprefix([stack.audit for stack in self.tops.values()])
            yield from self._edits(certain)
            self.tops = {top: stack._replace(audit=stack.audit[len(certain) :]) for top, stack in self.tops.items()}

    def finish(self) -> Iterator[tuple]:
        yield from self._edits(min(stack for top, stack in self.tops.items() if top in ACCEPTING).audit)

    def _edits(self, audit: str) -> Iterator[tuple]:
        taken = 0
        for edit in audit:
            turn, role, text, fault, illegal = (None, "", "", None, False) if edit == "I" else self.waiting[taken]
            taken += edit != "I"
            if edit in "IR":
                role = ROLES[self.expected]
            if edit != "D":
                self.expected = "a" if role[:1] == "u" else "u"
            cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            cost += TRUNCATED if fault == "truncated" and edit != "D" else 0
            yield self.steps, turn, edit, role, text, fault, illegal, cost
            self.steps += 1
        del self.waiting[:taken]


def _fault(role: Column, text: Column) -> Column:
    """A turn's first fault: no visible character, role and text seen earlier in the dialogue, or no mark at its end."""
    visible = F.regexp_replace(text, r"[ \t-\r]+\z", "")
    same = Window.partitionBy("conv_id", role, F.sha2(text, 256)).orderBy(F.col("turn").asc_nulls_first())
    return (
        F.when(visible == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every dialogue sound, one row per edit in order (``step``).

    ``edit`` is K for a turn kept, R for one given another role, D for one
    deleted, I for an empty one inserted; the repaired dialogue is all rows but
    the deleted ones.  Blank and repeated turns are always deleted.  ``fault``
    and ``illegal`` (its role cannot follow the one before) describe the turn as it was.

    Turns are ordered by ``turn``, null first, then by role and text.  Null roles
    and texts count as empty, and an unknown role has to be changed or deleted.
    Rows with a null ``conv_id`` form one dialogue.  Other columns are not used.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), text_or_empty()
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    marked = rows.withColumn("fault", _fault(F.col("role"), F.col("text")))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault").isNotNull())
    names = [c.split()[0] for c in EDITS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64()]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        current, repair = None, None
        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or conv_id != current:
                    if repair:
                        out += [(current, *edit) for edit in repair.finish()]
                    current, repair = conv_id, Repair()
                out += [(current, *edit) for edit in repair.add(*turn)]
                if len(out) >= ROWS_OUT:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                    out = []
        if repair:
            out += [(current, *edit) for edit in repair.finish()]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return ordered.mapInArrow(repaired, EDITS)


def missing_turns(turns: DataFrame) -> DataFrame:
    """Per dialogue, how many numbers between its first and last turn are not used; null turns are ignored."""
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Per dialogue: faults found, cost and list of the edits, and a digest of the repaired turns.

    The digest covers the lines ``role:text``, joined by line breaks.  It has to
    be made in order, so each dialogue is read by one task, turn by turn.
    """
    names = [c.split()[0] for c in SUMMARY.split(", ")]
    columns = ["conv_id", "edit", "role", "text", "fault", "illegal", "cost"]

    def summarized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts, audit, digest, lines = None, None, [], None, 0

        def row() -> pa.RecordBatch:
            values = [current, *counts.values(), "".join(audit), digest.hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in values], names)

        for batch in batches:
            for conv_id, edit, role, text, fault, illegal, cost in zip(*(column.to_pylist() for column in batch.columns)):
                if counts is None or conv_id != current:
                    if counts:
                        yield row()
                    current, counts, audit, digest, lines = conv_id, dict.fromkeys(names[1:6], 0), [], sha256(), 0
                if fault:
                    counts[fault] += 1
                counts["illegal"] += illegal
                counts["cost"] += cost
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
        if counts:
            yield row()

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").select(columns)
    return ordered.mapInArrow(summarized, SUMMARY)
