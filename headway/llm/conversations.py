"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty or an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept, given the other role, deleted, or inserted without
text; the cheapest edits are found by dynamic programming over the turns.

Rows are dealt out by conversation and sorted by turn twice. Backwards, a task carries
only the cost of finishing from each state, and writes beside every row one byte that
says which edit is best in which state. Forwards, another task follows these
bytes. So a conversation of any length passes through in batches, its
back-pointers are spilled by Spark's own sort, and no task holds it whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType, StructType

from headway.llm.common import ARROW_TYPES

# States: nothing yet, after system, after user, after assistant. A conversation may end in two.
FIRST, SYSTEM, USER, ASSISTANT = range(4)
STATES, SOUND_ENDS = range(4), (FIRST, ASSISTANT)
# The state that a turn leads to, by its role's initial.
AFTER = {(FIRST, "s"): SYSTEM, (FIRST, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# What may be put in at each state: the role and the state after it.
MISSING = {FIRST: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}

# Edits in the order in which ties are settled, and their costs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

LEGAL_PAIRS = ("su", "ua", "au")
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def ending(state: int) -> int:
    """Cost of ending in ``state``, with the turns that are still missing inserted."""
    cost = 0
    while state not in SOUND_ENDS:
        cost, state = cost + COST[INSERT], MISSING[state][1]
    return cost


def best_edits(initial: str, fault: str | None, after: list[int]) -> tuple[list[int], int]:
    """Cost of finishing from each state before a turn, given those ``after`` it, and the best
    first edit in each state: two bits per state, the places of the letters in ``DIKR``."""
    def edits(state: int) -> dict[str, int]:
        options = {DELETE: COST[DELETE] + after[state]}
        if fault not in (BLANK, DUPLICATE):
            more = TRUNCATED_COST if fault == TRUNCATED else 0
            if (state, initial) in AFTER:
                options[KEEP] = COST[KEEP] + more + after[AFTER[state, initial]]
            options[REROLE] = COST[REROLE] + more + after[MISSING[state][1]]
        return options

    options = [edits(state) for state in STATES]
    costs = [min(o.values()) for o in options]
    for _ in STATES:  # turns put in before this one, at most once round the states
        costs = [min(costs[s], COST[INSERT] + costs[MISSING[s][1]]) for s in STATES]
    moves = 0
    for state in STATES:
        options[state][INSERT] = COST[INSERT] + costs[MISSING[state][1]]
        best = min(letter for letter, cost in options[state].items() if cost == costs[state])
        moves |= "DIKR".index(best) << 2 * state
    return costs, moves


class Repair:
    """Follows the best edits of one conversation, first row first."""

    def __init__(self) -> None:
        self.state = FIRST

    def edits(self, role: str, text: str, moves: int) -> Iterator[tuple[str, str | None, str | None]]:
        """The edits up to and with this row, each with the role and text that stay (None if deleted)."""
        while True:
            letter = "DIKR"[moves >> 2 * self.state & 3]
            if letter == DELETE:
                yield DELETE, None, None
            elif letter == KEEP:
                self.state = AFTER[self.state, role[:1]]
                yield KEEP, role, text
            else:
                new_role, self.state = MISSING[self.state]
                yield letter, new_role, "" if letter == INSERT else text
            if letter != INSERT:
                return

    def last_edits(self) -> Iterator[tuple[str, str, str]]:
        """What is still missing after the last row."""
        while self.state not in SOUND_ENDS:
            new_role, self.state = MISSING[self.state]
            yield INSERT, new_role, ""


class TurnWriter:
    """Writes a conversation's repaired turns, numbered from 0."""

    schema = {"place": "bigint", "edit": "string", "role": "string", "text": "string"}

    def __init__(self) -> None:
        self.repair, self.place = Repair(), 0

    def _numbered(self, edits) -> Iterator[tuple]:
        for letter, role, text in edits:
            if letter != DELETE:
                yield self.place, letter, role, text
                self.place += 1

    def row(self, turn, role, text, fault, moves) -> Iterator[tuple]:
        return self._numbered(self.repair.edits(role, text, moves))

    def end(self) -> Iterator[tuple]:
        return self._numbered(self.repair.last_edits())


class Auditor:
    """Sums a conversation up: its faults, the edits and a digest of what they give."""

    schema = {"gaps": "bigint", BLANK: "bigint", DUPLICATE: "bigint", TRUNCATED: "bigint", "illegal": "bigint",
              "cost": "bigint", "audit": "string", "repaired_sha256": "string"}

    def __init__(self) -> None:
        self.repair, self.digest, self.letters = Repair(), hashlib.sha256(), bytearray()
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns = self.illegal = self.cost = self.written = 0

    def _apply(self, edits, fault: str | None) -> None:
        for letter, role, text in edits:
            self.letters += letter.encode()
            self.cost += COST[letter] + (TRUNCATED_COST if fault == TRUNCATED and letter in (KEEP, REROLE) else 0)
            if letter != DELETE:
                self.digest.update(f"{chr(10) * bool(self.written)}{role}:{text}".encode())
                self.written += 1

    def row(self, turn, role, text, fault, moves) -> tuple:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if self.last_initial is not None:
            self.illegal += self.last_initial + role[:1] not in LEGAL_PAIRS
        self.last_initial = role[:1]
        if fault:
            self.faults[fault] += 1
        self._apply(self.repair.edits(role, text, moves), fault)
        return ()

    def end(self) -> list[tuple]:
        self._apply(self.repair.last_edits(), None)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return [(gaps, *self.faults.values(), self.illegal, self.cost, self.letters.decode(), self.digest.hexdigest())]


def _with_faults(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and the first fault of each row, dealt out by conversation."""
    rows = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                                *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    # What was said before in a conversation is found by sorting, so no task keeps a list of it.
    said = rows.withColumn("said", F.sha2(F.concat("role", F.lit("\0"), "text"), 256))
    again = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(F.asc_nulls_first("turn"))) > 1
    ended = F.regexp_replace("text", r"[ \t\n\x0B\f\r]+\z", "")
    return said.withColumns({"again": again, "ended": ended}).select(
        "conv_id", "turn", "role", "text",
        F.when(F.col("ended") == "", BLANK).when(F.col("again"), DUPLICATE)
        .when(~F.substring("ended", -1, 1).isin(".", "!", "?"), TRUNCATED).alias("fault"))


def _in_order(rows: DataFrame, backwards: bool) -> DataFrame:
    """Rows of each task by conversation and turn, null turns first, ties by role and text; a duplicate
    comes after the row that it repeats."""
    way = F.desc_nulls_last if backwards else F.asc_nulls_first
    again = F.col("fault").eqNullSafe(DUPLICATE)
    return rows.sortWithinPartitions("conv_id", *(way(c) for c in ("turn", "role", "text", again)))


def _columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch.column(n).to_pylist() for n in names))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """The rows (``conv_id, turn, role, text``) with their first ``fault`` and the best edit in
    each state, ``moves``.

    Faults: ``blank``, ``duplicate`` (role and text were there before) and ``truncated`` (does not end in
    one of ``.!?``); blank and duplicate rows must go. Null roles and texts count as one space,
    null turns come first, rows of one turn go by role and text. A null
    ``conv_id`` is a conversation like any other. Further columns are left out.
    """
    rows = _in_order(_with_faults(conversations), backwards=True)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, costs = object(), []
        for batch in batches:
            moves = []
            for conv_id, role, fault in _columns(batch, "conv_id", "role", "fault"):
                if conv_id != current:
                    current, costs = conv_id, [ending(state) for state in STATES]
                costs, best = best_edits(role[:1], fault, costs)
                moves.append(best)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(moves, pa.int16())], [*batch.schema.names, "moves"])

    return rows.mapInArrow(plan, StructType([*rows.schema.fields]).add("moves", ShortType()))


def _walk(planned: DataFrame, make: type) -> DataFrame:
    """Pass each conversation's rows in order through an object that ``make`` gives, whose
    ``row`` and ``end`` return rows of its ``schema``."""
    added = StructType.fromDDL(", ".join(f"{n} {t}" for n, t in make.schema.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, id_type = None, None, None

        def made(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, *(ARROW_TYPES[t] for t in make.schema.values())]
            columns = list(zip(*rows)) or [[] for _ in types]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *make.schema])

        for batch in batches:
            out, id_type = [], batch.schema.field("conv_id").type
            for conv_id, *row in _columns(batch, "conv_id", "turn", "role", "text", "fault", "moves"):
                if state is None or conv_id != current:
                    out += [(current, *r) for r in state.end()] if state else []
                    current, state = conv_id, make()
                out += [(conv_id, *r) for r in state.row(*row)]
            yield made(out)
        if state:
            yield made([(current, *r) for r in state.end()])

    return _in_order(planned, backwards=False).mapInArrow(run, StructType([planned.schema["conv_id"], *added.fields]))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: ``conv_id``, ``place`` from 0, ``edit``
    (K kept, R other role, I inserted), ``role`` and ``text``. A conversation that loses all its turns has none."""
    return _walk(plan_repairs(conversations), TurnWriter)


def audit_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation.

    ``gaps``: turn numbers missing between its first and last; ``blank``, ``duplicate``, ``truncated``: rows with that
    fault first; ``illegal``: neighbours whose roles may not follow each other; ``cost`` of the
    repair; ``audit``: its edits in order, the first in the alphabet of equally cheap ones (D deleted);
    ``repaired_sha256``: digest of the repaired ``role:text`` lines.
    """
    return _walk(plan_repairs(conversations), Auditor)
