"""Repairs the structure of chat conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then turns of user and
assistant by turns, ending with the assistant. Every turn of a damaged one is kept, given
another role or deleted, and empty turns may be inserted; of equally cheap repairs the one
whose edits, written as initials, come first in ASCII is taken.

The costs of ending well from each state are computed backwards. Only those at every
square-root-th turn are stored; while the walk forward emits the edits, the costs of one block
at a time are computed again from the next checkpoint. A conversation's turns reach one
task in order, first as one byte each, then with their texts, which are passed on and never
held: beside those bytes, memory grows with the square root of a conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import ship_package

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, CUT_OFF, INSERT = 1, 2, 5, 5
#: States: nothing yet, after a system turn, after a user's, after an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FAULTS = ["", "truncated", "blank", "duplicate"]
LEGAL_PAIRS = {"su", "ua", "au"}

Costs = tuple[float, float, float, float]
EDITS = "turn bigint, edit string, fault string, illegal boolean, cost bigint, role string, text string"
REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")


class Move(NamedTuple):
    """An edit's initial, what it costs and the state after it."""

    edit: str
    cost: int
    state: int


def moves_of(code: int) -> list[list[Move]]:
    """For each state the edits that a turn allows, in ASCII order; code: role + 4 * fault."""
    role, fault = code % 4, FAULTS[code // 4]
    extra = CUT_OFF if fault == "truncated" else 0
    table = []
    for state in range(4):
        own = [Move("D", DELETE, state)]
        if fault in ("", "truncated"):
            if role == NEXT_ROLE[state] or (state == NOTHING and role == SYSTEM):
                own.append(Move("K", extra, role))
            own.append(Move("R", REROLE + extra, NEXT_ROLE[state]))
        table.append(own)
    return table


MOVES = [moves_of(code) for code in range(16)]


def with_inserts(costs: list[float]) -> Costs:
    """Costs before a turn, if empty turns may be inserted first."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return (min(costs[NOTHING], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant)


AT_END = with_inserts([0, math.inf, math.inf, 0])


def before(code: int, after: Costs) -> Costs:
    """The least costs to end well from each state before a turn, given those after it."""
    return with_inserts([min(m.cost + after[m.state] for m in own) for own in MOVES[code]])


def tight_edits(codes: bytes) -> Iterator[Move]:
    """The cheapest edits of a conversation, the ASCII-least if several are; inserts among them."""
    block = math.isqrt(len(codes)) + 1
    checkpoints, costs = {}, AT_END
    for at in range(len(codes) - 1, -1, -1):
        if (at + 1) % block == 0:
            checkpoints[at + 1] = costs
        costs = before(codes[at], costs)
    state = NOTHING
    for start in range(0, len(codes), block):
        own = codes[start:start + block]
        table = [checkpoints.get(start + len(own), AT_END)]
        for code in reversed(own):
            table.append(before(code, table[-1]))
        for code in own:
            now = table.pop()
            while True:
                best = min((m for m in [*MOVES[code][state], Move("I", INSERT, NEXT_ROLE[state])]
                            if m.cost + (now if m.edit == "I" else table[-1])[m.state]
                            == now[state]), key=lambda m: m.edit)
                state = best.state
                yield best
                if best.edit != "I":
                    break
    while AT_END[state]:
        state = NEXT_ROLE[state]
        yield Move("I", INSERT, state)


class Conversation:
    """One conversation on its way through a task: first a code for each turn, then the turns."""

    def __init__(self):
        self.codes, self.edits, self.last_initial, self.last_turn = bytearray(), None, "", None

    def first_fault(self, fault: str, turn: tuple) -> str:
        """The fault, now that the turn before is known: copies lie next to each other."""
        same, self.last_turn = turn == self.last_turn, turn
        return "duplicate" if same and fault != "blank" else fault

    def announce(self, role: str, fault: str) -> None:
        self.codes.append(INITIALS.get(role[:1], 0) + 4 * FAULTS.index(fault))

    def edit(self, turn: int | None, role: str, text: str, fault: str) -> Iterator[tuple]:
        """A row for each edit up to this turn's own."""
        self.edits = self.edits or tight_edits(bytes(self.codes))
        initial = role[:1] or " "
        illegal = bool(self.last_initial) and self.last_initial + initial not in LEGAL_PAIRS
        self.last_initial = initial
        for move in self.edits:
            if move.edit == "I":
                yield inserted(move)
                continue
            role = NAMES[move.state] if move.edit == "R" else role
            yield turn, move.edit, fault, illegal, move.cost, role, text
            return

    def end(self) -> Iterator[tuple]:
        """Rows for what is inserted at the end."""
        return map(inserted, self.edits or ())


def inserted(move: Move) -> tuple:
    return None, "I", "", False, move.cost, NAMES[move.state], ""


def edit_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations that arrive one after the other, each without texts, then with them."""
    now, its_id, kind = None, None, None
    for batch in batches:
        rows, kind = [], batch.schema.field("conv_id").type
        for conv_id, turn, role, digest, fault, text in zip(
                *(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or its_id != conv_id:
                rows.extend((its_id, *row) for row in (now.end() if now else ()))
                now, its_id = Conversation(), conv_id
            fault = now.first_fault(fault, (text is None, turn, role, digest))
            if text is None:
                now.announce(role, fault)
            else:
                rows.extend((conv_id, *row) for row in now.edit(turn, role, text, fault))
        yield as_batch(rows, kind, EDITS)
    if now:
        yield as_batch([(its_id, *row) for row in now.end()], kind, EDITS)


def as_batch(rows: list[tuple], id_kind: pa.DataType, schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch of conv_id and the columns of a schema in SQL's notation."""
    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [("conv_id", id_kind)] + [(name, kinds[kind]) for name, kind in
                                       (column.split() for column in schema.split(","))]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in
                                       zip(columns, fields, strict=True)], [f for f, _ in fields])


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, but for copies that have the same turn number.

    A turn is blank, a duplicate of an earlier one, or truncated: it doesn't end with . ! or ?
    """
    own = turns.select("conv_id", F.col("turn").cast("long"),
                       F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text")).withColumn(
        "digest", F.unhex(F.md5("text")))
    same = ["conv_id", "role", "digest"]
    # Counted first, so that only turns that occur again are joined.
    again = own.groupBy(*[F.col(c).alias(f"{c}_") for c in same]).agg(
        F.count("*").alias("n"), F.count("turn").alias("numbered"), F.min("turn").alias("least")
    ).where("n > 1").select("*", F.expr("if(numbered = n, least, null)").alias("first"))
    marked = own.join(again, [own[c].eqNullSafe(again[f"{c}_"]) for c in same], "left")
    later = F.col("n").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first"))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    return marked.select(*own.columns, F.when(end == "", "blank").when(later, "duplicate").when(
        ~end.isin(".", "!", "?"), "truncated").otherwise("").alias("fault"))


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, conversation by conversation and in order.

    turns has conv_id, turn, role and text; other columns are left out. Turns are taken by
    number (nulls first), then by role and text. A null role or text counts as one space. Blank
    turns and repetitions of an earlier one are always deleted. A row for each edit: conv_id,
    turn (null if inserted), edit (K keep, R give another role, D delete, I insert), the turn's
    first fault, illegal (whether it may not follow the turn before it), cost, and role and
    text as they are after the edit. An empty table gives no rows.
    """
    with_text = F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text")
    rows = with_faults(turns).select("*", with_text).withColumns({
        "head": F.left("text", F.lit(40)), "text": F.when(F.col("with_text"), F.col("text"))})
    ship_package(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", "with_text", "turn", "role", "head", "digest")
            .select("conv_id", "turn", "role", "digest", "fault", "text")
            .mapInArrow(edit_stream, f"conv_id {kind}, {EDITS}"))


class Tally:
    """What is reported of one conversation, from its edits in order."""

    def __init__(self):
        self.turns = self.cost = self.illegal = 0
        self.least = self.latest = None
        self.faults = dict.fromkeys(FAULTS, 0)
        self.audit, self.digest, self.open = [], hashlib.sha256(), False

    def add(self, turn: int | None, edit: str, fault: str, illegal: bool, cost: int, role: str,
            text: str) -> None:
        if turn is not None and turn != self.latest:
            self.turns, self.latest = self.turns + 1, turn
            self.least = turn if self.least is None else self.least
        self.faults[fault] += 1
        self.cost, self.illegal = self.cost + cost, self.illegal + illegal
        self.audit.append(edit)
        if edit != "D":
            self.digest.update(f"{'\n' if self.open else ''}{role}:{text}".encode())
            self.open = True

    def row(self) -> tuple:
        gaps = self.latest - self.least + 1 - self.turns if self.turns else 0
        return (gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal,
                self.cost, "".join(self.audit), self.digest.hexdigest())


def tally_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation whose edits arrive one after the other."""
    now, its_id, kind = None, None, None
    for batch in batches:
        rows, kind = [], batch.schema.field("conv_id").type
        for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or its_id != conv_id:
                rows.extend([(its_id, *now.row())] if now else [])
                now, its_id = Tally(), conv_id
            now.add(*edit)
        yield as_batch(rows, kind, REPORT)
    if now:
        yield as_batch([(its_id, *now.row())], kind, REPORT)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text for each conversation.

    conversations has the conv_id of all that are reported; one without turns has no faults
    and an empty repair. gaps: turn numbers missing between the first and the last. audit: the
    edits' initials. repaired_sha256 covers the repaired turns, written `role:text`, a line each.
    """
    # The edits of a conversation lie together and in order in one partition, so they stream on.
    kind = turns.schema["conv_id"].dataType.simpleString()
    found = repair(turns).mapInArrow(tally_stream, f"conv_id {kind}, {REPORT}")
    empty = dict(zip([c.split()[0] for c in REPORT.split(",")], Tally().row(), strict=True))
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(v).cast(found.schema[c].dataType)).alias(c)
                                        for c, v in empty.items()])
