"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  Damage shows as
faults of single rows (blank, said before, cut off) and as roles out of order.

Only the roles and faults of a conversation decide its cheapest repair, so each
is reduced to a signature of one letter a row, and equal signatures are solved
once.  Signatures with the same end share more than that: what it costs to go
on from a row depends only on the rows after it.  Sorted from their last letter
on, they form an automaton whose nodes are their different ends.  A task walks
it depth first, works out each node once for every state of the grammar, and
holds only the nodes of the signature at hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.contents import text_key

SPACES = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")

#: States of the grammar: nothing yet, after a system, a user and an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a user or assistant turn that is put into each state.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_REROLE, _DELETE, _INSERT, _TRUNCATED = 1, 2, 5, 5

#: For each state: the cost to go, the edit to make and the state after it.
Node = tuple[tuple[int, str, int], ...]


def _with_inserts(found: list[tuple[int, str, int]]) -> Node:
    """The node once turns may also be put in before its first row."""
    for _ in found:
        for state, after in enumerate(_NEXT):
            found[state] = min(found[state], (found[after][0] + _INSERT, "I", after))
    return tuple(found)


_NEVER = 1 << 60
LAST: Node = _with_inserts([(0, "", _START), (_NEVER, "", _SYSTEM), (_NEVER, "", _USER), (0, "", _ASSISTANT)])


def node_before(letter: str, node: Node) -> Node:
    """The node of a signature's end that starts with ``letter`` and goes on with ``node``.

    No two edits of a row have the same initial, so the initial alone settles
    ties between equally cheap repairs.
    """
    found = []
    for state, after in enumerate(_NEXT):
        edits = [(node[state][0] + _DELETE, "D", state)]
        if letter != "-":
            extra = _TRUNCATED * letter.isupper()
            edits.append((node[after][0] + _REROLE + extra, "R", after))
            kept = _KEPT.get((state, letter.lower()))
            if kept is not None:
                edits.append((node[kept][0] + extra, "K", kept))
        found.append(min(edits))
    return _with_inserts(found)


def trace_edits(nodes: list[Node]) -> str:
    """The initials of the cheapest edits; ``nodes[i]`` is the node of the last ``i`` rows."""
    edits, at, state = [], len(nodes) - 1, _START
    while True:
        _, edit, after = nodes[at][state]
        if not edit:
            return "".join(edits)
        edits.append(edit)
        state = after
        at -= edit != "I"


def solve_signatures(signatures: DataFrame) -> DataFrame:
    """``signature``, ``cost`` and ``audit`` of every different ``signature``."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, before = [LAST], ""
        for batch in batches:
            costs, audits = [], []
            for ending in batch["ending"].to_pylist():
                shared = 0
                while shared < min(len(before), len(ending)) and before[shared] == ending[shared]:
                    shared += 1
                del nodes[shared + 1 :]
                for letter in ending[shared:]:
                    nodes.append(node_before(letter, nodes[-1]))
                before = ending
                costs.append(nodes[-1][_START][0])
                audits.append(trace_edits(nodes))
            yield pa.RecordBatch.from_arrays(
                [batch["signature"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                names=["signature", "cost", "audit"],
            )

    distinct = signatures.select("signature").distinct().withColumn("ending", F.reverse("signature"))
    ordered = distinct.repartitionByRange("ending").sortWithinPartitions("ending")
    return ordered.mapInArrow(walk, "signature string, cost long, audit string")


def _typed_rows(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(x), F.lit(" ")) for x in (role_col, text_col))
    return turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text")
    )


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_key")]


def survey_conversations(rows: DataFrame) -> DataFrame:
    """Faults and the ``signature`` of each conversation, read row by row in order."""
    last = F.substring(F.rtrim(F.col("text"), F.lit(SPACES)), -1, 1)
    fault = F.when(F.col("last") == "", "b").when(F.col("again") > 1, "d").when(~F.col("last").isin(*ENDS), "t")
    said = Window.partitionBy("conv_id", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    marked = (
        rows.select("conv_id", "turn", "role", text_key(F.col("text")).alias("text_key"), last.alias("last"))
        .withColumn("again", F.row_number().over(said))
        .withColumn("fault", fault.otherwise(""))
    )
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", *_order(), "again")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, found, state = None, [], None

        def ended() -> pa.RecordBatch:
            columns = [pa.array([x[i] for x in found], pa.int64()) for i in range(1, 6)]
            arrays = [pa.array([x[0] for x in found], kind), *columns, pa.array([x[6] for x in found], pa.string())]
            return pa.RecordBatch.from_arrays(arrays, names=["conv_id", *numbers, "signature"])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, turn, role, fault in zip(*(batch[x].to_pylist() for x in ("conv_id", "turn", "role", "fault")), strict=True):
                if state is None or state.conv != conv:
                    if state is not None:
                        found.append(state.row())
                    state = _Survey(conv)
                state.add(turn, role, fault)
            if found:
                yield ended()
                found = []
        if state is not None:
            found = [state.row()]
            yield ended()

    id_type = rows.schema["conv_id"].dataType.simpleString()
    fields = ", ".join(f"{x} long" for x in numbers)
    return ordered.select("conv_id", "turn", "role", "fault").mapInArrow(read, f"conv_id {id_type}, {fields}, signature string")


class _Survey:
    """What is known of a conversation after some of its rows."""

    def __init__(self, conv):
        self.conv, self.first, self.last, self.turns = conv, None, None, 0
        self.faults, self.illegal, self.before, self.letters = {"b": 0, "d": 0, "t": 0, "": 0}, 0, None, []

    def add(self, turn: int | None, role: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        self.faults[fault] += 1
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        self.letters.append("-" if fault in ("b", "d") else letter.upper() if fault == "t" else letter)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *(self.faults[x] for x in "bdt"), self.illegal, "".join(self.letters))


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``turns``.

    ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` (rows by their first fault), ``illegal`` (neighbours whose
    roles may not follow each other), ``cost`` and ``audit``.

    Rows are taken by turn, those without a turn first, and rows of one turn by
    role and digest of the text.  A null role or text counts as one space, and a
    null conversation id is an id of its own.  ``audit`` has one letter an edit:
    K keeps a row (0), R makes it a user or assistant turn (1), D deletes it (2;
    blank and repeated rows have to go), I inserts an empty turn (5).  A row that
    is cut off and stays costs 5 more.  Of equally cheap repairs the one whose
    letters come first in the alphabet is chosen.
    """
    surveyed = survey_conversations(_typed_rows(turns, conv_col, turn_col, role_col, text_col))
    return surveyed.join(solve_signatures(surveyed), "signature").drop("signature")


def repaired_turns(
    turns: DataFrame,
    repairs: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of all turns after their ``repairs``.

    Rows come in order, and those of a conversation in one partition.
    """
    rows = _typed_rows(turns, conv_col, turn_col, role_col, text_col).withColumn("text_key", text_key(F.col("text")))
    nothing = [F.lit(None).cast(x.dataType).alias(x.name) for x in rows.schema if x.name != "conv_id"]
    first = repairs.select("conv_id", *nothing, "audit")
    ordered = (
        rows.withColumn("audit", F.lit(None).cast("string"))
        .union(first)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    )

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, place, kind = None, "", 0, _START, 0, None
        out: list[tuple] = []

        def put_in() -> None:
            nonlocal at, state, place
            while audit[at : at + 1] == "I":
                at, state, place = at + 1, _NEXT[state], place + 1
                out.append((conv, place, _ROLES[state], ""))

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            columns = (batch[x].to_pylist() for x in ("conv_id", "role", "text", "audit"))
            for conv, role, text, new_audit in zip(*columns, strict=True):
                if new_audit is not None:
                    audit, at, state, place = new_audit, 0, _START, 0
                else:
                    letter, at = audit[at], at + 1
                    if letter != "D":
                        state = _KEPT[state, role[:1]] if letter == "K" else _NEXT[state]
                        place += 1
                        out.append((conv, place, role if letter == "K" else _ROLES[state], text))
                put_in()
            columns = zip(*out, strict=True) if out else [[]] * 4
            kinds = (kind, pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), k) for x, k in zip(columns, kinds, strict=True)], names=["conv_id", "place", "role", "text"]
            )
            out = []

    id_type = rows.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(
        edit, f"conv_id {id_type}, place long, role string, text string"
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its lines ``role:text``, for the result of :func:`repaired_turns`.

    Texts are read one after the other, so a conversation of any length fits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, kind = None, None, None
        for batch in batches:
            kind, found = batch.schema.field("conv_id").type, []
            for conv_id, place, role, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if place == 1:
                    if digest is not None:
                        found.append((conv, digest.hexdigest()))
                    conv, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _digest_rows(found, kind)
        if digest is not None:
            yield _digest_rows([(conv, digest.hexdigest())], kind)

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(read, f"conv_id {id_type}, sha256 string")


def _digest_rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[0] for x in found], kind), pa.array([x[1] for x in found], pa.string())], names=["conv_id", "sha256"]
    )
