"""Conversations whose turns follow the grammar of roles, by the cheapest edits.

Messages can be kept, given another role or deleted, and empty ones inserted, each at a cost.  A
generalised LR parser follows all edits at once: where two lead to the same top of the stack, only
the cheaper one goes on, and of equally cheap ones that whose list of edits comes first.  So only a
few paths are ever open, and edits on which all of them agree are passed on while the conversation
is still being read.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.columns import BLANKS
from playlens.llm.components import join_counted
from playlens.llm.role_grammar import COMPLETE, STEPS
from playlens.session import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What it costs to leave a truncated message in.
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}

_EDITS = "conv_id bigint, turn bigint, given_role string, fault string, edit string, cost int, role string, text string"
_REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
           "repaired_sha256 string")


def _advance(paths: dict, initial: str, fault: str | None) -> dict:
    """Open paths after one more message: top of the stack to (cost, edits)."""
    after: dict = {}

    def offer(top: int | None, cost: int, edits: str) -> None:
        if top is not None and (top not in after or (cost, edits) < after[top]):
            after[top] = (cost, edits)

    left_in = TRUNCATED_COST if fault == "truncated" else 0
    for top, (cost, edits) in paths.items():
        offer(top, cost + COSTS[DELETE], edits + DELETE)
        if fault in (None, "truncated"):
            offer(STEPS.get((top, initial)), cost + COSTS[KEEP] + left_in, edits + KEEP)
            for role in ROLES:
                offer(STEPS.get((top, role)), cost + COSTS[REROLE] + left_in, edits + REROLE)
    return _with_inserts(after)


def _with_inserts(paths: dict) -> dict:
    """``paths`` and those that insert messages after them."""
    waiting = list(paths)
    while waiting:
        top = waiting.pop()
        cost, edits = paths[top]
        for role in ROLES:
            to, way = STEPS.get((top, role)), (cost + COSTS[INSERT], edits + INSERT)
            if to is not None and (to not in paths or way < paths[to]):
                paths[to] = way
                waiting.append(to)
    return paths


class _Conversation:
    """A conversation being read; ``top`` is where the edits already passed on have led."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.paths = _with_inserts({0: (0, "")})
        self.top = 0

    def settled(self, ended: bool) -> str:
        """Edits that no later message can change; they are taken off the open paths."""
        if ended:
            return min(way for top, way in self.paths.items() if top in COMPLETE)[1]
        edits = os.path.commonprefix([edits for _, edits in self.paths.values()])
        self.paths = {top: (cost, way[len(edits):]) for top, (cost, way) in self.paths.items()}
        return edits

    def new_role(self, edit: str, initial: str) -> str | None:
        """The role that ``edit`` gives a message, if any; no place allows more than one."""
        if edit == DELETE:
            return None
        role = initial if edit == KEEP else next(r for r in ROLES if (self.top, r) in STEPS)
        self.top = STEPS[self.top, role]
        return None if edit == KEEP else ROLES[role]


def _edit_rows(rows: pa.Table, settled: list[tuple[_Conversation, str]]) -> pa.RecordBatch:
    """One row for each of the ``settled`` edits, which cover the first of ``rows`` in order."""
    initials, faults = rows["initial"].to_pylist(), rows["fault"].to_pylist()
    row, names, taken, edits, costs, roles = 0, [], [], [], [], []
    for conversation, ways in settled:
        for edit in ways:
            inserted = edit == INSERT
            left_in = edit in (KEEP, REROLE) and faults[row] == "truncated"
            names.append(conversation.conv_id)
            taken.append(None if inserted else row)
            edits.append(edit)
            costs.append(COSTS[edit] + TRUNCATED_COST * left_in)
            roles.append(conversation.new_role(edit, "" if inserted else initials[row]))
            row += not inserted
    own = rows.select(["turn", "role", "fault", "text"]).combine_chunks().take(pa.array(taken, pa.int64())).combine_chunks()
    turn, given, fault, text = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in own.columns)
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.int64()), turn, given, fault, pa.array(edits, pa.string()), pa.array(costs, pa.int32()),
         pc.coalesce(pa.array(roles, pa.string()), given), text.fill_null("")],
        ["conv_id", "turn", "given_role", "fault", "edit", "cost", "role", "text"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of conversations whose messages come together and in order.

    Only messages whose edit is still open are held from one batch to the next.
    """
    reading, last, held = None, None, None
    for batch in batches:
        settled, faults = [], []
        for conv_id, initial, fault, digest in zip(*(batch[c].to_pylist() for c in ("conv_id", "initial", "fault", "digest"))):
            if reading is None or conv_id != reading.conv_id:
                if reading is not None:
                    settled.append((reading, reading.settled(True)))
                reading, last = _Conversation(conv_id), None
            if fault != "blank" and digest == last:
                fault = "duplicate"
            last = digest
            faults.append(fault)
            reading.paths = _advance(reading.paths, initial, fault)
        if reading is None:
            continue
        settled.append((reading, reading.settled(False)))
        new = pa.table({"turn": batch["turn"], "initial": batch["initial"], "role": batch["role"], "text": batch["text"],
                        "fault": pa.array(faults, pa.string())})
        rows = new if held is None else pa.concat_tables([held, new])
        yield _edit_rows(rows, settled)
        held = rows.slice(sum(len(ways) - ways.count(INSERT) for _, ways in settled))
    if reading is not None:
        yield _edit_rows(held, [(reading, reading.settled(True))])


def repair(table: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``table`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row an edit, a conversation's together and in order: what was given (``turn``,
    ``given_role``, ``fault``; null for an inserted message), the ``edit`` and its ``cost``, and the
    ``role`` and ``text`` that it leads to.  All rows but the deleted ones are the repaired
    conversation.

    Messages are taken by turn, null first, then role and text.  A message is ``blank``, else a
    ``duplicate`` (of role and text) of an earlier one, else ``truncated`` if it does not end in
    ``.``, ``!`` or ``?``; blank ones and duplicates are always deleted.  A role is known by its first
    letter.  A null role or text counts as one space.  Rows without a conversation are one of their
    own.  An empty table gives an empty result; other columns are not looked at.  A conversation is
    read as a stream by one task, so its length is not bounded by memory.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    messages = table.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    said = ("conv_id", "role", "text")
    messages = messages.withColumn("same", F.struct(F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b")))
    place = F.struct(F.col("turn").isNotNull().alias("set"), "turn")
    repeated = stored(messages.select("same", place.alias("place")).groupBy("same").agg(F.min("place").alias("first"), F.count("place").alias("n"))
                      .where("n > 1").drop("n"), "repeated-messages")
    last = F.right(F.rtrim(F.col("text"), F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", "blank").when(place > F.col("first"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    ordered = (join_counted(messages, repeated, "same", "left")
               .select("conv_id", "turn", "role", "text", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"), F.col("same.a").alias("digest"))
               .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))
    return ordered.mapInArrow(_edited, _EDITS)


class _Report:
    """Figures of one conversation, from its edits in order."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.audit, self.digest, self.started = conv_id, [], hashlib.sha256(), False
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.turn = self.initial = None
        self.turns = self.illegal = self.cost = 0

    def add(self, turn: int | None, given: str | None, fault: str | None, edit: str, cost: int, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.started else ''}{role}:{text}".encode())
            self.started = True
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if self.initial is not None and self.initial + given[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = given[:1]
        if turn is not None:
            self.turns += turn != self.turn
            self.first, self.turn = turn if self.first is None else self.first, turn

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _REPORT.split(", ")]

    def send(reports: list[_Report]) -> pa.RecordBatch:
        columns = list(zip(*(r.row() for r in reports))) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i > 6 else pa.int64()) for i, c in enumerate(columns)], names)

    open_one = None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if open_one is None or conv_id != open_one.conv_id:
                done += [] if open_one is None else [open_one]
                open_one = _Report(conv_id)
            open_one.add(*edit)
        yield send(done)
    if open_one is not None:
        yield send([open_one])


def repair_report(table: DataFrame) -> DataFrame:
    """Per conversation of ``table`` the faults found and the edits made by ``repair``.

    ``gaps`` counts turns missing between the first and last, ``illegal`` neighbours whose roles may
    not follow each other, ``audit`` lists the edits' letters, and ``repaired_sha256`` is the digest of
    the repaired conversation as lines of ``role:text``.
    """
    return repair(table).mapInArrow(_reported, _REPORT)
