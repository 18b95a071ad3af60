"""Cheapest repair of conversations whose turns don't follow the order of roles.

A conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant. The turns are read by a bottom-up
parser for this grammar that follows all repairs at once: a turn may be kept,
deleted or given another role, and turns may be inserted. The stacks of all
repairs share their tails, and of those with an equal top only the cheapest
goes on (at equal cost, the one whose edits come first in the alphabet).

Conversations lie in order in range partitions. One that a partition border or
its length divides is parsed part by part from every possible top of the
stack, and the parts are then chained; so no task reads a whole long
conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.shared import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
_BLANKS = " \t\n\v\f\r"
_LEGAL = {"su", "ua", "au"}
# Tops of the parser's stack: nothing, a system turn, an open user turn, finished pairs.
_START, _SYSTEM, _USER, _PAIRS = range(4)
_SHIFTS = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_PAIRS, "u"): _USER}
_BOTTOM = (_START, None)
_ENTRIES = [_BOTTOM, *((top, _BOTTOM) for top in (_SYSTEM, _USER, _PAIRS))]
_NAMES = {"u": "user", "a": "assistant"}


def _shift(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role``; None if the grammar has no such turn here.

    An assistant turn completes a pair, which joins the pairs before it.
    """
    top, below = stack
    if (top, role) == (_USER, "a"):
        return _PAIRS, below[1] if below[0] == _PAIRS else below
    return (_SHIFTS[top, role], stack) if (top, role) in _SHIFTS else None


class Repairs:
    """The cheapest repair for each top of the stack, turn by turn."""

    def __init__(self, stack: tuple = _BOTTOM):
        self.tops = {stack[0]: (0, "", stack)}
        self._insert()

    @staticmethod
    def _offer(tops: dict, stack: tuple | None, cost: int, audit: str) -> bool:
        if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, audit)):
            return False
        tops[stack[0]] = cost, audit, stack
        return True

    def _insert(self) -> None:
        waiting = list(self.tops.values())
        while waiting:
            cost, audit, stack = waiting.pop()
            for role in _NAMES:
                longer = _shift(stack, role)
                if self._offer(self.tops, longer, cost + INSERT, audit + "I"):
                    waiting.append(self.tops[longer[0]])

    def read(self, role: str, copies: int, usable: bool, truncated: bool) -> None:
        """One turn and its further ``copies``, which can only be deleted; so must the first unless it is ``usable``."""
        tops: dict = {}
        more = "D" * (copies - 1)
        for cost, audit, stack in self.tops.values():
            cost += DELETE * (copies - 1)
            self._offer(tops, stack, cost + DELETE, audit + "D" + more)
            if usable:
                cost += TRUNCATED * truncated
                self._offer(tops, _shift(stack, role), cost + KEEP, audit + "K" + more)
                for other in _NAMES:
                    self._offer(tops, _shift(stack, other), cost + REROLE, audit + "R" + more)
        self.tops = tops
        self._insert()


def _edited(turns: list[dict], copies: list[int], top: int, audit: str) -> list[dict]:
    """The turns after the edits of ``audit``, read from a stack with the given top."""
    stack, at, result = _ENTRIES[top], 0, []

    def new_role() -> str:
        return "a" if stack[0] == _USER else "u"

    for turn, count in zip([*turns, None], [*copies, 0], strict=True):
        while audit[at:at + 1] == "I":
            result.append({"role": _NAMES[new_role()], "text": ""})
            stack, at = _shift(stack, new_role()), at + 1
        if turn and audit[at] != "D":
            role = turn["role"][:1] if audit[at] == "K" else new_role()
            result.append({"role": turn["role"] if audit[at] == "K" else _NAMES[role], "text": turn["text"]})
            stack = _shift(stack, role)
        at += count
    return result


class _Part:
    """Consecutive turns of a conversation: their faults and, from each entry, the cheapest way to each top."""

    def __init__(self, entries: Iterable[int]):
        self.ways = {entry: Repairs(_ENTRIES[entry]) for entry in entries}
        self.turns: list[dict] = []
        self.copies: list[int] = []
        self.size = self.blank = self.duplicate = self.truncated = self.illegal = self.gaps = 0
        self.first_role = self.last_role = self.first_turn = self.last_turn = None

    def add(self, turn: int | None, role: str, text: str, copies: int, is_first: bool) -> None:
        letter = role[:1]
        end = text.strip(_BLANKS)[-1:]
        usable, truncated = bool(end) and is_first, end not in (".", "!", "?")
        for repairs in self.ways.values():
            repairs.read(letter, copies, usable, truncated)
        self.blank += 0 if end else copies
        self.duplicate += copies - is_first if end else 0
        self.truncated += usable and truncated
        self.illegal += copies - 1 + (self.last_role is not None and self.last_role + letter not in _LEGAL)
        self.gaps += turn - self.last_turn - 1 if self.last_turn is not None and turn != self.last_turn else 0
        if turn is not None:
            self.first_turn, self.last_turn = turn if self.first_turn is None else self.first_turn, turn
        self.first_role, self.last_role = letter if self.first_role is None else self.first_role, letter
        self.turns.append({"role": role, "text": text})
        self.copies.append(copies)
        self.size += len(text) + 64

    def row(self, conversation: object, part: int, whole: bool) -> dict:
        row = {"conversation": conversation, "part": part, "whole": whole, "turns": self.turns} | {
            name: getattr(self, name) for name in ("blank", "duplicate", "truncated", "illegal", "gaps")}
        if whole:
            tops = self.ways[_START].tops
            cost, audit, _ = min(tops[top] for top in (_START, _PAIRS) if top in tops)
            return row | {"turns": _edited(self.turns, self.copies, _START, audit), "cost": cost, "audit": audit}
        ways = [{"entry": entry, "exit": top, "cost": cost, "audit": audit} for entry, repairs in self.ways.items()
                for top, (cost, audit, _) in repairs.tops.items()]
        return row | {"copies": self.copies, "ways": ways} | {
            name: getattr(self, name) for name in ("first_role", "last_role", "first_turn", "last_turn")}


_TURNS = "turns array<struct<role string, text string>>"
_COUNTS = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, gaps bigint, cost bigint, audit string"


def _parse(most_turns: int, most_text: int, schema: pa.Schema):
    """Cuts a partition's sorted turns into parts; conversations in one part between two others are repaired at once."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        part, conversation, bordered, rows = None, None, True, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                fresh = part is None or row[0] != conversation
                if fresh or len(part.turns) >= most_turns or part.size >= most_text:
                    if part is not None:
                        rows.append(part.row(conversation, number, fresh and not bordered))
                        number += 1
                    # Turns of the partition's first conversation may lie before it.
                    bordered = part is None or not fresh
                    part = _Part(range(4) if bordered else [_START])
                conversation = row[0]
                part.add(*row[1:])
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
        if part is not None:
            yield pa.RecordBatch.from_pylist([part.row(conversation, number, False)], schema)

    return parse


def _chain(parts: pa.Table) -> pa.Table:
    """The way through all parts of one conversation that costs least, and the faults at their borders."""
    parts = parts.sort_by("part").to_pylist()
    best: dict[int, tuple] = {_START: (0, "", None)}
    for part in parts:
        reached: dict[int, tuple] = {}
        for way in part["ways"]:
            if way["entry"] in best:
                cost, audit, path = best[way["entry"]]
                found = cost + way["cost"], audit + way["audit"], (path, way)
                if way["exit"] not in reached or found[:2] < reached[way["exit"]][:2]:
                    reached[way["exit"]] = found
        shared = len(commonprefix([audit for _, audit, _ in reached.values()]))  # no longer tells them apart
        best = {top: (cost, audit[shared:], path) for top, (cost, audit, path) in reached.items()}
    path = min((best[top] for top in (_START, _PAIRS) if top in best), key=lambda b: b[:2])[2]
    chosen = []
    while path:
        path, way = path
        chosen.append(way)
    results, role, turn = [], None, None
    for part, way in zip(parts, reversed(chosen), strict=True):
        illegal = role is not None and role + part["first_role"] not in _LEGAL
        gap = part["first_turn"] - turn - 1 if turn is not None and part["first_turn"] not in (None, turn) else 0
        results.append({"part": part["part"], "entry": way["entry"], "cost": way["cost"], "audit": way["audit"],
                        "border_illegal": int(illegal), "border_gaps": gap})
        role, turn = part["last_role"], turn if part["last_turn"] is None else part["last_turn"]
    return pa.Table.from_pylist(results, _CHAINED)


_CHAINED = pa.schema([("part", pa.int64()), ("entry", pa.int32()), ("cost", pa.int64()), ("audit", pa.string()),
                      ("border_illegal", pa.int64()), ("border_gaps", pa.int64())])


def _edit(turns: pa.Array, copies: pa.Array, entry: pa.Array, audit: pa.Array) -> pa.Array:
    rows = zip(turns.to_pylist(), copies.to_pylist(), entry.to_pylist(), audit.to_pylist(), strict=True)
    return pa.array([_edited(*row) for row in rows], turns.type)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         most_turns: int = 1000, most_text: int = 1 << 20) -> DataFrame:
    """Repaired conversations: ``conversation``, ``part``, ``whole``, ``turns``, counts of faults, ``cost`` and ``audit``.

    ``turns`` holds roles and texts after the repair. ``audit`` has a letter for
    each edit: K keeps a turn, R gives it another role, D deletes it, I inserts
    one without text. Blank turns and those that repeat an earlier one of their
    conversation are always deleted; one that does not end in ``.``, ``!`` or
    ``?`` costs extra if it stays. Each turn counts for its first fault of
    ``blank``, ``duplicate`` and ``truncated``; ``illegal`` counts neighbours
    whose roles can't follow each other, ``gaps`` the turn numbers left out.

    Most conversations are one row (``whole``). Long ones, and those that lay
    across two tasks, are several; ``part`` gives their order, and numbers and
    letters of the parts add up. Turns with equal numbers (NULL comes first)
    go by role and text. A NULL role or text counts as empty, and rows without
    a conversation id belong together. Other columns are ignored.
    """
    rows = turns.select(F.struct(F.col(conversation).alias("id")).alias("c"), F.struct(F.col(turn).cast("bigint").alias("n")).alias("t"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Copies of a turn become one row, and the first of equal turns is found by digests, however many there are.
    rows = rows.withColumn("digest", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    distinct = rows.groupBy("c", "t", "digest").agg(F.first("role").alias("role"), F.first("text").alias("text"), F.count("*").alias("copies"))
    first = rows.groupBy("c", "digest").agg(F.min("t").alias("t")).withColumn("is_first", F.lit(True))
    marked = distinct.join(first, ["c", "t", "digest"], "left").select(
        F.col("c.id").alias("conversation"), F.col("t.n").alias("turn"), "role", "text", "copies", F.coalesce("is_first", F.lit(False)).alias("is_first"))
    in_order = (marked.repartitionByRange("conversation", "turn", "role", F.left("text", F.lit(100)))
                .sortWithinPartitions("conversation", "turn", "role", "text"))
    key = in_order.schema["conversation"].dataType.simpleString()
    kind = (f"conversation {key}, part bigint, whole boolean, {_TURNS}, {_COUNTS}, copies array<bigint>, "
            "ways array<struct<entry int, exit int, cost bigint, audit string>>, "
            "first_role string, last_role string, first_turn bigint, last_turn bigint")
    empty = turns.sparkSession.createDataFrame([], kind)
    parsed = stored(in_order.mapInArrow(_parse(most_turns, most_text, empty.toArrow().schema), kind))
    divided = parsed.where(~F.col("whole"))
    chained = (divided.select("conversation", "part", "ways", "first_role", "last_role", "first_turn", "last_turn").groupBy("conversation")
               .applyInArrow(_chain, "part bigint, entry int, cost bigint, audit string, border_illegal bigint, border_gaps bigint"))
    _edit.__annotations__ = dict.fromkeys(("turns", "copies", "entry", "audit", "return"), pa.Array)
    edited = F.arrow_udf(_edit, _TURNS.removeprefix("turns "))("turns", "copies", "entry", "audit")
    joined = divided.drop("cost", "audit").join(chained, "part").select(
        "conversation", "part", "whole", edited.alias("turns"), "blank", "duplicate", "truncated",
        (F.col("illegal") + F.col("border_illegal")).alias("illegal"), (F.col("gaps") + F.col("border_gaps")).alias("gaps"), "cost", "audit")
    return parsed.where("whole").select(joined.columns).unionByName(joined)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: its faults, cost and audit, and ``sha256`` of the transcript.

    The transcript has a line ``role:text`` for each turn. Parts are hashed one
    after another, so that no transcript is held as a whole.
    """
    names = ("blank", "duplicate", "truncated", "illegal", "gaps", "cost")
    kind = f"conversation {repaired.schema['conversation'].dataType.simpleString()}, {_COUNTS}, sha256 string"
    schema = repaired.sparkSession.createDataFrame([], kind).toArrow().schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row, hashed, audit, empty = None, sha256(), [], True

        def closed() -> dict:
            return open_row | {"audit": "".join(audit), "sha256": hashed.hexdigest()}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if open_row is None or row["conversation"] != open_row["conversation"]:
                    if open_row is not None:
                        done.append(closed())
                    open_row, hashed, audit, empty = {"conversation": row["conversation"]} | dict.fromkeys(names, 0), sha256(), [], True
                for name in names:
                    open_row[name] += row[name]
                audit.append(row["audit"])
                lines = "\n".join(f"{t['role']}:{t['text']}" for t in row["turns"])
                if row["turns"]:
                    hashed.update((lines if empty else "\n" + lines).encode())
                    empty = False
            yield pa.RecordBatch.from_pylist(done, schema)
        if open_row is not None:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    divided = repaired.where(~F.col("whole")).repartition("conversation").sortWithinPartitions("conversation", "part")
    return repaired.where("whole").mapInArrow(digest, kind).unionByName(divided.mapInArrow(digest, kind))
