"""Repair conversations so that an optional system turn is followed by user and assistant turns in pairs.

A conversation's turns stream through one task in order. After each turn, the
cheapest ways to have repaired the conversation so far are known, one for each
kind of turn that it may end with; each way is a few bytes of back pointers a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

#: What a repaired conversation may go on with, by what it ends with: nothing, system, user or assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLE = {"u": "user", "a": "assistant"}
#: Costs of edits, and of leaving a turn that breaks off.
RETELL, DELETE, INSERT, BROKEN = 2, 3, 2, 1

_SPACES = " \t\n\v\f\r"
#: Back pointers of a giant conversation go to disk beyond this many bytes.
_HELD = 1 << 24

REPORT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _inserts(end: int) -> Iterator[tuple[int, str]]:
    """Up to two turns inserted after ``end``: the new end and the roles."""
    roles = ""
    while True:
        yield end, roles
        if len(roles) == 2:
            return
        role = "a" if end == 2 else "u"
        end, roles = NEXT[end][role], roles + role


@lru_cache(maxsize=1 << 16)
def advance(ways: tuple, initial: str, fault: str) -> tuple[int, tuple, tuple]:
    """Take one more turn.

    ``ways`` has for each end its cost above the cheapest one and its rank in
    alphabetical order, or None. Returns what the cheapest cost rises by, the new
    ways and how each came about: earlier end, inserted roles, edit, role.
    """
    best: list = [None] * 4
    for old, way in enumerate(ways):
        if way is None:
            continue
        for end, roles in _inserts(old):
            edits = [("D", end, DELETE, "")]
            if fault not in ("blank", "duplicate"):
                extra = BROKEN if fault == "truncated" else 0
                edits += [("K", NEXT[end][initial], extra, "")] if initial in NEXT[end] else []
                role = "a" if end == 2 else "u"
                edits.append(("R", NEXT[end][role], RETELL + extra, role))
            for edit, new, cost, role in edits:
                found = (way[0] + INSERT * len(roles) + cost, way[1], "I" * len(roles) + edit), (old, roles, edit, role)
                if best[new] is None or found[0] < best[new][0]:
                    best[new] = found
    least = min(b[0][0] for b in best if b)
    ranks = sorted(b[0][1:] for b in best if b)
    new_ways = tuple(b and (b[0][0] - least, ranks.index(b[0][1:])) for b in best)
    return least, new_ways, tuple(b and b[1] for b in best)


class Conversation:
    """Repairs one conversation, a turn at a time, in bounded memory."""

    def __init__(self) -> None:
        self.ways: tuple = ((0, 0), None, None, None)
        self.cost = 0
        self.texts: list = [hashlib.sha256(), None, None, None]  # of the repaired turns so far, by end
        self.steps: dict[tuple, int] = {}
        self.pointers = SpooledTemporaryFile(_HELD)
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.before: str | None = None

    def _extended(self, text, end: int, roles: str, turn: str | None):
        """The digest with inserted turns and then ``turn`` after what ended with ``end``."""
        turns = [f"{ROLE[r]}:" for r in roles] + ([turn] if turn is not None else [])
        if not turns:
            return text
        text = text.copy()
        text.update((("\n" if end else "") + "\n".join(turns)).encode())
        return text

    def add(self, role: str, text: str, repeated: bool) -> None:
        said = text.rstrip(_SPACES)
        fault = "blank" if not said else "duplicate" if repeated else "" if said[-1] in ".!?" else "truncated"
        initial = role[:1]
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = initial
        rise, self.ways, step = advance(self.ways, initial, fault)
        self.cost += rise
        self.texts = [
            s and self._extended(self.texts[s[0]], s[0], s[1], None if s[2] == "D" else f"{ROLE.get(s[3], role)}:{text}") for s in step
        ]
        self.pointers.write(self.steps.setdefault(step, len(self.steps)).to_bytes(2))

    def _edits(self, end: int) -> str:
        """Follow the back pointers from the last turn to the first."""
        steps, edits = list(self.steps), []
        at = self.pointers.tell()
        while at:
            size = min(at, 1 << 16)
            at -= size
            self.pointers.seek(at)
            block = self.pointers.read(size)
            for i in range(size - 2, -2, -2):
                end, roles, edit, _ = steps[int.from_bytes(block[i : i + 2])][end]
                edits.append(edit + "I" * len(roles))
        return "".join(edits)[::-1]

    def report(self) -> tuple:
        """The values of ``REPORT``."""
        finals = [
            (way[0] + INSERT * len(roles), way[1], len(roles), old, roles)
            for old, way in enumerate(self.ways) if way for end, roles in _inserts(old) if end in COMPLETE
        ]
        extra, _, _, old, roles = min(finals)
        digest = self._extended(self.texts[old], old, roles, None).hexdigest()
        with self.pointers:
            return *self.counts.values(), self.cost + extra, self._edits(old) + "I" * len(roles), digest


def repair_plans(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation an optional system turn and pairs of user and assistant turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns go in order of ``turn``, nulls first, then by role and text.
    Null roles and texts count as one space. A role counts by its first letter.

    Each turn has at most one fault: ``blank`` without any word, ``duplicate`` if
    role and text came before, ``truncated`` without a closing mark. Edits are D
    (delete, 3; blank and duplicate turns must go), I (insert an empty user or
    assistant turn, 2), K (keep, 0) and R (give another role, 2); a truncated
    turn that stays adds 1. Of equally cheap edits the first by alphabet count.

    Returns ``conv_id``, the numbers of each fault, ``illegal`` (neighbouring
    turns that can't follow one another), ``cost``, ``audit`` (the edits in order)
    and ``repaired_sha256`` (of ``role:text`` lines). An empty table gives an
    empty result.

    One exchange brings a conversation's turns together; both sorts can spill. A
    giant conversation keeps two bytes a turn, beyond 16 MB on the task's own disk.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    same = W.partitionBy("conv_id", "role", F.xxhash64("text"), "text").orderBy("turn")
    marked = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    ordered = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")
    kind = rows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(c.split()[0] for c in REPORT.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 5 + [pa.string()] * 2

        def reports(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), [id_type, *types])], names)

        current, at = None, None
        for batch in batches:
            done = []
            for conv, role, text, repeated in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if current is None or conv != at:
                    if current is not None:
                        done.append((at, *current.report()))
                    current, at = Conversation(), conv
                current.add(role, text, repeated)
            if done:
                yield reports(done, batch.column(0).type)
            id_type = batch.column(0).type
        if current is not None:
            yield reports([(at, *current.report())], id_type)

    return ordered.select("conv_id", "role", "text", "repeated").mapInArrow(run, f"conv_id {kind}, {REPORT}")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations of ``turns`` as the ``plans`` that ``repair_plans`` made for them say.

    Returns ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit`` for each
    turn that is left. Edits and turns meet by conversation and place, so the
    turns of a giant conversation are dealt out to many tasks.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("said_by"), F.coalesce("text", space).alias("text"))
    placed = rows.withColumn("row", F.row_number().over(W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said_by", "text")))
    steps = plans.where("audit <> ''").select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit <> ''")
    so_far = W.partitionBy("conv_id").orderBy("step").rowsBetween(W.unboundedPreceding, 0)
    steps = steps.select(
        "conv_id", "edit",
        F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(so_far)).cast("int").alias("row"),
        (F.count_if(F.col("edit") != "D").over(so_far) - 1).alias("place"),
    )
    said = placed.select(F.col("conv_id").alias("of"), F.col("row").alias("said_at"), "said_by", "text")
    left = steps.where("edit <> 'D'").join(said, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("said_at")), "left")
    opening = F.max((F.col("place") == 0) & (F.col("edit") == "K") & F.startswith("said_by", F.lit("s"))).over(W.partitionBy("conv_id"))
    given = F.when((F.col("place") - opening.cast("int")) % 2 == 0, "user").otherwise("assistant")
    return left.select(
        "conv_id", "place", F.when(F.col("edit") == "K", F.col("said_by")).otherwise(given).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )
