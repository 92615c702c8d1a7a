"""Repair of damaged conversations at the least cost, by Knuth's lightest derivations.

A repaired conversation is an optional system turn followed by pairs of a user and an
assistant turn.  An item (rows that remain, role of the last repaired turn) stands for the
cheapest way to repair these rows; its weight is the pair (cost, initials of the edits).
Every edit deduces an item from another, and never makes it lighter, so the lightest item
on the agenda is final.  Items of one row need only those of the row behind it: the rows
stream by, last one first, and no conversation has to fit into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Costs of the edits: keep, give another role, delete, insert. Keeping a truncated turn costs more.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
SPACES = " \t\n\v\f\r"

# The last repaired turn: none yet, system, user or assistant; which initials may follow
# it, and which role a changed or inserted turn takes.
LAST = "^sua"
MAY_FOLLOW = {"^": "su", "s": "u", "u": "a", "a": "u"}
NEXT = {"^": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

Items = tuple[tuple[int, int], ...]
# Behind the last row: what must still be inserted after each kind of last turn, then its
# cost and its rank in the order of edit initials.
CLOSING = {"^": "", "s": "II", "u": "I", "a": ""}
END: Items = tuple((COSTS["I"] * len(CLOSING[last]), len(CLOSING[last])) for last in LAST)


@lru_cache(maxsize=None)
def deduce(behind: Items, initial: str, fault: str | None) -> tuple[Items, str]:
    """The items of a row from those of the row behind it, and the edits that each one takes.

    An item is its cost above the cheapest one and the rank of its edit initials among
    the four.  Few combinations exist, so the cache answers nearly all rows.
    """
    agenda: list[tuple[int, str, int, str]] = []
    for last in LAST:
        cost, rank = behind[LAST.index(last)]
        heappush(agenda, (cost + COSTS["D"], "D", rank, last))
        if fault in ("blank", "duplicate"):
            continue
        extra = TRUNCATED if fault == "truncated" else 0
        for edit, role in [("R", NEXT[last])] + [("K", initial)] * (initial in MAY_FOLLOW[last]):
            cost, rank = behind[LAST.index(role)]
            heappush(agenda, (cost + extra + COSTS[edit], edit, rank, last))
    final: dict[str, tuple[int, str, int]] = {}
    while len(final) < len(LAST):
        cost, edits, rank, role = heappop(agenda)
        if role not in final:
            final[role] = cost, edits, rank
            for last in LAST:
                if NEXT[last] == role:
                    heappush(agenda, (cost + COSTS["I"], "I" + edits, rank, last))
    least = min(cost for cost, _, _ in final.values())
    order = sorted({(edits, rank) for _, edits, rank in final.values()})
    items = tuple((final[last][0] - least, order.index(final[last][1:])) for last in LAST)
    return items, ",".join(final[last][1] for last in LAST)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each row, last one first, the edits to take after each kind of last turn."""
    current, items = object(), END
    for batch in batches:
        edits = []
        for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "fault"))):
            if conv != current:
                current, items = conv, END
            initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
            items, choice = deduce(items, initial, fault)
            edits.append(choice)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.string())], names=[*batch.schema.names, "edits"])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the planned edits from the first row on."""
    names = ["conv", "step", "edit", "fault", "turn", "role", "text", "new_role"]
    schema = None
    current, last, step = None, None, 0

    def inserted(edits: str) -> Iterator[tuple]:
        nonlocal last, step
        for _ in edits:
            last, step = NEXT[last], step + 1
            yield current, step, "I", None, None, None, "", ROLES[last]

    for batch in batches:
        if schema is None:
            kinds = {"step": pa.int64(), "edit": pa.string(), "new_role": pa.string()}
            schema = pa.schema([(n, kinds[n] if n in kinds else batch.schema.field(n).type) for n in names])
        out = []
        for conv, turn, role, text, fault, edits in zip(
            *(batch.column(c).to_pylist() for c in ("conv", "turn", "role", "text", "fault", "edits"))
        ):
            if last is None or conv != current:
                out.extend(inserted(CLOSING[last]) if last else ())
                current, last, step = conv, "^", 0
            edits = edits.split(",")[LAST.index(last)]
            out.extend(inserted(edits[:-1]))
            edit, new_role, step = edits[-1], None, step + 1
            if edit == "K":
                last, new_role = role[0], role
            elif edit == "R":
                last = NEXT[last]
                new_role = ROLES[last]
            out.append((conv, step, edit, fault, turn, role, text, new_role))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)] if out else [pa.array([], t) for t in schema.types], schema=schema)
    if last and CLOSING[last]:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*inserted(CLOSING[last])), schema.types)], schema=schema)


def _planned(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The rows with their faults and planned edits, each conversation in order within one partition."""
    rows = turns.select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"),
    )
    order = ["turn", "role", "text"]
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn")) > 1
    written = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(written == "", "blank").when(earlier, "duplicate")
        .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    rows = rows.repartition("conv").withColumn("fault", fault)
    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    passed = ", ".join(f"{n} {k}" for n, k in kind.items())
    planned = rows.sortWithinPartitions("conv", *[F.desc(c) for c in order]).mapInArrow(_plan, f"{passed}, edits string")
    return planned.sortWithinPartitions("conv", *order)


def repair_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The cheapest edits that give every conversation its proper order of roles.

    Returns the edits of each conversation, numbered by ``step``: ``edit`` is K (kept), R (another role), D
    (deleted) or I (inserted, with an empty text), ``fault`` is the row's first fault (``blank``, ``duplicate``:
    role and text occur earlier, ``truncated``: no closing punctuation), then come the row's turn, role and text,
    and ``new_role``, which is null for deleted rows.  The rows with a new role are the repaired conversation.

    Blank and duplicate rows are always deleted.  Of equally cheap repairs, the one whose edit initials come first
    in ASCII order is taken.  Rows are taken by turn, missing turns first, and equal turns by role and text; a
    repeated row is a duplicate.  A missing role or text counts as one space.  Rows without an id form one
    conversation.  Texts of any length and conversations of any number of turns stream through; other columns are
    ignored, and an empty table gives an empty result.
    """
    planned = _planned(turns, id_col, turn_col, role_col, text_col)
    conv, turn = (planned.schema[c].dataType.simpleString() for c in ("conv", "turn"))
    edits = "step long, edit string, fault string"
    repairs = planned.mapInArrow(_apply, f"conv {conv}, {edits}, turn {turn}, role string, text string, new_role string")
    return repairs.withColumnRenamed("conv", id_col)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its edits in order."""
    names = ["conv", *COUNTS, "audit", "repaired_sha256"]
    conv, tally, kind = None, None, None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

    for batch in batches:
        kind, done = batch.schema.field("conv").type, []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if tally is None or row[0] != conv:
                if tally is not None:
                    done.append((conv, *tally.result()))
                conv, tally = row[0], _Tally()
            tally.add(*row[2:])
        if done:
            yield rows(done)
    if tally is not None:
        yield rows([(conv, *tally.result())])


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class _Tally:
    """Running counts, edit initials and text digest of one conversation."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(COUNTS, 0)
        self.turn: int | None = None
        self.before: str | None = None
        self.audit = bytearray()
        self.digest = hashlib.sha256()
        self.joint = b""

    def add(self, edit: str, fault: str | None, turn: int | None, role: str | None, text: str, new_role: str | None) -> None:
        self.audit += edit.encode()
        self.counts["cost"] += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if fault:
            self.counts[fault] += 1
        if edit != "I":
            if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.before = role[:1]
            if turn is not None:
                # Turns come in order, so those missing between two neighbours add up to all gaps.
                self.counts["gaps"] += 0 if self.turn is None else max(0, turn - self.turn - 1)
                self.turn = turn
        if new_role is not None:
            self.digest.update(self.joint + f"{new_role}:{text}".encode())
            self.joint = b"\n"

    def result(self) -> tuple:
        return *self.counts.values(), self.audit.decode(), self.digest.hexdigest()


def summarise_repairs(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults, cost and outcome of the repair of every conversation, one row for each.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbouring rows whose
    roles may not follow each other, and ``blank``, ``duplicate`` and ``truncated`` the rows by their first fault.
    ``audit`` holds the initials of the edits and ``repaired_sha256`` the digest of the repaired conversation as
    lines of ``role:text``.  Odd rows are treated as in ``repair_turns``.  A digest needs its bytes in order, so
    the edits of a conversation pass one task, as a stream.
    """
    planned = _planned(turns, id_col, turn_col, role_col, text_col)
    kind = planned.schema["conv"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = planned.mapInArrow(lambda batches: _summaries(_apply(batches)), f"conv {kind}, {counts}, audit string, repaired_sha256 string")
    return found.withColumnRenamed("conv", id_col)
