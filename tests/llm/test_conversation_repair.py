"""Repair of conversations against a plain search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from bourse.llm.conversation_repair import repair_turns, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, step int, conv string"


def cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edit initials of the best repair, comparing whole strings."""

    @lru_cache(maxsize=None)
    def best(i: int, last: str, inserts: int) -> tuple[float, str]:
        found = [(float("inf"), "")]
        after = "a" if last == "u" else "u"
        if i == len(rows):
            if last in ("", "a"):
                found.append((0, ""))
        else:
            role, fault = rows[i]
            add = lambda cost, edit, rest: found.append((cost + rest[0], edit + rest[1]))
            add(4, "D", best(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if role == after or (role == "s" and last == ""):
                    add(more, "K", best(i + 1, role, 0))
                add(more + 3, "R", best(i + 1, after, 0))
        if inserts < 3:
            rest = best(i, after, inserts + 1)
            found.append((3 + rest[0], "I" + rest[1]))
        return min(found)

    return best(0, "", 0)


def fault_of(text: str, role: str, seen: set) -> str | None:
    bare = text.strip(" \t\n\v\f\r")
    fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
    seen.add((role, text))
    return fault


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(5)
    texts = ["One.", "Two!", "Three?", "no end", " \n", "", "Four. ", "Fünf.\v"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    rows, want = [], {}
    for conv in range(400):
        turns = []
        for _ in range(draw.randint(1, 8) if conv else 40):
            turns.append((draw.choice([None, *range(12)]), draw.choice(roles), draw.choice([*texts, None])))
        rows += [(conv, *t, 0, "x") for t in turns]
        ordered = sorted((-1 if t is None else t, r or " ", " " if x is None else x) for t, r, x in turns)
        seen: set = set()
        coded = [(r[0], fault_of(x, r, seen)) for _, r, x in ordered]
        numbers = [t for t, _, _ in ordered if t >= 0]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        pairs = [a[0] + b[0] for a, b in zip(coded, coded[1:])]
        faults = [f for _, f in coded]
        cost, audit = cheapest(coded)
        want[conv] = (
            gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
        )
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r[0]: r for r in summarise_repairs(table).collect()}
    assert {k: tuple(r[1:8]) for k, r in got.items()} == want

    edits: dict[int, list] = {}
    for r in repair_turns(table).collect():
        edits.setdefault(r.conv_id, []).append(r)
    for conv, found in edits.items():
        found.sort(key=lambda r: r.step)
        assert "".join(r.edit for r in found) == want[conv][-1]
        kept = [r for r in found if r.new_role is not None]
        order = "".join(r.new_role[0] for r in kept)
        assert order.removeprefix("s") == "ua" * (len(order) // 2) and order != "s"
        text = "\n".join(f"{r.new_role}:{r.text}" for r in kept)
        assert hashlib.sha256(text.encode()).hexdigest() == got[conv].repaired_sha256


def test_long_conversations_and_empty_tables(spark):
    rows = [(None, i, "user", f"Line {i}.", 0, "x") for i in range(30_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = summarise_repairs(table).collect()
    assert len(got) == 1 and got[0].illegal == 29_999 and got[0].cost == 3 * 15_000
    assert got[0].audit == "KR" * 15_000
    assert summarise_repairs(table.limit(0)).count() == 0 and repair_turns(table.limit(0)).count() == 0
