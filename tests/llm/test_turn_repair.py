"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from swaplake.llm.turn_repair import audit_conversations

BLANK = re.compile(r"[ \t-\r]*\Z")
SCHEMA = "conv_id long, turn long, role string, text string"


def faults_of(rows: list[tuple]) -> list[str]:
    out, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if BLANK.match(text) else "duplicate" if (role, text) in seen
                   else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple], faults: list[str]) -> tuple[int, str, str]:
    """(cost, initials, repaired text) of the best of all edit scripts, by plain recursion."""
    allowed = re.compile(r"(s?(ua)+)?\Z")

    @cache
    def best(i: int, last: str, inserts: int) -> tuple:
        found = []
        if i == len(rows) and last in ("", "a"):
            found.append((0, "", ()))
        needed = "a" if last == "u" else "u"
        moves = []
        if inserts < 3:
            moves.append((3, "I", i, needed, {"u": "user", "a": "assistant"}[needed] + ":"))
        if i < len(rows):
            _, role, text = rows[i]
            moves.append((4, "D", i + 1, last, None))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                moves.append((3 + extra, "R", i + 1, needed, {"u": "user", "a": "assistant"}[needed] + ":" + text))
                if role[0] == needed or (role[0] == "s" and last == ""):
                    moves.append((extra, "K", i + 1, role[0], f"{role}:{text}"))
        for cost, letter, j, state, line in moves:
            rest = best(j, state, inserts + 1 if letter == "I" else 0)
            if rest:
                found.append((cost + rest[0], letter + rest[1], ((line,) if line is not None else ()) + rest[2]))
        return min(found, default=())

    cost, audit, lines = best(0, "", 0)
    assert allowed.match("".join(line[0] for line in lines))
    return cost, audit, "\n".join(lines)


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r))
    faults = faults_of(rows)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    pairs = [a[1][0] + b[1][0] for a, b in zip(rows, rows[1:], strict=False)]
    cost, audit, text = cheapest(rows, faults)
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())


# Conversations made up for this test.
@pytest.mark.parametrize("chunk_turns", [1 << 16, 4, 1])
def test_repairs_equal_a_search_over_all_edits(spark, chunk_turns):
    draw = random.Random(chunk_turns)
    talks = {}
    for conv in range(60):
        size = draw.choice([1, 2, 5, 9, 14])
        talks[conv] = [(draw.choice([None, *range(size)]) if conv % 3 else i,
                        draw.choice(["user", "assistant"] if conv % 2 else ["user", "assistant", "system", " "]),
                        draw.choice([f"Number {i}.", f"Number {i}!\n", "Same?", "cut", " \n", ""]))
                       for i in range(size)]
    talks[99] = [(i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(40)]
    rows = [(conv, *row) for conv, talk in talks.items() for row in talk]
    draw.shuffle(rows)
    found = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3),
                                                       chunk_turns).collect()}
    assert len(found) == len(talks)
    for conv, talk in talks.items():
        r = found[conv]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                r.repaired_sha256) == expected(talk), conv


def test_nulls_and_no_rows(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (None, 1, "user", "Lost.")]
    found = audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.conv_id, r.gaps, r.blank, r.cost, r.audit) for r in found] == [(1, 0, 1, 7, "DKI")]
    assert audit_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
