"""Conversation repair against trying every list of edits.  All turns are made up for the test."""

import hashlib
import random
import re

import pytest

from playlens.llm.conversation_repair import repair, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string, edit string"
ALLOWED = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, faults):
    """(cost, audit, repaired lines) of the best of all lists of edits with up to two inserts."""
    best = None

    def extend(at, cost, audit, initials, lines, inserts):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(rows) and ALLOWED.fullmatch(initials) and (best is None or (cost, audit) < best[:2]):
            best = (cost, audit, lines)
        if inserts:
            for r, role in ROLES.items():
                extend(at, cost + 5, audit + "I", initials + r, [*lines, f"{role}:"], inserts - 1)
        if at == len(rows):
            return
        _, role, text = rows[at]
        extend(at + 1, cost + 2, audit + "D", initials, lines, inserts)
        if faults[at] in (None, "truncated"):
            more = 5 if faults[at] else 0
            extend(at + 1, cost + more, audit + "K", initials + role[:1], [*lines, f"{role}:{text}"], inserts)
            for r, other in ROLES.items():
                extend(at + 1, cost + more + 1, audit + "R", initials + r, [*lines, f"{other}:{text}"], inserts)

    extend(0, 0, "", "", [], 2)
    return best


def expected(rows):
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    faults = faults_of(rows)
    cost, audit, lines = cheapest(rows, faults)
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("batch", ["10000", "3"])
def test_repair_is_the_cheapest(spark, batch):
    draw = random.Random(8)
    talks = {0: [(None, None, None)], 1: [(1, "user", "Hi."), (1, "user", "Hi."), (2, None, "Yes.")], 2: [(5, "tool", "x.")]}
    for conv in range(3, 150):
        talks[conv] = [(draw.choice([None, *range(6)]), draw.choice(["user", "assistant", "assistant", "system", "tool"]),
                        draw.choice(["", " \n", "One.", "Two!", "Thr", "Four? ", "Five"])) for _ in range(draw.randint(1, 6))]
    rows = [(conv, *m, "x", "y") for conv, talk in talks.items() for m in talk]
    draw.shuffle(rows)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {conv: expected(talk) for conv, talk in talks.items()}


def test_long_conversation_and_empty_table(spark):
    rows = [(None, t, ("user", "assistant")[t % 2], f"Line {t}{'é' * (2_000_000 * (t == 7))}.", None, None) for t in range(20_000)]
    edits = repair(spark.createDataFrame(rows, SCHEMA))
    assert edits.where("edit = 'K' AND role = given_role AND conv_id IS NULL").count() == 20_000
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
