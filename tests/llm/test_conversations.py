"""Repair of conversations against trying all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from pyspark.sql import functions as F

from siftwell.llm import conversations
from siftwell.llm.conversations import Edit, audit_conversations, comes_first, repair_conversations


def expected(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cheapest edits of (role, text), least in ASCII order, and the repaired text, by trying all."""
    seen, judged = set(), []
    for role, text in turns:
        ink = text.strip(" \t\n\v\f\r")
        judged.append((role, text, not ink or (role, text) in seen, 0 if ink.endswith((".", "!", "?")) else 3))
        seen.add((role, text))

    @cache
    def best(at: int, roles: str, inserted: int) -> tuple[int, str, tuple]:
        """The cheapest way to go on from turn ``at``, when the last two initials are ``roles``."""
        ways = []
        if at == len(judged) and re.fullmatch("|.*ua", roles):
            ways.append((0, "", ()))
        steps = [("I", 3, role, "", 0) for role in ("user", "assistant") if inserted < 3]
        if at < len(judged):
            role, text, useless, cut = judged[at]
            steps.append(("D", 4, None, None, 1))
            if not useless:
                steps += [("K", cut, role, text, 1)] + [("R", 3 + cut, new, text, 1) for new in ("user", "assistant")]
        for kind, cost, role, text, taken in steps:
            after = roles if role is None else (roles + role[:1])[-2:] if role else "?"
            if role is not None and after not in ("s", "u", "su", "ua", "au"):
                continue
            rest = best(at + taken, after, 0 if taken else inserted + 1)
            if rest:
                line = () if role is None else (f"{role}:{text}",)
                ways.append((cost + rest[0], kind + rest[1], line + rest[2]))
        return min(ways, default=None)

    cost, audit, lines = best(0, "", 0)
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_cost_least(spark):
    chance = random.Random(3)
    texts = ["Yes.", "No!", "cut", "", " \t", "Why?", "so. ", "é"]
    talks = {
        n: [(chance.choice(["user", "assistant", "system", "user", "assistant", "other", ""]), chance.choice(texts)) for _ in range(n % 9)]
        for n in range(400)
    }
    rows = [(n, place, *turn) for n, turns in talks.items() for place, turn in enumerate(turns)]
    chance.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = {row.conv_id: row for row in conversations.audited_with_digests(table).collect()}
    assert set(found) == {n for n, turns in talks.items() if turns}
    for n, row in found.items():
        assert (row.cost, row.audit, row.repaired_sha256) == expected(talks[n]), talks[n]


def test_counts_of_faults(spark):
    rows = [
        (1, None, "user", "Hi.", 0), (1, 2, "user", "Hi.", 0), (1, 2, "user", "Hi.", 0), (1, 5, "assistant", "cut", 0),
        (1, 7, None, None, 0), (2, 3, "system", "Only this.", 0), (None, 0, "user", "x " * 50_000 + ".", 0),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit long")
    audited = audit_conversations(table)
    found = {row.conv_id: row for row in audited.collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (3, 1, 2, 1, 3)
    assert (one.cost, one.audit) == (15, "KDDKD")
    # An instruction alone is deleted, which costs less than two answers.
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 4, "D")
    assert found[None].audit == "KI"
    repaired = repair_conversations(table, audited).filter("conv_id = 1").orderBy("place").collect()
    assert [(row.place, row.role, row.text, row.edit) for row in repaired] == [(0, "user", "Hi.", "K"), (1, "assistant", "cut", "K")]
    assert audit_conversations(table.limit(0)).count() == 0
    assert conversations.audited_with_digests(table.filter(F.lit(False))).count() == 0


def test_rows_of_edits_sort_by_their_initials():
    chance = random.Random(5)
    nodes = [Edit(None, "")]
    for _ in range(400):
        nodes.append(Edit(chance.choice(nodes[-6:]), chance.choice("DK")))
    for _ in range(2000):
        a, b = chance.choice(nodes), chance.choice(nodes)
        assert comes_first(a, b) == (a.spell() < b.spell())


def test_equal_digests_are_verified(monkeypatch):
    monkeypatch.setattr(conversations, "MODULUS", 3)
    test_rows_of_edits_sort_by_their_initials()
