"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is a system turn or none, followed by pairs of a user's and an
assistant's turn. Every turn is kept, given another role or deleted, and empty turns can be
inserted; the cheapest such edits are found by dynamic programming over the turns. Edits
that begin alike share their beginning: each edit is a node that points to the one before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftwell.session import materialise

# Costs of edits. A turn that was cut off costs more wherever it stays.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# Initials of the roles that may follow a turn ("" is the start), the one to give or insert last.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
GOOD_PAIRS = {"su", "ua", "au"}

MODULUS = (1 << 61) - 1
BASE = 1_000_003

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
AUDIT = pa.schema([(name, pa.int64()) for name in ("conv_id", *COUNTS)] + [("audit", pa.string())])
TURN = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64())] + [(name, pa.string()) for name in ("role", "text", "edit")]
)
DIGEST = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


class Edit:
    """The last of a row of edits: K(eep), R(erole), D(elete) or I(nsert)."""

    __slots__ = ("ancestors", "digest", "kind", "length")

    def __init__(self, before: Edit | None, kind: str):
        self.kind = kind
        if before is None:
            self.length, self.digest, self.ancestors = 0, 0, []
            return
        self.length = before.length + 1
        self.digest = (before.digest * BASE + ord(kind)) % MODULUS
        # The edits 1, 2, 4, ... before this one.
        self.ancestors = [before]
        while len(self.ancestors[-1].ancestors) >= len(self.ancestors):
            self.ancestors.append(self.ancestors[-1].ancestors[len(self.ancestors) - 1])

    def at(self, length: int) -> Edit:
        """The first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def spell(self) -> str:
        kinds, node = [], self
        while node.length:
            kinds.append(node.kind)
            node = node.ancestors[0]
        return "".join(reversed(kinds))


def same(a: Edit, b: Edit) -> bool:
    """Whether two rows of edits are equal; equal digests are verified."""
    return a is b or (a.digest == b.digest and a.length == b.length and a.spell() == b.spell())


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the initials of ``a`` sort before those of ``b``: finds their longest common prefix."""
    length = min(a.length, b.length)
    x, y = a.at(length), b.at(length)
    if same(x, y):
        return a.length < b.length
    step = len(x.ancestors) - 1
    while step >= 0:
        if step < len(x.ancestors) and not same(x.ancestors[step], y.ancestors[step]):
            x, y = x.ancestors[step], y.ancestors[step]
        step -= 1
    return x.kind < y.kind


class Repair:
    """The cheapest edits of the turns seen so far, for each role that the last turn may have."""

    def __init__(self):
        self.best: dict[str, tuple[int, Edit]] = {"": (0, Edit(None, ""))}
        self.insert()

    @staticmethod
    def offer(best: dict[str, tuple[int, Edit]], role: str, cost: int, before: Edit, kind: str) -> None:
        held = best.get(role)
        if held and held[0] < cost:
            return
        edit = Edit(before, kind)
        if held is None or cost < held[0] or comes_first(edit, held[1]):
            best[role] = cost, edit

    def insert(self) -> None:
        """Two turns at most are worth inserting at one place."""
        for _ in range(2):
            for role, (cost, edit) in list(self.best.items()):
                self.offer(self.best, FOLLOW[role][-1], cost + INSERT, edit, "I")

    def add(self, initial: str, useless: bool, cut_off: bool) -> None:
        """Go on over a turn; a useless one has to be deleted."""
        after: dict[str, tuple[int, Edit]] = {}
        stay = CUT_OFF if cut_off else 0
        for role, (cost, edit) in self.best.items():
            self.offer(after, role, cost + DELETE, edit, "D")
            if not useless:
                if initial and initial in FOLLOW[role]:
                    self.offer(after, initial, cost + stay, edit, "K")
                self.offer(after, FOLLOW[role][-1], cost + REROLE + stay, edit, "R")
        self.best = after
        self.insert()

    def result(self) -> tuple[int, str]:
        """Cost and initials of the cheapest edits that end after an answer, or with no turns."""
        ends = [self.best[role] for role in ("", "a") if role in self.best]
        least = min(cost for cost, _ in ends)
        edits = [edit for cost, edit in ends if cost == least]
        return least, (edits[0] if len(edits) == 1 or comes_first(*edits) else edits[1]).spell()


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def in_batches(found: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size, however long their texts are."""
    held, size = [], 0
    for row in found:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == 10_000 or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Audits of conversations from sorted (conv_id, turn, initial, content, blank, cut_off)."""
    for conv_id, turns in groupby(rows(batches), itemgetter(0)):
        repair, seen, last = Repair(), set(), None
        blanks = duplicates = cuts = illegal = distinct = 0
        first_turn = last_turn = None
        for _, turn, initial, content, blank, cut_off in turns:
            if turn is not None and turn != last_turn:
                first_turn, last_turn = turn if first_turn is None else first_turn, turn
                distinct += 1
            duplicate = not blank and content in seen
            cut_off = cut_off and not blank and not duplicate
            seen.add(content)
            blanks, duplicates, cuts = blanks + blank, duplicates + duplicate, cuts + cut_off
            illegal += last is not None and last + initial not in GOOD_PAIRS
            last = initial
            repair.add(initial, blank or duplicate, cut_off)
        gaps = last_turn - first_turn + 1 - distinct if distinct else 0
        yield conv_id, gaps, blanks, duplicates, cuts, illegal, *repair.result()


def repaired_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Repaired turns from sorted (conv_id, audit, role, text), where the audit comes before the turns."""
    for conv_id, group in groupby(rows(batches), itemgetter(0)):
        _, edits, _, _ = next(group)
        place, last = 0, ""
        for edit in edits:
            role, text = (None, "") if edit == "I" else next(group)[2:]
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES[FOLLOW[last][-1]]
            yield conv_id, place, role, text, edit
            place, last = place + 1, role[0]


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """SHA-256 of each conversation's lines of role and text."""
    for conv_id, turns in groupby(rows(batches), itemgetter(0)):
        total = hashlib.sha256()
        for number, (_, role, text) in enumerate(turns):
            total.update(f"{chr(10) if number else ''}{role}:{text}".encode())
        yield conv_id, total.hexdigest()


def map_rows(df: DataFrame, find, schema: pa.Schema) -> DataFrame:
    """``df`` through ``find``, which takes the batches of a partition and gives rows."""
    return df.mapInArrow(lambda batches: in_batches(find(batches), schema), from_arrow_schema(schema))


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with what orders them: by turn, nulls first, then by role and text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        # Turns of one number are told apart by their first characters, then by a digest.
        F.left(text, F.lit(32)).alias("opening"),
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("content"),
    )


ORDER = ("turn", "role", "opening", "content")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong in each conversation of ``turns`` (conv_id, turn, role, text), and how to repair it.

    Returns for each conv_id:

    - gaps: numbers missing between its first and last turn;
    - blank, duplicate, truncated: turns without a word, with a role and text seen earlier, or
      that don't end in a full stop, exclamation or question mark; the first that holds counts;
    - illegal: neighbours whose roles don't follow each other;
    - cost and audit: the cheapest edits, as initials in order; of equally cheap ones the first in
      ASCII order.

    A null role fits nowhere, and a null text is blank. A null turn comes first and leaves no gap.
    Turns of one number are ordered by role and text, so repeated rows follow each other and count
    as duplicates. Null conv_ids are one conversation. An empty table gives an empty result. Other
    columns are ignored.

    Texts stay where they are: the edits depend on roles, digests and flags alone. A
    conversation's turns pass one task in a stream, since each edit depends on those before.
    """
    ink = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    narrow = in_order(turns).select(
        "conv_id", *ORDER,
        F.left("role", F.lit(1)).alias("initial"),
        (ink == "").alias("blank"),
        (~F.right(ink, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
    )
    narrow = (
        narrow.repartition("conv_id")
        .sortWithinPartitions("conv_id", *ORDER)
        .select("conv_id", "turn", "initial", "content", "blank", "cut_off")
    )
    return map_rows(narrow, audits, AUDIT)


def repair_conversations(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns that are left, or were inserted, after the edits of ``audited`` on ``turns``.

    Returns conv_id, place (from 0), role, text and edit. A conversation's rows follow each other
    in order. ``audited`` comes from :func:`audit_conversations` over the same turns.
    """
    ordered = in_order(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *ORDER, "text")
    together = (
        ordered.unionByName(audited.select("conv_id", "audit"), allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
        .select("conv_id", "audit", "role", "text")
    )
    return map_rows(together, repaired_turns, TURN)


def audited_with_digests(turns: DataFrame) -> DataFrame:
    """Audits of ``turns`` with a digest of each repaired conversation."""
    audited = materialise(audit_conversations(turns))
    repaired = repair_conversations(turns, audited).select("conv_id", "role", "text")
    hashed = map_rows(repaired, digests, DIGEST)
    found = F.coalesce(hashed.repaired_sha256, F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return audited.join(hashed, audited.conv_id.eqNullSafe(hashed.conv_id), "left").select(audited["*"], found)
