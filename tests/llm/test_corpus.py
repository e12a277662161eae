"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftwell.llm import identifiers, lines, minhash, mixing, packing, sharding, toxicity, vectors
from siftwell.llm.graph import components

WORDS = [f"word{n}" for n in range(3000)]


def text(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, copies, near copies, repeated rows and clashing column names."""
    near = text(1).split()
    near[60] = "changed"
    rows = [
        (1, text(1), "a"), (2, text(1), "a"), (3, " ".join(near), "b"), (4, text(4), None), (4, text(4), None),
        (5, None, "b"), (6, "", "a"), (None, text(7), "c"), (8, text(8, 20_000), "c"), (9, "two words", "a"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return table.withColumns({c: F.lit(0) for c in ("size", "shard", "key", "score", "features", "class_id")})


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_packing_keeps_every_id_once(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, packing.read_ranks(), block_tokens=5000).collect()
    found = sorted((p.doc_id or 0, p.doc_tokens, p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces)
    rows = [(r.doc_id or 0, reference.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect()]
    assert sum(len(ids) for *_, ids in found) == sum(len(ids) for _, ids in rows)
    for doc_id, ids in rows:
        mine = [(start, part) for d, n, start, part in found if d == doc_id and n == len(ids)]
        assert {i for start, part in mine for i in range(start, start + len(part))} == set(range(len(ids)))
        assert all(ids[start : start + len(part)] == part for start, part in mine)
    lengths: dict[int, int] = {}
    for p in pieces:
        lengths[p.sequence_id] = lengths.get(p.sequence_id, 0) + p.length
    assert all(n <= 2048 and (n == 2048 or n & (n - 1) == 0) for n in lengths.values())
    assert packing.pack_documents(nothing, packing.read_ranks()).count() == 0


def test_shards_hold_every_row_once(docs, nothing):
    rows = sharding.shard_documents(docs, shards=3).collect()
    assert sorted(r.size for r in rows) == sorted(len((r.text or "").encode()) + 1 for r in docs.collect())
    assert {r.text_crc32 for r in rows} == {zlib.crc32((r.text or "").encode()) for r in docs.collect()}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(nothing).count() == 0


def test_mix_meets_capped_targets(spark, nothing):
    rows = [(n, " ".join(["x"] * (1 + n % 7)), "ab"[n % 10 == 0]) for n in range(600)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 9.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(table, weights).collect()
    size = {s: sum(r.size for r in mixed if r.document.source == s) for s in "ab"}
    taken = {s: sum(r.size * r.repeats for r in mixed if r.document.source == s) for s in "ab"}
    assert taken["b"] == 3 * size["b"]
    assert abs(taken["a"] - (size["a"] + size["b"] - taken["b"])) <= 1
    assert max(r.repeats for r in mixed) <= 3
    assert mixing.mix_sources(nothing, mixing.cycled_weights(nothing)).count() == 0


def test_near_duplicates(docs, nothing):
    found = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, None: None, 8: 8, 9: 9}
    kept = minhash.without_duplicates(docs)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 8, 9]
    assert kept.columns == docs.columns
    assert minhash.near_duplicates(nothing).count() == 0


def test_banded_distance_equals_the_full_one(spark):
    chance = random.Random(3)
    pairs = [tuple("".join(chance.choices("abé", k=chance.randint(1, 9))) for _ in range(2)) for _ in range(1500)]
    table = spark.createDataFrame(pairs, "a string, b string").filter("abs(char_length(a) - char_length(b)) <= 2")
    distance = lines.banded_distance(F.col("a"), F.col("b"), 2)
    wrong = table.filter((F.levenshtein("a", "b") <= 2) != (distance <= 2))
    assert wrong.count() == 0


def test_repeated_lines(spark, docs, nothing):
    line = "a line that is long enough to have near copies"
    rows = [(1, f"{line}\nown text of the first one"), (2, f"{line.replace('near', 'neat')}\nown text of number two"), (3, line[2:])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = lines.repeated_lines(table)
    assert {r.doc_id: [tuple(x) for x in r.repeats] for r in found.collect()} == {2: [(0, 1)], 3: [(0, 1)]}
    left = {r.doc_id: r.text for r in lines.without_repeats(table, found).collect()}
    assert left == {1: rows[0][1], 2: "own text of number two"}
    assert lines.without_repeats(docs, lines.repeated_lines(docs)).columns == docs.columns
    assert lines.repeated_lines(nothing).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    chance = random.Random(11)

    def edit(line: str) -> str:
        at = chance.randrange(len(line))
        return line[:at] + chance.choice(["", "é", "xy"]) + line[at + chance.randint(0, 1) :]

    first = ["".join(chance.choices("ab cd", k=chance.randint(28, 45))) for _ in range(40)]
    pool = first + [edit(line) for line in first] + [edit(edit(line)) for line in first] + ["}", "ok", " ", "", "\r", "a short line"]
    texts = [chance.choices(pool, k=4) for _ in range(60)]
    table = spark.createDataFrame([(n, "\n".join(part)) for n, part in enumerate(texts)], "doc_id long, text string")

    places = [(n, at, line) for n, part in enumerate(texts) for at, line in enumerate(part) if line.strip()]
    different = spark.createDataFrame([(line,) for line in {line for *_, line in places}], "line string")
    long = "char_length(a.line) >= 30 and char_length(b.line) >= 30"
    near = different.alias("a").join(different.alias("b"), F.expr(f"{long} and levenshtein(a.line, b.line) <= 2")).toDF("a", "b")
    group = {line: {line} for *_, line in places}
    for a, b in near.collect():
        if group[a] is not group[b]:
            group[a] |= group[b]
            for line in group[b]:
                group[line] = group[a]
    kept, expected = {}, {}
    for n, at, line in places:
        if id(group[line]) in kept:
            expected.setdefault(n, []).append((at, kept[id(group[line])]))
        else:
            kept[id(group[line])] = n
    found = {r.doc_id: [tuple(x) for x in r.repeats] for r in lines.repeated_lines(table).collect()}
    assert found == expected


def test_identifiers_by_rule_and_context(spark, docs, nothing):
    # Made-up phone numbers; every fifth lacks its country code.
    numbers = [f"{'+1 555 ' if n % 5 else '555-'}{100 + n}-{2000 + n}" for n in range(100)]
    table = spark.createDataFrame([(n, f"please call me {x} soon") for n, x in enumerate(numbers)], "doc_id long, text string")
    found = identifiers.find_identifiers(table).collect()
    assert sum(len(r.by_rule) for r in found) == 80
    assert sum(len(r.by_context) for r in found) == 20
    assert identifiers.rule_spans("é a1@b.c_x@y.z 999.1.1.1 1.2.3.4") == [("email", 2, 8), ("email", 8, 14), ("ip", 25, 32)]
    assert identifiers.find_identifiers(docs).count() == docs.count()
    assert identifiers.find_identifiers(nothing).count() == 0


def test_rules_equal_their_patterns():
    chance = random.Random(12)
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            doubled = [sum(divmod(2 * d, 10)) if at % 2 else d for at, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    # Made-up strings of the characters that the rules turn on.
    for alphabet, n in (("ab1@.-+ (é", 20_000), ("0123456789- ", 5_000), ("0125. +", 10_000)):
        for _ in range(n):
            written = "".join(chance.choices(alphabet, k=chance.randint(0, 40)))
            expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, written) if holds(k, m[0])]
            assert identifiers.rule_spans(written) == expected, written


def test_lengths_of_unknown_identifiers_are_parameters(spark):
    # Made-up phone numbers, and a made-up membership number of 90 digits.
    numbers = [f"+1 555 {100 + n} {2000 + n}" for n in range(20)] + ["7" * 90]
    table = spark.createDataFrame([(n, f"please call me {x} soon") for n, x in enumerate(numbers)], "doc_id long, text string")
    assert sum(len(r.by_context) for r in identifiers.find_identifiers(table).collect()) == 0
    assert sum(len(r.by_context) for r in identifiers.find_identifiers(table, longest=100).collect()) == 1


def test_grouped_numbers_by_context(spark):
    # Made-up phone numbers; every fifth is a national one, written in groups.
    national = ["030 123 45 {}", "(017) 555-77{}", "030/555 12 {}", "0171 (555) 12{}"]
    numbers = [national[n // 5 % 4].format(10 + n // 5) if n % 5 == 0 else f"+1 555 {100 + n} {2000 + n}" for n in range(100)]
    table = spark.createDataFrame([(n, f"please call me {x}, thanks") for n, x in enumerate(numbers)], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.by_context] for r in identifiers.find_identifiers(table).collect()}
    assert all(found[n] == ([(15, 15 + len(x))] if n % 5 == 0 else []) for n, x in enumerate(numbers))
    for written, parts in [
        ("0301234567 0307654321", ["0301234567", "0307654321"]),
        ("(see 030 123 45 67)", ["030 123 45 67"]),
        ("(5551234) or 1) 555-1234", ["5551234", "555-1234"]),
        ("555-1234 8am 030 123 (45)", ["555-1234", "030 123 (45)"]),
    ]:
        assert [written[s:e] for s, e in identifiers.unknown_spans(written, [], 6, 64)] == parts


def test_toxicity_separates_held_out_texts(spark, docs, nothing):
    # Made-up labels: toxic texts hold an insult.
    rows = [(n, text(n, 40) + (" you idiot" if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.filter("doc_id >= 300"), table.filter("doc_id < 300")).collect()
    assert all((r.score >= 0.5) == bool(r.document.toxic) for r in scored)
    assert all(r.score == 0 for r in toxicity.score_toxicity(docs, table.limit(0)).collect())
    assert toxicity.score_toxicity(nothing, table).count() == 0


@pytest.fixture(scope="module")
def embeddings(spark):
    chance = np.random.default_rng(5)
    values = chance.normal(size=(300, 24))
    values[:120] = values[0] + 0.15 * chance.normal(size=(120, 24))
    values[7] = values[8]
    rows = [(n, v.tolist()) for n, v in enumerate(values)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24)]
    return values, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_near_vectors_equal_brute_force(embeddings):
    values, table = embeddings
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    for tile_rows in (16, 4096):
        found = {r.vec_id: r for r in vectors.link_near(table, tile_rows=tile_rows).collect()}
        assert [found[n].n_links for n in range(300)] == (linked.sum(axis=1) - 1).tolist()
        assert all(found[n].n_links == 0 and found[n].kept for n in range(900, 904))


def test_best_matches_equal_brute_force(embeddings):
    values, table = embeddings
    whole = np.floor(values * 64).astype(int)
    found = vectors.search_top(table, F.col("vec_id") % 20 == 0, k=5, query_block=8, row_block=50).collect()
    scores = whole @ whole.T
    for query in range(0, 300, 20):
        best = sorted((-scores[query, n], n) for n in range(300) if n != query)
        ranked = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [(-r.score, r.vec_id) for r in ranked] == best[:5]


def test_components(spark):
    links = [(n, n + 1) for n in range(50)] + [(100, 101), (7, 7), (None, 3)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: 0 for n in range(51)} | {100: 100, 101: 100}
