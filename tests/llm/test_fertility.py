"""Quality measures against plain counting, and bands against labelled quality."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from siftwell.llm import fertility
from siftwell.llm.packing import read_ranks


def slow_counts(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
    inside = {at + step for at, window in enumerate(windows) if windows.count(window) > 1 for step in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    again = sum(line in lines[:at] for at, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def measured(table):
    return fertility.measure_texts(table, read_ranks(), fertility.read_characters())


def test_counts_equal_plain_counting(spark):
    chance = random.Random(2)
    parts = ["a", "b", "é", " ", "ü#", "\n", " ", "\t", "a b a b a b", "|", "\n\n", "日本", "\u0085", "x\n", "𝕏"]
    texts = ["".join(chance.choices([*parts, " "], k=chance.randrange(60))) for _ in range(300)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "null lang", "0 size", "0 n_words")
    for row in measured(table).collect():
        assert tuple(row[name] for name in fertility.COUNTS[:5]) == slow_counts(texts[row.doc_id] or ""), texts[row.doc_id]


def test_fallback_is_what_the_vocabulary_writes_as_bytes(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["plain words", "a\n\tb", "日本㍿", "‱ ﬁ 🙂​", "é́   x"]
    table = spark.createDataFrame([(n, text, "en") for n, text in enumerate(texts)], "doc_id long, text string, lang string")
    for row in measured(table).collect():
        text = texts[row.doc_id]
        fallback = sum(model.is_byte(piece) for piece in model.encode(text))
        assert row.fallback_share == pytest.approx(fallback / len(text.encode()))


def test_bands_reject_what_differs_from_its_language(spark):
    chance = random.Random(4)
    common = "the of and to in that was with for this from they have which their would there been people time year work".split()
    rows = [(n, " ".join(chance.choices(common, k=chance.randrange(90, 120))), "en") for n in range(300)]
    rows += [(300 + n, rows[0][1], "en") for n in range(300)]
    # Made-up junk: few different words, single letters, and characters that vocabularies lack.
    rows += [(1000, " ".join(chance.choices("ab", k=110)), "en"), (1001, "".join(chance.choices("qxzjkvwy ", k=400)), "en")]
    rows += [(1002, " ".join(chance.choices("ᚁᚂᚃᚄ", k=40)), "en"), (1003, "too short", "en"), (1004, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = fertility.judge_texts(measured(table)).collect()
    assert len(judged) == len(rows)
    assert {row.doc_id for row in judged if not row.kept} - {1002} == {1000, 1001, 1003, 1004}
    assert {row.doc_id for row in judged if row.base_failed} >= {1003, 1004}
    assert fertility.judge_texts(measured(table.limit(0))).count() == 0


def test_labelled_documents(spark, small):
    folder = small.replace("sf0.001", "sf0.01")
    judged = fertility.judged_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    kept = {quality: np.mean([row.kept for row in judged if row.quality == quality]) for quality in (0, 1)}
    assert kept[1] > 0.9 and kept[0] < 0.4, kept
