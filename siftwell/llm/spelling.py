"""Spelling variants of words, grouped under the form that is most common.

Words that are one edit apart are the pairs that a composition accepts: the acceptor of the
vocabulary, a transducer that makes one edit, and the acceptor again. Two such words share
their first or their last half, so the composition is dealt out by the state that a half leads
to. Each task builds the acceptor of what goes on from one state, and lists its pairs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.session import materialise

# Letters of a word: ASCII and the letters of the Latin-1 block, with its two signs among them.
LETTERS = "A-Za-zÀ-ÿ"

PAIRS = "word string, near string, near_n long"


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5, most_held: int = 1 << 18) -> DataFrame:
    """Words of the texts of ``docs``, A to Z in lower case, and how often they occur (``n``).

    A word is an unbroken run of letters. Those under ``least_length`` characters or
    ``least_count`` occurrences are left out. A task adds up its words, and passes its counts on
    whenever it holds ``most_held`` different ones.
    """
    word = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                # Lower case of bytes changes ASCII letters only.
                held.update(word.findall((text.as_py() or "").encode().lower().decode()))
                if len(held) >= most_held:
                    yield counts()
                    held.clear()
        if held:
            yield counts()

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def smallest_acceptor(words: list[str]) -> list[dict[str, int]]:
    """States of the smallest acceptor of sorted words: where each letter leads; the last state is the start.

    A state in which a word may end has the letter "".
    """
    states: list[dict[str, int]] = []
    known: dict[tuple, int] = {}
    path: list[dict[str, int]] = [{}]
    last = ""

    def complete(length: int) -> None:
        """Nothing more follows ``last`` beyond so many letters: equal states there become one."""
        while len(path) > length + 1:
            state = path.pop()
            key = tuple(state.items())
            if key not in known:
                known[key] = len(states)
                states.append(state)
            path[-1][last[len(path) - 1]] = known[key]

    for word in words:
        complete(len(commonprefix([last, word])))
        path += [{} for _ in word[len(path) - 1 :]]
        path[-1][""] = -1
        last = word
    complete(0)
    return [*states, path[0]]


def one_edit_apart(states: list[dict[str, int]]) -> set[tuple[str, str]]:
    """Pairs accepted by the acceptor, a transducer of exactly one edit, and the acceptor again."""
    start = len(states) - 1
    accepted = set()
    todo = [(start, start, False, "", "")]
    while todo:
        here, there, edited, a, b = todo.pop()
        mine, others = states[here], states[there]
        if edited:
            for letter in mine.keys() & others.keys():
                if letter:
                    todo.append((mine[letter], others[letter], True, a + letter, b + letter))
                else:
                    accepted.add((a, b))
            continue
        for letter, after in mine.items():
            if not letter:
                continue
            todo.append((after, after, False, a + letter, b + letter))
            todo.append((after, there, True, a + letter, b))
            todo.append((here, after, True, a, b + letter))
            todo += [
                (after, other, True, a + letter, b + instead)
                for instead, other in others.items()
                if instead and instead != letter
            ]
    return accepted


def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words from sorted (shorter, first, half, rest, n): words that share a half."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    found: list[tuple[str, str, int]] = []

    def pairs() -> pa.RecordBatch:
        words, near, n = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(near), pa.array(n, pa.int64())], names=["word", "near", "near_n"])

    for (shorter, first, half), group in groupby(rows, itemgetter(0, 1, 2)):
        counts = {rest: n for *_, rest, n in group}
        if len(counts) == 1:
            continue
        free = shorter - len(half)
        for a, b in one_edit_apart(smallest_acceptor(list(counts))):
            # Two longer words belong to another length, and words that share both halves to the first.
            if min(len(a), len(b)) > free or (not first and a[: shorter // 2] == b[: shorter // 2]):
                continue
            found.append((half + a, half + b, counts[b]) if first else (a + half, b + half, counts[b]))
        if len(found) > 100_000:
            yield pairs()
            found.clear()
    if found:
        yield pairs()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of ``vocabulary`` (word, n) that are one inserted, deleted or replaced letter apart, both ways."""
    length = F.char_length("word")
    # A word is the shorter of a pair, or one letter longer than it.
    halves = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    cut = F.floor(F.col("shorter") / 2).cast("int")
    tail = F.col("shorter") - cut
    front = F.struct(F.lit(True).alias("first"), F.left("word", cut).alias("half"), F.substr("word", cut + 1).alias("rest"))
    back = F.struct(F.lit(False).alias("first"), F.right("word", tail).alias("half"), F.left("word", F.char_length("word") - tail).alias("rest"))
    state = ("shorter", "first", "half")
    return (
        halves.select("shorter", F.inline(F.array(front, back)), "n")
        .repartition(*state)
        .sortWithinPartitions(*state, "rest")
        .select(*state, "rest", "n")
        .mapInArrow(find_pairs, PAIRS)
    )


def last_forms(links: DataFrame, steps: int) -> DataFrame:
    """Follow ``links`` (word, form) for up to ``steps`` links: word and root."""
    roots = links.select("word", F.col("form").alias("root"))
    # Each round doubles how far a root lies from its word.
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        roots = materialise(roots)
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def group_variants(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """Each word of ``vocabulary`` (word, n) with the form that it is a variant of.

    ``n_near`` words are one letter apart. The most common of them (of equally common ones the
    first in code-point order) is the word's ``form``, with ``form_n`` occurrences, if it is at
    least ``times`` as common as the word; else both are null. ``root`` is what forms lead to in
    the end, or the word itself.

    ``vocabulary`` comes from :func:`count_words`: words are different and not null. An empty one
    gives an empty result. Other columns are ignored.
    """
    vocabulary = materialise(vocabulary.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    nearest = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    judged = materialise(
        vocabulary.join(nearest, "word", "left").select(
            "word", "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    links = judged.filter("form is not null")
    # Every link multiplies the count, which bounds how many follow each other.
    most = links.agg(F.max("form_n")).first()[0] or 1
    roots = last_forms(links.select("word", "form"), int(math.log(most, times)) + 1)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
