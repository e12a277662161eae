"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random

from siftwell.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:at] + b[at + 1 :] == a for at in range(len(b)))


def test_acceptor_accepts_its_words_and_is_small():
    words = sorted({"".join(random.Random(n).choices("ab", k=n % 7)) for n in range(200)})
    states = spelling.smallest_acceptor(words)
    found, todo = [], [("", len(states) - 1)]
    while todo:
        word, state = todo.pop()
        for letter, after in states[state].items():
            if letter:
                todo.append((word + letter, after))
            else:
                found.append(word)
    assert sorted(found) == words
    assert len({tuple(state.items()) for state in states}) == len(states)


def test_variants_equal_comparing_all_pairs(spark):
    chance = random.Random(1)
    words = {"".join(chance.choices("abé", k=chance.randrange(6, 10))) for _ in range(500)}
    words |= {"x" * n for n in range(6, 12)} | {"y" * 5000, "y" * 5001, "y" * 2000 + "z" + "y" * 2999}
    counts = {word: chance.choice([5, 6, 25, 30, 125, 700, 4000]) for word in words}
    table = spark.createDataFrame([(word, n, 0) for word, n in counts.items()], "word string, n long, near int")
    found = {row.word: row for row in spelling.group_variants(table).collect()}
    assert set(found) == words
    forms = {}
    for word, n in counts.items():
        others = sorted((-counts[other], other) for other in words if near(word, other))
        forms[word] = others[0][1] if others and -others[0][0] >= 5 * n else None
        assert found[word].n_near == len(others)
        assert found[word].form == forms[word]
        assert found[word].form_n == (counts[forms[word]] if forms[word] else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_words_are_counted_over_all_texts(spark):
    texts = ["Éclair ÉCLAIR éclair abcdef", "abcdeF-abcdef1ABCDEF", None, "", "short " * 9, "x" * 100_000, "abcdef"]
    table = spark.createDataFrame([(text, 0) for text in texts], "text string, n int")
    found = {row.word: row.n for row in spelling.count_words(table, least_count=1, most_held=2).collect()}
    assert found == {"Éclair": 2, "éclair": 1, "abcdef": 5, "x" * 100_000: 1}
    assert spelling.count_words(table).count() == 1
    assert spelling.group_variants(spelling.count_words(table.limit(0))).count() == 0
