"""Spelling variants against a comparison of all words, on words made up here."""

import random

import numpy as np
import pytest

from insidertrail.llm import spelling


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, min_length, ratio=10):
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= 2}
    form, near = {}, {}
    for w, n in words.items():
        found = [x for x in words if one_letter_apart(w, x)]
        best = min(found, key=lambda x: (-words[x], x), default=None)
        near[w], form[w] = len(found), best if best and words[best] >= ratio * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, near[w], words.get(form[w])))
    return rows


@pytest.mark.parametrize("min_length, block", [(7, spelling.BLOCK), (1, spelling.BLOCK), (4, 5)])
def test_forms_and_roots(spark, monkeypatch, min_length, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(6)
    counts = {"".join(rng.choices("aeéÿ×", k=rng.randint(1, 9))): int(10 ** rng.uniform(0, 5)) for _ in range(700)}
    counts |= {"aaaaaaaa": 1, "q" * 5000: 40, "q" * 5001: 3}
    rows = [(w, n // 2) for w, n in counts.items()] + [(w, n - n // 2) for w, n in counts.items()]
    words = spark.createDataFrame(rows, "word string, n long").repartition(3)
    got = {tuple(r) for r in spelling.spelling_variants(words, min_length=min_length).collect()}
    assert got == expected(counts, min_length)


def test_words_are_latin_runs(spark):
    docs = spark.createDataFrame([(None,), ("",), ("Été été ÉTÉ don't x1y",)], "text string")
    got = {tuple(r) for r in spelling.word_counts(docs).collect()}
    assert got == {("Été", 1), ("été", 1), ("ÉtÉ", 1), ("don", 1), ("t", 1), ("x", 1), ("y", 1)}


def test_search_needs_no_common_letters():
    words = sorted(["ab", "b", "ba", "bb"])
    query, near = spelling.near_words(words, ["b", "zz"], np.array([0, 1]))
    assert {(int(q), words[i]) for q, i in zip(query, near, strict=True)} == {(0, "ab"), (0, "ba"), (0, "bb")}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
