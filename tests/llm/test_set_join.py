"""The similarity join against a comparison of all pairs, on texts made up here."""

import random
import re

import numpy as np
import pytest

from insidertrail.llm import set_join

SCHEMA = "doc_id long, text string, node string, component string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingle_sets(rows, size=4):
    sets = []
    for _, text, *_ in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    return sets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(5000)}"
    texts = [None, "", " \n\t", "one", "One", "two words", "x" * 50000]
    for size in (9, 12, 16, 30, 60, 200, 900):
        for _ in range(6):
            base = [word() for _ in range(size)]
            texts += [" ".join(base), " ".join(base).upper()]
            # Copies with more and more changed words lie on both sides of the limit.
            for changes in range(1, 6):
                copy = list(base)
                for at in rng.sample(range(size), max(1, changes * size // 120)):
                    copy[at] = word()
                texts.append(" ".join(copy))
            texts += [" ".join(base[1:]), " ".join([word(), *base])]
    shared = " ".join(word() for _ in range(40))
    texts += [shared + " " + " ".join(word() for _ in range(40)) for _ in range(40)]
    rng.shuffle(texts)
    return [(i, text, "extra", None) for i, text in enumerate(texts)]


def components_by_all_pairs(rows, percent):
    sets = shingle_sets(rows)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {(rows[i][0], len(s), rows[find(i)][0]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [85, 70])
def test_every_link_is_found(spark, rows, percent):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {tuple(r) for r in set_join.similar_documents(docs, shingle=4, percent=percent).collect()}
    assert got == components_by_all_pairs(rows, percent)


def test_members_still_apart_are_compared_in_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", 3)
    docs = spark.createDataFrame(rows[:200], SCHEMA).repartition(3)
    got = {tuple(r) for r in set_join.similar_documents(docs, shingle=4, percent=85).collect()}
    assert got == components_by_all_pairs(rows[:200], 85)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(2)
    for size in (6, 7, 13, 25, 90, 400):
        for _ in range(100):
            pool = rng.integers(0, 1 << 63, 2 * size, np.uint64) * np.uint64(2)
            gone = int(rng.integers(0, size // 6 + 1))
            more = (100 * (size - gone) - 85 * size) // 85  # as many new members as the similarity allows
            if more < 0 or gone + more == 0:
                continue
            a, b = np.sort(pool[:size]), np.sort(pool[gone : size + more])
            assert len(np.intersect1d(set_join.index_keys(a, 85), set_join.index_keys(b, 85)))


def test_index_keys_travel_packed_and_meet(spark):
    rng = np.random.default_rng(3)
    few, many = (int(k) for k in rng.integers(0, 1 << 63, 2))
    holders, members = [4, 70_000, (1 << 33) + 5], [*range(8), *range((1 << 33) + 10, (1 << 33) + 14)]
    rows = [
        (node, [int(k) for k in rng.integers(0, 1 << 63, 500)] + [few] * (node in holders) + [many] * (node in members))
        for node in sorted({*holders, *members})
    ]
    packed = set_join.packed_keys(spark.createDataFrame(rows, "node long, keys array<long>").coalesce(1), 3)
    n_keys = sum(len(keys) for _, keys in rows)
    assert packed.selectExpr("sum(4 * size(marks) + 2 * size(lows))").first()[0] == 6 * n_keys
    found = packed.groupBy("part").applyInArrow(set_join._meetings, "key long, a long, b long").collect()
    pairs = {(4, 70_000), (4, (1 << 33) + 5), (70_000, (1 << 33) + 5)} | {(0, node) for node in members[1:]}
    assert {(r.a, r.b) for r in found if r.key is None} == pairs
    assert sorted(r.a for r in found if r.key is not None) == members


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    text = " ".join(f"n{i}" for i in range(30))
    other = " ".join(f"m{i}" for i in range(30))
    rows = [(3, text), (3, other), (5, text + " more"), (4, other), (4, other), (None, text), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(set_join.similar_documents(docs, shingle=4, percent=85).select("doc_id", "component_id").collect(), key=str)
    assert got == sorted([(3, 3), (3, 3), (5, 3), (4, 3), (4, 3), (None, None), (9, 9)], key=str)
    assert set_join.similar_documents(docs.limit(0)).count() == 0
