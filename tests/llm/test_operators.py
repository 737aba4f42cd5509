"""The corpus operators against brute-force versions, on small tables made up here.

The tables hold null and empty texts, copies, near copies, repeated lines, one
long text, and extra columns named like results.
"""

import base64
import hashlib
import math
import os
import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from insidertrail.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    jobs,
    language,
    line_dedup,
    maxent,
    near_dedup,
    sharding,
    toxicity,
    warc,
)
from insidertrail.plans.workspace import fresh_dir

SCHEMA = "doc_id long, text string, lang string, n_words string, row string"
WORDS = [a + b for a in ("ba", "lo", "mi", "ret", "un") for b in ("", "s", "ter", "ing", "ü")]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "Word two", "<|endoftext|> ΣΑΣ don't 3½ café", "x" * 70000]
    for _ in range(12):
        words = rng.choices(WORDS, k=120)
        texts.append(" ".join(words))
        texts.append(" ".join(words).upper())
        words[60] = "changed"
        texts.append(" ".join(words) + "\nA line that many documents share.")
    texts.append(" ".join(rng.choices(WORDS, k=30000)))
    return [(i, text, None, "extra", "extra") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def found(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_tokens_match_the_tokenizers_library(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = jobs.vocabulary_path()
    library = tokenizers.Tokenizer.from_file(path)
    encoded = bpe.encode(docs, path)
    decoded = bpe.decode(encoded.select("row.doc_id", "ids"), path)
    got = {r.doc_id: (r.ids, r.decoded) for r in decoded.collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))


def test_every_letter_and_number_splits_like_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    with open(jobs.vocabulary_path(), encoding="utf-8") as file:
        definition = file.read()
    library, own = tokenizers.Tokenizer.from_str(definition), bpe.WordTokenizer(definition)
    letters = regex.findall(r"[\p{L}\p{N}\p{M}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    texts = [f"a{c}b 1{c}2 !{c}!" for c in letters[::3] + [c for c in letters if unicodedata.category(c) == "Cn"]]
    found = library.encode_batch(texts, add_special_tokens=False)
    assert [t for t, e in zip(texts, found, strict=True) if [i for word in own.ids(t) for i in word] != e.ids] == []


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_benchmark_passages(spark, docs, rows, part_bytes):
    items = [(1, " ".join(rows[7][1].split()[5:30])), (2, "Two"), (3, None), (None, "one"), (4, "never there")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.benchmark_passages(docs, benchmark, window=13, part_bytes=part_bytes)
    got = found(got.select("row.doc_id", decontaminate.hit_words().alias("hit"), F.array_join("items", ",").alias("items")), "*")
    for i, text, *_ in rows:
        words, hit, owners = decontaminate.words(text), set(), set()
        for item, phrase in items:
            phrase = decontaminate.words(phrase)
            for k in range(max(1, len(phrase) - 12) if phrase else 0):
                window = phrase[k : k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        owners |= {str(item)} if item else set()
        assert (i, len(hit), ",".join(sorted(owners))) in got


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = lower(text).split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = found(near_dedup.near_duplicates(docs, shingle=4), "doc_id", "n_shingles", "component_id", "kept")
    assert got == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_small_sets_at_the_limit_are_linked(spark):
    # Made-up pairs of 7 and 8 words share four of five shingles of four words.
    words = lambda n: [f"a{n}", f"b{n}", f"c{n}", f"d{n}", f"e{n}", f"f{n}", f"g{n}"]
    rows = [(2 * n + more, " ".join(words(n) + ["more"] * more)) for n in range(6000) for more in (0, 1)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=4, percent=80)
    assert got.where("component_id % 2 = 1").count() == 0


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lower(text)].append(i)
    expected = {(i, max(groups[lower(t)]), len(groups[lower(t)])) for i, t, *_ in rows}
    assert found(exact_dedup.exact_duplicates(docs), "doc_id", "keep_id", "group_size") == expected


def test_fingerprints_compose():
    data = bytes(range(256)) * 400
    left, right = data[:70001], data[70001:]
    whole = exact_dedup.fingerprint(data)
    pieces = [(n, f >> 31, f & (2**31 - 1)) for n, f in map(exact_dedup.fingerprint, (left, right))]
    joined = exact_dedup.joined(*pieces)
    assert (joined[0], joined[1] << 31 | joined[2]) == whole


def test_repeated_lines(spark, docs, rows):
    lines = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            lines[lower(line.strip())].add(i)
    drop = lambda line, i: len(line.strip()) >= 20 and len(lines[lower(line.strip())]) >= 3 and max(lines[lower(line.strip())]) != i
    expected = {(i, "\n".join(x for x in (t or "").split("\n") if not drop(x, i))) for i, t, *_ in rows}
    got = line_dedup.without_repeated_lines(docs, fresh_dir(spark, "runs"), batches=5)
    assert found(got, "doc_id", "text") == expected


def test_runs_of_lines_are_merged_without_losing_counts(spark):
    rng = random.Random(8)
    runs, holders = line_dedup.LineRuns(spark, fresh_dir(spark, "runs"), fanout=2), defaultdict(list)
    for batch in range(5):
        lines = [(line, -line, 10 * batch + doc) for doc in range(4) for line in rng.sample(range(30), 6)]
        runs.add(spark.createDataFrame(lines, "high long, low long, doc_id long"))
        for line, _, doc in lines:
            holders[line].append(doc)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert found(runs.seen(), "*") == {(line, -line, len(docs), max(docs)) for line, docs in holders.items()}


def test_a_row_stored_twice_is_one_document(spark):
    line = "A line that two documents share."
    docs = spark.createDataFrame([(1, line), (1, line), (2, line)], "doc_id long, text string")
    got = line_dedup.without_repeated_lines(docs, fresh_dir(spark, "runs"))
    assert got.where("n_dropped > 0").count() == 0


def test_toxicity_without_labels(spark, docs):
    labels = spark.createDataFrame([(9, 1), (10, None)], "doc_id long, toxic int")
    for some in (labels, labels.where("toxic is null")):
        rated = toxicity.rate(docs, toxicity.train(docs, some, ["toxic"]), ["toxic"])
        assert rated.where("toxic between 0 and 1").count() == docs.count()
    assert rated.where("toxic >= 0.01").count() == 0


def test_shards_are_even_and_move_little(spark, docs):
    records = sharding.slotted(docs, slots=64)
    sizes = sharding.slot_sizes(records, slots=64)
    first = sharding.balanced(sizes, 3)
    path = fresh_dir(spark, "map")
    sharding.write_slot_map(first, path, 1)
    sharding.write_slot_map(sharding.balanced(sizes, 4, sharding.read_slot_map(spark, path)), path, 2)
    old, new = (
        {r.virtual_slot: r.shard for r in sharding.read_slot_map(spark, path, v).collect()} for v in (1, 2)
    )
    assert len(old) == len(new) == 64 and sum(old[s] != new[s] for s in old) < 40
    places = defaultdict(list)
    for r in sharding.sharded(records, sharding.read_slot_map(spark, path)).collect():
        places[r.shard].append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_archives_return_every_page(spark):
    pages = [(1, "http://a.example/ b\n", "<p>ü</p>"), (2, None, "<p>ü</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 90000)]
    path = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = warc.read_archives(spark, path).collect()
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    assert len(got) == len(pages)
    for r in got:
        data = (pages[r.page_id - 1][2] or "").encode()
        kept = first[data.decode()]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if kept == r.page_id else ("revisit", kept))
        assert r.payload == (data if kept == r.page_id else None)


def test_language_model_counts_and_sums_to_one(docs, rows):
    got = {r.doc_id: r for r in maxent.scored(docs, F.col("doc_id") != 7).collect()}
    counts = Counter(w for i, t, *_ in rows if i != 7 for w in [*lower(t).split(), None])
    for i, text, *_ in rows:
        words = [*lower(text).split(), None]
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in counts for w in words))
        assert got[i].train_tokens == counts.total()
        whole = counts.total() + 0.1 * (len(counts) + 1)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / whole) for w in words), rel=1e-9)
        assert got[i].score < 0


def test_language_model_tells_many_word_pairs_apart(spark):
    # Made-up lines: only both words together tell which of two words comes next.
    lines = [f"a{i} b{j} {('yes', 'no')[(i + j) % 2]}" for i in range(400) for j in range(250)] * 8
    random.Random(11).shuffle(lines)
    training = spark.createDataFrame([("\n".join(lines[i::400]),) for i in range(400)], "text string").repartition(4)
    probes = [
        (2000 * wrong + n, f"a{n % 400} b{n % 250} {('yes', 'no')[(n % 400 + n % 250 + wrong) % 2]}")
        for n in range(2000)
        for wrong in (0, 1)
    ]
    texts = spark.createDataFrame(probes, "doc_id long, text string").unionByName(training, allowMissingColumns=True)
    scores = maxent.scored(texts, F.col("doc_id").isNull())
    score = {r.doc_id: r.score for r in scores.collect()}
    assert sum(score[n] > score[2000 + n] for n in range(2000)) > 1950


def test_language_model_without_training_texts(docs, rows):
    for r in maxent.scored(docs, F.lit(False)).collect():
        assert (r.n_known, r.train_tokens) == (0, 0)
        assert r.base_score == pytest.approx(0, abs=1e-9) and math.isfinite(r.score)


def test_language_model_grows_with_its_training_texts():
    small, large = maxent.sizes(4_000_000, 400_000), maxent.sizes(5_000_000_000, 40_000_000)
    assert all(a < b for a, b in zip(small, large, strict=True))


def test_language_model_weighs_equal_contexts_once(monkeypatch):
    found, bounds = maxent.tokens(["a b " * 5000, "b a c"])
    hashes, classes = np.unique(found), 4
    weights = np.random.default_rng(3).normal(size=(2, classes, 64)).astype(np.float32)
    prior = np.full(classes, 1 / classes, np.float32)
    model = maxent.Model(pd.Index(hashes), np.zeros(len(hashes)), np.arange(len(hashes)) % classes, prior, np.zeros(classes), weights, 1)
    rows = model.rows(maxent.context_codes(found, bounds))
    shares = np.exp(weights[0][:, rows[0]] + weights[1][:, rows[1]])
    shares /= shares.sum(axis=0)
    weighed, weigh = [], maxent.Model.shares
    monkeypatch.setattr(maxent.Model, "shares", lambda self, scores: weighed.append(scores.shape[1]) or weigh(self, scores))
    for place, c, expected in maxent._expected(model, found, rows):
        assert expected == pytest.approx(np.bincount(rows[place], shares[c], 64), rel=1e-4)
    assert sum(weighed) == len(set(zip(*rows.tolist(), strict=True))) < 10


def test_language_and_toxicity_of_unseen_texts(spark):
    # Invented words stand for two languages; "zorg" and its forms stand for an insult.
    rng = random.Random(5)
    stems = {"en": ["the", "thing", "with"], "fr": ["leux", "que", "oui"]}
    rows = []
    for i in range(400):
        lang = ("en", "fr")[i % 2]
        toxic = i % 5 == 0
        words = rng.choices(stems[lang], k=20) + ["zorg" + rng.choice(["", "en", "s"])] * toxic
        rows.append((i, " ".join(words), lang, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    seen, unseen = docs.where("doc_id < 300"), docs.where("doc_id >= 300")
    named = language.identify(unseen, language.train(seen))
    assert named.where("lang_pred != row.lang").count() == 0
    rated = toxicity.rate(unseen, toxicity.train(seen, seen.select("doc_id", "toxic"), ["toxic"]), ["toxic"])
    assert rated.where("(toxic >= 0.5) != (row.toxic = 1)").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½ !")], "doc_id long, text string")
    assert found(language.identify(odd, language.train(seen)), "lang_pred", "score") == {("und", 0.0)}


def test_empty_tables(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = fresh_dir(spark, "archives")
    warc.write_archives(pages, path)
    results = [
        near_dedup.near_duplicates(nothing),
        exact_dedup.exact_duplicates(nothing),
        line_dedup.without_repeated_lines(nothing, fresh_dir(spark, "runs")),
        decontaminate.benchmark_passages(nothing, benchmark),
        maxent.scored(nothing, F.lit(True)),
        language.identify(nothing, language.train(nothing)),
        bpe.encode(nothing, os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)),
        warc.read_archives(spark, path),
    ]
    assert [r.count() for r in results] == [0] * len(results)
