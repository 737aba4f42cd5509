"""Score texts with a maximum-entropy language model.

A word's probability is that of its class, given the words before it, times
that of the word within its class.  Words of similar frequency share a class.
A class's probability is a softmax over weights of context features: the word
before, the word two places back, and the two together.  Without such weights
the model equals the smoothed word frequencies.

Everything that the model learns grows with the training texts, by the rules
in `sizes`.  Weights of single words are few enough to travel to the
executors.  Every pair of words has its own weights; they are dealt out in
parts, and each block of texts asks the parts for the pairs that it holds.

Counts cover all words of all training texts.  The frequent words, all but one
class, travel to the executors; the counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from insidertrail.llm.texts import blocks, stored
from insidertrail.llm.words import word_hashes

#: Hash of the mark that ends every text.
END = np.uint64(0x5851F42D4C957F2D)
#: Count added to each word, and to the one unknown word.
SMOOTHING = 0.1
ROUNDS = 2
#: Text bytes whose distinct contexts are sent together.
BLOCK = 8 << 20
#: Shares of the contexts that are sent, answered and stored one after the other, to need less disk at once.
PASSES = 2
#: Contexts weighed at once, so that the arrays stay in the processor's cache.
WEIGHED = 1 << 13
#: Sums over features that are added up together.
PIECE = 1 << 14
#: A context is written as a pair of word codes and a class, 64 bits together.
CODE_BITS, CLASS_BITS = 29, 6
PAIR_BITS = 2 * CODE_BITS
_CODE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PAIR_MULTIPLIER = 0xC2B2AE3D27D4EB4F


class Sizes(NamedTuple):
    """How much the model holds."""

    classes: int  #: of words
    rows: int  #: of weights for the word before, and as many for the word two places back
    parts: int  #: into which the weights of word pairs are dealt


def sizes(total: int, distinct: int) -> Sizes:
    """The sizes for `total` counted tokens of `distinct` words."""
    return Sizes(max(4, distinct.bit_length()), 1 << (4 * isqrt(total)).bit_length(), isqrt(total) // 8 + 1)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by its end mark, and the texts' bounds."""
    hashes, bounds = word_hashes(texts)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


class Model(NamedTuple):
    """What scoring needs besides the counts of the less frequent words."""

    hashes: pd.Index  #: of the frequent words
    log_counts: np.ndarray  #: log10 of their smoothed counts
    classes: np.ndarray  #: their classes; the last class holds all other words
    prior: np.ndarray  #: probability of each class
    log_mass: np.ndarray  #: log10 of the smoothed count of each class
    weights: np.ndarray  #: of single words: per place before the token, class and row
    parts: int  #: into which the weights of word pairs are dealt

    def words(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each token among the frequent words, whether it is one, and its class."""
        place = self.hashes.get_indexer(found)
        known = place >= 0
        return place, known, np.where(known, self.classes[place], len(self.prior) - 1)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> np.uint64(CODE_BITS + 1 - self.weights.shape[2].bit_length())).astype(np.int64)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Sum of the single words' weights, per class."""
        scores = self.weights[0].take(rows[0], axis=1)
        scores += self.weights[1].take(rows[1], axis=1)
        return scores

    def shares(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each class."""
        shares = np.exp(scores)
        shares *= self.prior[:, None]
        shares /= shares.sum(axis=0)
        return shares

    def step(self, n: np.ndarray, slope: np.ndarray) -> np.ndarray:
        """Change of the weights of features that `n` tokens have, by observed less expected tokens.

        It is scaled by how many tokens share the feature and by the class's
        share, and never exceeds 1.
        """
        spread = 3 * self.prior * (1 - self.prior)
        scale = n[..., None, :] * spread[:, None]
        scale += 30
        return np.clip(np.divide(slope, scale, out=scale), -1, 1, out=scale)


def context_codes(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Codes of the word before each token and of the one two places back; before a text's start stands nothing."""
    one, two = np.zeros((2, len(found)), np.uint64)
    one[1:], two[2:] = found[:-1], found[:-2]
    one[bounds[:-1]] = 0
    two[bounds[:-1]] = 0
    two[np.minimum(bounds[:-1] + 1, len(found) - 1)] = 0
    return np.stack([one, two]) * _CODE_MULTIPLIER >> np.uint64(64 - CODE_BITS)


def word_counts(training: DataFrame, text: str = "text") -> DataFrame:
    """How often each word, as a hash, occurs in all texts: `word`, `n`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch.column(0)):
                found, n = np.unique(tokens(batch.column(0).slice(start, end - start).to_pylist())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    counted = training.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "word long, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _least_frequent(counts: DataFrame, total: int, classes: int) -> int:
    """The count from which words are frequent, so that all others are about as many tokens as one class."""
    tokens_each = counts.groupBy("n").agg(F.sum("n").alias("tokens")).orderBy("n").toPandas()
    rest = np.cumsum(tokens_each["tokens"].to_numpy(np.float64)) <= total / classes
    return int(tokens_each["n"][rest].max()) + 1 if rest.any() else 1


def _unweighted(counts: DataFrame, total: int, distinct: int) -> Model:
    """The model before training: classes of words of similar frequency with about equal mass."""
    n_classes, rows, parts = sizes(total, distinct)
    least = _least_frequent(counts, total, n_classes)
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    n = frequent["n"].to_numpy(np.float64)
    mass = np.cumsum(n)
    classes = np.minimum((mass - n) * (n_classes - 1) // max(1.0, mass[-1] if len(n) else 1), n_classes - 2).astype(np.int64)
    smoothed = n + SMOOTHING
    masses = np.bincount(classes, weights=smoothed, minlength=n_classes).astype(np.float64)
    masses[-1] = total - n.sum() + SMOOTHING * (distinct - len(n) + 1)
    hashes = frequent["word"].to_numpy(np.int64).view(np.uint64)
    if not len(n):  # nothing to learn from: a word that no text has keeps the lookups simple
        hashes, smoothed, classes = np.zeros(1, np.uint64), np.array([SMOOTHING]), np.array([n_classes - 1])
    return Model(
        pd.Index(hashes),
        np.log10(smoothed),
        classes,
        (masses / masses.sum()).astype(np.float32),
        np.log10(np.maximum(masses, 1e-300)),
        np.zeros((2, n_classes, rows), np.float32),
        parts,
    )


def _observed(model: Model, found: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Per place before the token and class, how many tokens each row of single words has."""
    n_classes, n_rows = model.weights.shape[1:]
    kind = model.words(found)[2] * n_rows
    for place, row in enumerate(rows):
        seen = np.bincount(kind + row, minlength=n_classes * n_rows).reshape(n_classes, n_rows)
        yield from ((place, c, seen[c]) for c in range(n_classes))


def _expected(model: Model, found: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """As `_observed`, but how many tokens the model expects; equal pairs of rows are weighed once."""
    n_classes, n_rows = model.weights.shape[1:]
    pairs, n = np.unique(rows[0] * n_rows + rows[1], return_counts=True)
    rows = np.stack(np.divmod(pairs, n_rows))
    tokens_each = np.empty((n_classes, len(pairs)), np.float32)
    for start in range(0, len(pairs), WEIGHED):
        some = slice(start, start + WEIGHED)
        np.multiply(model.shares(model.scores(rows[:, some])), n[some], out=tokens_each[:, some], casting="same_kind")
    for c, expected in enumerate(tokens_each):
        expected = expected.astype(np.float64)
        yield from ((place, c, np.bincount(row, expected, n_rows)) for place, row in enumerate(rows))


def _sums(training: DataFrame, model: Model, count: Callable, text: str) -> np.ndarray:
    """What `count` finds in all training texts, in the shape of the model's weights."""
    shared = training.sparkSession.sparkContext.broadcast(model)
    shape = model.weights.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sums = shared.value, np.zeros(shape, np.float32)
        for batch in batches:
            for start, end in blocks(batch.column(0)):
                found, bounds = tokens(batch.column(0).slice(start, end - start).to_pylist())
                for place, c, n in count(model, found, model.rows(context_codes(found, bounds))):
                    sums[place, c] += n
        if sums.any():
            ends = np.append(np.arange(0, sums.size, PIECE), sums.size)
            pieces = np.arange(len(ends) - 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(pieces), _cut(sums, ends)], names=["piece", "sums"])

    def add(group: pa.Table) -> pa.Table:
        added = sum(np.frombuffer(sums.as_buffer(), np.float32).astype(np.float64) for sums in group["sums"])
        return pa.table({"piece": group["piece"][:1], "sums": [added.astype(np.float32).tobytes()]})

    schema = "piece int, sums binary"
    pieces = training.select(F.col(text).cast("string").alias("text")).mapInArrow(run, schema)
    added = pieces.groupBy("piece").applyInArrow(add, schema).toPandas().sort_values("piece")
    return np.frombuffer(b"".join(added["sums"]), np.float32).reshape(shape) if len(added) else np.zeros(shape, np.float32)


def train(training: DataFrame, counts: DataFrame, total: int, distinct: int, text: str = "text", rounds: int = ROUNDS) -> Model:
    """Learn the weights of single words by gradient steps over all training texts, summed across the cluster."""
    model = _unweighted(counts, total, distinct)
    observed = _sums(training, model, _observed, text)
    n = observed.sum(axis=1)
    expected = n[:, None] * model.prior[:, None]  # without weights, the same shares everywhere
    for done in range(rounds):
        if done:
            expected = _sums(training, model, _expected, text)
        model.weights[:] += model.step(n, observed - expected)
    return model


def _pairs(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Both words before each token as one number, spread evenly."""
    one, two = context_codes(found, bounds)
    return (one << np.uint64(CODE_BITS) | two) * np.uint64(_PAIR_MULTIPLIER) & np.uint64((1 << PAIR_BITS) - 1)


def _pair_codes(pairs: np.ndarray) -> np.ndarray:
    """The codes of the words of `_pairs`."""
    codes = pairs * np.uint64(pow(_PAIR_MULTIPLIER, -1, 1 << 64)) & np.uint64((1 << PAIR_BITS) - 1)
    return np.stack([codes >> np.uint64(CODE_BITS), codes & np.uint64((1 << CODE_BITS) - 1)])


def _part(pairs: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds each pair's weights; it never falls as pairs rise."""
    return (pairs >> np.uint64(PAIR_BITS - 32)) * np.uint64(parts) >> np.uint64(32)


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of `values` between each two `ends`."""
    offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


_CONTEXTS = "part int, block long, contexts binary, counts binary"


def _sent(model: Model, texts: list[str | None], learns: np.ndarray, block: int, turn: int) -> pa.Table:
    """The distinct contexts of a block of texts by part, with their counts in the texts to learn from.

    Each turn sends those of every `PASSES`th part.
    """
    found, bounds = tokens(texts)
    pairs = _pairs(found, bounds)
    sends = np.flatnonzero(_part(pairs, model.parts) % np.uint64(PASSES) == turn)
    kind = model.words(found[sends])[2].astype(np.uint64)
    contexts, place = np.unique(pairs[sends] << np.uint64(CLASS_BITS) | kind, return_inverse=True)
    n = np.bincount(place, np.repeat(learns, np.diff(bounds))[sends], len(contexts)).astype(np.uint32)
    part = _part(contexts >> np.uint64(CLASS_BITS), model.parts)
    ends = np.searchsorted(part, np.arange(model.parts + 1, dtype=np.uint64))
    sent = {
        "part": pa.array(np.arange(model.parts, dtype=np.int32)),
        "block": pa.array([block] * model.parts, pa.int64()),
        "contexts": _cut(contexts, ends),
        "counts": _cut(n, ends),
    }
    return pa.table(sent).filter(pa.array(np.diff(ends) > 0))


def _answers(sent: DataFrame, shared, rounds: int) -> DataFrame:
    """Log10 probability of the class in each context, after learning the weights of word pairs.

    All tokens after a pair of words have the same features, so a part learns
    the weights of its pairs without the others.
    """

    def learn(group: pa.Table) -> pa.Table:
        model = shared.value
        n_classes, class_bits = len(model.prior), np.uint64(CLASS_BITS)
        contexts = np.frombuffer(b"".join(group["contexts"].to_pylist()), np.uint64)
        n = np.frombuffer(b"".join(group["counts"].to_pylist()), np.uint32)
        pairs, place = np.unique(contexts >> class_bits, return_inverse=True)
        kind = (contexts & np.uint64((1 << CLASS_BITS) - 1)).astype(np.int64)
        seen = np.bincount(kind * len(pairs) + place, n, n_classes * len(pairs)).astype(np.float32).reshape(n_classes, -1)
        total = seen.sum(axis=0)
        scores = model.scores(model.rows(_pair_codes(pairs)))
        for _ in range(rounds):
            scores += model.step(total, seen - total * model.shares(scores))
        logs = np.log10(np.maximum(model.shares(scores)[kind, place], 1e-30)).astype(np.float32)
        ends = np.cumsum([0, *(len(x) // 8 for x in group["contexts"].to_pylist())])
        return pa.table({"part": group["part"], "block": group["block"], "logs": _cut(logs, ends)})

    return sent.groupBy("part").applyInArrow(learn, "part int, block long, logs binary")


_PARTS = "n_tokens long, n_known long, word_log double, class_log double, others array<struct<word: long, n: long>>"


def _score(model: Model, texts: list[str | None], answers: pa.Table) -> list[pa.Array]:
    """Sums over each text's tokens, and its less frequent words with their counts."""
    found, bounds = tokens(texts)
    place, known, kind = model.words(found)
    contexts = _pairs(found, bounds) << np.uint64(CLASS_BITS) | kind.astype(np.uint64)
    logs = np.frombuffer(b"".join(answers.sort_by("part")["logs"].to_pylist()), np.float32)
    class_log = logs[np.unique(contexts, return_inverse=True)[1]] - model.log_mass[kind]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    sums = lambda values: np.bincount(text, weights=values, minlength=len(texts))
    order = np.lexsort((found[~known], text[~known]))
    word, owner = found[~known][order], text[~known][order]
    first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])][: len(word)])
    others = pa.StructArray.from_arrays(
        [pa.array(word[first].view(np.int64)), pa.array(np.diff(first, append=len(word)))], ["word", "n"]
    )
    ends = np.searchsorted(owner[first], np.arange(len(texts) + 1))
    return [
        pa.array(np.diff(bounds)),
        pa.array(sums(known).astype(np.int64)),
        pa.array(sums(np.where(known, model.log_counts[place], 0))),
        pa.array(sums(class_log)),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others),
    ]


def _scored_blocks(rows: DataFrame, shared, rounds: int = ROUNDS) -> DataFrame:
    """`doc_id`, `text_hash` and the sums of `_score` for each of `rows`.

    Each block of texts sends every context once, with its count in the texts
    to learn from, and has it answered.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(size // BLOCK + 1)))

    def sender(turn: int):
        def send(texts: pa.Table) -> pa.Table:
            learns = texts["learns"].to_numpy().astype(np.float64)
            return _sent(shared.value, texts["text"].to_pylist(), learns, texts["block"][0].as_py(), turn)

        return send

    answers = None
    for turn in range(PASSES):
        sent = rows.groupBy("block").applyInArrow(sender(turn), _CONTEXTS)
        answered = stored(_answers(sent, shared, rounds), "answers")
        answers = answers.union(answered) if answers else answered
    schema = StructType([rows.schema["doc_id"], rows.schema["text_hash"], *StructType.fromDDL(_PARTS)])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        arrays = _score(shared.value, texts["text"].to_pylist(), answers)
        return pa.table([texts["doc_id"], texts["text_hash"], *arrays], names=schema.names)

    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


@contextmanager
def _passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free the disk of each query's shuffles as soon as the query ends; only for results that are stored."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def scored(docs: DataFrame, learns: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text of `docs`, learning from those rows for which `learns` is true.

    Returns one row per row of `docs`: `doc_id`, `n_tokens` (words and the end
    of the text), `n_known` (those that training texts have), `train_tokens`,
    `base_score` from smoothed word frequencies alone, and `score` from the model.
    A null text has only its end.  Without a text to learn from, all words are
    unknown and equally likely.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text).cast("string").alias("text"),
        F.coalesce(learns, F.lit(False)).alias("learns"),
        F.xxhash64(F.col(text).cast("string")).alias("text_hash"),
    )
    training = rows.where("learns").select("text")
    with _passing_shuffles(docs.sparkSession):
        counts = stored(word_counts(training), "word-counts")
        distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        shared = docs.sparkSession.sparkContext.broadcast(train(training, counts, total, distinct))
        parts = stored(_scored_blocks(rows, shared), "scores")
    # Rows that repeat a document would add up; each brings a mark by which the sums are divided.
    mark = F.array(F.struct(F.lit(None).cast("long").alias("word"), F.lit(1).cast("long").alias("n")))
    others = parts.where(F.size("others") > 0).select("doc_id", "text_hash", F.explode(F.concat("others", mark)).alias("other"))
    others = others.select("doc_id", "text_hash", "other.*").join(counts.withColumnRenamed("n", "count"), "word", "left")
    is_word = F.col("word").isNotNull()
    rows_each = F.sum((~is_word).cast("long"))
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    others = others.groupBy("doc_id", "text_hash").agg(
        (F.sum(F.when(is_word, F.col("n") * log_count)) / rows_each).alias("others_log"),
        (F.sum(F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)) / rows_each).cast("long").alias("others_known"),
    ).withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    both = parts.join(others, parts.doc_id.eqNullSafe(others.id) & (parts.text_hash == others.hash), "left")
    word_log = F.col("word_log") + F.coalesce("others_log", F.lit(0))
    whole = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return both.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("others_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (word_log - F.col("n_tokens") * whole).alias("base_score"),
        (word_log + F.col("class_log")).alias("score"),
    )
