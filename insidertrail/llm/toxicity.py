"""Toxicity categories by a chain of linear models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insidertrail.llm.linear import logistic, sigmoid
from insidertrail.llm.texts import map_texts
from insidertrail.llm.words import word_hashes

#: Word beginnings, in bytes, that describe a text beside its whole words; they hold for inflected forms too.
BEGINNINGS = (4, 5, 6, 7, None)
_BITS = 20


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, hashed word or word beginning) pairs of whole texts, in order."""
    keys = []
    for length in BEGINNINGS:
        hashes, bounds = word_hashes(texts, length)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        keys.append(text << _BITS | (hashes >> np.uint64(64 - _BITS)).astype(np.int64))
    found = np.unique(np.concatenate(keys))
    return found >> _BITS, found & ((1 << _BITS) - 1)


class ToxicityChain:
    """One model per category, in order; each sees the probabilities of those before it.

    While training, a later model gets the earlier probabilities from models
    that have not seen the row in question.
    """

    def __init__(self, texts: np.ndarray, hashes: np.ndarray, labels: np.ndarray, size: int = 1024, folds: int = 4):
        chosen = [self._telling(texts, hashes, labels[:, k], size // labels.shape[1]) for k in range(labels.shape[1])]
        self.hashes = np.unique(np.concatenate(chosen))
        x = np.zeros((len(labels), len(self.hashes) + labels.shape[1]), np.float32)
        row, column = self._columns(texts, hashes)
        x[row, column] = 1
        fold = np.arange(len(labels)) % folds
        self.models = []
        for k in range(labels.shape[1]):
            positive, width = labels[:, k] > 0, len(self.hashes) + k
            self.models.append(logistic(x[:, :width], positive))
            for f in range(folds):
                weights, offset = logistic(x[fold != f, :width], positive[fold != f])
                x[fold == f, width] = sigmoid(x[fold == f, :width] @ weights + offset)

    @staticmethod
    def _telling(texts: np.ndarray, hashes: np.ndarray, label: np.ndarray, size: int) -> np.ndarray:
        """The hashes whose share of positive texts differs most surely from that of all texts."""
        seen = np.bincount(hashes, minlength=1 << _BITS)
        positive = np.bincount(hashes, weights=label[texts], minlength=1 << _BITS)
        share = label.mean() if len(label) else 0.0
        surplus = np.abs(positive - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
        best = np.argsort(-surplus, kind="stable")[:size]
        return best[surplus[best] > 3]

    def _columns(self, texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        table = np.full(1 << _BITS, -1, np.int32)
        table[self.hashes] = np.arange(len(self.hashes))
        column = table[hashes]
        return texts[column >= 0], column[column >= 0]

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities, a row per text and a column per category."""
        row, column = self._columns(*features(texts))
        found = np.zeros((len(texts), len(self.models)))
        for k, (weights, offset) in enumerate(self.models):
            score = np.bincount(row, weights=weights[column], minlength=len(texts)) + offset
            found[:, k] = sigmoid(score + found[:, :k] @ weights[len(self.hashes) :])
        return found


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample: int = 8000,
    id_col: str = "doc_id",
    text: str = "text",
) -> ToxicityChain:
    """Learn the 0/1 columns `categories` of `labels`, in that order, from at most `sample` rows.

    The rows are those with the smallest hash of their id.  Rows with a null
    label or text teach nothing.  Without any labelled text, every probability
    is near 0.
    """
    known = labels.select(F.col(id_col).alias("id"), F.array(*[F.col(c).cast("int") for c in categories]).alias("labels"))
    known = known.where(~F.exists("labels", lambda x: x.isNull())).dropDuplicates(["id"])
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).where("text is not null").join(chosen, "id")

    def run(texts: list[str | None]) -> list[pa.Array]:
        row, hashes = features(texts)
        parts = np.split(hashes.astype(np.int32), np.cumsum(np.bincount(row, minlength=len(texts)))[:-1])
        return [pa.array([p.tobytes() for p in parts], pa.binary())]

    found = map_texts(rows, "features binary", run, "text", ["labels"])
    found = found.select("row.labels", "features").collect()
    hashes = [np.frombuffer(r.features, np.int32) for r in found]
    return ToxicityChain(
        np.repeat(np.arange(len(found)), [len(h) for h in hashes]).astype(np.int64),
        np.concatenate([np.empty(0, np.int32), *hashes]),
        np.array([r.labels for r in found], np.int64).reshape(len(found), len(categories)),
    )


def rate(docs: DataFrame, chain: ToxicityChain, categories: Sequence[str], text: str = "text") -> DataFrame:
    """Rate every whole text: `row` (the columns of `docs`) and a probability per category.

    A null or empty text is rated as one without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    schema = ", ".join(f"`{c}` double" for c in categories)
    return map_texts(docs, schema, lambda texts: [pa.array(p) for p in shared.value.predict(texts).T], text)
