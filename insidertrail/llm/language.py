"""Language of a text: first its family, then the language within the family."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insidertrail.llm.linear import sigmoid, support_vectors
from insidertrail.llm.texts import ALNUM_WORDS, map_texts

#: Language families by ISO 639-1 code; another language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
#: Numbers that describe a text: hashed counts of its runs of three bytes.
FEATURES = 2048
_LETTER = regex.compile(r"\p{L}")
_DIGITS = bytes(32 if 48 <= b <= 57 else b for b in ALNUM_WORDS)


def features(text: str) -> np.ndarray:
    """Square roots of three-byte counts over the whole text, scaled to length one.

    A-Z are lower-cased and ASCII other than letters counts as a space.
    """
    data = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass").translate(_DIGITS) + b" ", np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data) - 2, 1 << 16):
        part = data[start : start + (1 << 16) + 2].astype(np.uint32)
        runs = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(runs >> np.uint32(21), minlength=FEATURES)
    found = np.sqrt(counts).astype(np.float32)
    return found / np.linalg.norm(found)


class LanguageModel:
    """Linear machines between families, and between each two languages of a family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
        members = defaultdict(list)
        for language in sorted(set(languages)):
            members[family_of.get(language, language)].append(language)
        self.members = dict(members)
        families = np.array([family_of.get(language, language) for language in languages])
        self.between = self._pairs(x, families)
        self.within = {family: self._pairs(x[families == family], languages[families == family]) for family in members}

    @staticmethod
    def _pairs(x: np.ndarray, names: np.ndarray) -> list[tuple[str, str, np.ndarray, float]]:
        found = []
        for a, b in combinations(sorted(set(names)), 2):
            mine = (names == a) | (names == b)
            found.append((a, b, *support_vectors(x[mine], names[mine] == a)))
        return found

    @staticmethod
    def _vote(x: np.ndarray, names: list[str], pairs: list) -> tuple[np.ndarray, np.ndarray]:
        """The winner of the one-versus-one votes and its mean certainty; margins settle ties."""
        if len(names) == 1:
            return np.zeros(len(x), np.int64), np.ones(len(x))
        votes, certainty = np.zeros((2, len(x), len(names)))
        for a, b, weights, offset in pairs:
            share = sigmoid(2 * (x @ weights + offset))
            for name, part in ((a, share), (b, 1 - share)):
                votes[:, names.index(name)] += part > 0.5
                certainty[:, names.index(name)] += part / (len(names) - 1)
        best = (votes + certainty / 2).argmax(axis=1)
        return best, certainty[np.arange(len(x)), best]

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        families = sorted(self.members)
        chosen, score = self._vote(x, families, self.between)
        names = np.empty(len(x), object)
        for i, family in enumerate(families):
            mine = np.flatnonzero(chosen == i)
            if len(mine):
                language, certainty = self._vote(x[mine], self.members[family], self.within[family])
                names[mine] = np.array(self.members[family], object)[language]
                score[mine] *= certainty
        return names.tolist(), score


def train(labelled: DataFrame, sample: int = 6000, id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from at most `sample` labelled rows, equally many of each language where they exist.

    Rows are chosen by a hash of their id.  Rows without a language or a letter teach nothing.
    """
    usable = labelled.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    usable = usable.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    languages = usable.select("lang").distinct().count()
    in_order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        usable.select("lang", "id").withColumn("place", F.row_number().over(in_order))
        .where(F.col("place") <= max(1, sample // max(1, languages)))
        .select("id").distinct()
    )
    run = lambda texts: [pa.array([features(t).astype(np.float32).tobytes() for t in texts], pa.binary())]
    rows = map_texts(usable.join(F.broadcast(chosen), "id", "left_semi"), "features binary", run, "text", ["lang"])
    rows = rows.select("row.lang", "features").collect()
    if not rows:
        return LanguageModel(np.empty((0, FEATURES), np.float32), np.array([], object))
    x = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(len(rows), FEATURES)
    return LanguageModel(x, np.array([r.lang for r in rows], object))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Predict every whole text's language: `row` (the columns of `docs`), `lang_pred`, `score`.

    A null text and one without a letter are `und` with score 0, as is every
    text when the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[str | None]) -> list[pa.Array]:
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if shared.value.members else []
        for start in range(0, len(known), 512):
            part = known[start : start + 512]
            found, scores[part] = shared.value.predict(np.stack([features(texts[i]) for i in part]))
            for i, name in zip(part, found, strict=True):
                names[i] = name
        return [pa.array(names, pa.string()), pa.array(scores)]

    return map_texts(docs, "lang_pred string, score double", run, text)
