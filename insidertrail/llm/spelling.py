"""Group the spelling variants of a corpus's words.

Two words are near when one inserted, deleted or replaced letter turns one into
the other.  The letter lies in one half of the word, so the other half is the
same in both.  Words that share a half are indexed together, as one delimited
text; a search matches that half exactly and then goes on across the other,
allowing one error.  It keeps intervals of suffix ranks and never compares two
words.  Searches to the left run on the text itself, those to the right on the
text of the reversed words.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insidertrail.llm.fm_index import suffix_array
from insidertrail.llm.texts import blocks, stored

_RUNS = re.compile("[a-zÀ-ÿ]+")
#: Letters indexed together, about.
PART = 400_000
#: Words with a common half that are indexed together.
BLOCK = 50_000
#: Positions between two stored counts of the index.
STEP = 16
_STEPS = np.arange(STEP)
#: The symbol between words; 0 ends the text.
MARK = 1


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: `word`, `n`.

    Words are runs of Latin letters with and without accents (U+00C0 to
    U+00FF), A-Z lower-cased.  A null text has none.
    """

    def run(batches):
        for batch in batches:
            for start, end in blocks(batch.column(0)):
                found = Counter()
                for one in batch.column(0).slice(start, end - start).to_pylist():
                    # Bytes are lower-cased without touching letters outside ASCII.
                    found.update(_RUNS.findall((one or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """The words of a sorted list, searched from their last letter to the first.

    The text is a mark, and each word followed by a mark.  Suffixes that start
    with a mark stand in the order of the words behind it, so the rank of a
    whole match gives the number of its word.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "".join(w + "\0" for w in words)).encode("utf-32-le"), np.uint32)
        self.letters = np.unique(text)
        symbols = np.r_[np.searchsorted(self.letters, text) + MARK, 0]
        self.size = len(self.letters) + 2  # the end of the text, and letters that no word has
        order = suffix_array(symbols)
        before = symbols[order - 1]
        self.last = len(before)
        self.starts = np.r_[0, np.cumsum(np.bincount(symbols, minlength=self.size))][: self.size]
        blocks_of = np.full(-(-(self.last + 1) // STEP) * STEP, self.size - 1)
        blocks_of[: self.last] = before
        self.before = blocks_of.reshape(-1, STEP).astype(np.uint8)  # no more than 124 letters and marks
        place = np.arange(self.last) // STEP * self.size + before
        counts = np.bincount(place, minlength=len(self.before) * self.size).reshape(-1, self.size)
        self.counts = np.zeros((len(self.before), self.size), np.int32)
        np.cumsum(counts[:-1], axis=0, out=self.counts[1:])

    def symbols(self, text: str) -> np.ndarray:
        """Letters as symbols of the index."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        place = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        return np.where(self.letters[place] == codes, place + MARK, self.size - 1)

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the suffixes before `end` come to lie with the symbol put in front."""
        block, rest = np.divmod(end, STEP)
        here = (self.before[block] == symbol[:, None]) & (_STEPS < rest[:, None])
        return self.starts[symbol] + self.counts[block, symbol] + here.sum(axis=1)

    def ranks(self, end: np.ndarray) -> np.ndarray:
        """The same for every symbol: one row for each `end`."""
        block, rest = np.divmod(end, STEP)
        row, column = np.nonzero(_STEPS < rest[:, None])
        here = np.bincount(row * self.size + self.before[block[row], column], minlength=len(end) * self.size)
        return self.starts + self.counts[block] + here.reshape(-1, self.size)

    def put_before(self, symbol: np.ndarray, states: States) -> States:
        """Each state's suffixes with its symbol put in front; states without any end."""
        low, high = self.rank(symbol, states.low), self.rank(symbol, states.high)
        return States(states.query, low, high).where(low < high)


class States(NamedTuple):
    """Searches under way: the query and its interval of suffix ranks."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, chosen: np.ndarray) -> States:
        return States(*(part[chosen] for part in self))

    def joined(self, *others: States) -> States:
        return States(*map(np.concatenate, zip(self, *others, strict=True)))


def near_words(words: list[str], queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) that one letter sets apart, in front of the last `exact` letters of the query.

    Returns the numbers of both; `words` are sorted and distinct.
    """
    index = WordIndex(words)
    sizes = np.array([len(q) for q in queries], np.int64)
    ends, letters = np.cumsum(sizes), index.symbols("".join(queries))
    marks = lambda states: np.full(len(states.query), MARK)
    none = np.zeros(0, np.int64)
    whole, erred = [States(none, none, none)], States(none, none, none)
    every = np.arange(len(queries))
    clean = States(every, every * 0, np.full(len(queries), index.last))
    clean = index.put_before(marks(clean), clean)
    for done in range(int(sizes.max(initial=0)) + 1):
        following = lambda states, done=done: letters[ends[states.query] - done - 1]
        asking = clean.where(exact[clean.query] <= done)
        low, high = index.ranks(asking.low), index.ranks(asking.high)
        row, symbol = np.nonzero(high[:, MARK + 1 :] > low[:, MARK + 1 :])
        symbol += MARK + 1
        one_more = States(asking.query[row], low[row, symbol], high[row, symbol])
        inner = sizes[one_more.query] > done
        another = one_more.where(inner)
        another = another.where(following(another) != symbol[inner])
        one_less = asking.where(sizes[asking.query] > done)
        erred = erred.joined(one_more)
        over = sizes[erred.query] == done
        ended, erred = erred.where(over), erred.where(~over)
        whole.append(index.put_before(marks(ended), ended))
        erred = index.put_before(following(erred), erred).joined(another, one_less)
        clean = clean.where(sizes[clean.query] > done)
        clean = index.put_before(following(clean), clean)
        if not len(clean.query) and not len(erred.query):
            break
    found = whole[0].joined(*whole[1:])
    pairs = np.unique(np.stack([found.query, found.low - index.starts[MARK] - 1]), axis=1)
    return pairs[0], pairs[1]


def _nearest(group: pa.Table) -> pa.Table:
    """Of the words in a part that ask: how many are near in this part, and the most frequent of these."""
    leftwards = group["side"][0].as_py() == "end"
    turned = (lambda w: w) if leftwards else (lambda w: w[::-1])
    indexed = group.filter(group["indexed"])
    counts = dict(zip(indexed["word"].to_pylist(), indexed["n"].to_pylist(), strict=True))
    words = sorted(counts, key=turned)
    asking = sorted(set(group.filter(group["asks"])["word"].to_pylist()))
    halves = np.array([len(w) // 2 for w in asking], np.int64)
    exact = np.array([len(w) for w in asking], np.int64) - halves if leftwards else halves
    query, near = near_words([turned(w) for w in words], [turned(w) for w in asking], exact)
    if leftwards:
        # An error between both halves leaves the first one as it is; the search from there has found it.
        new = np.array([not words[b].startswith(asking[a][: halves[a]]) for a, b in zip(query, near, strict=True)], bool)
        query, near = query[new], near[new]
    n = np.array([counts[w] for w in words], np.int64)
    order = np.argsort(np.array(sorted(range(len(words)), key=words.__getitem__), np.int64))
    by_rank = np.lexsort((order[near], -n[near], query))
    query, near = query[by_rank], near[by_rank]
    first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]][: len(query)])
    return pa.table(
        {
            "word": pa.array([asking[i] for i in query[first]], pa.string()),
            "n_near": np.diff(first, append=len(query)),
            "near": pa.array([words[i] for i in near[first]], pa.string()),
            "near_n": n[near[first]],
        }
    )


def _sharing_halves(words: DataFrame) -> DataFrame:
    """Each word under the halves by which it may be found, and under its own halves to search there.

    A half that very many words share is dealt out: its words are indexed in
    blocks, and each of them searches all blocks.
    """
    size = F.length("word")
    sides = []
    for side, own, half in (
        ("start", F.floor(size / 2), lambda n: F.substring("word", F.lit(1), n)),
        ("end", F.ceil(size / 2), lambda n: F.right("word", n)),
    ):
        # A word of one letter more or less has a half of this or the next size.
        lengths = F.array_distinct(F.array(*[F.floor((size + more) / 2).cast("int") for more in ((-1, 0, 1) if side == "start" else (0, 1, 2))]))
        rows = words.select("word", "n", own.cast("int").alias("own"), F.explode(lengths).alias("length"))
        sides.append(
            rows.select("word", "n", F.lit(side).alias("side"), (F.col("own") == F.col("length")).alias("asks"), F.xxhash64(half(F.col("length")), "length").alias("half"))
        )
    rows = sides[0].union(sides[1])
    crowded = stored(rows.groupBy("side", "half").count().where(F.col("count") > BLOCK), "crowded-halves")
    rows = rows.join(crowded, ["side", "half"], "left").withColumn("blocks", F.ceil(F.coalesce(F.col("count") / BLOCK, F.lit(1))).cast("int"))
    block = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    found = rows.select("*", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))).alias("block"))
    return found.select("word", "n", "side", "half", "block", "asks", (F.col("block") == block).alias("indexed"))


def spelling_variants(
    words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: float = 10
) -> DataFrame:
    """The usual form of each word of `words` (`word`, `n`).

    Takes the words of at least `min_length` letters that occur `min_count`
    times or more.  A word's `form` is its near word with the most occurrences
    (`form_n`; of equals, the first by code points), if these are at least
    `ratio` times its own; else null.  `root` is where the forms lead to from the
    word, which is itself without one.  `n_near` counts its near words.

    `ratio` must exceed 1, so that forms never lead back.  Null words are left
    out, and rows that repeat a word add up.
    """
    words = words.groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    rows = _sharing_halves(words)
    part = F.pmod(F.xxhash64("half", "block"), F.lit(4 * letters // PART + 1))
    near = rows.groupBy("side", part.alias("part")).applyInArrow(_nearest, "word string, n_near long, near string, near_n long")
    best = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"),
    )
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one.

    Each round doubles the way, and a form has several times the occurrences of
    its word, so few rounds are needed.
    """
    while True:
        further = forms.toDF("via", "further")
        ahead = forms.join(further, forms.root == further.via, "left")
        if ahead.where("further is not null").isEmpty():
            return forms
        forms = stored(ahead.select("word", F.coalesce("further", "root").alias("root")), "roots")
