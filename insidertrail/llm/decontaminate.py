"""Find passages of a benchmark in training documents.

Each block of documents is indexed as one training shard, and every window of
the benchmark's words is searched in the index.  Words that no benchmark item
has cannot be part of a match, so the index holds only the stretches between
them that are long enough for the shortest window.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insidertrail.llm.fm_index import FMIndex
from insidertrail.llm.texts import ALNUM_WORDS, map_texts

_FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ALNUM_WORDS).split()


class Phrases:
    """The distinct word windows of benchmark items, as numbers, by length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = defaultdict(set)
        self.items = [item for item, _ in items]
        for owner, (_, text) in enumerate(items):
            numbers = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in words(text)]
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                owners[tuple(numbers[i : i + window])].add(owner)
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.by_length = {n: np.array(p, np.int64) for n, p in sorted(by_length.items())}
        self.owners = {n: [sorted(owners[x]) for x in p] for n, p in by_length.items()}

    def matches(self, text: np.ndarray):
        """Matches in a text of word numbers (1: any other word): start, length, item numbers."""
        if not self.by_length:
            return
        known = np.r_[False, text > 1, False]
        edges = np.flatnonzero(known[1:] != known[:-1])
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= min(self.by_length)
        starts, ends = starts[long_enough], ends[long_enough]
        if not len(starts):
            return
        # One foreign word after each stretch keeps matches inside stretches.
        sizes = ends - starts + 1
        offsets = np.cumsum(sizes) - sizes
        positions = np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
        kept = np.r_[text, 1][positions]
        kept[offsets + sizes - 1] = 1
        index = FMIndex(kept, len(self.numbers) + 2)
        for length, phrases in self.by_length.items():
            low, high = index.search(phrases)
            for i in np.flatnonzero(low < high):
                for start in positions[index.locate(np.arange(low[i], high[i]))]:
                    yield int(start), length, self.owners[length][i]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _search(phrases: Phrases, texts: list[str | None]) -> list[pa.Array]:
    get = phrases.numbers.get
    numbers = [np.fromiter(map(get, found := words(t), repeat(1)), np.int64, len(found)) for t in texts]
    counts = np.array([len(n) for n in numbers])
    ends = np.cumsum(counts + 1)  # a foreign word between documents
    starts = ends - counts - 1
    whole = np.ones(ends[-1], np.int64)
    for start, one in zip(starts, numbers, strict=True):
        whole[start : start + len(one)] = one
    spans, items = [[] for _ in texts], [set() for _ in texts]
    for start, length, owners in phrases.matches(whole):
        doc = int(np.searchsorted(ends, start, "right"))
        spans[doc].append((start - int(starts[doc]), start - int(starts[doc]) + length))
        items[doc].update(owners)
    return [
        pa.array(counts, pa.int64()),
        pa.array(
            [[{"start": a, "end": b} for a, b in merged(s)] for s in spans],
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
        pa.array([sorted({phrases.items[i] for i in x} - {None}) for x in items], pa.list_(pa.string())),
    ]


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    part_bytes: int = 64 << 20,
) -> DataFrame:
    """Where benchmark items occur in documents.

    A window is `window` consecutive words of an item; a shorter item is one
    window.  Returns `row` (the columns of `docs`), `n_words`, `spans` (merged
    word ranges inside occurrences, end excluded) and `items` (ids as sorted
    strings).  A null text has no words.  An item without an id marks its
    words but is not listed; an item without words finds nothing.

    Windows travel to the executors in parts of about `part_bytes` of item
    text.  A larger benchmark takes one more pass over the documents for each
    further part, and the spans of all passes are merged.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in chosen.collect()], window))
        run = lambda texts, phrases=phrases: _search(phrases.value, texts)
        if found is None:
            found = map_texts(docs, _FOUND, run, text)
            continue
        again = map_texts(found.select("*", F.col(f"row.`{text}`").alias("text")), _FOUND, run, "text", found.columns)
        found = again.select(
            "row.row",
            "n_words",
            _merged_spans(F.concat("row.spans", "spans")).alias("spans"),
            F.array_sort(F.array_union("row.items", "items")).alias("items"),
        )
    return found


def _merged_spans(spans):
    """Sorted spans folded into ones that neither overlap nor touch."""
    last = lambda done: F.element_at(done, -1)
    grown = lambda done, span: F.concat(
        F.slice(done, 1, F.size(done) - 1),
        F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], span["end"]).alias("end"))),
    )
    return F.aggregate(
        F.array_sort(spans),
        F.array().cast("array<struct<start: long, end: long>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), grown(done, span)
        ).otherwise(F.concat(done, F.array(span))),
    )


def hit_words(spans="spans"):
    """Words inside the merged spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
