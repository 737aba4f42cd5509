"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes.  Where a token of each ends at one place,
the text can be cut for both; the pieces between such cuts are the groups of
tokens that correspond.  Tokens whose bytes overlap are linked, and a pair of
token ids counts in every document that links it somewhere.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from insidertrail.llm.texts import blocks, map_texts, stored

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens of an interval that are looked up at once instead of halving it further.
LEAF = 512
#: Characters encoded at once.
PIECE = 1 << 20
#: Pairs of token ids that travel to the executors together.
PAIRS_AT_ONCE = 2_000_000
#: A text may be cut before this blank: no token of either vocabulary reaches across it.
_WORD_GAP = re.compile(r"(?<=[a-z]) (?=[a-z])")


class Vocabularies(NamedTuple):
    """The contents of both vocabulary files."""

    ranks: bytes
    pieces: bytes

    @classmethod
    def read(cls, ranks_path: str, pieces_path: str) -> Vocabularies:
        with open(ranks_path, "rb") as ranks, open(pieces_path, "rb") as pieces:
            return cls(ranks.read(), pieces.read())


class Tokenizers:
    """Both tokenizers and the bytes of each of their tokens."""

    def __init__(self, files: Vocabularies):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, files.ranks.splitlines())}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.b_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))
        ]
        self.a_sizes = np.zeros(1 + max(ranks.values()), np.int64)
        for token, rank in ranks.items():
            self.a_sizes[rank] = len(token)
        self.b_sizes = np.array([len(b) for b in self.b_bytes])
        numbers = [str(i) for i in range(max(len(self.a_sizes), len(self.b_sizes)))]
        self.a_names = np.array([n + end for end in ",|" for n in numbers[: len(self.a_sizes)]], object)
        self.b_names = np.array([n + end for end in ",;" for n in numbers[: len(self.b_sizes)]], object)

    def ids(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a blank and the text by each tokenizer; none where their bytes differ from these."""
        found, start = ([np.empty(0, np.uint16)], [np.empty(0, np.uint16)]), 0
        while text and start < len(text):
            gap = _WORD_GAP.search(text, start + PIECE) if len(text) - start > PIECE else None
            end = gap.start() if gap else len(text)
            piece = text[start:end]
            whole, ids = " " + piece, self.b.encode(piece)
            if b"".join(map(self.b_bytes.__getitem__, ids)) != whole.encode():
                return found[0][0], found[1][0]
            found[0].append(self.a.encode_to_numpy(whole, disallowed_special=()).astype(np.uint16))
            found[1].append(np.array(ids, np.uint16))
            start = end + 1
        return np.concatenate(found[0]), np.concatenate(found[1])


@lru_cache(1)
def _loaded(files: Vocabularies) -> Tokenizers:
    return Tokenizers(files)


def token_ids(column: pa.Array) -> np.ndarray:
    """The token ids of all rows of a column of `tokenized`, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).astype(np.int64)


def tokenized(
    docs: DataFrame, vocabularies: Vocabularies, text: str = "text", carry: Sequence[str] | None = None
) -> DataFrame:
    """Token ids of every whole text by both tokenizers: `row` (the carried columns of `docs`, by default all), `a`, `b`.

    Ids take two bytes each, which `token_ids` reads; a vocabulary has 65,536 tokens at most.
    A blank is put before each text.  Strings of special tokens are plain text.
    Texts that are null or empty, or that the second tokenizer changes, have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def run(texts: list[str | None]) -> list[pa.Array]:
        found = [[ids.tobytes() for ids in _loaded(shared.value).ids(one)] for one in texts]
        return [pa.array(side, pa.binary()) for side in zip(*found, strict=True)]

    return map_texts(docs, "a binary, b binary", run, text, carry)


def _held(some: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of these ends the other list has too, by bisection."""
    place = np.searchsorted(ends, some)
    return ends[np.minimum(place, len(ends) - 1)] == some if len(ends) else np.zeros(len(some), bool)


def common_ends(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The ends that both sorted lists have.

    An interval is cut at the common end nearest to its middle, and both halves
    go on by themselves.  One that has no common end stays whole.
    """
    found, todo = [np.empty(0, np.int64)], [(0, len(a), 0, len(b))]
    while todo:
        start, stop, b_start, b_stop = todo.pop()
        inner = b[b_start:b_stop]
        if stop - start <= leaf:
            found.append(a[start:stop][_held(a[start:stop], inner)])
            continue
        middle, reach = (start + stop) // 2, 8
        while True:
            low, high = max(start, middle - reach), min(stop, middle + reach)
            hits = low + np.flatnonzero(_held(a[low:high], inner))
            if len(hits) or (low, high) == (start, stop):
                break
            reach *= 4
        if len(hits):
            cut = hits[np.abs(hits - middle).argmin()]
            b_cut = b_start + int(np.searchsorted(inner, a[cut]))
            found.append(a[cut : cut + 1])
            todo += [(start, cut, b_start, b_cut), (cut + 1, stop, b_cut + 1, b_stop)]
    return np.sort(np.concatenate(found))


class Links(NamedTuple):
    """The tokens of a batch of documents over one run of bytes."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    doc_ends: np.ndarray  #: where each document's bytes end
    pairs: np.ndarray  #: the two ids of each link, as one number
    docs: np.ndarray  #: the document of each link

    @classmethod
    def of(cls, batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Links:
        """Tokens overlap once between each two ends that follow each other, of whichever tokenizer."""
        a, b = token_ids(batch["a"]), token_ids(batch["b"])
        a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
        counts = pc.binary_length(batch["a"]).to_numpy() // 2
        doc_ends = np.r_[0, a_ends][np.cumsum(counts)]
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[np.r_[True, ends[1:] != ends[:-1]][: len(ends)]]
        pairs = a[np.searchsorted(a_ends, ends)] * len(b_sizes) + b[np.searchsorted(b_ends, ends)]
        return cls(a, b, a_ends, b_ends, doc_ends, pairs, np.searchsorted(doc_ends, ends))

    def groups(self, tokenizers: Tokenizers) -> tuple[np.ndarray, list[str]]:
        """Each document's number of groups, and its groups as text: `a,a|b;a|b,b`."""
        cuts = common_ends(self.a_ends, self.b_ends)
        a_last, b_last = np.searchsorted(self.a_ends, cuts), np.searchsorted(self.b_ends, cuts)
        a_group, b_group = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_group[a_last], b_group[b_last] = 1, 1
        names = np.empty(len(self.a) + len(self.b), object)
        # A group's ids stand before those of the next one, the first tokenizer's in front.
        before = np.r_[0, b_last + 1][np.cumsum(a_group) - a_group]
        names[np.arange(len(self.a)) + before] = tokenizers.a_names[self.a + a_group * len(tokenizers.a_sizes)]
        before = (a_last + 1)[np.cumsum(b_group) - b_group]
        names[np.arange(len(self.b)) + before] = tokenizers.b_names[self.b + b_group * len(tokenizers.b_sizes)]
        ends = np.searchsorted(self.a_ends, self.doc_ends, "right") + np.searchsorted(self.b_ends, self.doc_ends, "right")
        groups = np.searchsorted(cuts, self.doc_ends, "right")
        texts = ["".join(names[i:j].tolist())[:-1] for i, j in zip([0, *ends[:-1]], ends, strict=True)]
        return np.diff(groups, prepend=0), texts


def _parts(batch: pa.RecordBatch):
    """Slices of a batch with about half a million tokens each, one row at least."""
    yield from (batch.slice(start, end - start) for start, end in blocks(batch["a"], 1 << 20))


def pair_counts(tokens: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """In how many documents each pair of token ids is linked: `pair`, `n`, and whether `n` is the highest of its first id."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabularies)

    def run(batches):
        tokenizers = _loaded(shared.value)
        for batch in batches:
            for part in _parts(batch):
                links = Links.of(part, tokenizers.a_sizes, tokenizers.b_sizes)
                once = np.unique(links.docs << 32 | links.pairs)
                pairs, n = np.unique(once & 0xFFFFFFFF, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    counts = stored(tokens.select("a", "b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    first = F.floor(F.col("pair") / len(_loaded(vocabularies).b_sizes)).alias("first")
    highest = counts.groupBy(first).agg(F.max("n").alias("highest"))
    # One row for each id of the first vocabulary, at most.
    return counts.select("pair", "n", first).join(F.broadcast(highest), "first").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


_ALIGNED = "n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long"


def _summed(tokens: DataFrame, shared, counts, with_groups: bool) -> DataFrame:
    """Sums over each document's links that are among `counts`; everything else about it only once, `with_groups`."""
    schema = StructType([tokens.schema["row"], tokens.schema["number"], *StructType.fromDDL(_ALIGNED)])

    def run(batches):
        tokenizers, (pairs, n, best) = _loaded(shared.value), counts.value
        for batch in batches:
            for part in _parts(batch):
                links = Links.of(part, tokenizers.a_sizes, tokenizers.b_sizes)
                once, link = np.unique(links.pairs, return_inverse=True)
                place = np.minimum(np.searchsorted(pairs, once), len(pairs) - 1)
                known = pairs[place] == once if len(pairs) else np.zeros(0, bool)
                sums = lambda x: np.bincount(links.docs, np.where(known, x[place], 0)[link], len(part)).astype(np.int64)
                rest = [pa.nulls(len(part), t) for t in (pa.int64(), pa.string(), pa.int64())]
                if with_groups:
                    n_groups, groups = links.groups(tokenizers)
                    rest = [pa.array(n_groups), pa.array(groups), pa.array(np.bincount(links.docs, minlength=len(part)))]
                lengths = [pc.divide(pc.binary_length(part[name]), 2).cast(pa.int64()) for name in "ab"]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["number"], *lengths, *rest, pa.array(sums(best)), pa.array(sums(n))], names=schema.names
                )

    return tokens.select("row", "number", "a", "b").mapInArrow(run, schema)


def aligned(
    docs: DataFrame,
    vocabularies: Vocabularies,
    text: str = "text",
    carry: Sequence[str] | None = None,
    pairs_at_once: int = PAIRS_AT_ONCE,
) -> DataFrame:
    """Align both tokenizers over every whole text.

    Returns `row` (the carried columns of `docs`, by default all), `n_a` and `n_b` tokens, `n_groups`,
    `groups` (the ids of each group, as `a,a|b;a|b,b`), `n_links`, `n_best` (links
    that no other of their first id exceeds in documents) and `count_sum` (the
    links' documents, added up).  Rows without tokens have zeros and an empty
    text.  Each row counts as a document, also where it repeats another.

    The counts of id pairs travel to the executors in parts of `pairs_at_once`.
    Further parts take a further pass over the stored tokens each.
    """
    tokens = tokenized(docs, vocabularies, text, carry).withColumn("number", F.monotonically_increasing_id())
    tokens = stored(tokens, "tokens")
    counts = stored(pair_counts(tokens, vocabularies), "pair-counts")
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(vocabularies)
    parts = counts.count() // pairs_at_once + 1
    found = []
    for part in range(parts):
        some = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toPandas().sort_values("pair")
        sent = context.broadcast(tuple(some[c].to_numpy(np.int64) for c in ("pair", "n", "best")))
        sums = _summed(tokens, shared, sent, with_groups=part == 0)
        if part:
            sums = stored(sums.select("number", "n_best", "count_sum"), "sums")
            sent.destroy()
        found.append(sums)
    whole, *others = found  # the groups, which take more room than the texts, are never stored
    for more in others:
        more = more.select("number", F.col("n_best").alias("best"), F.col("count_sum").alias("sum"))
        whole = whole.join(more, "number").withColumns(
            {"n_best": F.col("n_best") + F.col("best"), "count_sum": F.col("count_sum") + F.col("sum")}
        ).drop("best", "sum")
    return whole.drop("number")
