"""Byte-pair encoding and decoding of whole texts with a given vocabulary file."""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from insidertrail.llm.texts import map_texts

#: White space as the vocabulary's split pattern means it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Letters and numbers of recent Unicode versions that the vocabulary's split pattern does not count as such.
_UNASSIGNED = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)

#: Capitals of recent Unicode versions, which Python does not lower-case yet.
_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
    **{capital: capital + 0x20 for capital in range(0x10D50, 0x10D66)},
    **{capital: capital + 0x1B for capital in range(0x16EA0, 0x16EB9)},
}

#: Letters of the longest words whose ids are kept for their next occurrence.
LONGEST_KEPT = 40


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class _NewerCharacter(Exception):
    """A word holds a character on which the installed Unicode tables differ from the vocabulary's."""


class WordTokenizer(dict):
    """Token ids of each word, worked out on first use and kept for up to `limit` words of common length."""

    def __init__(self, definition: str, limit: int = 200_000):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        pattern = pattern.replace(r"\s", _SPACE)
        self.words = regex.compile(pattern).findall
        older = pattern.replace(r"\p{L}", rf"[\p{{L}}--[{_UNASSIGNED}]]").replace(r"\p{N}", rf"[\p{{N}}--[{_UNASSIGNED}]]")
        self.older_words = regex.compile(older, regex.V1).findall
        self.newer = regex.compile(f"[{_UNASSIGNED}{''.join(map(chr, _CAPITALS))}]").search
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = _byte_letters()
        self.limit = limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        # The characters looked for begin at U+0558, so most words need no search.
        if max(word) >= "\u0558" and self.newer(word):
            raise _NewerCharacter
        ids = self.word_ids(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def word_ids(self, word: str) -> tuple[int, ...]:
        symbols = [self.letters[b] for b in word.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.word_end
        return tuple(self.vocabulary[s] for s in self.merged(symbols) if s in self.vocabulary)

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply merges, best rank first and leftmost first among equals.

        The symbols form a doubly linked list.  A queued merge is stale when
        one of its two symbols has since been merged into another.
        """
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        ranks = self.ranks
        queue = [
            (ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks
        ]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (new := (symbols[left], symbols[right])) in ranks:
                    heapq.heappush(queue, (ranks[new], left, new))
        return [s for s in symbols if s]

    def ids(self, text: str) -> list[tuple[int, ...]]:
        """Token ids of the text, grouped by word."""
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            return list(
                chain.from_iterable(
                    [(self.special[part],)] if i % 2 else self.ids(part) for i, part in enumerate(parts)
                )
            )
        text = unicodedata.normalize("NFC", text)
        # Each character is lower-cased alone, so a sigma never takes its final form.
        text = text.replace("Σ", "σ").lower()
        try:
            return list(map(self.__getitem__, self.words(text)))
        except _NewerCharacter:
            return list(map(self.word_ids, self.older_words(text.translate(_CAPITALS))))


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _strings(definition: str) -> np.ndarray:
    """The vocabulary's string for each token id."""
    spec = json.loads(definition)
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    strings = np.full(1 + max(tokens.values()), "", object)
    strings[list(tokens.values())] = list(tokens)
    return strings


class _Definition:
    """A vocabulary file's content, sent to each executor once."""

    def __init__(self, docs: DataFrame, path: str):
        with open(path, encoding="utf-8") as file:
            self.shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenizer(self) -> WordTokenizer:
        return _tokenizer(self.shared.value)


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Token ids of every whole text: `row` (the columns of `docs`) and `ids`.

    `vocabulary` is the path of a tokenizer definition in JSON on the machine
    that starts the job.  A null or empty text has no ids.  A special token's
    string in a text becomes that token.
    """
    definition = _Definition(docs, vocabulary)

    def run(texts: list[str | None]) -> list[pa.Array]:
        tokenizer = definition.tokenizer()
        encoded = [
            np.fromiter(chain.from_iterable(tokenizer.ids(one)), np.int32) if one else np.empty(0, np.int32)
            for one in texts
        ]
        ends = np.cumsum([0, *map(len, encoded)])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(encoded)))]

    return map_texts(docs, "ids array<int>", run, text)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """The columns of `encoded` and `decoded`: the vocabulary strings of `ids`, joined by spaces.

    Null ids decode to an empty text.
    """
    definition = _Definition(encoded, vocabulary)
    rows = encoded.select(F.struct("*").alias("row"), F.col(ids).alias("ids"))
    schema = StructType([rows.schema["row"], StructField("decoded", StringType())])

    def run(batches):
        strings = _strings(definition.shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                column = part.column(1)
                ends = column.offsets.to_numpy()
                tokens = strings[column.values.to_numpy()[ends[0] : ends[-1]]]
                ends = ends - ends[0]
                texts = [" ".join(tokens[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema).select("row.*", "decoded")
