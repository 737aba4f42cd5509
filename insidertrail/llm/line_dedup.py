"""Drop lines that repeat across documents, with levelled sorted runs of line hashes.

A store keeps, for every long line seen, how many documents hold it and which
is the last.  A batch of documents is joined with the stored runs: lines that
none of them holds form a new run, the others are noted beside it as known.
When a level has enough runs, they are merged into one run of the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insidertrail.llm.texts import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACE = " \t\n\x0b\x0c\r"
_HASHES = ["high", "low"]
_LINE = [*_HASHES, "documents", "last_id"]


class LineRuns:
    """The runs of one store; `path` must be a folder that all executors share.

    Of the rows of a line, the one in the run of its first batch is new and all
    others are known, so new lines are never counted again: runs are merged
    by sorting alone.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 3):
        self.spark, self.path, self.fanout = spark, path, fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, lines: DataFrame, level: int) -> None:
        path = f"{self.path}/run={self.written}"
        lines.sortWithinPartitions("known", *_HASHES).write.partitionBy("known").parquet(path)
        self.written += 1
        self.levels[level].append(path)

    def _read(self, runs: list[str]) -> DataFrame:
        schema = "high long, low long, documents long, last_id long, run int, known boolean"
        if not runs:
            return self.spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("line")).select("line.*")
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*runs)

    def _lines(self) -> DataFrame:
        return self._read([run for runs in self.levels for run in runs])

    def add(self, lines: DataFrame) -> None:
        """Add the lines of a batch (high, low, doc_id), each once per document."""
        mine = lines.groupBy(*_HASHES).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id"))
        earlier = self._lines().where("not known").select(*_HASHES, F.lit(True).alias("earlier"))
        mine = mine.join(earlier, _HASHES, "left")
        self._write(mine.select(*_LINE, F.col("earlier").isNotNull().alias("known")), 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self._write(self._read(runs).select(*_LINE, "known").repartition(*_HASHES), level + 1)
                runs.clear()

    def seen(self) -> DataFrame:
        """All lines of the store: high, low, documents, last_id."""
        again = self._lines().where("known").groupBy(*_HASHES).agg(F.sum("documents").alias("more"), F.max("last_id").alias("later"))
        return self._lines().where("not known").join(again, _HASHES, "left").select(
            *_HASHES,
            (F.col("documents") + F.coalesce("more", F.lit(0))).alias("documents"),
            F.greatest("last_id", "later").alias("last_id"),
        )


def _lower(text: Column) -> Column:
    """A-Z lower-cased; plain ASCII takes the faster way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def _line_hashes(text: Column, least: int) -> Column:
    """For each line, a 128-bit hash of it without its outer white space, A-Z lower-cased; null if it is short.

    Each step goes over all lines before the next one, as Spark would repeat a
    step for every mention of it within one function.
    """
    keys = F.transform(F.split(_lower(text), "\n", -1), lambda line: F.trim(line, F.lit(_SPACE)))
    hashes = lambda key: F.struct(F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low"))
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= least, hashes(key)))


def _without(lines: Column, dropped: Column) -> Column:
    """The lines whose numbers, from 0, are not in the sorted list `dropped`."""
    bounds = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    pieces = F.transform(
        F.sequence(F.lit(1), F.size(bounds) - 1),
        lambda i: F.slice(lines, F.get(bounds, i - 1) + 2, F.get(bounds, i) - F.get(bounds, i - 1) - 1),
    )
    return F.flatten(pieces)


def without_repeated_lines(
    docs: DataFrame,
    path: str,
    least_chars: int = 20,
    least_documents: int = 3,
    batches: int = 4,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every document without the lines that it shares with others.

    A line of at least `least_chars` code points found in at least
    `least_documents` documents stays only in the one with the largest id.
    Lines are compared without outer white space, A-Z lower-cased.  Returns
    `doc_id`, `n_lines`, `n_dropped` and the remaining `text`, one row per row
    of `docs`.  A null or empty text has one empty line.

    The runs of lines go to `path`.  Rows that repeat an id count as one
    document for each text and are cut alike; rows without an id lose no line
    and count for none.
    """
    docs = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    )
    split = F.split("text", "\n", -1)
    keys = docs.where("doc_id is not null").select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _line_hashes(F.col("text"), least_chars).alias("keys"),
    )
    keys = stored(keys.distinct(), "line-keys")
    runs = LineRuns(docs.sparkSession, path)
    for batch in range(batches):
        mine = keys.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        lines = mine.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
        runs.add(lines.select("key.*", "doc_id"))
    repeated = stored(runs.seen().where(F.col("documents") >= least_documents), "repeated-lines")
    dropped = (
        keys.select("doc_id", "text_hash", F.posexplode("keys").alias("number", "key"))
        .select("doc_id", "text_hash", "number", "key.*")
        .join(repeated, _HASHES)
        .where("doc_id < last_id")
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_list("number")).alias("dropped"))
    )
    dropped = stored(dropped, "dropped-lines").withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    cut = docs.join(dropped, (docs.doc_id == dropped.id) & (F.xxhash64(docs.text) == dropped.hash), "left")
    return cut.select(
        "doc_id",
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(_without(split, F.col("dropped")), "\n")).alias("text"),
    )
