"""Jobs over a tables folder: each applies one operator to a whole table.

Every job takes the session and the folder with the tables and returns one
row per input row.  Digests stand for texts and id lists, so results stay
small and can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insidertrail.llm import (
    align,
    bpe,
    decontaminate,
    exact_dedup,
    language,
    line_dedup,
    maxent,
    near_dedup,
    set_join,
    sharding,
    toxicity,
    warc,
)
from insidertrail.plans.workspace import fresh_dir
from insidertrail.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARIES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
SHARDS = 8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _remainder(divisor: int):
    """A document's part: the checksum of its id as text, modulo `divisor`."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into eight shards of near equal bytes through a stored slot map.

    `slot` is the record's place in its shard, `virtual_slot` its fixed hash slot.
    """
    records = sharding.slotted(_table(spark, tables_dir, "documents"))
    path = fresh_dir(spark, "slot-map")
    sharding.write_slot_map(sharding.balanced(sharding.slot_sizes(records), SHARDS), path, version=1)
    return sharding.sharded(records, sharding.read_slot_map(spark, path)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again, and report digests of both."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, vocabulary_path()).select("row.doc_id", "ids")
    return bpe.decode(encoded, vocabulary_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated(found: DataFrame) -> DataFrame:
    """Add `n_hit` and `contaminated`: at least a twentieth of the words lie in benchmark passages."""
    found = found.withColumn("n_hit", decontaminate.hit_words())
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and which items those are."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_passages(docs, _table(spark, tables_dir, "benchmark"))
    return contaminated(found).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connect documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list the records read back."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a language model of nine tenths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return maxent.scored(docs, _remainder(10) != 0).withColumn("held_out", _remainder(10) == 0)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(_remainder(3) != 1))
    found = language.identify(docs.select("doc_id", "text"), model).select("row.doc_id", "lang_pred", "score")
    return found.withColumn("held_out", _remainder(3) == 1)


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop long lines that three or more documents share, except in the last of them."""
    docs = _table(spark, tables_dir, "documents")
    return line_dedup.without_repeated_lines(docs, fresh_dir(spark, "line-runs")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate every document's quality and, in view of it, its toxicity."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    categories = ("quality", "toxic")
    chain = toxicity.train(docs, _table(spark, tables_dir, "labels"), categories)
    return toxicity.rate(docs, chain, categories).select(
        "row.doc_id",
        (F.col("toxic") >= 0.5).alias("toxic"),
        F.col("toxic").alias("toxic_score"),
        F.col("quality").alias("quality_score"),
    )


def group_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal texts, letter case of A-Z aside."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connect documents whose four-word shingles agree in 85 per cent, without losing a link."""
    return set_join.similar_documents(_table(spark, tables_dir, "documents"), shingle=4, percent=85)


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align a byte-level and a piece vocabulary over all documents, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = align.Vocabularies.read(*(os.path.join(folder, name) for name in ALIGNED_VOCABULARIES))
    found = align.aligned(_table(spark, tables_dir, "documents"), vocabularies, carry=["doc_id"])
    return found.select(
        "row.doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
