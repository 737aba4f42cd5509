"""Clean a document table for language-model training, stage by stage.

Each stage reads what its predecessor kept and returns it without the
documents it rejects; the last one turns the texts into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insidertrail.llm import bpe, decontaminate, exact_dedup, jobs, language, near_dedup
from insidertrail.plans.workspace import fresh_dir
from insidertrail.sources.tables import table_path


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """`docs` less the ids that are not kept; rows without an id stay."""
    return docs.join(decisions.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: those without any letter.

    The model learns from the labelled documents of the same table.  Where no
    document has a label, nothing can be recognised and all documents stay.
    """
    model = language.train(docs)
    if not model.members:
        return docs
    return language.identify(docs, model).where("lang_pred != 'und'").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return _without(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents connected by four fifths of their five-word shingles, keep the one with the smallest id."""
    return _without(docs, near_dedup.near_duplicates(docs))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return jobs.contaminated(decontaminate.benchmark_passages(docs, benchmark)).where("not contaminated").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, and a digest of the text that they decode to."""
    vocabulary = jobs.vocabulary_path()
    encoded = bpe.encode(docs.select("doc_id", "text"), vocabulary).select("row.doc_id", "ids")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language", keep_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored as Parquet for the next."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
