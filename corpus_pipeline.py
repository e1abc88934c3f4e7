"""A training corpus from raw documents: known language, no near copies, no benchmark items,
personal data masked, encoded as SentencePiece ids.

Every stage works on all documents that the one before it kept, stored as Parquet between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm import decontamination, language, near_duplicates, personal_data, pieces
from quarterdeck.sources.sinks import fresh_dir

MIN_LANGUAGE_SCORE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no language seen in the corpus."""
    found = language.identify_languages(docs, language.learn_languages(docs), columns=docs.columns)
    return found.where((F.col("language") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, once."""
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    left = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    return left.withColumn("content", F.xxhash64("text")).dropDuplicates(["doc_id", "content"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaks = decontamination.find_benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leak_id"]), "left_anti")


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    found = personal_data.find_personal_data(docs, into="_spans")
    text = personal_data.mask(F.col("text"), F.col("_spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return pieces.encode_pieces(docs, with_decoded=True)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal_data", masked),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
