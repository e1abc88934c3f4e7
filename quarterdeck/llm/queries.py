"""Corpus jobs over the ``documents`` table: each applies one operator to all whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm import language, line_labels, personal_data, pieces, quality_rank, token_files
from quarterdeck.llm.decontamination import find_benchmark_leaks
from quarterdeck.llm.near_duplicates import near_duplicate_groups
from quarterdeck.llm.repeated_bytes import remove_repeated_bytes
from quarterdeck.llm.repeated_phrases import remove_repeated_phrases
from quarterdeck.llm.resampling import draw_like_target
from quarterdeck.llm.vector_clusters import cluster_vectors
from quarterdeck.sources.sinks import fresh_dir


def _table(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(count: int):
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every text's SentencePiece ids and of the text decoded from them."""
    found = pieces.decode_pieces(pieces.encode_pieces(_table(spark, root)))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base counts of every text and whether its content lines are worth keeping."""
    docs = _table(spark, root)
    return line_labels.apply_quality_rules(docs, line_labels.learn_line_field(docs, _table(spark, root, "labels")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every text; a fifth of the documents is held out from learning."""
    docs = _table(spark, root)
    ranking = quality_rank.learn_ranking(docs, _table(spark, root, "labels").where(_fold(5) != 0))
    return quality_rank.score_quality(docs, ranking).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= quality_rank.THRESHOLD).cast("int").alias("predicted"))


def token_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write all texts as fixed-length token sequences and read each document back."""
    folder = fresh_dir(spark, "token-sequences")
    token_files.write_sequences(_table(spark, root), folder)
    return token_files.read_documents(spark, folder)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text; a quarter of the documents is held out from learning."""
    docs = _table(spark, root)
    filters = language.learn_languages(docs.where(_fold(4) != 2))
    return language.identify_languages(docs, filters).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every text, by kind."""
    found = personal_data.find_personal_data(_table(spark, root).select("doc_id", "text"))
    base = [kind.name for kind in personal_data.BASE_KINDS]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    in_base = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *map(count, base), F.sha2(joined(in_base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(_table(spark, root), words=4)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text without the 200-byte strings that occur elsewhere too."""
    found = remove_repeated_bytes(_table(spark, root))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text without the 20-word passages that an earlier text holds."""
    found = remove_repeated_phrases(_table(spark, root))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased."""
    return find_benchmark_leaks(_table(spark, root), _table(spark, root, "benchmark"))


def drawn_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a twentieth of the documents, those most like the benchmark's texts."""
    return draw_like_target(_table(spark, root), _table(spark, root, "benchmark"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every complete embedding vector."""
    return cluster_vectors(_table(spark, root, "embeddings"))
