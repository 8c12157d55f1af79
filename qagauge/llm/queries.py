"""Jobs over a folder of tables: each applies one operator to a whole table.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``embeddings.parquet`` (vec_id, embedding), ``labels.parquet`` (doc_id,
quality) and ``conversations.parquet`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, run_dir
from . import bpe, filter_audit, fingerprints, jaccard, language, mixing, passages, perplexity, quality, resampling, sharding, vectors


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """Part of a document by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with cosine 0.95 or more."""
    return vectors.near_vectors(read(spark, data_dir, "embeddings"))


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every text, encoded and decoded again."""
    ranks = bpe.read_ranks(ranks_path or bpe.default_ranks_path())
    return bpe.encode_documents(read(spark, data_dir, "documents"), ranks, with_ids=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every text."""
    docs = read(spark, data_dir, "documents")
    return quality.quality_rules(docs, quality.fit_line_field(docs, read(spark, data_dir, "labels")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every text; a fifth of the documents is held out of learning."""
    docs = read(spark, data_dir, "documents")
    found = language.identify_languages(docs, language.learn_languages(docs.where(fold(5) != 0)))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources by weight takes."""
    path = run_dir(prepare(spark), "document-sizes")
    read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")
                                              ).write.parquet(path)
    return mixing.mix_sources(spark.read.parquet(path)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of texts that share 80% of their five-word sequences."""
    return jaccard.similar_texts(read(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every text; a seventh of the documents is held out of learning."""
    docs = read(spark, data_dir, "documents")
    scores = perplexity.score_texts(docs, perplexity.count_pairs(docs.where(fold(7) != 2)))
    return scores.withColumn("held_out", fold(7) == 2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text without the passages that an earlier text holds."""
    return passages.remove_repeats(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove in every order, for each language."""
    return filter_audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are."""
    return fingerprints.compare_with_edits(read(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark's texts."""
    return resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
