"""From raw documents to training tokens: filter, deduplicate, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` with the documents the stage
before it kept and returns a DataFrame; all but the last return the columns of
the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qagauge.llm import bpe, jaccard, mixing, passages, quality
from qagauge.llm.arrow import written
from qagauge.llm.queries import read
from qagauge.session import prepare, run_dir


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules; each row is judged by its own text."""
    model = quality.fit_line_field(docs, read(spark, data_dir, "labels"))
    return quality.quality_rules(docs, model, keep_columns=True)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of lowest id of each group of near-duplicates.

    Rows that repeat an id and its text count once.  An id with different texts
    can't tell which of them is a copy, so each of its texts stays; so do rows
    without an id.
    """
    ids = written(jaccard.similar_texts(docs.where("doc_id IS NOT NULL")).groupBy("doc_id").agg(
        F.min(F.expr("component_id <> doc_id")).alias("copy"), F.count("*").alias("times"),
        F.expr("min(signature) <> max(signature)").alias("differs"),
    ).where("copy OR times > 1"), run_dir(spark, "similar-ids"))
    once = docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(ids.where("times > 1 AND (differs OR NOT copy)").select("doc_id"), "doc_id", "left_semi")
    return once.unionByName(repeated.select(docs.columns).dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds out of the texts."""
    return passages.remove_repeats(docs, keep_columns=True).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source as often as its weight asks."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and check that they decode to themselves."""
    return bpe.encode_documents(docs, bpe.read_ranks(bpe.default_ranks_path()))


STAGES = [
    ("quality rules", drop_boilerplate),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources", mix_by_source),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs, folder = read(prepare(spark), data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
