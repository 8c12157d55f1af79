"""Jobs that run model backends over the tables: embedding answer texts,
scoring by fresh embeddings, and calling a hosted model for unanswered
questions.  Each distinct text or question is sent to the backend once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import build_prompt, normalize_answer
from ..operators import generation as g
from ..operators import scoring
from ..operators.messages import readable, requests_with_question
from ..operators.models import HashingEncoder, HttpGenerator
from ..operators.store import split_known
from ..session import run_dir
from ..sources.tables import write_snapshot
from ..sources.topics import ANSWERS, REQUESTS
from .common import decoded_topics, table


def default_encoder() -> HashingEncoder:
    return HashingEncoder(dim=64)


def answer_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty reference and generated answer texts of the answer topic."""
    answers = readable(decoded_topics(spark, data_dir, [ANSWERS]))
    texts = answers.select(F.explode(F.array("reference_answer", "generated_answer")).alias("text"))
    return texts.filter(F.col("text").isNotNull() & (F.col("text") != "")).distinct()


def embed_texts(spark: SparkSession, data_dir: str,
                encoder_factory: Callable = default_encoder) -> DataFrame:
    """One vector per distinct answer text, keyed like the stored vectors.

    Texts are de-duplicated before encoding (a hot answer is encoded once),
    and the encoder is loaded once per worker.
    """
    embedded = scoring.embed_texts(answer_texts(spark, data_dir), "text", encoder_factory)
    return embedded.select(F.md5("text").alias("text_md5"), "text", "vector")


def semantic_scores(spark: SparkSession, data_dir: str,
                    encoder_factory: Callable = default_encoder) -> DataFrame:
    """Clamped, rounded cosine of fresh embeddings of each message's two texts."""
    answers = readable(decoded_topics(spark, data_dir, [ANSWERS]))
    vectors = embed_texts(spark, data_dir, encoder_factory).select("text_md5", "vector")
    return scoring.vector_scores(answers, vectors).select("msg_id", "score", F.col("score_error").alias("error_type"))


def configured_client(spark: SparkSession) -> Callable[[], HttpGenerator]:
    """The hosted model that the session names.

    ``qagauge.model.url`` and ``qagauge.model.name`` say which; the API key is in
    the workers' environment variable that ``qagauge.model.key.env`` names.
    """
    url, name, key = (spark.conf.get(f"qagauge.model.{part}", None) for part in ("url", "name", "key.env"))
    return lambda: HttpGenerator(url, name or "default", key)


def generate_answers_live(spark: SparkSession, data_dir: str, client_factory: Callable | None = None,
                          output: str | None = None, parallelism: int | None = None) -> DataFrame:
    """Call the hosted model once per distinct question not yet stored.

    The prompts go through ``mapInPandas`` in Arrow batches with one client
    per worker; each outcome is written once before it is returned, since
    model calls cost money and are not repeatable.  Failures are rows with
    a status code and an error message.
    """
    factory = client_factory or configured_client(spark)
    requests = requests_with_question(decoded_topics(spark, data_dir, [REQUESTS]))
    unknown = split_known(requests, table(spark, data_dir, "answer_store")).filter(~F.col("known"))
    questions = unknown.select("question").distinct().withColumn("prompt", build_prompt("question"))
    called = g.generate_with_client(questions, factory, parallelism=parallelism)
    outcome = called.select(
        "question", "status_code", g.classify_outcome().alias("outcome"),
        normalize_answer("response_text", F.col("status_code") == 200).alias("answer"), "error_message")
    path = write_snapshot(outcome, f"{output or run_dir(spark, 'live_answers')}/outcomes")
    return spark.read.parquet(path)
