"""Counters beyond 32 bits end in a row or a dead letter, in tables and streams."""

import datetime as dt
import json
import os
import tempfile

import pytest

from qagauge.operators import gating, messages, retry, store
from qagauge.plans import streams
from qagauge.sources.tables import TABLE_SCHEMAS

LARGEST = 2**31 - 1
COUNTERS = ("intentos", "intento", "intentos_realizados", "reintentos", "intentos_calidad")
TOPICS = ("preguntas-nuevas", "respuestas-exitosas", "errores-cuota", "resultados-validados")


@pytest.fixture(scope="module")
def log_dir(spark):
    """Made up for the test: every topic with every counter at and beyond the limit."""
    folder = tempfile.mkdtemp(prefix="counters-")
    rows = []
    for topic in TOPICS:
        for counter in COUNTERS:
            for value in (LARGEST, 3_000_000_000, -3_000_000_000, 1e300, 10**25):
                payload = {"pregunta": f"q{len(rows)}", "respuesta_original": "a", "respuesta_llm": "b", "score": 0.7}
                rows.append((len(rows), topic, 0, len(rows), dt.datetime(2026, 3, 3), json.dumps({**payload, counter: value})))
    spark.createDataFrame(rows, TABLE_SCHEMAS["topic_log"]).coalesce(1).write.parquet(f"{folder}/topic_log.parquet")
    for name in ("answer_store", "question_registry", "text_vectors", "model_responses"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_operators_keep_every_row(spark, log_dir):
    decoded = messages.decode(spark.read.parquet(f"{log_dir}/topic_log.parquet"))
    assert decoded.filter("parsed").count() == 100
    requests = {r.question: (r.attempt, r.quality_attempt) for r in messages.union_requests(decoded).collect()}
    assert len(requests) == 100 and requests["q0"] == (LARGEST, 1) and requests["q15"] == (1, LARGEST)
    assert {r.action for r in retry.error_schedule(decoded.filter("n_intento > 3")).collect()} == {retry.DISCARD}
    assert gating.mark_low_score_retries(decoded.filter("n_reintentos > 0"), dt.datetime(2026, 3, 3)).count() == 0
    checked = {r.question: r for r in store.store_schema_check(decoded).filter("ok").collect()}
    assert checked["q11"].attempts == LARGEST and checked["q10"].attempts == LARGEST and checked["q0"].attempts == 1


@pytest.mark.parametrize("job,published", [
    ("quality_stream", True), ("score_gate_stream", True), ("error_retry_stream", True),
    ("generate_answers", False), ("route_requests", True), ("upsert_validated_stream", False)])
def test_streams_take_every_counter_and_publish(spark, log_dir, job, published):
    output = tempfile.mkdtemp(prefix=f"{job}-")
    result = getattr(streams, job)(spark, log_dir, output=output)
    assert result.count() == 25
    sent = f"{output}/out/topic_log"
    assert os.path.exists(sent) == published
    if published:
        log = spark.read.option("recursiveFileLookup", "true").schema(TABLE_SCHEMAS["topic_log"]).parquet(sent)
        assert messages.decode(log).filter("parsed AND question IS NOT NULL").count() == log.count() > 0
