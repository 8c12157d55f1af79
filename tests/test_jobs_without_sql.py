"""Jobs whose output is not fixed exactly: seeded samples, estimates, JSON
encodings and run-time stamps, checked against exact brute-force answers."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from conftest import duck_for
from qagauge.plans import corpus, messages, quality, stores
from qagauge.plans import sql_parts as q

NOW = dt.datetime(2026, 4, 2, 8, 30, 0)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def eligible_counts(folder):
    return dict(duck_for(folder).execute(f"WITH {q.ELIGIBLE} SELECT class_id, count(*) FROM eligible GROUP BY 1")
                .fetchall())


def test_prepare_corpus_sizes_rows_and_seed(spark, folder):
    prepared = corpus.prepare_corpus(spark, folder, cap=20).collect()
    counts = {}
    for r in prepared:
        counts[r.class_id] = counts.get(r.class_id, 0) + 1
    assert counts == {c: min(n, 20) for c, n in eligible_counts(folder).items()}
    assert len({r.line_no for r in prepared}) == len(prepared)
    eligible = {r[0]: r for r in duck_for(folder).execute(f"WITH {q.ELIGIBLE} SELECT * FROM eligible").fetchall()}
    for r in prepared:
        assert eligible[r.line_no][2:] == (r.question, r.reference_answer)
    again = {r.line_no for r in corpus.prepare_corpus(spark, folder, cap=20).collect()}
    assert again == {r.line_no for r in prepared}


def test_stratified_sample_over_all_rows(spark, folder):
    got = corpus.stratified_sample(spark, folder, cap=5).collect()
    raw = dict(duck_for(folder).execute(
        "SELECT class_id, count(*) FROM corpus_raw WHERE class_id BETWEEN 1 AND 10 GROUP BY 1").fetchall())
    counts = {}
    for r in got:
        counts[r.class_id] = counts.get(r.class_id, 0) + 1
    assert counts == {c: min(n, 5) for c, n in raw.items()}


def test_approx_distinct_within_five_percent(spark, folder):
    got = {r.day: r for r in stores.approx_distinct_questions(spark, folder).collect()}
    exact = duck_for(folder).execute(f"""
        WITH {q.MESSAGES}, r AS (SELECT CAST(received_at AS DATE) AS day, {q.jstr('pregunta')} AS question
                             FROM msgs WHERE topic = 'preguntas-nuevas' AND j IS NOT NULL)
        SELECT day, count(*), count(DISTINCT question) FROM r WHERE question IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for day, requests, distinct in exact:
        assert got[day].requests == requests
        assert abs(got[day].distinct_questions - distinct) <= 0.05 * distinct


def test_score_quantiles_rank_error(spark, folder):
    row = stores.approx_score_quantiles(spark, folder).first()
    scores = sorted(r[0] for r in duck_for(folder).execute(f"""
        WITH {q.MESSAGES} SELECT {q.jnum('score')} FROM msgs
        WHERE topic = 'resultados-validados' AND j IS NOT NULL AND {q.jnum('score')} IS NOT NULL""").fetchall())
    assert row.scores == len(scores)
    for p, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert value in scores
        lo = sum(1 for s in scores if s < value)
        hi = sum(1 for s in scores if s <= value)
        target = p * len(scores)
        assert lo - 0.01 * len(scores) - 1 <= target <= hi + 0.01 * len(scores) + 1


def test_encoded_messages_parse_back_to_the_decoded_fields(spark, folder):
    encoded = {r.msg_id: json.loads(r.value) for r in messages.encode_messages(spark, folder).collect()}
    decoded = {r.msg_id: r for r in messages.decode_messages(spark, folder)
               .filter((F.col("topic") == "resultados-validados") & F.col("parsed")).collect()}
    assert encoded.keys() == decoded.keys()
    for msg_id, obj in encoded.items():
        d = decoded[msg_id]
        assert set(obj) == {"pregunta", "respuesta_original", "respuesta_llm", "score", "intentos_realizados"}
        assert obj["pregunta"] == d.question and obj["respuesta_original"] == d.reference_answer
        assert obj["respuesta_llm"] == d.generated_answer and obj["intentos_realizados"] == d.intentos_realizados
        assert (obj["score"] is None and d.score is None) or math.isclose(obj["score"], d.score)


def test_run_time_columns_take_the_given_clock(spark, folder):
    made = corpus.make_requests(spark, folder, now=NOW)
    assert made.filter(F.col("event_time") != F.lit(NOW)).count() == 0
    retried = quality.low_score_retries(spark, folder, now=NOW)
    assert retried.filter(F.col("retried_at") != F.lit(NOW)).count() == 0
    bumped = stores.bump_access_counts(spark, folder, now=NOW)
    assert bumped.filter(F.col("bumped") & (F.col("updated_at") != F.lit(NOW))).count() == 0
    appended = stores.append_results(spark, folder, now=NOW)
    old_max = duck_for(folder).execute("SELECT max(id) FROM qa_results").fetchone()[0]
    assert appended.filter((F.col("id") > old_max) & (F.col("created_at") != F.lit(NOW))).count() == 0
