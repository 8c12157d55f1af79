"""Model-backed jobs with the offline encoder and a fake generator client."""

import math
import sys

import numpy as np
from pyspark import cloudpickle

from conftest import duck_for
from qagauge.operators.models import HashingEncoder, HttpGenerator
from qagauge.plans import models
from qagauge.plans import sql_parts as q


def test_hashing_encoder_is_deterministic_and_unit_length():
    enc = HashingEncoder(dim=32)
    a, b, empty = enc(["Hola mundo, hola", "hola MUNDO hola!", "..."])
    assert np.allclose(a, b) and math.isclose(float(np.linalg.norm(a)), 1.0, rel_tol=1e-6)
    assert not empty.any()


def test_embed_texts_one_vector_per_distinct_text(spark, sf001):
    rows = models.embed_texts(spark, sf001).collect()
    expected = {r[0] for r in duck_for(sf001).execute(f"""
        WITH {q.MESSAGES}, a AS (SELECT {q.reference()} AS r, {q.jstr('respuesta_llm')} AS g FROM msgs
                              WHERE topic = 'respuestas-exitosas' AND j IS NOT NULL)
        SELECT r FROM a WHERE r <> '' UNION SELECT g FROM a WHERE g <> ''""").fetchall()}
    assert {r.text for r in rows} == expected and len(rows) == len(expected)
    enc = models.default_encoder()
    for r in rows[:20]:
        assert np.allclose(np.array(r.vector, dtype=np.float32), enc([r.text])[0])


def test_semantic_scores_match_numpy_cosine(spark, sf001):
    got = {r.msg_id: r.score for r in models.semantic_scores(spark, sf001).collect()}
    pairs = duck_for(sf001).execute(f"""
        WITH {q.MESSAGES} SELECT msg_id, {q.reference()}, {q.jstr('respuesta_llm')} FROM msgs
        WHERE topic = 'respuestas-exitosas' AND j IS NOT NULL ORDER BY msg_id LIMIT 60""").fetchall()
    enc = models.default_encoder()
    for msg_id, ref, ans in pairs:
        if not ref or not ans:
            assert got[msg_id] == 0.0
            continue
        a, b = enc([ref, ans]).astype(np.float64)
        na, nb = np.linalg.norm(a), np.linalg.norm(b)
        raw = 0.0 if na == 0 or nb == 0 else float(a @ b / (na * nb))
        assert got[msg_id] == math.floor(min(1.0, max(0.0, raw)) * 10000 + 0.5) / 10000


class EchoClient:
    """A made-up model for the test: answers by echoing, fails on some prompts."""

    def __call__(self, prompts):
        out = []
        for p in prompts:
            if "?" in p[-40:]:
                raise RuntimeError("simulated outage")
            out.append((200, "  echo: " + p[-20:] + "\n", None))
        return out


# Python workers cannot import this test module; ship its classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_live_generation_turns_failures_into_rows(spark, sf001):
    got = models.generate_answers_live(spark, sf001, client_factory=EchoClient).collect()
    unknown = duck_for(sf001).execute(f"""
        WITH {q.MESSAGES}, r AS (SELECT {q.jstr('pregunta')} AS question FROM msgs
                             WHERE topic = 'preguntas-nuevas' AND j IS NOT NULL)
        SELECT DISTINCT question FROM r WHERE question IS NOT NULL
          AND question NOT IN (SELECT question FROM answer_store)""").fetchall()
    assert sorted(r.question for r in got) == sorted(u[0] for u in unknown)
    assert {r.status_code for r in got} <= {200, 500}
    for r in got:
        if r.status_code == 200:
            assert r.answer.startswith("echo: ") and r.error_message is None
        else:
            assert r.answer is None and "simulated outage" in r.error_message


def test_http_generator_without_endpoint_reports_failure():
    assert HttpGenerator(None)(["hola"]) == [(503, None, "no model endpoint configured")]


class CountingClient:
    """A made-up model for the test that appends each prompt it gets to a file."""

    def __init__(self, path):
        self.path = path

    def __call__(self, prompts):
        with open(self.path, "a", encoding="utf-8") as f:
            for p in prompts:
                f.write(p.replace("\n", " ") + "\n")
        return [(200, "ok", None) for _ in prompts]


def test_live_generation_calls_once_per_distinct_question(spark, sf001):
    import os
    import tempfile

    log = os.path.join(tempfile.mkdtemp(prefix="calls-"), "calls.txt")
    got = models.generate_answers_live(spark, sf001, client_factory=lambda: CountingClient(log),
                                       parallelism=3).collect()
    with open(log, encoding="utf-8") as f:
        calls = f.read().splitlines()
    assert len(calls) == len(got) == len({r.question for r in got})


class OneBadPrompt(CountingClient):
    """A made-up model for the test that fails on one prompt."""

    def __call__(self, prompts):
        answers = super().__call__(prompts)
        if "question 40" in prompts:
            raise RuntimeError("simulated outage")
        return answers
