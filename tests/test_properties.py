"""Properties checked against brute-force Python on generated inputs."""

import json
import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qagauge.functions.scores import lexical_cosine
from qagauge.operators.ordering import running_totals, with_positions

WORDS = ["hola", "Hola", "mundo", "año", "niño", "😊", "42", "x1", "data", "ÑU", "der", "straße"]
text_st = st.lists(st.sampled_from(WORDS + [" ", ", ", "!", "\n", "--"]), max_size=25).map("".join)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_lexical(a, b):
    if a is None or b is None:
        return 0.0
    ta = Counter(re.findall(r"[^\W_]+", a.lower()))
    tb = Counter(re.findall(r"[^\W_]+", b.lower()))
    dot = sum(ta[t] * tb[t] for t in ta)
    na, nb = sum(v * v for v in ta.values()), sum(v * v for v in tb.values())
    return dot / math.sqrt(na * nb) if na and nb else 0.0


@SLOW
@given(st.lists(st.tuples(text_st, text_st), min_size=1, max_size=20))
def test_lexical_cosine_matches_counter_cosine(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(lexical_cosine("a", "b")).collect()]
    for (a, b), value in zip(pairs, got):
        assert math.isclose(value, brute_lexical(a, b), abs_tol=1e-12)
    # Symmetric in its two texts.
    swapped = [r[0] for r in df.select(lexical_cosine("b", "a")).collect()]
    assert all(math.isclose(x, y, abs_tol=1e-12) for x, y in zip(got, swapped))


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 3)),
                min_size=1, max_size=60), st.integers(1, 7))
def test_positions_and_running_sums_match_row_order(spark, rows, parts):
    data = [(i, key, v) for i, (key, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, key string, v int")
    got = running_totals(df, ["id"], by=["key"], sums={"total": F.col("v")}, num_partitions=parts).collect()
    expected = {}
    seen, acc = Counter(), Counter()
    for i, key, v in data:
        seen[key] += 1
        acc[key] += v
        expected[i] = (seen[key], acc[key])
    assert {r.id: (r.position, r.total) for r in got} == expected
    flat = with_positions(df, ["id"], num_partitions=parts).collect()
    assert {r.id: r.position for r in flat} == {i: i + 1 for i, _, _ in data}


def _py_kind(obj, key):
    if key not in obj:
        return "absent"
    v = obj[key]
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    return type(v).__name__


json_value = st.one_of(
    st.none(), st.booleans(), st.integers(-5, 5), st.floats(-2, 2, allow_nan=False, width=32),
    st.text(alphabet="aé😊 \"\\\n\tñ{}", max_size=6),
    st.fixed_dictionaries({"seconds": st.integers(0, 9)}), st.just({}), st.lists(st.integers(0, 3), max_size=2))
payload_st = st.one_of(
    st.dictionaries(st.sampled_from(["pregunta", "respuesta_original", "respuesta_yahoo", "score", "intento",
                                     "intentos", "retry_delay"]), json_value, max_size=6)
    .flatmap(lambda d: st.sampled_from([True, False]).map(lambda a: json.dumps(d, ensure_ascii=a))),
    st.sampled_from(['{"pregunta": ', "[1]", '"x"', "nope", None]))


@SLOW
@given(st.lists(payload_st, min_size=1, max_size=25))
def test_decoded_fields_follow_json_types(spark, payloads):
    from qagauge.operators.messages import decode

    rows = [(i, "preguntas-nuevas", 0, i, None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_id long, topic string, shard int, msg_offset long, "
                               "received_at timestamp, payload string")
    got = {r.msg_id: r for r in decode(df).collect()}
    for i, p in enumerate(payloads):
        r = got[i]
        try:
            obj = json.loads(p) if p is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert not r.parsed and r.question is None
            continue
        assert r.parsed
        q = obj.get("pregunta")
        assert r.question == (q if isinstance(q, str) else None)
        kinds = {k: _py_kind(obj, k) for k in ("score", "intento", "intentos", "retry_delay")}
        s = obj.get("score")
        assert (r.score is None) == (kinds["score"] not in ("integer", "number"))
        if r.score is not None:
            assert math.isclose(r.score, float(s), rel_tol=1e-6)
        assert r.intento == (obj["intento"] if kinds["intento"] == "integer" else None)
        given_ref = "respuesta_original" in obj and obj["respuesta_original"] is not None
        ref = obj.get("respuesta_original") if given_ref else obj.get("respuesta_yahoo")
        assert r.reference_answer == (ref if isinstance(ref, str) else None)
        d = obj.get("retry_delay")
        if kinds["retry_delay"] in ("integer", "number"):
            expected_delay = float(d)
        elif isinstance(d, dict) and isinstance(d.get("seconds"), int) and not isinstance(d.get("seconds"), bool):
            expected_delay = float(d["seconds"])
        else:
            expected_delay = 60.0
        assert math.isclose(r.delay_seconds, expected_delay, rel_tol=1e-6)
