"""Boundary cases of the operators on small frames built by each test."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from qagauge.functions import scores, text, times
from qagauge.operators import cache, corpus, gating, messages, reports, retry, scoring, store
from qagauge.operators.ordering import with_positions
from qagauge.operators.sampling import stratified_sample
from qagauge.sources.csv_files import read_questions_csv, read_raw_corpus_csv, write_questions_csv

NOW = dt.datetime(2026, 3, 20, 12, 0, 0)


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_csv_round_trip_keeps_quotes_newlines_and_blanks(spark):
    odd = ['He said "hi"\nthen left', "back\\slash", "  outer blanks\t", 'a,b;"c"', "emoji 😊 y ñ",
           "line\r\nbreak"]
    pairs = spark.createDataFrame([(q, f"answer {i}") for i, q in enumerate(odd)], "question string, answer string")
    path = tempfile.mkdtemp(prefix="csv-") + "/pairs.csv"
    write_questions_csv(pairs, path)
    back = read_questions_csv(spark, path).collect()
    assert sorted((r.question, r.answer) for r in back) == sorted((q, f"answer {i}") for i, q in enumerate(odd))


def test_csv_reader_accepts_legacy_answer_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for header in ("respuesta", "mejor_respuesta"):
        path = os.path.join(folder, f"{header}.csv")
        with open(path, "w", encoding="utf-8") as f:
            f.write(f'pregunta,{header}\n"q one","a one"\n')
        row = read_questions_csv(spark, path).first()
        assert (row.question, row.answer) == ("q one", "a one")


def test_raw_csv_missing_tokens_become_null_and_rows_drop(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="raw-"), "raw.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('1,"title one","content with\nnewline","best"\n')
        f.write('2,NA,"content","best"\n')
        f.write('3,"title","N/A","best"\n')
        f.write('4,"title","content",""\n')
        f.write('5,"t","c","None"\n')
        f.write('6,"  padded ","x","y"\n')
    raw = read_raw_corpus_csv(spark, path)
    rows = {r.line_no: r for r in raw.collect()}
    assert rows[1].content == "content with\nnewline"
    assert rows[2].title is None and rows[3].content is None and rows[4].best_answer is None
    assert rows[5].best_answer is None and rows[6].title == "  padded "
    kept = [r.line_no for r in corpus.drop_incomplete(raw).collect()]
    assert sorted(kept) == [1, 6]


def test_every_missing_token_is_null(spark):
    df = one_col(spark, list(text.MISSING_TOKENS) + ["na", " NA", "Null"], "string")
    out = [r[0] for r in df.select(text.null_if_missing("x")).collect()]
    assert out[:len(text.MISSING_TOKENS)] == [None] * len(text.MISSING_TOKENS)
    assert out[len(text.MISSING_TOKENS):] == ["na", " NA", "Null"]


def test_length_bounds_are_inclusive(spark):
    rows = [(i, 1, "t", "x" * (n - 2), "a") for i, n in enumerate([19, 20, 2000, 2001])]
    raw = spark.createDataFrame(rows, "line_no bigint, class_id int, title string, content string, best_answer string")
    kept = sorted(r.line_no for r in corpus.filter_question_length(raw).collect())
    assert kept == [1, 2]


def test_question_length_counts_code_points(spark):
    raw = spark.createDataFrame([(1, 1, "😊😊", "ñ", "a")], "line_no bigint, class_id int, title string, "
                                "content string, best_answer string")
    assert corpus.compose_questions(raw).first().question_chars == 4


def test_sample_drops_other_classes_skips_empty_and_caps_exactly(spark):
    rows = [(i, c) for i, c in enumerate([0, 11, 1, 1, 1, 1, 1, 2, 2, None])]
    df = spark.createDataFrame(rows, "line_no bigint, class_id int")
    chosen = stratified_sample(df, "class_id", "line_no", cap=3, seed=7, classes=range(1, 11)).collect()
    by_class = {}
    for r in chosen:
        by_class.setdefault(r.class_id, []).append(r.line_no)
    assert sorted(by_class) == [1, 2]
    assert len(by_class[1]) == 3 and len(set(by_class[1])) == 3 and len(by_class[2]) == 2


def test_sample_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("line_no"),
                                     F.when(F.col("id") % 3 == 0, 3).otherwise(F.col("id") % 10 + 1)
                                     .cast("int").alias("class_id"))
    a = {r.line_no for r in stratified_sample(df.repartition(3), "class_id", "line_no", 100).collect()}
    b = {r.line_no for r in stratified_sample(df.repartition(17, "line_no"), "class_id", "line_no", 100).collect()}
    assert a == b and len(a) == 1000
    c = {r.line_no for r in stratified_sample(df, "class_id", "line_no", 100, seed=43).collect()}
    assert c != a


def test_prepare_fails_without_eligible_rows(spark):
    raw = spark.createDataFrame([(1, 12, "title", "content long enough", "a")],
                                "line_no bigint, class_id int, title string, content string, best_answer string")
    with pytest.raises(corpus.EmptyCorpusError):
        corpus.prepare_corpus(raw)


def test_guard_marks_null_or_empty_sides(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "r", None), (4, "r", ""), (5, " ", " ")],
                               "msg_id long, reference_answer string, generated_answer string")
    got = {r.msg_id: (r.score, r.error) for r in scoring.guard_scores(df).collect()}
    assert got == {1: (0.0, "empty_reference"), 2: (0.0, "empty_reference"), 3: (0.0, "empty_answer"),
                   4: (0.0, "empty_answer")}


def test_threshold_is_inclusive_in_both_gates(spark):
    df = spark.createDataFrame([(0.5999, 1), (0.6, 1), (0.3, 1), (0.3, 2)], "s double, qa int")
    consumer = [r[0] for r in df.select(gating.consumer_gate(F.col("s"), F.col("qa"))).collect()]
    assert consumer == ["retry", "validated", "retry", "rejected"]
    stream = [r[0] for r in df.select(gating.stream_gate(F.col("s"), F.col("qa") - 1)).collect()]
    assert stream == ["retry", "validated", "retry", "dropped"]


def _decoded(spark, payloads, topic="errores-cuota"):
    rows = [(i, topic, 0, i, NOW, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_id long, topic string, shard int, msg_offset long, "
                               "received_at timestamp, payload string")
    return messages.decode(df)


def test_error_retry_discards_at_the_limit(spark):
    d = _decoded(spark, ['{"pregunta": "q", "intento": 2}', '{"pregunta": "q", "intento": 3}',
                         '{"pregunta": "q", "intentos": 1}', '{"pregunta": "q"}'])
    got = [(r.attempt, r.action, r.next_attempt) for r in retry.error_schedule(d).orderBy("msg_id").collect()]
    assert got == [(2, "requeue", 3), (3, "discard", None), (1, "requeue", 2), (1, "requeue", 2)]


def test_retry_delay_forms(spark):
    d = _decoded(spark, ['{"a": 1}', '{"retry_delay": 3}', '{"retry_delay": {"seconds": 7}}',
                         '{"retry_delay": {}}', '{"retry_delay": "5"}', '{"retry_delay": 2.5}'])
    got = [r.delay_seconds for r in d.orderBy("msg_id").collect()]
    assert got == [60.0, 3.0, 7.0, 60.0, 60.0, 2.5]


def test_linear_and_exponential_backoff(spark):
    df = spark.createDataFrame([(1,), (4,), (5,)], "a int")
    assert [r[0] for r in df.select(times.linear_backoff("a")).collect()] == [5.0, 20.0, 20.0]
    assert [r[0] for r in df.select(times.exponential_backoff(F.lit(60.0), F.col("a"))).collect()] == [
        60.0, 480.0, 960.0]


def test_store_check_absent_null_and_bad_score(spark):
    d = _decoded(spark, ['{"pregunta": "q"}', '{"pregunta": "q", "score": null}', '{"pregunta": "q", "score": "n/a"}',
                         'not json', '{"pregunta": "q", "intentos_realizados": 1.5}'], topic="resultados-validados")
    got = [(r.ok, r.score, r.attempts, r.reason) for r in store.store_schema_check(d).orderBy("msg_id").collect()]
    assert got == [(True, 0.0, 1, None), (False, None, None, "null_field"), (False, None, None, "bad_number"),
                   (False, None, None, "unreadable"), (False, None, None, "bad_number")]


def test_dead_letter_reasons(spark):
    d = _decoded(spark, [None, '{"pregunta": ', "[1, 2]", '{"respuesta_llm": "x"}', '{"pregunta": 5}',
                         '{"pregunta": "ok"}'], topic="preguntas-nuevas")
    got = {r.msg_id: r.reason for r in messages.dead_letters(d).collect()}
    assert got == {0: "null_payload", 1: "malformed_json", 2: "not_an_object", 3: "missing_question",
                   4: "missing_question"}


def test_cosine_failures_and_clamp(spark):
    rows = [([0.0, 0.0], [1.0, 0.0]), (None, [1.0, 0.0]), ([float("nan"), 1.0], [1.0, 0.0]), ([1.0, 0.0], [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "a array<float>, b array<float>")
    raw = df.select(scores.cosine("a", "b").alias("raw"))
    got = raw.select(scores.finish_score("raw").alias("c"), scores.finish_score("raw", clamp=False).alias("u")).collect()
    assert [(r.c, r.u) for r in got] == [(0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, -1.0)]
    values = [r.raw for r in raw.collect()]
    assert values[0] is None and values[1] is None and math.isnan(values[2]) and values[3] == -1.0


def test_level_and_band_cuts(spark):
    df = one_col(spark, [0.4999, 0.5, 0.6, 0.7, 0.7499, 0.75], "double")
    got = df.select(scores.similarity_level("x"), scores.score_band("x"), scores.band_rank("x")).collect()
    assert [r[0] for r in got] == ["baja", "media", "media", "media", "media", "alta"]
    assert [r[1] for r in got] == ["<0.5 (Malo)", "0.5-0.6 (Regular)", "0.6-0.7 (Bueno)", "0.7-1.0 (Excelente)",
                                   "0.7-1.0 (Excelente)", "0.7-1.0 (Excelente)"]
    assert [r[2] for r in got] == [4, 3, 2, 1, 1, 1]


def test_preview_cuts_only_longer_text(spark):
    df = one_col(spark, ["x" * 120, "x" * 121], "string")
    got = [r[0] for r in df.select(text.preview("x", 120)).collect()]
    assert got == ["x" * 120, "x" * 120 + "..."]


def test_upsert_keeps_first_id_and_reference_and_takes_last_answer(spark):
    old = spark.createDataFrame([(7, "known", "ref0", "gen0", 0.8, 1, NOW)],
                                "id long, question string, reference_answer string, generated_answer string, "
                                "score double, attempts int, created_at timestamp")
    msgs = spark.createDataFrame([(1, "new q", "ref A", "g1", 0.9, 1), (2, "new q", "ref B", "g2", 0.7, 2),
                                  (3, "known", "ref X", "g3", 0.65, 3)],
                                 "msg_id long, question string, reference_answer string, generated_answer string, "
                                 "score double, attempts int")
    got = {r.question: r for r in store.upsert_validated(old, msgs, NOW).collect()}
    assert (got["new q"].id, got["new q"].reference_answer, got["new q"].score, got["new q"].attempts) == (
        8, "ref A", 0.7, 2)
    assert (got["known"].id, got["known"].reference_answer, got["known"].generated_answer) == (7, "ref0", "g3")


def test_cache_counter_sequence(spark):
    """Put, hit, hit, put, hit gives counters 1, 2, 3, 1, 2."""
    empty = spark.createDataFrame([], "key_md5 string, value string, counter long")
    put = spark.createDataFrame([(1, "q", "a", 0.9)], "id long, question string, generated_answer string, score double")
    c1 = cache.cache_put(empty, put).select("key_md5", "value", "counter")
    assert c1.first().counter == 1
    hits = spark.createDataFrame([(1, "q"), (2, "q")], "msg_id long, question string")
    got = [r.counter_after for r in cache.cache_lookup(hits, c1).orderBy("msg_id").collect()]
    assert got == [2, 3]
    c2 = cache.cache_put(c1.withColumn("counter", F.lit(3).cast("long")), put).select("key_md5", "value", "counter")
    assert c2.first().counter == 1
    again = spark.createDataFrame([(3, "q")], "msg_id long, question string")
    assert cache.cache_lookup(again, c2).first().counter_after == 2


def test_empty_inputs_give_zero_counts_and_null_scores(spark):
    empty_store = spark.createDataFrame([], "id long, question string, score double")
    row = reports.score_summary(empty_store).first()
    assert (row.total, row.mean_score, row.min_score, row.max_score) == (0, None, None, None)
    no_requests = spark.createDataFrame([], "msg_id long, question string")
    no_cache = spark.createDataFrame([], "key_md5 string, value string, counter long")
    stats = cache.cache_stats(no_requests, no_cache).first()
    assert (stats.keys, stats.hits, stats.total, stats.hit_percent) == (0, 0, 0, 0.0)


def test_lexical_cosine_ignores_case_and_punctuation(spark):
    df = spark.createDataFrame([("Hola, MUNDO!", "hola mundo"), ("a b", None), ("...", "x")], "a string, b string")
    got = [r[0] for r in df.select(scores.lexical_cosine("a", "b")).collect()]
    assert got[0] == pytest.approx(1.0) and got[1] == 0.0 and got[2] == 0.0


def test_retry_reason_formats_four_decimals(spark):
    df = one_col(spark, [0.41236, -0.25, 0.5], "double")
    assert [r[0] for r in df.select(scores.retry_reason("x")).collect()] == [
        "score_bajo_0.4124", "score_bajo_-0.2500", "score_bajo_0.5000"]


def test_raw_csv_in_several_files_is_numbered_without_repeats(spark):
    folder = tempfile.mkdtemp(prefix="raw-parts-")
    rows = spark.range(200_000).select(F.lit(1), F.concat(F.lit("title "), "id"), F.lit("content"),
                                       F.concat(F.lit("answer "), "id"))
    rows.repartition(5).write.mode("append").option("header", "false").csv(folder)
    got = read_raw_corpus_csv(spark, folder).cache()
    assert got.agg(F.count("*"), F.min("line_no"), F.max("line_no"), F.count_distinct("line_no"),
                   F.count_distinct("title")).first()[:] == (200_000, 1, 200_000, 200_000, 200_000)
    files = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    with open(f"{folder}/{files[1]}", encoding="utf-8") as second, \
            open(f"{folder}/{files[0]}", encoding="utf-8") as first:
        position = len(first.readlines()) + 1
        assert got.filter(F.col("line_no") == position).first().title == second.readline().split(",")[1]


@pytest.mark.parametrize("prefix", ["", "s3a://a-bucket/a-rather-long-folder/part-"])
def test_text_keys_are_numbered_in_byte_order(spark, prefix):
    texts = [None, "", prefix, *(prefix + t for t in ("a", "ab", "a\x00", "é", "z", "\U0001f600", "0", "00"))]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts * 30)], "t string, i int").repartition(7)
    got = with_positions(df, ["t", "i"]).orderBy("position").collect()
    want = sorted(((t, i) for i, t in enumerate(texts * 30)),
                  key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1]))
    assert [(r.t, r.i) for r in got] == want
    assert [r.position for r in got] == list(range(1, len(want) + 1))
