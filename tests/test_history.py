"""Hand-written cases of the history and upkeep jobs, hot questions included."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from qagauge.operators import timeline, upkeep
from qagauge.operators.ordering import with_neighbours
from qagauge.plans import upkeep as upkeep_jobs
from qagauge.sources.tables import TABLE_SCHEMAS, read_table

START = dt.datetime(2026, 3, 2, 23, 50)
ANSWER, DOWN, QUOTA, ASK, VALID = ("respuestas-exitosas", "errores-sobrecarga", "errores-cuota", "preguntas-nuevas",
                                   "resultados-validados")


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_neighbours_of_a_hot_group_come_from_many_buckets(spark):
    rows = spark.range(3000).selectExpr("id", "IF(id % 3 > 0, 'hot', CAST(id % 60 AS STRING)) AS g", "id AS value")
    got = with_neighbours(rows, ["id"], ["g"], {"before": F.col("value")}, {"after": F.col("value")}, num_partitions=7)
    groups = {}
    for r in sorted(got.collect()):
        groups.setdefault(r.g, []).append(r)
    assert len(groups["hot"]) == 2000
    for rows in groups.values():
        ids = [r.id for r in rows]
        assert [r.before for r in rows] == [None, *ids[:-1]] and [r.after for r in rows] == [*ids[1:], None]
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_outages_cross_buckets_and_midnight(spark):
    topics = [DOWN] * 500 + [ANSWER, ANSWER, DOWN, ANSWER] + [QUOTA, DOWN, DOWN]
    log = spark.createDataFrame([(k, t, at(2 * k)) for k, t in enumerate(topics)], "msg_id long, topic string, received_at timestamp")
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in timeline.outages(log).collect())
    assert got == [(0, 500, at(1000), 1000.0), (502, 1, at(1006), 2.0), (505, 2, None, None)]


def test_quota_with_ties_at_the_last_call(spark):
    times = [0.5, 1.25, 1.25, 1.25, 1.75, 700, 701]
    events = [("q", ANSWER if k else DOWN, at(t)) for k, t in enumerate(times)] + [("q", VALID, at(1.25)), ("other", ASK, at(0))]
    frame = spark.createDataFrame(events, "question string, topic string, received_at timestamp")
    rows = {str(r.day): tuple(r)[1:] for r in timeline.call_budget(frame, quota=3).collect()}
    assert rows == {"2026-03-02": (5, 1, 1, at(1.25), 2), "2026-03-03": (2, 0, 2, None, 0)}


def test_journey_ignores_what_came_before_the_question(spark):
    events = [("a", ANSWER, 0), ("a", VALID, 1), ("a", DOWN, 2), ("a", ASK, 5), ("a", VALID, 6), ("a", ANSWER, 7), ("a", VALID, 7),
              ("b", ASK, 1), ("b", QUOTA, 2), ("c", VALID, 3), ("d", ASK, 3), ("d", ASK, 2)]
    frame = spark.createDataFrame([(q, t, at(s)) for q, t, s in events], "question string, topic string, received_at timestamp")
    got = {r.question: (r.requests, r.errors, r.stage, r.wait_seconds) for r in timeline.journeys(frame).collect()}
    assert got == {"a": (1, 0, "validated", 2.0), "b": (1, 1, "failed", None), "d": (2, 0, "waiting", None)}


def test_versions_return_to_an_older_answer(spark):
    sent = [("x", .5), ("x", .5), ("y", .4), ("x", .5), ("x", .6)]
    rows = [("q", a, s, at(k), k) for k, (a, s) in enumerate(sent)]
    frame = spark.createDataFrame(rows, "question string, answer string, score double, received_at timestamp, msg_id long")
    got = timeline.answer_versions(timeline.answer_changes(frame)).orderBy("version").collect()
    assert [(r.version, r.answer, r.valid_from, r.valid_to) for r in got] == [
        (1, "x", at(0), at(2)), (2, "y", at(2), at(3)), (3, "x", at(3), at(4)), (4, "x", at(4), None)]


def test_corrected_copies_are_no_longer_stale(spark, odd):
    output = tempfile.mkdtemp(prefix="reconciled-")
    before = upkeep_jobs.reconcile_stores(spark, odd, output=output)
    assert before.filter("registry_state = 'stale' OR cache_state = 'stale'").count() > 0
    registry, cache = read_table(spark, output, "question_registry"), read_table(spark, output, "cache_entries")
    after = upkeep.compare_copies(read_table(spark, odd, "answer_store"), registry, cache)
    assert after.count() == before.count()
    assert after.filter("registry_state = 'stale' OR cache_state = 'stale'").count() == 0
    old = read_table(spark, odd, "cache_entries")
    assert old.select("key_md5", "counter").exceptAll(cache.select("key_md5", "counter")).count() == 0


def test_rescoring_ignores_vector_length_and_asks_again(spark, odd):
    store, vectors = (read_table(spark, odd, name) for name in ("answer_store", "text_vectors"))
    doubled = vectors.withColumn("vector", F.transform("vector", lambda x: x * 2))
    new = [sorted(map(str, upkeep.rescore(store, v).select("id", "new_score", "decision").collect())) for v in (vectors, doubled)]
    assert new[0] == new[1]
    output = tempfile.mkdtemp(prefix="rescored-")
    result = upkeep_jobs.rescore_store(spark, odd, output=output)
    sent = spark.read.option("recursiveFileLookup", "true").schema(TABLE_SCHEMAS["topic_log"]).parquet(f"{output}/topic_log")
    assert sent.count() == result.filter("decision = 'redo'").count() > 0
    assert all(json.loads(r.payload)["intentos"] == 0 and r.topic == ASK for r in sent.collect())
    kept = {r.id: r.score for r in read_table(spark, odd, "answer_store").collect()}
    for r in spark.read.parquet(f"{output}/answer_store").join(result.select("id", "new_score"), "id").collect():
        assert r.score == (kept[r.id] if r.new_score is None else r.new_score)
