"""The whole answer service as connected streams.

Five streams and a release step share one topic log and pass requests on only by
the messages they publish there::

    requests -> admit -> generate -> gate -> store
                            ^  |       |
                            |  errors  | low score
                            +--release-+

``admit`` sends each question that is neither stored nor asked before to the
answer model, once.  ``generate`` calls the model, ``gate`` scores the answers,
``errors`` schedules failed calls, which :meth:`AnswerService.release` publishes
again when their delay has passed, and ``store`` upserts validated answers, which
``admit`` sees at its next micro-batch.  Every message carries the calls made and
the quality attempt, so the limits hold however often a request goes round.

Everything lies below one folder.  A service started again on that folder goes on
where the last one stopped: a finished call is committed before its message is
sent, so it is neither repeated nor lost.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import gating, retry
from ..operators.messages import dead_letters, requests_with_question
from ..sources.files import list_names, make_folder
from ..sources.topics import REQUESTS, UNANSWERED, TopicLog
from . import jobs
from .commits import BatchCommits

MAX_CALLS = 3
KNOWN, PENDING, DROPPED = "known", "pending", "dropped"

ASKED_SCHEMA = "question STRING, requests BIGINT"
ADMITTED_SCHEMA = "question STRING, known BOOLEAN, answer STRING, score DOUBLE"
DEAD_LETTER_SCHEMA = "msg_id BIGINT, topic STRING, reason STRING"


class ReplayClock:
    """A clock for recorded calls: an hour passes at each look, so that no retry is
    waited for, and :meth:`wait` jumps to the wanted time."""

    def __init__(self, now: dt.datetime):
        self.now = now

    def __call__(self) -> dt.datetime:
        self.now += dt.timedelta(hours=1)
        return self.now

    def wait(self, until: dt.datetime) -> None:
        self.now = max(self.now, until)


def sleep_until(until: dt.datetime) -> None:
    time.sleep(max(0.0, (until - jobs.utc_now()).total_seconds()))


class AnswerService:
    """Runs the connected stages below ``root``.

    ``source`` is a folder of topic-log files or a stream of such rows with the users'
    requests; ``model`` is the log of recorded calls or a generate step such as
    :func:`~qagauge.operators.generation.live_outcomes`; ``store`` is the answer store
    that the service begins with.  ``clock`` stamps messages and decides what is due;
    ``wait`` lets time pass until a given moment.
    """

    def __init__(self, spark: SparkSession, source: str | DataFrame, model: DataFrame | Callable, vectors: DataFrame,
                 store: DataFrame, root: str, clock: jobs.Clock = jobs.utc_now,
                 wait: Callable[[dt.datetime], None] = sleep_until, files_per_batch: int | None = None):
        self.spark, self.source, self.model, self.vectors = spark, source, model, vectors
        self.store, self.root, self.clock, self.wait = store, root.rstrip("/"), clock, wait
        self.files_per_batch = files_per_batch
        self.log = make_folder(spark, f"{self.root}/topic_log")
        self.publish = TopicLog(self.log)

    def _folders(self, stage: str) -> dict:
        return {"out": f"{self.root}/{stage}", "checkpoint": f"{self.root}/{stage}-checkpoint"}

    def _commits(self, stage: str) -> BatchCommits:
        return BatchCommits(self.spark, f"{self.root}/{stage}")

    # ------------------------------------------------------------------ stages

    def admit(self, trigger: dict | None = None) -> StreamingQuery:
        """Count every fresh request and send each new question on, once.

        A fresh request has no calls made and texts for question and reference
        answer; of a question's requests in a micro-batch the first one counts.
        """
        earlier = self._commits("admit")

        def process(batch: DataFrame, save) -> None:
            fresh = requests_with_question(batch).filter((F.col("n_intentos") == 0) & F.col("original_answer").isNotNull())
            asked = save(fresh.groupBy("question").agg(
                F.count("*").alias("requests"), F.min("msg_id").alias("msg_id"),
                F.min_by("original_answer", "msg_id").alias("reference_answer")), "asked")
            stored = jobs.stored_answers(self.spark, f"{self.root}/store", self.store).withColumn("known", F.lit(True))
            admitted = save(asked.join(self._asked(earlier).select("question"), "question", "left_anti")
                            .join(stored, "question", "left")
                            .withColumn("known", F.coalesce("known", F.lit(False))), "admitted")
            save(admitted.filter(~F.col("known")).select(*jobs.message(
                UNANSWERED, *jobs.named(jobs.PAIR), F.lit(0).alias("intentos"), F.lit(1).alias("intentos_calidad"))),
                "messages")
            save(dead_letters(batch), "dead_letters")

        return jobs.start_stage(jobs.topic_messages(self.spark, self.source, self.files_per_batch, REQUESTS), process,
                           trigger=trigger, publish=self.publish, stage="admit", **self._folders("admit"))

    def generate(self, trigger: dict | None = None) -> StreamingQuery:
        return jobs.generate_answers_stream(self.spark, self.log, self.model, clock=self.clock, trigger=trigger,
                                            publish=self.publish, topics=(UNANSWERED, REQUESTS),
                                            **self._folders("generate"))

    def gate(self, trigger: dict | None = None) -> StreamingQuery:
        return jobs.score_gate_stream(self.spark, self.log, self.vectors, trigger=trigger, publish=self.publish,
                                      max_attempts=MAX_CALLS, **self._folders("gate"))

    def errors(self, trigger: dict | None = None) -> StreamingQuery:
        return jobs.error_retry_stream(self.spark, self.log, limit=MAX_CALLS, trigger=trigger, **self._folders("errors"))

    def upsert(self, trigger: dict | None = None) -> StreamingQuery:
        return jobs.upsert_validated_stream(self.spark, self.log, clock=self.clock, trigger=trigger,
                                            **self._folders("store"))

    def release(self) -> DataFrame:
        """Publish the retries whose delay has passed; needs no new messages."""
        return jobs.release_retries(self.spark, f"{self.root}/errors", f"{self.root}/releases", self.publish, self.clock())

    # ----------------------------------------------------------------- running

    def start(self, trigger: dict | None = None) -> list[StreamingQuery]:
        """Run all streams side by side until they are stopped.

        Call :meth:`release` on a schedule, and :meth:`save` when they are stopped.
        """
        return [stage(trigger) for stage in (self.admit, self.generate, self.gate, self.errors, self.upsert)]

    def run_until_idle(self, max_rounds: int | None = None) -> bool:
        """Work until every request that has arrived is answered or given up.

        Each round lets the stages take what is there.  When nothing was published
        and retries are waiting, it waits for the first of them.  Returns whether
        nothing is pending; ``max_rounds`` stops earlier.
        """
        rounds, now = 0, {"availableNow": True}
        while max_rounds is None or rounds < max_rounds:
            published = len(list_names(self.spark, self.log))
            for together in ((self.admit,), (self.generate,), (self.gate, self.errors), (self.upsert,)):
                for query in [stage(now) for stage in together]:
                    query.awaitTermination()
            self.release()
            rounds += 1
            if len(list_names(self.spark, self.log)) == published:
                due = jobs.next_release(self.spark, f"{self.root}/releases")
                if due is None:
                    return True
                self.wait(due)
                self.release()
        return False

    def save(self) -> str:
        """Fold what was stored and asked into new snapshots; returns the store's path."""
        asked = self._commits("admit")
        asked.save_snapshot("questions", lambda: self._asked(asked))
        return jobs.save_store(self.spark, f"{self.root}/store", self.store)

    # ----------------------------------------------------------------- results

    def _asked(self, commits: BatchCommits) -> DataFrame:
        """Requests so far for each question."""
        last, path = commits.snapshot("questions")
        rows = commits.read("asked", ASKED_SCHEMA, after=last)
        if path:
            rows = rows.unionByName(self.spark.read.schema(ASKED_SCHEMA).parquet(path))
        return rows.groupBy("question").agg(F.sum("requests").alias("requests"))

    def results(self) -> DataFrame:
        """How each question ended: question, requests, status, attempt, answer, score."""
        none, no_score = F.lit(None).cast("string"), F.lit(None).cast("double")
        gated = self._commits("gate").read("results", "question STRING, status STRING, intentos_realizados INT, "
                                                      "generated_answer STRING, score DOUBLE")
        valid = F.col("status") == gating.VALIDATED
        calls = self._commits("generate").read("results", "question STRING, outcome STRING, attempt INT, topic STRING")
        failed = self._commits("errors").read("schedule", jobs.SCHEDULE_SCHEMA).filter(F.col("action") == retry.DISCARD)
        known = self._commits("admit").read("admitted", ADMITTED_SCHEMA).filter("known")
        ends = gated.filter(F.col("status") != gating.RETRY).select(
            "question", "status", F.col("intentos_realizados").alias("attempt"),
            F.when(valid, F.col("generated_answer")).alias("answer"), F.when(valid, F.col("score")).alias("score"))
        for rows, status, attempt, answer, score in (
                (calls.filter(F.col("topic").isNull()), DROPPED, F.col("attempt"), none, no_score),
                (failed, gating.EXHAUSTED, F.col("attempt"), none, no_score),
                (known, KNOWN, F.lit(0), F.col("answer"), F.col("score"))):
            ends = ends.unionByName(rows.select("question", F.lit(status).alias("status"), attempt.alias("attempt"),
                                                answer.alias("answer"), score.alias("score")))
        return self._asked(self._commits("admit")).join(ends, "question", "left").select(
            "question", "requests", F.coalesce("status", F.lit(PENDING)).alias("status"), "attempt", "answer", "score")

    def dead_letters(self) -> DataFrame:
        """Messages that left the service without an answer, each with its reason."""
        found = [self._commits(stage).read("dead_letters", DEAD_LETTER_SCHEMA)
                 for stage in ("admit", "generate", "gate", "errors", "store")]
        rows = found[0]
        for more in found[1:]:
            rows = rows.unionByName(more)
        return rows
