"""Exactly-once outputs for ``foreachBatch`` sinks.

A micro-batch may run again after a failure or restart.  Every output of
batch ``n`` is written to a fresh attempt folder; once all outputs are
written a commit marker naming that attempt is created.  A batch whose
marker exists is skipped, and readers only see committed attempts, so a
replay leaves the outputs unchanged and nothing is ever deleted.

Messages for other stages are published after the commit and then marked, so a
run that is lost in between publishes them when it starts again.

What a job accumulates, such as the answer store, is kept as changes.  A snapshot
folds the changes of all batches up to one of them; readers start from the newest
snapshot and read only the batches after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.files import exists, list_names, read_text, write_text

# What a stage publishes: the message it answers (for the order), topic and JSON text.
MESSAGE_SCHEMA = "msg_id BIGINT, topic STRING, value STRING"


class BatchCommits:
    """Commit log of one streaming job's ``foreachBatch`` outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:012d}"

    def committed(self, batch_id: int) -> bool:
        return exists(self.spark, self._marker(batch_id))

    def begin(self, batch_id: int) -> str:
        """A fresh attempt id for this batch's outputs."""
        return f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def output_path(self, name: str, attempt: str) -> str:
        return f"{self.root}/{name}/attempt={attempt}"

    def write(self, df: DataFrame, name: str, attempt: str) -> str:
        path = self.output_path(name, attempt)
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, batch_id: int, attempt: str) -> None:
        write_text(self.spark, self._marker(batch_id), attempt)

    def note(self, attempt: str, text: str) -> None:
        """Keep a line of text with a batch, such as how far it has read."""
        write_text(self.spark, f"{self.root}/_notes/{attempt}", text)

    def last_note(self) -> str:
        """The note of the newest committed batch, empty if there is none."""
        batches = self.batches()
        if not batches:
            return ""
        return read_text(self.spark, f"{self.root}/_notes/{read_text(self.spark, f'{self.root}/_commits/{batches[-1]}')}")

    def publish(self, batch_id: int, publisher, job: str, stage: int) -> None:
        """Send the committed ``messages`` of a batch, if any, unless marked as sent."""
        sent = f"{self.root}/_sent/{batch_id:012d}"
        if exists(self.spark, sent):
            return
        attempt = read_text(self.spark, self._marker(batch_id))
        messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.output_path("messages", attempt))
        if not messages.isEmpty():
            publisher(messages, f"{job}-{attempt}", stage)
        write_text(self.spark, sent, attempt)

    def batches(self) -> list[str]:
        """Names of the committed batches' markers, in order."""
        return list_names(self.spark, f"{self.root}/_commits")

    def read(self, name: str, schema: str, after: str = "") -> DataFrame:
        """Union of the outputs called ``name`` (empty if none) of the batches
        committed after the one whose marker is named ``after``."""
        outputs = (self.output_path(name, read_text(self.spark, f"{self.root}/_commits/{batch}"))
                   for batch in self.batches() if batch > after)
        paths = [p for p in outputs if exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def snapshot(self, name: str) -> tuple[str, str | None]:
        """The newest snapshot called ``name``: the last batch folded into it and
        its path, or ``("", None)``."""
        folded = list_names(self.spark, f"{self.root}/_snapshots/{name}")
        if not folded:
            return "", None
        return folded[-1], read_text(self.spark, f"{self.root}/_snapshots/{name}/{folded[-1]}")

    def save_snapshot(self, name: str, build: Callable[[], DataFrame]) -> str:
        """Fold all committed batches into a complete new snapshot; returns its path.

        ``build`` gives the current state.  Call it between two runs of the job, so
        that no batch is committed meanwhile; without new batches the last one stays.
        """
        batches, (last, path) = self.batches(), self.snapshot(name)
        newest = batches[-1] if batches else "0"
        if path is None or newest > last:
            path = f"{self.root}/{name}/snapshot={newest}-{uuid.uuid4().hex[:8]}"
            build().write.mode("errorifexists").parquet(path)
            write_text(self.spark, f"{self.root}/_snapshots/{name}/{newest}", path)
        return path

    def latest(self, name: str) -> str | None:
        """Output ``name`` of the newest committed batch that wrote one.

        Markers are read newest first, so a running job reads one marker per
        micro-batch however many batches it has committed.
        """
        for marker in reversed(self.batches()):
            path = self.output_path(name, read_text(self.spark, f"{self.root}/_commits/{marker}"))
            if exists(self.spark, path):
                return path
        return None
