"""Shared inputs of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators.messages import decode
from ..session import prepare
from ..sources.tables import read_table
from ..sources.topics import read_topic_log


def start(spark: SparkSession) -> SparkSession:
    """Apply the job settings (UTC, adaptive execution) to the session."""
    return prepare(spark)


def run_time(now=None) -> dt.datetime:
    """The run's clock: ``now`` when given, else the current UTC time."""
    if now is not None:
        return now
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    start(spark)
    return read_table(spark, data_dir, name)


def decoded_topics(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Topic-log rows of the given topics, each payload parsed once."""
    start(spark)
    return decode(read_topic_log(spark, data_dir, topics))
