"""Topic messages as batch tables and as streams.

A topic log has one row per message: ``msg_id, topic, shard, msg_offset,
received_at, payload``.  In tests and offline runs the log is a Parquet table
or folder; in production the same shape comes from Kafka, where ``partition``
becomes ``shard``, ``offset`` becomes ``msg_offset`` and the broker timestamp
becomes ``received_at``.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import with_positions
from .files import exists, rename
from .tables import TABLE_SCHEMAS, read_table, with_instants

TOPIC_LOG_SCHEMA = TABLE_SCHEMAS["topic_log"]

# The five topics of the service.
REQUESTS = "preguntas-nuevas"
ANSWERS = "respuestas-exitosas"
QUOTA_ERRORS = "errores-cuota"
OVERLOAD_ERRORS = "errores-sobrecarga"
VALIDATED = "resultados-validados"
ERROR_TOPICS = (QUOTA_ERRORS, OVERLOAD_ERRORS)
ALL_TOPICS = (REQUESTS, ANSWERS, QUOTA_ERRORS, OVERLOAD_ERRORS, VALIDATED)
# Requests that the router found no stored answer for.
UNANSWERED = "preguntas-sin-respuesta"
# A batch of so many messages is numbered in one task.
SMALL_BATCH = 50_000


def read_topic_log(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Batch read of the topic log, optionally restricted to some topics.

    The topic filter is a plain column predicate, so it reaches the Parquet
    scan as a pushed filter.
    """
    df = read_table(spark, data_dir, "topic_log")
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic log stored as Parquet files.

    ``path`` is a folder of Parquet files, at any depth, or one Parquet file
    (streamed by globbing its parent folder).  New files appended to the folder
    become new micro-batches.
    """
    reader = spark.readStream.schema(TOPIC_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    else:
        reader = reader.option("recursiveFileLookup", "true")
    return with_instants(reader.parquet(path))


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topics,
                       starting_offsets: str = "earliest", **options) -> DataFrame:
    """Stream topics from Kafka in the topic-log shape (needs the Kafka connector).

    ``msg_id`` follows the broker's time, then the offset; partition and topic make
    it unique for up to 1,024 partitions and 512 messages a millisecond in each.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    number = F.coalesce(F.array_position(F.lit(list(ALL_TOPICS)), F.col("topic")), F.lit(0))
    return raw.select(
        (F.unix_millis("timestamp") * 2**22 + F.col("offset") % 512 * 2**13
         + F.col("partition") % 1024 * 8 + number).alias("msg_id"),
        "topic",
        F.col("partition").alias("shard"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def write_topic_files(df: DataFrame, path: str, topic_col: str = "topic",
                      value_col: str = "value") -> None:
    """Publish ``(topic, value)`` rows as JSON-lines files, one folder per topic.

    This is the file stand-in for a Kafka sink: the same rows could be written
    with ``df.write.format("kafka")`` and a ``topic`` column.
    """
    (df.select(F.col(topic_col).alias("topic"), F.col(value_col).alias("value"))
       .write.mode("append").partitionBy("topic").json(path))


def write_topic_kafka(df: DataFrame, bootstrap_servers: str, topic_col: str = "topic",
                      value_col: str = "value") -> None:
    """Publish ``(topic, value)`` rows to Kafka (needs the Kafka connector)."""
    (df.select(F.col(topic_col).alias("topic"), F.col(value_col).alias("value"))
       .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())


class TopicLog:
    """Publishes messages as new files of a topic log, for other stages to stream.

    Messages come as ``(msg_id, topic, value)``, where ``msg_id`` gives their order.
    They get ids above those published before, made of the time, the place in the
    batch and the publishing stage's number.  A batch shows up as a whole (its
    folder is renamed when complete) and once, however often it is published.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, messages: DataFrame, batch: str, stage: int = 0) -> None:
        spark, target = messages.sparkSession, f"{self.path}/{batch}"
        if exists(spark, target):
            return
        now = time.time()
        staged = f"{self.path}/_{batch}-{uuid.uuid4().hex[:8]}"
        if messages.count() <= SMALL_BATCH:
            placed = messages.withColumn("_place", F.row_number().over(Window.orderBy("msg_id", "value")).cast("long"))
        else:
            placed = with_positions(messages, ["msg_id", "value"], name="_place")
        placed.select(
            (F.lit(int(now * 1000) * 2**22) + F.col("_place") * 8 + stage).alias("msg_id"), "topic",
            F.lit(stage).alias("shard"), F.col("_place").alias("msg_offset"),
            F.timestamp_micros(F.lit(int(now * 1e6))).alias("received_at"), F.col("value").alias("payload"),
        ).write.parquet(staged)
        rename(spark, staged, target)


class KafkaTopics:
    """Publishes messages to Kafka (needs the Kafka connector).  A batch whose run
    is lost while it publishes is sent again, so readers may see copies."""

    def __init__(self, bootstrap_servers: str):
        self.bootstrap_servers = bootstrap_servers

    def __call__(self, messages: DataFrame, batch: str, stage: int = 0) -> None:
        write_topic_kafka(messages, self.bootstrap_servers)
