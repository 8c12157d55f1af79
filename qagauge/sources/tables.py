"""Parquet tables of the evaluation service.

Each table lives at ``{data_dir}/{name}.parquet``.  Stored timestamps carry
no zone; every job works in UTC, so they are read as ``TIMESTAMP`` instants
(UTC wall-clock time) and all arithmetic is on instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types of the service's own tables.
TABLE_SCHEMAS = {
    "corpus_raw": "line_no BIGINT, class_id INT, title STRING, content STRING, best_answer STRING",
    "topic_log": ("msg_id BIGINT, topic STRING, shard INT, msg_offset BIGINT, "
                  "received_at TIMESTAMP, payload STRING"),
    "model_responses": ("question_md5 STRING, attempt INT, status_code INT, response_text STRING, "
                        "error_message STRING, latency_ms INT, responded_at TIMESTAMP"),
    "text_vectors": "text_md5 STRING, vector ARRAY<FLOAT>",
    "answer_store": ("id BIGINT, question STRING, reference_answer STRING, generated_answer STRING, "
                     "score DOUBLE, attempts INT, created_at TIMESTAMP"),
    "question_registry": ("id BIGINT, question_text STRING, reference_answer STRING, "
                          "generated_answer STRING, score DOUBLE, access_count INT, "
                          "created_at TIMESTAMP, updated_at TIMESTAMP"),
    "cache_entries": "key_md5 STRING, value STRING, counter BIGINT",
    "qa_results": ("id BIGINT, question STRING, reference_answer STRING, generated_answer STRING, "
                   "similarity_score DOUBLE, level STRING, created_at TIMESTAMP"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def with_instants(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to session-zone (UTC) instants."""
    casts = {f.name: F.col(f.name).cast("timestamp")
             for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; timestamps become UTC instants.

    Known tables are read with their declared schema, which skips footer
    inference and reads stored zone-less times as UTC instants directly.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return with_instants(reader.parquet(table_path(data_dir, name)))


def read_snapshot(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a snapshot this package wrote, with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def open_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a table snapshot at ``path``, or an empty frame of the table's
    schema when nothing has been written there yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        return read_snapshot(spark, path, name)
    return empty_table(spark, name)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed, empty frame for a table that does not exist yet."""
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a complete table snapshot to a new path and return that path.

    Snapshots are never written over the path being read: callers pass a fresh
    folder and treat it as current once the write has finished.
    """
    df.write.mode("errorifexists").parquet(path)
    return path
