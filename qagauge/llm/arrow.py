"""Running a function over Arrow batches of a DataFrame, and writing steps."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

LARGE_GROUP = 8 << 20


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], Iterator[dict]]],
                schema: str | StructType) -> DataFrame:
    """Apply a function to every batch of ``df``.

    ``make`` runs once per task and returns the function, which yields dicts of
    equally long columns in the order of ``schema``.
    """
    fields = to_arrow_schema(_parse_datatype_string(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for columns in work(batch):
                yield record_batch(columns, fields)
        del work
        release_memory()

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Give memory that a finished task has freed back to the system.

    Spark keeps Python workers for later tasks and jobs, and their allocators would
    keep the largest amount that any task has needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def record_batch(columns: dict, fields: pa.Schema) -> pa.RecordBatch:
    """Columns as a batch of the given schema."""
    arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
              for c, f in zip(columns.values(), fields)]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)


def shared_value(spark: SparkSession, value):
    """Send a value of bounded size to the workers once."""
    return spark.sparkContext.broadcast(value)


def map_groups(df: DataFrame, key: str, work: Callable[[pa.Table], Iterator[dict]], schema: str) -> DataFrame:
    """Apply a function to all rows of each value of ``key``; it yields dicts of columns."""
    fields = to_arrow_schema(_parse_datatype_string(schema))

    def run(table: pa.Table) -> pa.Table:
        found = pa.Table.from_batches([record_batch(c, fields) for c in work(table)], schema=fields)
        if table.nbytes > LARGE_GROUP:
            release_memory()
        return found

    return df.groupBy(key).applyInArrow(run, schema)


def chunk_numbers() -> Iterator[int]:
    """Numbers that no other task gives out, the same again when a task is repeated."""
    number = TaskContext.get().partitionId() << 32
    while True:
        yield number
        number += 1


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a step to the shared folder and read it again.

    The step's shuffle files are deleted once it is written, so the steps of a
    job don't add up on the executors' disks.
    """
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(key, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
