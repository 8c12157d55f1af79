"""Small files and folders through Hadoop's FileSystem API, so that the same code
works on local disks and on the shared storage a cluster names."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> str:
    hpath, fs = _path(spark, path)
    fs.mkdirs(hpath)
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that shows up complete or not at all.

    It is written under a hidden name and renamed, so a run that is lost half-way
    leaves no empty file that readers would take for a finished one.
    """
    if exists(spark, path):
        raise FileExistsError(path)
    folder, _, name = path.rpartition("/")
    hidden = f"{folder}/_{name}-{uuid.uuid4().hex[:8]}"
    hpath, fs = _path(spark, hidden)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename(spark, hidden, path)


def read_text(spark: SparkSession, path: str) -> str:
    hpath, fs = _path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _path(spark, path)
    if not fs.exists(hpath):
        return []
    names = (str(s.getPath().getName()) for s in fs.listStatus(hpath))
    # Checksum and temporary side files are hidden (start with "." or "_").
    return sorted(n for n in names if not n.startswith((".", "_")))


def rename(spark: SparkSession, source: str, target: str) -> None:
    hpath, fs = _path(spark, source)
    if not fs.rename(hpath, _path(spark, target)[0]):
        raise OSError(f"cannot rename {source} to {target}")
