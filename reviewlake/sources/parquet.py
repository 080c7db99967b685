"""Parquet tables: scans, writes to new folders and small marker files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet file or folder; filters and column choices reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet folder; raises if ``path`` exists.

    Spark's commit protocol writes task files under a hidden ``_temporary``
    folder and moves them into place only when the job commits, so readers
    never see the files of a job that stopped partway. To replace a table,
    write a new folder and point the table's name to it
    (:func:`reviewlake.sources.catalog.point_table`).
    """
    df.write.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears whole or not at all.

    It is written under a hidden name first and then renamed. Raises if ``path`` exists.
    """
    fs, hpath = _fs(spark, path)
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        hpath.getParent(), f".{hpath.getName()}-{uuid.uuid4().hex[:8]}")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(hpath) or not fs.rename(hidden, hpath):
        raise FileExistsError(path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files below ``path`` (files whose names start with _ or . excluded)."""
    fs, hpath = _fs(spark, path)
    files = fs.listFiles(hpath, True)
    total = 0
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")) and "/_" not in status.getPath().toString():
            total += status.getLen()
    return total


def read_marker_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file written with :func:`write_marker`."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
