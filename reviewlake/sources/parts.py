"""Tables kept as appended Parquet folders, with a commit file naming the folders in force.

An update writes only its own rows to a fresh folder and then commits the list of folders with
that one added. Nothing is overwritten or deleted: an update that stops before its commit leaves
an unreferenced folder and the previous list in force.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources.parquet import list_names, read_marker_text, write_marker


def _commit_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all commit files below ``root``, ascending, whether whole or not."""
    return sorted(int(n) for n in list_names(spark, f"{root}/_commits") if n.isdigit())


def latest_commit(spark: SparkSession, root: str) -> dict:
    """What the newest whole commit says; empty before the first."""
    for number in reversed(_commit_numbers(spark, root)):
        try:
            return json.loads(read_marker_text(spark, f"{root}/_commits/{number:012d}"))
        except ValueError:  # cut short by a stop, so never in force
            continue
    return {}


def commit(spark: SparkSession, root: str, state: dict) -> None:
    """Put ``state`` (such as lists of folders by table name) in force."""
    number = max(_commit_numbers(spark, root), default=0) + 1
    write_marker(spark, f"{root}/_commits/{number:012d}", json.dumps(state))


def read_folders(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    """All rows of the folders as one DataFrame."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
