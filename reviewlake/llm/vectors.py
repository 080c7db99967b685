"""Shared steps of the vector searches: usable vectors, and queries against all rows block by block.

Both searches compare a set of query vectors with every row. Rows and queries are dealt into blocks of
bounded size by a hash of their id, each pair of blocks is one group, and a group returns only its
best matches. No task holds more than one pair of blocks, however large the table or however often
one vector occurs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 16384
BLOCK_QUERIES = 4096


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns ``id`` and ``vector`` (doubles) of the rows whose components are all present and finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)))


def dealt(key: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.greatest(blocks, F.lit(1))).cast("int")


def matrix(table: pa.Table, column: str) -> np.ndarray:
    lists = table.column(column).combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def best_of_blocks(rows: DataFrame, queries: DataFrame, keys: list[str], k: int, score_type: str,
                   search: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """The ``k`` best matches of each query over all pairs of blocks that agree in ``keys``.

    ``search`` gets the rows and the queries of one pair and returns ``query_id``, ``vec_id`` and ``score``.
    """
    found = (rows.groupBy(*keys).cogroup(queries.groupBy(*keys))
             .applyInArrow(search, f"query_id {rows.schema['id'].dataType.simpleString()}, "
                                   f"vec_id {rows.schema['id'].dataType.simpleString()}, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        rows = np.flatnonzero(scores >= least)
    else:
        rows = np.arange(len(scores))
    return rows[np.lexsort((ids[rows], -scores[rows]))][:k]


def as_table(found: list[tuple[int, np.ndarray, np.ndarray]], kind: pa.DataType, scores: pa.DataType) -> pa.Table:
    sizes = [len(ids) for _, ids, _ in found]
    join = lambda arrays: np.concatenate([np.empty(0), *arrays]) if not arrays else np.concatenate(arrays)
    return pa.table({"query_id": pa.array(np.repeat([q for q, *_ in found], sizes).astype(np.int64), kind),
                     "vec_id": pa.array(join([ids for _, ids, _ in found]).astype(np.int64), kind),
                     "score": pa.array(join([s for *_, s in found]), scores)})
