"""Exact top-k search by inner product over integer vectors.

Rows are grouped into buckets of similar length. A first look at the longest rows gives every query a
score that its k-th match must at least reach. Against a bucket, that score becomes a cosine threshold:
above 1 no row of the bucket can matter and the query is never sent there; high thresholds narrow the
rows by their share in the query's largest coordinate; low ones only by length. What is left is
verified with exact products.

Defined results: vectors that are null or hold a null or non-finite component take no part, nor do
vectors of another dimension than the query. Scores must fit a long.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import vectors as V

BUCKET_RATIO = 1.1
FIRST_LOOK = 2048
# From this cosine on, one coordinate rules out enough rows to be worth the lookup.
COORDINATE_COSINE = 0.8
NO_THRESHOLD = -(1 << 63)


def products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is used only where it cannot round."""
    bound = float(np.abs(rows).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query)
    if bound < 2**53:
        return (rows.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    return rows @ query


def coordinate_range(query_share: float, cosine: float) -> tuple[float, float]:
    """What share of its length a vector can have in one coordinate, given the query's and their cosine."""
    spread = math.sqrt(max(0.0, (1 - query_share**2) * (1 - cosine**2)))
    return query_share * cosine - spread - 1e-9, query_share * cosine + spread + 1e-9


def search_bucket(k: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        kind, found = queries.schema.field("id").type, []
        if rows.num_rows and queries.num_rows:
            ids, data = rows.column("id").to_numpy(), V.matrix(rows, "vector")
            lengths = rows.column("length").to_numpy()
            shares = data / np.maximum(lengths, 1e-300)[:, None]
            by_coordinate: dict[int, np.ndarray] = {}
            for own, query, length, least in zip(queries.column("id").to_pylist(), V.matrix(queries, "vector"),
                                                 queries.column("length").to_pylist(), queries.column("least").to_pylist()):
                cosine = least / (length * lengths.max()) if length and lengths.max() else 0.0
                if cosine > 1 + 1e-9:
                    continue
                if cosine >= COORDINATE_COSINE:
                    focus = int(np.abs(query).argmax())
                    if focus not in by_coordinate:
                        by_coordinate[focus] = np.argsort(shares[:, focus])
                    order = by_coordinate[focus]
                    low, high = coordinate_range(query[focus] / length, min(cosine, 1.0))
                    at = np.searchsorted(shares[order, focus], [low, high])
                    chosen = order[at[0]:at[1]]
                elif cosine > 0:
                    chosen = np.flatnonzero(lengths * length >= least * (1 - 1e-9))
                else:
                    chosen = np.arange(len(ids))
                chosen = chosen[ids[chosen] != own]
                scores = products(data[chosen], query)
                best = V.top(scores, ids[chosen], k)
                found.append((own, ids[chosen][best], scores[best]))
        return V.as_table(found, kind, pa.int64())

    return search


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` holds for.

    Components count as ``floor(scale * x)``. Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a row is not its own match.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))

    def prepared(table: DataFrame) -> DataFrame:
        return (V.usable(table, key, vector)
                .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
                .withColumn("length", length).withColumn("size", F.size("vector"))
                .withColumn("bucket", F.when(F.col("length") > 0, F.floor(F.log("length") / math.log(BUCKET_RATIO)))
                            .otherwise(-1).cast("int")))

    return _search(prepared(vectors), prepared(vectors.where(is_query)), k)


def _search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    longest = rows.orderBy(F.desc("length"), "id").limit(FIRST_LOOK).select("id", "vector", "size").collect()
    seeds: dict[int, tuple[np.ndarray, np.ndarray]] = {
        size: (np.array([r["id"] for r in longest if r["size"] == size]),
               np.array([r["vector"] for r in longest if r["size"] == size], np.int64))
        for size in {r["size"] for r in longest}}

    def first_look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = []
            for own, query in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
                ids, data = seeds.get(len(query), (np.empty(0), np.empty((0, len(query)), np.int64)))
                scores = products(data, np.array(query, np.int64))[ids != own]
                least.append(int(np.sort(scores)[-k]) if len(scores) >= k else NO_THRESHOLD)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())],
                                             names=[*batch.schema.names, "least"])

    kind = rows.schema["id"].dataType.simpleString()
    queries = queries.select("id", "vector", "length", "size").mapInArrow(
        first_look, f"id {kind}, vector array<long>, length double, size int, least long")
    # One row per bucket: their number is bounded by the range of doubles, not by the table.
    buckets = [tuple(r) for r in rows.groupBy("size", "bucket").agg(
        F.max("length").alias("longest"), F.ceil(F.count("*") / V.BLOCK_ROWS).cast("int").alias("blocks")).collect()]
    if not buckets:
        buckets = [(0, 0, 0.0, 1)]
    listed = lambda: F.broadcast(rows.sparkSession.createDataFrame(
        buckets, "size int, bucket int, longest double, blocks int"))
    parts = -(-queries.count() // V.BLOCK_QUERIES)
    dealt_rows = (rows.join(listed(), ["size", "bucket"])
                  .withColumn("block", V.dealt(F.col("id"), F.col("blocks")))
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(parts - 1, 0))))))
    queries = (queries.join(listed(), "size")
               .where(F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("least"))
               .withColumn("part", V.dealt(F.col("id"), F.lit(parts)))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return V.best_of_blocks(dealt_rows, queries, ["size", "bucket", "block", "part"], k, "long", search_bucket(k))
