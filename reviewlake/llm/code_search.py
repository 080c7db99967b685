"""Approximate nearest neighbours by multi-index hashing over learned binary codes.

Vectors become binary codes: the signs after rotations that were fitted so that signs lose little
(iterative quantization). Codes are cut into substrings and each substring has its own index. If two
codes differ in at most r bits, then in one of m substrings they differ in at most r/m bits, so
looking up all substring values that near finds every code within the radius. Where r/m bits cover so
many substring values that the look-up returns most of a block, its codes are compared one by one
instead, which finds the same rows sooner. The rows found are ranked by their exact inner product.

The rotations and the radius are learned from a bounded sample: the radius is the one within which
the sample's own nearest neighbours lie. Every row is indexed. To search by inner product rather than
by angle, rows get one more component that makes them all equally long.

Defined results: vectors that are null, zero or hold a null or non-finite component take no part. All
vectors must have one dimension. A query with fewer matches than asked for within the radius gets a
larger one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import vectors as V

BITS = 256
PART_BITS = 16
# A look-up takes all substring values up to this many bits away: 137 of 65536 values for each of 16 substrings.
LOOKED_UP_BITS = 2
# Queries that a task holds at most. Rows are sent once for each such number of queries.
BLOCK_QUERIES = 65536


@dataclass
class Codes:
    """Learned rotations (one column per bit), the length of the longest vector and the search radius."""

    rotation: np.ndarray
    longest: float
    radius: int

    def of_rows(self, data: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        scaled = data / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return self._signs(np.column_stack([scaled, rest]))

    def of_queries(self, data: np.ndarray) -> np.ndarray:
        return self._signs(np.column_stack([data, np.zeros(len(data))]))

    def _signs(self, data: np.ndarray) -> np.ndarray:
        return np.packbits(data @ self.rotation > 0, axis=1).view(np.uint16)


def fitted_rotation(data: np.ndarray, bits: int, rounds: int = 20, seed: int = 7) -> np.ndarray:
    """Rotations under which the signs are closest to the data, side by side until there are enough bits."""
    rng, found = np.random.default_rng(seed), []
    while sum(r.shape[1] for r in found) < bits:
        rotation = np.linalg.qr(rng.normal(size=(data.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(data.T @ np.where(data @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        found.append(rotation)
    return np.column_stack(found)[:, :bits]


def distances(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes.view(np.uint64) ^ query.view(np.uint64)).sum(axis=-1, dtype=np.int64)


def learn_codes(rows: DataFrame, k: int, sample_rows: int = 10_000, sample_queries: int = 300,
                covered: float = 0.97) -> Codes | None:
    """Fit on the ``sample_rows`` rows with the smallest hash of their id. None if there are no rows."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()
    if not sample:
        return None
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    data = np.array([r["vector"] for r in sample])
    codes = Codes(np.empty(0), rows.agg(F.max(length)).first()[0], BITS)
    scaled = data / codes.longest
    codes.rotation = fitted_rotation(
        np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]), BITS)
    own, asked, far = codes.of_rows(data), codes.of_queries(data[:sample_queries]), []
    for i, code in enumerate(asked):
        scores = data @ data[i]
        scores[i] = -np.inf
        far.append(distances(own[np.argsort(-scores)[:min(k, len(data) - 1)]], code))
    far = np.concatenate(far)
    codes.radius = int(np.quantile(far, covered)) if len(far) else BITS
    return codes


class MultiIndex:
    """One index per substring over the codes of a block."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.columns = np.ascontiguousarray(codes.view(np.uint64).T)
        self.parts = []

    def looked_up(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Rows with a substring that differs from the query's in its share of ``radius`` at most."""
        if not self.parts:
            for part in self.codes.T:
                order = np.argsort(part, kind="stable")
                values, starts = np.unique(part[order], return_index=True)
                self.parts.append((order, values, starts, np.append(starts[1:], len(order))))
        near = [np.empty(0, np.int64)]
        for (order, values, starts, ends), value in zip(self.parts, query):
            hit = np.flatnonzero(np.bitwise_count(values ^ value) <= radius // len(self.parts))
            near += [order[starts[i]:ends[i]] for i in hit]
        return np.unique(np.concatenate(near))

    def within(self, query: np.ndarray, radius: int, at_least: int = 0) -> np.ndarray:
        """Rows whose code differs from the query's in at most ``radius`` bits.

        The radius grows in steps until there are ``at_least`` rows, or all.
        """
        while radius // self.codes.shape[1] <= LOOKED_UP_BITS:
            rows = self.looked_up(query, radius)
            near = rows[distances(self.codes[rows], query) <= radius]
            if len(near) >= at_least:
                return near
            radius += PART_BITS
        far = np.zeros(len(self.codes), np.uint16)
        for column, part in zip(self.columns, query.view(np.uint64)):
            far += np.bitwise_count(column ^ part)
        near = np.flatnonzero(far <= radius)
        while len(near) < at_least and radius < BITS:
            radius = min(BITS, radius + PART_BITS)
            near = np.flatnonzero(far <= radius)
        return near


def search_block(codes: Codes, k: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        kind, found = queries.schema.field("id").type, []
        if rows.num_rows and queries.num_rows:
            ids, data, asked = rows.column("id").to_numpy(), V.matrix(rows, "vector"), V.matrix(queries, "vector")
            index = MultiIndex(codes.of_rows(data))
            for own, query, code in zip(queries.column("id").to_pylist(), asked, codes.of_queries(asked)):
                near = index.within(code, codes.radius, at_least=k + 1)
                near = near[ids[near] != own]
                scores = data[near] @ query
                best = V.top(scores, ids[near], k)
                found.append((own, ids[near][best], scores[best]))
        return V.as_table(found, kind, pa.float64())

    return search


def nearest_by_codes(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """About the ``k`` rows with the highest inner product for each row that ``is_query`` holds for.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact inner product; ties go to
    the smaller id, and a row is not its own match.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    rows = V.usable(vectors, key, vector).where(nonzero)
    queries = V.usable(vectors.where(is_query), key, vector).where(nonzero)
    codes = learn_codes(rows, k)
    parts, blocks = -(-queries.count() // BLOCK_QUERIES), -(-rows.count() // V.BLOCK_ROWS)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0))))
    rows = rows.withColumn("block", V.dealt(F.col("id"), F.lit(blocks))).withColumn("part", each(parts))
    queries = queries.withColumn("part", V.dealt(F.col("id"), F.lit(parts))).withColumn("block", each(blocks))
    return V.best_of_blocks(rows, queries, ["block", "part"], k, "double", search_block(codes, k))
