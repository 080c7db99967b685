import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import code_search as C
from reviewlake.llm import exact_search as E
from reviewlake.llm import vectors as V


def table(spark, data, odd=True):
    rows = [(i, [float(x) for x in v], "clash") for i, v in enumerate(data)]
    if odd:
        n = len(rows)
        rows += [(n, None, ""), (n + 1, [None] + [1.0] * (len(data[0]) - 1), ""),
                 (n + 2, [float("nan")] * len(data[0]), ""), (n + 3, [float("inf")] * len(data[0]), "")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, length string").repartition(3)


def brute(data, k, step):
    out = {}
    for q in range(0, len(data), step):
        scores = data @ data[q]
        out[q] = [(i, scores[i]) for i in sorted((i for i in range(len(data)) if i != q),
                                                 key=lambda i: (-scores[i], i))[:k]]
    return out


@pytest.mark.parametrize("kind", ["lengths", "copies", "few", "one way"])
def test_exact_search_equals_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(E, "FIRST_LOOK", 40)
    monkeypatch.setattr(V, "BLOCK_ROWS", 100)
    monkeypatch.setattr(V, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(5)
    data = rng.normal(size=(500, 6)) * rng.lognormal(0, 1.5, size=(500, 1))
    if kind == "copies":
        data[100:400] = data[7]
    if kind == "few":
        data = data[:4]
    if kind == "one way":
        data = np.abs(data[:, :1]) * np.ones(6) + rng.normal(size=(500, 6)) * 0.01
    data = data.astype(np.float32)
    rows = E.nearest_by_product(table(spark, data), F.col("vec_id") % 10 == 0).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == brute(np.floor(data.astype(float) * 1024).astype(np.int64), 10, 10)


def test_searches_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert E.nearest_by_product(empty, F.lit(True)).count() == 0
    assert C.nearest_by_codes(empty, F.lit(True)).count() == 0


def test_index_returns_every_code_within_the_radius():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 2**16, (400, 16), dtype=np.uint16)
    query = codes[3] ^ np.uint16(5)
    for radius in (0, 40, 110, 125, 256):
        want = np.flatnonzero(np.bitwise_count(codes ^ query).sum(axis=1) <= radius)
        assert C.MultiIndex(codes).within(query, radius).tolist() == want.tolist()


def test_wide_radius_needs_no_look_ups(monkeypatch):
    # Most rows would be looked up sixteen times.
    monkeypatch.setattr(C.MultiIndex, "looked_up", None)
    codes = np.random.default_rng(4).integers(0, 2**16, (400, 16), dtype=np.uint16)
    near = C.MultiIndex(codes).within(codes[3], 60, at_least=100)
    far = np.bitwise_count(codes ^ codes[3]).sum(axis=1)
    assert len(near) >= 100 and near.tolist() == np.flatnonzero(far <= far[near].max()).tolist()


@pytest.mark.parametrize("spread", [0.0, 0.6])
def test_recall_of_code_search(spark, monkeypatch, spread):
    monkeypatch.setattr(V, "BLOCK_ROWS", 700)
    rng = np.random.default_rng(9)
    data = rng.normal(size=(3000, 32))
    data *= rng.lognormal(0, spread, size=(3000, 1)) / np.linalg.norm(data, axis=1, keepdims=True)
    data = data.astype(np.float32).astype(float)
    rows = C.nearest_by_codes(table(spark, data), F.col("vec_id") % 20 == 0).collect()
    want = brute(data, 20, 20)
    assert len(rows) == 150 * 20
    assert all(abs(r["score"] - data[r["query_id"]] @ data[r["vec_id"]]) < 1e-12 for r in rows)
    hits = sum(r["vec_id"] in {i for i, _ in want[r["query_id"]]} for r in rows)
    assert hits / len(rows) >= 0.9
