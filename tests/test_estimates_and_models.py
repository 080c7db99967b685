"""Jobs without an exact SQL statement: checked against brute force, exact counts or held-out accuracy."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.plans import approximate as P
from reviewlake.plans import curation as C
from reviewlake.schemas import RAW_COLUMNS
from tests.test_operators import _union_find


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_rejected_plus_curated_is_every_line(spark, folder):
    raw = jobs.raw_lines(spark, folder)
    curated = jobs.curated_reviews(spark, folder)
    rejected = jobs.rejected_raw_rows(spark, folder)
    assert rejected.count() + curated.count() == raw.count()
    kept_lines = raw.exceptAll(rejected.select(*RAW_COLUMNS))
    assert kept_lines.count() == curated.count()
    assert set(r["reason"] for r in rejected.select("reason").distinct().collect()) <= {
        "missing_required", "rating_out_of_range", "negative_votes", "duplicate"}
    # Curating only the lines that were not rejected gives the same table.
    cols = [c for c in curated.columns if c != "etl_processed_at"]
    again = C.curate_reviews(kept_lines).select(cols)
    assert again.exceptAll(curated.select(cols)).count() == 0


def test_sketches_within_their_bounds(spark, folder):
    curated = jobs.curated_reviews(spark, folder)
    exact = {r["product_category"]: r["n"] for r in curated.filter(F.col("product_category").isNotNull())
             .groupBy("product_category").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in P.approx_distinct_customers_by_category(curated).collect():
        assert abs(r["approx_customers"] - exact[r["product_category"]]) <= 0.05 * exact[r["product_category"]]
    voted = curated.filter(F.col("product_category").isNotNull() & F.col("helpful_ratio").isNotNull())
    ratios = {}
    for r in voted.select("product_category", "helpful_ratio").collect():
        ratios.setdefault(r[0], []).append(r[1])
    for r in P.approx_helpful_ratio_quantiles(curated).collect():
        values = ratios[r["product_category"]]
        assert r["voted_count"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in values
            below = sum(x < v for x in values) / len(values)
            at_or_below = sum(x <= v for x in values) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_components_match_union_find_on_reviews(spark, folder):
    curated = jobs.curated_reviews(spark, folder)
    got = {r["product_id"]: (r["component_id"], r["component_size"])
           for r in jobs.co_review_product_components(spark, folder).collect()}
    pairs = curated.select("customer_id", "product_id").distinct().collect()
    labels = _union_find([("1" + c, "0" + p) for c, p in pairs])
    products = {p for _, p in pairs}
    sizes = {}
    for p in products:
        sizes[labels["0" + p]] = sizes.get(labels["0" + p], 0) + 1
    assert set(got) == products
    for p in products:
        assert got[p] == (labels["0" + p][1:], sizes[labels["0" + p]])
