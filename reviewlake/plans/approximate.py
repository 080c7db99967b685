"""Bounded-error summaries of the curated reviews, built on Spark's sketches.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna based
``percentile_approx``; both are mergeable partial aggregates, so each task
builds a small sketch and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1%, so an error
# above 5% is a five-sigma event.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_category(curated: DataFrame) -> DataFrame:
    """Estimated distinct reviewers and exact review count per category."""
    return (curated.filter(F.col("product_category").isNotNull())
                   .groupBy("product_category")
                   .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                         .alias("approx_customers"),
                        F.count(F.lit(1)).alias("review_count")))


def approx_helpful_ratio_quantiles(curated: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of voted reviews' helpfulness ratio per category."""
    q = F.percentile_approx("helpful_ratio", [0.5, 0.9], QUANTILE_ACCURACY)
    return (curated.filter(F.col("product_category").isNotNull() & F.col("helpful_ratio").isNotNull())
                   .groupBy("product_category")
                   .agg(q.alias("_q"), F.count(F.lit(1)).alias("voted_count"))
                   .select("product_category", F.col("_q")[0].alias("p50"),
                           F.col("_q")[1].alias("p90"), "voted_count"))


def heavy_hitter_products(curated: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all reviews, with their counts and shares.

    Counts are exact: a grouped count with map-side partial aggregation costs
    one row per product and task, which is cheaper than it is worth to
    approximate. The total is a scalar subquery, not a join.
    """
    per_product = curated.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = curated.agg(F.count(F.lit(1))).scalar()
    return (per_product.filter(F.col("_n") >= total * F.lit(share))
                       .select("product_id", F.col("_n").cast("double").alias("approx_count"),
                               (F.col("_n") / total).alias("approx_share")))


# Check SQL (DuckDB dialect), an independent statement of the result used by the tests, over review_rows: the exact counts, which the
# estimates must stay close to.
def _heavy_hitters_sql() -> str:
    from reviewlake.plans.curation import CURATED_REVIEWS_SQL
    return "WITH curated AS (" + CURATED_REVIEWS_SQL + """),
p AS (SELECT product_id, count(*) AS n FROM curated GROUP BY 1)
SELECT product_id, CAST(n AS DOUBLE) AS approx_count, n / (SELECT count(*) FROM curated) AS approx_share
FROM p WHERE n >= 0.01 * (SELECT count(*) FROM curated)
"""


HEAVY_HITTER_PRODUCTS_SQL = _heavy_hitters_sql()

