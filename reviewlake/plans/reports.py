"""Reports over the star schema.

Each report joins the fact to the dimensions it needs with inner joins, so
facts whose key has no dimension row (uncategorised or undated reviews) drop
out. Means are exact and rounded half up; the helpfulness report first rounds
each review's ratio to four decimals, then averages. Rows come back in the
stated order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import half_up_mean, half_up_ratio_mean, rounded_ratio_units
from reviewlake.operators.joins import broadcast_if_small
from reviewlake.plans.star import STAR_TABLES_SQL


def _with_category(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    cats = broadcast_if_small(dim_category.select("category_key", "product_category"))
    return fact.join(cats, "category_key")


def _rating_measures():
    return [F.sum("star_rating").alias("_s"), F.count(F.lit(1)).alias("review_count")]


def rating_trends(fact: DataFrame, dim_category: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean rating and count per category and year, ordered by category then year."""
    dates = broadcast_if_small(dim_date.select("date_key", "year"))
    joined = _with_category(fact, dim_category).join(dates, "date_key")
    return (joined.groupBy("product_category", "year").agg(*_rating_measures())
                  .select("product_category", "year",
                          half_up_mean("_s", "review_count").alias("avg_rating"), "review_count")
                  .orderBy(F.asc("product_category"), F.asc("year")))


def helpfulness_analysis(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Mean helpfulness of voted reviews per category, most helpful first."""
    voted = fact.filter(F.col("total_votes") > 0)
    units = rounded_ratio_units("helpful_votes", "total_votes", 10_000)
    return (_with_category(voted, dim_category)
            .groupBy("product_category")
            .agg(F.sum(units).alias("_units"), F.count(F.lit(1)).alias("review_count"))
            .select("product_category",
                    half_up_ratio_mean("_units", "review_count", 10_000, 4).alias("avg_helpful_ratio"),
                    "review_count")
            .orderBy(F.desc("avg_helpful_ratio"), F.asc("product_category")))


def _rating_by_flag(fact: DataFrame, dim_category: DataFrame, flag: str) -> DataFrame:
    return (_with_category(fact, dim_category)
            .groupBy("product_category", flag).agg(*_rating_measures())
            .select("product_category", flag,
                    half_up_mean("_s", "review_count").alias("avg_rating"), "review_count")
            .orderBy(F.asc("product_category"), F.asc(flag)))


def verified_vs_unverified(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Mean rating and count per category for verified and unverified purchases."""
    return _rating_by_flag(fact, dim_category, "verified_purchase_flag")


def vine_program_impact(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Mean rating and count per category for free-product reviewers and everyone else."""
    return _rating_by_flag(fact, dim_category, "vine_flag")


def product_performance(fact: DataFrame, dim_category: DataFrame, dim_product: DataFrame,
                        k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed (category, product) groups across all categories.

    Ties on the count go to the smaller product id, then category. The limit
    after the sort is planned as a per-task top-k, so only ``k`` rows per task
    reach the final merge.
    """
    products = dim_product.select("product_key", "product_id", "product_title")
    joined = _with_category(fact, dim_category).join(products, "product_key")
    return (joined.groupBy("product_category", "product_id", "product_title")
                  .agg(*_rating_measures())
                  .select("product_category", "product_id", "product_title", "review_count",
                          half_up_mean("_s", "review_count").alias("avg_rating"))
                  .orderBy(F.desc("review_count"), F.asc("product_id"), F.asc("product_category"))
                  .limit(k))


def run_reports(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five reports from a mapping of star-schema tables."""
    fact, cats = star["fact_reviews"], star["dim_category"]
    return {
        "rating_trends": rating_trends(fact, cats, star["dim_date"]),
        "helpfulness_analysis": helpfulness_analysis(fact, cats),
        "verified_vs_unverified": verified_vs_unverified(fact, cats),
        "vine_program_impact": vine_program_impact(fact, cats),
        "product_performance": product_performance(fact, cats, star["dim_product"]),
    }


# Check SQL (DuckDB dialect), an independent statement of the result used by the tests, over review_rows, through the star tables.

_MEAN2 = "CAST((200 * sum(f.star_rating) + count(*)) // (2 * count(*)) AS DOUBLE) / 100"

RATING_TRENDS_SQL = STAR_TABLES_SQL + f"""
SELECT k.product_category, d.year, {_MEAN2} AS avg_rating, count(*) AS review_count
FROM fact_reviews f JOIN dim_category k ON f.category_key = k.category_key
JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1, 2 ORDER BY 1, 2
"""

HELPFULNESS_ANALYSIS_SQL = STAR_TABLES_SQL + """
, q AS (
  SELECT k.product_category, (20000 * f.helpful_votes + f.total_votes) // (2 * f.total_votes) AS q
  FROM fact_reviews f JOIN dim_category k ON f.category_key = k.category_key
  WHERE f.total_votes > 0)
SELECT product_category,
       CAST((2 * sum(q) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS avg_helpful_ratio,
       count(*) AS review_count
FROM q GROUP BY 1 ORDER BY 2 DESC, 1
"""

VERIFIED_VS_UNVERIFIED_REPORT_SQL = STAR_TABLES_SQL + f"""
SELECT k.product_category, f.verified_purchase_flag, {_MEAN2} AS avg_rating, count(*) AS review_count
FROM fact_reviews f JOIN dim_category k ON f.category_key = k.category_key
GROUP BY 1, 2 ORDER BY 1, 2
"""

VINE_PROGRAM_IMPACT_SQL = STAR_TABLES_SQL + f"""
SELECT k.product_category, f.vine_flag, {_MEAN2} AS avg_rating, count(*) AS review_count
FROM fact_reviews f JOIN dim_category k ON f.category_key = k.category_key
GROUP BY 1, 2 ORDER BY 1, 2
"""

PRODUCT_PERFORMANCE_SQL = STAR_TABLES_SQL + f"""
SELECT k.product_category, p.product_id, p.product_title, count(*) AS review_count, {_MEAN2} AS avg_rating
FROM fact_reviews f JOIN dim_category k ON f.category_key = k.category_key
JOIN dim_product p ON f.product_key = p.product_key
GROUP BY 1, 2, 3 ORDER BY 4 DESC, 2, 1 LIMIT 10
"""
