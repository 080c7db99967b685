"""Pre-aggregated analytics tables over the curated reviews.

Each is one grouped aggregation (partial aggregation on the map side, one
shuffle on the group keys). NULL keys form their own groups. Means of star
ratings are exact and rounded half up; see :mod:`reviewlake.functions.measures`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import half_up_mean, half_up_ratio_mean, rounded_ratio_units
from reviewlake.plans.curation import CURATED_REVIEWS_SQL

# Fixed-point scale for sums of ratios.
RATIO_SUM_UNITS = 10 ** 18


def _rating_measures():
    return [F.sum("star_rating").alias("_s"), F.count(F.lit(1)).alias("review_count")]


def agg_rating_by_category_year(curated: DataFrame) -> DataFrame:
    """Mean rating and review count per category and review year (undated: NULL year)."""
    return (curated.groupBy("product_category", F.year("review_date").alias("year"))
                   .agg(*_rating_measures())
                   .select("product_category", "year",
                           half_up_mean("_s", "review_count").alias("avg_star_rating"),
                           "review_count"))


def agg_helpfulness_by_category(curated: DataFrame) -> DataFrame:
    """Mean helpfulness ratio of voted reviews and count of all reviews, per category."""
    # Ratios with equal denominators add up exactly, so votes are summed per number of total votes
    # first. Each of those sums may then be rounded by half a unit of 1e-18; one unit more per sum
    # makes a mean that lies on a rounding boundary round up, as it must.
    by_total = (curated.groupBy("product_category", "total_votes")
                       .agg(F.sum("helpful_votes").alias("_helpful"), F.count(F.lit(1)).alias("_n")))
    voted = F.col("total_votes") > 0
    units = F.when(voted, rounded_ratio_units("_helpful", "total_votes", RATIO_SUM_UNITS) + 1)
    return (by_total.groupBy("product_category")
                    .agg(F.sum(units).alias("_units"),
                         F.coalesce(F.sum(F.when(voted, F.col("_n"))), F.lit(0)).alias("_voted"),
                         F.sum("_n").alias("review_count"))
                    .select("product_category",
                            half_up_ratio_mean("_units", "_voted", RATIO_SUM_UNITS, 2)
                            .alias("avg_helpful_ratio"),
                            "review_count"))


def _rating_by_flag(curated: DataFrame, flag: str) -> DataFrame:
    return (curated.groupBy("product_category", flag)
                   .agg(*_rating_measures())
                   .select("product_category", flag,
                           half_up_mean("_s", "review_count").alias("avg_star_rating"),
                           "review_count"))


def agg_verified_vs_unverified(curated: DataFrame) -> DataFrame:
    """Mean rating and count per category, split by verified purchase."""
    return _rating_by_flag(curated, "verified_purchase")


def agg_vine_vs_non_vine(curated: DataFrame) -> DataFrame:
    """Mean rating and count per category, split by free-product (vine) reviews."""
    return _rating_by_flag(curated, "vine")


def agg_top_products(curated: DataFrame) -> DataFrame:
    """Count and mean rating of every product, per category and per title as written."""
    return (curated.groupBy("product_category", "product_id", "product_title")
                   .agg(*_rating_measures())
                   .select("product_category", "product_id", "product_title", "review_count",
                           half_up_mean("_s", "review_count").alias("avg_star_rating")))


# The five analytics tables, by the name each is stored under.
ANALYTICS_TABLES = {
    "agg_rating_by_category_year": agg_rating_by_category_year,
    "agg_helpfulness_by_category": agg_helpfulness_by_category,
    "agg_verified_vs_unverified": agg_verified_vs_unverified,
    "agg_vine_vs_non_vine": agg_vine_vs_non_vine,
    "agg_top_products": agg_top_products,
}


# Check SQL (DuckDB dialect), an independent statement of the result used by the tests, over review_rows.
_WITH_CURATED = "WITH curated AS (" + CURATED_REVIEWS_SQL + ")\n"
_MEAN2 = "CAST((200 * sum(star_rating) + count(*)) // (2 * count(*)) AS DOUBLE) / 100"

RATING_BY_CATEGORY_YEAR_SQL = _WITH_CURATED + f"""
SELECT product_category, CAST(year(review_date) AS INTEGER) AS year,
       {_MEAN2} AS avg_star_rating, count(*) AS review_count
FROM curated GROUP BY 1, 2
"""

HELPFULNESS_BY_CATEGORY_SQL = _WITH_CURATED + """
, by_total AS (
  SELECT product_category, total_votes, sum(helpful_votes) AS helpful, count(*) AS n
  FROM curated GROUP BY 1, 2),
units AS (
  SELECT product_category, n, CASE WHEN total_votes > 0 THEN n END AS voted,
         CASE WHEN total_votes > 0
              THEN (CAST(helpful AS HUGEINT) * 2000000000000000000 + total_votes) // (2 * total_votes) + 1
         END AS q
  FROM by_total)
SELECT product_category,
       CAST((sum(q) * 200 + sum(voted) * 1000000000000000000) // (sum(voted) * 2000000000000000000) AS DOUBLE) / 100
         AS avg_helpful_ratio,
       CAST(sum(n) AS BIGINT) AS review_count
FROM units GROUP BY 1
"""

VERIFIED_VS_UNVERIFIED_SQL = _WITH_CURATED + f"""
SELECT product_category, verified_purchase, {_MEAN2} AS avg_star_rating, count(*) AS review_count
FROM curated GROUP BY 1, 2
"""

VINE_VS_NON_VINE_SQL = _WITH_CURATED + f"""
SELECT product_category, vine, {_MEAN2} AS avg_star_rating, count(*) AS review_count
FROM curated GROUP BY 1, 2
"""

TOP_PRODUCTS_SQL = _WITH_CURATED + f"""
SELECT product_category, product_id, product_title, count(*) AS review_count,
       {_MEAN2} AS avg_star_rating
FROM curated GROUP BY 1, 2, 3
"""
