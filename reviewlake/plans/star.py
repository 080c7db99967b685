"""Star schema over the curated reviews: four dimensions and the review fact.

Surrogate keys are dense (1..N) in the natural-key order and numbered with
:func:`reviewlake.operators.dense_keys`, which never sends a whole dimension
to one task. Keys shift when new members arrive, so the fact is always rebuilt
together with its dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import date_key
from reviewlake.operators import dense_keys, pick_per_key
from reviewlake.operators.joins import broadcast_if_small
from reviewlake.plans.curation import CURATED_REVIEWS_SQL
from reviewlake.schemas import CURATED_COLUMNS


# What the star schema takes from curated reviews: all but the texts and the processing time.
STAR_INPUTS = [c for c in CURATED_COLUMNS if c not in ("review_headline", "review_body", "etl_processed_at")]


def dim_date(curated: DataFrame) -> DataFrame:
    """One row per observed review date, with its ``yyyyMMdd`` key and calendar parts."""
    d = F.col("review_date")
    dates = curated.select("review_date").filter(d.isNotNull()).distinct()
    return dates.select(
        date_key(d).alias("date_key"), d.alias("review_date"),
        F.year(d).cast("smallint").alias("year"), F.month(d).cast("smallint").alias("month"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.dayofweek(d).cast("smallint").alias("day_of_week"),
        F.quarter(d).cast("smallint").alias("quarter"))


def dim_category(curated: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (category, marketplace) with a category, keyed in category order."""
    pairs = (curated.select("product_category", "marketplace")
                    .filter(F.col("product_category").isNotNull()).distinct())
    order = [F.col("product_category").asc(), F.col("marketplace").asc_nulls_last()]
    return dense_keys(pairs, order, "category_key", partitions).select(
        "category_key", "product_category", "marketplace")


def dim_product(curated: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per product; parent and title come from its review with the smallest id."""
    products = pick_per_key(curated, ["product_id"], ["review_id"],
                            ["product_parent", "product_title"])
    return dense_keys(products, [F.col("product_id").asc()], "product_key", partitions).select(
        "product_key", "product_id", "product_parent", "product_title")


def dim_customer(curated: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per customer, keyed in text order of the id (so ``10`` precedes ``9``)."""
    customers = curated.select("customer_id").distinct()
    return dense_keys(customers, [F.col("customer_id").asc()], "customer_key", partitions).select(
        "customer_key", "customer_id")


def _category_match(fact: DataFrame, dim: DataFrame) -> Column:
    return ((fact["product_category"] == dim["product_category"])
            & fact["marketplace"].eqNullSafe(dim["marketplace"]))


def _with_key(fact: DataFrame, dim: DataFrame | None, member: str, key: str) -> DataFrame:
    if dim is None:
        return fact.withColumn(key, F.lit(None).cast("int"))
    return fact.join(dim.select(member, key), member, "left")


def fact_reviews(curated: DataFrame, customers: DataFrame | None, products: DataFrame | None,
                 categories: DataFrame) -> DataFrame:
    """One row per curated review with its surrogate keys, measures and flags.

    Without ``customers`` or ``products`` that key is NULL and its look-up is saved, for
    readers that do not use it.

    Customer and product look-ups are shuffled joins that adaptive execution
    may split when one key is hot; the category dimension is broadcast when
    its checked size allows. ``date_key`` is computed, not looked up.
    """
    base = curated.select("review_id", "customer_id", "product_id", "product_category",
                          "marketplace", "review_date", "star_rating", "helpful_votes",
                          "total_votes", "helpful_ratio", "verified_purchase", "vine")
    return with_surrogate_keys(base, customers, products, categories).select(*fact_columns())


def with_surrogate_keys(curated: DataFrame, customers: DataFrame | None, products: DataFrame | None,
                        categories: DataFrame) -> DataFrame:
    """``curated`` with the keys of its customer, product and category."""
    cats = broadcast_if_small(categories.select("category_key", "product_category", "marketplace"))
    with_cat = curated.join(cats, _category_match(curated, cats), "left").select(
        *[curated[c] for c in curated.columns], cats["category_key"])
    return _with_key(_with_key(with_cat, customers, "customer_id", "customer_key"),
                     products, "product_id", "product_key")


def fact_columns() -> list[Column]:
    """The fact's columns out of curated reviews with surrogate keys."""
    return [F.col("review_id"), F.col("customer_key"), F.col("product_key"), date_key("review_date").alias("date_key"),
            F.col("category_key"), F.col("star_rating"), F.col("helpful_votes"), F.col("total_votes"), F.col("helpful_ratio"),
            F.col("verified_purchase").alias("verified_purchase_flag"), F.col("vine").alias("vine_flag")]


def build_star(curated: DataFrame, partitions: int | None = None) -> dict[str, DataFrame]:
    """The four dimensions and the fact, as DataFrames keyed by table name."""
    customers = dim_customer(curated, partitions)
    products = dim_product(curated, partitions)
    categories = dim_category(curated, partitions)
    return {
        "dim_date": dim_date(curated),
        "dim_category": categories,
        "dim_product": products,
        "dim_customer": customers,
        "fact_reviews": fact_reviews(curated, customers, products, categories),
    }


# Check SQL (DuckDB dialect), an independent statement of the result used by the tests, over review_rows: curated reviews, then the star tables.
STAR_TABLES_SQL = "WITH curated AS (" + CURATED_REVIEWS_SQL + r"""),
dim_date AS (
  SELECT CAST(year(review_date) * 10000 + month(review_date) * 100 + day(review_date) AS INTEGER) AS date_key,
         review_date,
         CAST(year(review_date) AS SMALLINT) AS year, CAST(month(review_date) AS SMALLINT) AS month,
         CAST(day(review_date) AS SMALLINT) AS day,
         CAST(dayofweek(review_date) + 1 AS SMALLINT) AS day_of_week,
         CAST(quarter(review_date) AS SMALLINT) AS quarter
  FROM (SELECT DISTINCT review_date FROM curated WHERE review_date IS NOT NULL)),
dim_category AS (
  SELECT CAST(row_number() OVER (ORDER BY product_category, marketplace NULLS LAST) AS INTEGER) AS category_key,
         product_category, marketplace
  FROM (SELECT DISTINCT product_category, marketplace FROM curated WHERE product_category IS NOT NULL)),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS product_key,
         product_id, product_parent, product_title
  FROM (SELECT product_id, product_parent, product_title,
               row_number() OVER (PARTITION BY product_id ORDER BY review_id) AS rn FROM curated)
  WHERE rn = 1),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key, customer_id
  FROM (SELECT DISTINCT customer_id FROM curated)),
fact_reviews AS (
  SELECT c.review_id, cu.customer_key, p.product_key,
         CAST(year(c.review_date) * 10000 + month(c.review_date) * 100 + day(c.review_date) AS INTEGER) AS date_key,
         k.category_key, c.star_rating, c.helpful_votes, c.total_votes, c.helpful_ratio,
         c.verified_purchase AS verified_purchase_flag, c.vine AS vine_flag
  FROM curated c
  LEFT JOIN dim_customer cu ON c.customer_id = cu.customer_id
  LEFT JOIN dim_product p ON c.product_id = p.product_id
  LEFT JOIN dim_category k ON c.product_category = k.product_category
                          AND c.marketplace IS NOT DISTINCT FROM k.marketplace)
"""

DIM_DATE_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_date"
DIM_CATEGORY_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_category"
DIM_PRODUCT_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_customer"
FACT_REVIEWS_SQL = STAR_TABLES_SQL + "SELECT * FROM fact_reviews"
