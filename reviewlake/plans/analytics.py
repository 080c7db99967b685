"""Further analyses of the curated reviews: distributions, gaps, trends and rankings.

All are grouped aggregations with map-side partial aggregation. Rankings
within a group use a row-number filter, which Spark plans with a partial
group limit before the shuffle, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import half_up_mean
from reviewlake.plans.curation import CURATED_REVIEWS_SQL


def _mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count).cast("double"))


def rating_distribution_by_category(curated: DataFrame) -> DataFrame:
    """Reviews at each star level per category, one column per star."""
    stars = [F.count_if(F.col("star_rating") == k).alias(f"stars_{k}") for k in range(1, 6)]
    return curated.groupBy("product_category").agg(
        *stars, F.count(F.lit(1)).alias("review_count"))


def voted_share_by_category(curated: DataFrame) -> DataFrame:
    """Share of reviews per category that received any helpfulness vote."""
    return (curated.groupBy("product_category")
                   .agg(F.count(F.lit(1)).alias("review_count"),
                        F.count_if(F.col("total_votes") > 0).alias("voted_count"))
                   .withColumn("voted_share", _mean("voted_count", "review_count")))


def _rating_gap(curated: DataFrame, flag: str, yes: str, no: str) -> DataFrame:
    on, off = F.col(flag), ~F.col(flag)
    per = (curated.filter(F.col("product_category").isNotNull())
                  .groupBy("product_category")
                  .agg(F.sum(F.when(on, F.col("star_rating"))).alias("_s1"),
                       F.count_if(on).alias(f"{yes}_count"),
                       F.sum(F.when(off, F.col("star_rating"))).alias("_s0"),
                       F.count_if(off).alias(f"{no}_count")))
    return per.select(
        "product_category",
        _mean("_s1", f"{yes}_count").alias(f"{yes}_avg"),
        _mean("_s0", f"{no}_count").alias(f"{no}_avg"),
        (_mean("_s1", f"{yes}_count") - _mean("_s0", f"{no}_count")).alias("gap"),
        f"{yes}_count", f"{no}_count")


def verified_rating_gap(curated: DataFrame) -> DataFrame:
    """Per category, mean rating of verified minus unverified purchases."""
    return _rating_gap(curated, "verified_purchase", "verified", "unverified")


def vine_rating_gap(curated: DataFrame) -> DataFrame:
    """Per category, mean rating of free-product (vine) reviewers minus everyone else."""
    return _rating_gap(curated, "vine", "vine", "other")


def helpfulness_by_rating(curated: DataFrame) -> DataFrame:
    """Mean helpfulness ratio of voted reviews per category and star rating."""
    return (curated.filter(F.col("total_votes") > 0)
                   .groupBy("product_category", "star_rating")
                   .agg(F.count(F.lit(1)).alias("voted_count"),
                        F.avg("helpful_ratio").alias("avg_helpful_ratio")))


def _dated(curated: DataFrame) -> DataFrame:
    return curated.filter(F.col("product_category").isNotNull() & F.col("review_date").isNotNull())


def yearly_review_volume_growth(curated: DataFrame) -> DataFrame:
    """Reviews per category and year with growth over the calendar year before."""
    yearly = (_dated(curated).groupBy("product_category", F.year("review_date").alias("year"))
                             .agg(F.count(F.lit(1)).alias("review_count")))
    before = yearly.select("product_category", (F.col("year") + 1).alias("year"),
                           F.col("review_count").alias("previous_count"))
    joined = yearly.join(before, ["product_category", "year"], "left")
    previous = F.coalesce(F.col("previous_count"), F.lit(0)).cast("long")
    return joined.select(
        "product_category", "year", "review_count", previous.alias("previous_count"),
        F.when(previous > 0, (F.col("review_count") - previous) / previous.cast("double"))
         .alias("growth"))


def monthly_rating_moving_average(curated: DataFrame) -> DataFrame:
    """Monthly mean rating per category and the mean over the trailing twelve months."""
    monthly = (_dated(curated)
               .groupBy("product_category", F.trunc("review_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("review_count"), F.sum("star_rating").alias("_s")))
    index = F.year("month") * 12 + F.month("month")
    trailing = Window.partitionBy("product_category").orderBy(index).rangeBetween(-11, 0)
    return monthly.select(
        "product_category", "month", "review_count",
        _mean("_s", "review_count").alias("avg_rating"),
        (F.sum("_s").over(trailing).cast("double")
         / F.sum("review_count").over(trailing).cast("double")).alias("trailing_12m_avg"))


def category_rating_drift(curated: DataFrame) -> DataFrame:
    """Months whose mean rating is over two standard errors from that of the twelve months before.

    The comparison is made on integer sums, so a distance of exactly two standard errors never counts.
    """
    stars = F.col("star_rating").cast("decimal(38,0)")
    monthly = (_dated(curated)
               .groupBy("product_category", F.trunc("review_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("review_count"), F.sum(stars).alias("_s"),
                    F.sum(stars * stars).alias("_q")))
    index = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("product_category").orderBy(index).rangeBetween(-12, -1)
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    m, n = whole("review_count"), whole("_bn")
    spread = n * whole("_bq") - whole("_bs") * whole("_bs")  # n (n - 1) times the variance
    distance = whole("_s") * n - whole("_bs") * m
    return (monthly.withColumn("_bn", F.sum("review_count").over(before))
            .withColumn("_bs", F.sum("_s").over(before)).withColumn("_bq", F.sum("_q").over(before))
            .filter(F.col("_bn") >= 2)
            .filter(distance * distance * (n - 1) > m * n * spread * 4)
            .select("product_category", "month", "review_count",
                    _mean("_s", "review_count").alias("avg_rating"), _mean("_bs", "_bn").alias("baseline_avg"),
                    F.sqrt(spread.cast("double") / F.col("_bn") / (F.col("_bn") - 1) / F.col("review_count"))
                    .alias("standard_error")))


def top_products_per_category(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed products of each category, ranked, with mean rating."""
    per_product = (curated.filter(F.col("product_category").isNotNull())
                          .groupBy("product_category", "product_id")
                          .agg(F.count(F.lit(1)).alias("review_count"),
                               F.sum("star_rating").alias("_s")))
    rank = F.row_number().over(Window.partitionBy("product_category")
                               .orderBy(F.desc("review_count"), F.asc("product_id")))
    return (per_product.withColumn("product_rank", rank)
                       .filter(F.col("product_rank") <= k)
                       .select("product_category", F.col("product_rank").cast("int"),
                               "product_id", "review_count",
                               half_up_mean("_s", "review_count").alias("avg_rating")))


def top_reviewers(curated: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most reviews, with mean rating, verified share and spread."""
    per_category = (curated.groupBy("customer_id", "product_category")
                           .agg(F.count(F.lit(1)).alias("_n"), F.sum("star_rating").alias("_s"),
                                F.count_if("verified_purchase").alias("_v")))
    per_customer = (per_category.groupBy("customer_id")
                                .agg(F.sum("_n").alias("review_count"), F.sum("_s").alias("_s"),
                                     F.sum("_v").alias("_v"),
                                     F.count("product_category").alias("category_count")))
    top = per_customer.orderBy(F.desc("review_count"), F.asc("customer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("review_count"), F.asc("customer_id")))
    return top.select(
        rank.cast("int").alias("reviewer_rank"), "customer_id",
        F.col("review_count").cast("long").alias("review_count"),
        _mean("_s", "review_count").alias("avg_rating"),
        _mean("_v", "review_count").alias("verified_share"),
        F.col("category_count").cast("long").alias("category_count"))


def product_title_variants(curated: DataFrame) -> DataFrame:
    """Products whose reviews carry two or more distinct titles, with the title kept for the product."""
    per_title = (curated.groupBy("product_id", "product_title")
                        .agg(F.count(F.lit(1)).alias("_n"), F.min("review_id").alias("_first")))
    per_product = per_title.groupBy("product_id").agg(
        F.count("product_title").alias("title_count"),
        F.sum("_n").alias("review_count"),
        F.min(F.struct("_first", "product_title")).alias("_chosen"))
    return (per_product.filter(F.col("title_count") >= 2)
                       .select("product_id", F.col("title_count").cast("long"),
                               F.col("review_count").cast("long"),
                               F.col("_chosen.product_title").alias("chosen_title")))


def repeat_customer_product_reviews(curated: DataFrame) -> DataFrame:
    """Customer and product pairs with two or more reviews."""
    return (curated.groupBy("customer_id", "product_id")
                   .agg(F.count(F.lit(1)).alias("review_count"),
                        F.min("review_date").alias("first_review_date"),
                        F.max("review_date").alias("last_review_date"))
                   .filter(F.col("review_count") >= 2))


def review_count_rollup(curated: DataFrame) -> DataFrame:
    """Review counts per category and year, per category, and overall, in one result."""
    rolled = (curated.rollup("product_category", F.year("review_date").alias("year"))
                     .agg(F.count(F.lit(1)).alias("review_count"),
                          F.grouping_id().alias("_level")))
    level = (F.when(F.col("_level") == 0, "category_year")
              .when(F.col("_level") == 1, "category").otherwise("all"))
    return rolled.select(level.alias("level"), "product_category", "year", "review_count")


def verified_share_by_year(curated: DataFrame) -> DataFrame:
    """Share of verified purchases per category and year."""
    return (_dated(curated).groupBy("product_category", F.year("review_date").alias("year"))
                           .agg(F.count(F.lit(1)).alias("review_count"),
                                F.count_if("verified_purchase").alias("verified_count"))
                           .withColumn("verified_share", _mean("verified_count", "review_count")))


def product_review_lifecycle(curated: DataFrame, window_days: int = 30) -> DataFrame:
    """Per product: review count, first and last review date, reviews in the first 30 days.

    Reviews are first counted per product and day, so the second pass joins
    at most one row per product and day instead of every review.
    """
    daily = (curated.groupBy("product_id", "review_date")
                    .agg(F.count(F.lit(1)).alias("_n")))
    first = daily.groupBy("product_id").agg(F.min("review_date").alias("first_review_date"))
    early = (F.col("review_date") >= F.col("first_review_date")) & \
            (F.datediff("review_date", "first_review_date") < window_days)
    return (daily.join(first, "product_id")
                 .groupBy("product_id")
                 .agg(F.sum("_n").cast("long").alias("review_count"),
                      F.min("first_review_date").alias("first_review_date"),
                      F.max("review_date").alias("last_review_date"),
                      F.coalesce(F.sum(F.when(early, F.col("_n"))), F.lit(0))
                       .cast("long").alias("first_30_days_count")))


def review_length_by_rating(curated: DataFrame) -> DataFrame:
    """Per category and star rating: reviews, mean and longest body length in words.

    Shows whether unhappy reviewers write more; words are runs of non-space characters.
    """
    trimmed = F.trim(F.regexp_replace("review_body", r"\s+", " "))
    words = F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, " ")))
    return (curated.groupBy("product_category", "star_rating")
                   .agg(F.count(F.lit(1)).alias("review_count"),
                        F.sum(words).alias("_w"), F.max(words).cast("long").alias("max_words"))
                   .select("product_category", "star_rating", "review_count",
                           _mean("_w", "review_count").alias("avg_words"), "max_words"))


def reviewer_cohorts(curated: DataFrame) -> DataFrame:
    """Reviewers grouped by the year of their first dated review, and how many review each later year.

    One row per (cohort_year, year): active_reviewers reviewed in that year, cohort_size is the
    cohort's reviewer count. Reviews are reduced to (customer, year) pairs before the join.
    """
    active = (curated.filter(F.col("review_date").isNotNull())
                     .select("customer_id", F.year("review_date").alias("year")).distinct())
    first = active.groupBy("customer_id").agg(F.min("year").alias("cohort_year"))
    sizes = first.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(first, "customer_id")
                  .groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("active_reviewers"))
                  .join(sizes, "cohort_year")
                  .select("cohort_year", "year", "active_reviewers", "cohort_size"))


# Check SQL (DuckDB dialect), an independent statement of the result used by the tests, over review_rows.
_WITH_CURATED = "WITH curated AS (" + CURATED_REVIEWS_SQL + ")\n"

RATING_DISTRIBUTION_SQL = _WITH_CURATED + """
SELECT product_category,
       count(*) FILTER (WHERE star_rating = 1) AS stars_1,
       count(*) FILTER (WHERE star_rating = 2) AS stars_2,
       count(*) FILTER (WHERE star_rating = 3) AS stars_3,
       count(*) FILTER (WHERE star_rating = 4) AS stars_4,
       count(*) FILTER (WHERE star_rating = 5) AS stars_5,
       count(*) AS review_count
FROM curated GROUP BY 1
"""

VOTED_SHARE_SQL = _WITH_CURATED + """
SELECT product_category, count(*) AS review_count,
       count(*) FILTER (WHERE total_votes > 0) AS voted_count,
       CAST(count(*) FILTER (WHERE total_votes > 0) AS DOUBLE) / count(*) AS voted_share
FROM curated GROUP BY 1
"""

VERIFIED_RATING_GAP_SQL = _WITH_CURATED + """
, s AS (
  SELECT product_category,
         CAST(sum(star_rating) FILTER (WHERE verified_purchase) AS DOUBLE)
           / count(*) FILTER (WHERE verified_purchase) AS verified_avg,
         CAST(sum(star_rating) FILTER (WHERE NOT verified_purchase) AS DOUBLE)
           / count(*) FILTER (WHERE NOT verified_purchase) AS unverified_avg,
         count(*) FILTER (WHERE verified_purchase) AS verified_count,
         count(*) FILTER (WHERE NOT verified_purchase) AS unverified_count
  FROM curated WHERE product_category IS NOT NULL GROUP BY 1)
SELECT product_category, verified_avg, unverified_avg, verified_avg - unverified_avg AS gap,
       verified_count, unverified_count FROM s
"""

VINE_RATING_GAP_SQL = _WITH_CURATED + """
, s AS (
  SELECT product_category,
         CAST(sum(star_rating) FILTER (WHERE vine) AS DOUBLE) / count(*) FILTER (WHERE vine) AS vine_avg,
         CAST(sum(star_rating) FILTER (WHERE NOT vine) AS DOUBLE)
           / count(*) FILTER (WHERE NOT vine) AS other_avg,
         count(*) FILTER (WHERE vine) AS vine_count,
         count(*) FILTER (WHERE NOT vine) AS other_count
  FROM curated WHERE product_category IS NOT NULL GROUP BY 1)
SELECT product_category, vine_avg, other_avg, vine_avg - other_avg AS gap, vine_count, other_count FROM s
"""

HELPFULNESS_BY_RATING_SQL = _WITH_CURATED + """
SELECT product_category, star_rating, count(*) AS voted_count, avg(helpful_ratio) AS avg_helpful_ratio
FROM curated WHERE total_votes > 0 GROUP BY 1, 2
"""

YEARLY_GROWTH_SQL = _WITH_CURATED + """
, y AS (
  SELECT product_category, CAST(year(review_date) AS INTEGER) AS year, count(*) AS review_count
  FROM curated WHERE product_category IS NOT NULL AND review_date IS NOT NULL GROUP BY 1, 2)
SELECT a.product_category, a.year, a.review_count, coalesce(b.review_count, 0) AS previous_count,
       CASE WHEN coalesce(b.review_count, 0) > 0
            THEN CAST(a.review_count - b.review_count AS DOUBLE) / b.review_count END AS growth
FROM y a LEFT JOIN y b ON a.product_category = b.product_category AND a.year = b.year + 1
"""

MONTHLY_MOVING_AVERAGE_SQL = _WITH_CURATED + """
, m AS (
  SELECT product_category, CAST(date_trunc('month', review_date) AS DATE) AS month,
         count(*) AS review_count, sum(star_rating) AS s
  FROM curated WHERE product_category IS NOT NULL AND review_date IS NOT NULL GROUP BY 1, 2)
SELECT a.product_category, a.month, a.review_count, CAST(a.s AS DOUBLE) / a.review_count AS avg_rating,
       (SELECT CAST(sum(b.s) AS DOUBLE) / sum(b.review_count) FROM m b
        WHERE b.product_category = a.product_category
          AND b.month > a.month - INTERVAL 12 MONTH AND b.month <= a.month) AS trailing_12m_avg
FROM m a
"""

CATEGORY_RATING_DRIFT_SQL = _WITH_CURATED + """
, d AS (
  SELECT product_category, CAST(date_trunc('month', review_date) AS DATE) AS month, star_rating AS r
  FROM curated WHERE product_category IS NOT NULL AND review_date IS NOT NULL),
m AS (SELECT product_category, month, count(*) AS k, avg(r) AS a FROM d GROUP BY 1, 2),
b AS (
  SELECT m.product_category, m.month, k, a, avg(d.r) AS ba, stddev_samp(d.r) AS sd
  FROM m JOIN d ON d.product_category = m.product_category
              AND d.month >= m.month - INTERVAL 12 MONTH AND d.month < m.month
  GROUP BY ALL HAVING count(*) >= 2)
SELECT product_category, month, k AS review_count, a AS avg_rating, ba AS baseline_avg,
       sd / sqrt(k) AS standard_error
FROM b WHERE abs(a - ba) > 2 * sd / sqrt(k) + 1e-12
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _WITH_CURATED + """
, p AS (
  SELECT product_category, product_id, count(*) AS review_count, sum(star_rating) AS s
  FROM curated WHERE product_category IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY product_category
                               ORDER BY review_count DESC, product_id) AS product_rank FROM p)
SELECT product_category, CAST(product_rank AS INTEGER) AS product_rank, product_id, review_count,
       CAST((200 * s + review_count) // (2 * review_count) AS DOUBLE) / 100 AS avg_rating
FROM r WHERE product_rank <= 10
"""

TOP_REVIEWERS_SQL = _WITH_CURATED + """
, c AS (
  SELECT customer_id, count(*) AS review_count, CAST(sum(star_rating) AS DOUBLE) / count(*) AS avg_rating,
         CAST(count(*) FILTER (WHERE verified_purchase) AS DOUBLE) / count(*) AS verified_share,
         count(DISTINCT product_category) AS category_count
  FROM curated GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, customer_id) AS INTEGER) AS reviewer_rank,
       customer_id, review_count, avg_rating, verified_share, category_count
FROM c ORDER BY review_count DESC, customer_id LIMIT 100
"""

PRODUCT_TITLE_VARIANTS_SQL = _WITH_CURATED + """
, p AS (
  SELECT product_id, count(DISTINCT product_title) AS title_count, count(*) AS review_count
  FROM curated GROUP BY 1),
f AS (
  SELECT product_id, product_title AS chosen_title,
         row_number() OVER (PARTITION BY product_id ORDER BY review_id) AS rn FROM curated)
SELECT p.product_id, p.title_count, p.review_count, f.chosen_title
FROM p JOIN f ON p.product_id = f.product_id AND f.rn = 1
WHERE p.title_count >= 2
"""

REPEAT_CUSTOMER_PRODUCT_SQL = _WITH_CURATED + """
SELECT customer_id, product_id, count(*) AS review_count,
       min(review_date) AS first_review_date, max(review_date) AS last_review_date
FROM curated GROUP BY 1, 2 HAVING count(*) >= 2
"""

REVIEW_COUNT_ROLLUP_SQL = _WITH_CURATED + """
SELECT CASE grouping(product_category, year) WHEN 0 THEN 'category_year'
                                             WHEN 1 THEN 'category' ELSE 'all' END AS level,
       product_category, year, count(*) AS review_count
FROM (SELECT product_category, CAST(year(review_date) AS INTEGER) AS year FROM curated)
GROUP BY ROLLUP (product_category, year)
"""

VERIFIED_SHARE_BY_YEAR_SQL = _WITH_CURATED + """
SELECT product_category, CAST(year(review_date) AS INTEGER) AS year, count(*) AS review_count,
       count(*) FILTER (WHERE verified_purchase) AS verified_count,
       CAST(count(*) FILTER (WHERE verified_purchase) AS DOUBLE) / count(*) AS verified_share
FROM curated WHERE product_category IS NOT NULL AND review_date IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_REVIEW_LIFECYCLE_SQL = _WITH_CURATED + """
, f AS (SELECT product_id, min(review_date) AS first_review_date, max(review_date) AS last_review_date,
               count(*) AS review_count FROM curated GROUP BY 1)
SELECT f.product_id, f.review_count, f.first_review_date, f.last_review_date,
       (SELECT count(*) FROM curated c WHERE c.product_id = f.product_id
          AND c.review_date >= f.first_review_date
          AND c.review_date < f.first_review_date + INTERVAL 30 DAY) AS first_30_days_count
FROM f
"""

REVIEW_LENGTH_BY_RATING_SQL = _WITH_CURATED + r"""
, w AS (SELECT product_category, star_rating,
               CASE WHEN trim(regexp_replace(review_body, '\s+', ' ', 'g')) = '' THEN 0
                    ELSE len(string_split(trim(regexp_replace(review_body, '\s+', ' ', 'g')), ' ')) END AS words
        FROM curated)
SELECT product_category, star_rating, count(*) AS review_count,
       CAST(sum(words) AS DOUBLE) / count(*) AS avg_words, CAST(max(words) AS BIGINT) AS max_words
FROM w GROUP BY 1, 2
"""

REVIEWER_COHORTS_SQL = _WITH_CURATED + """
, a AS (SELECT DISTINCT customer_id, CAST(year(review_date) AS INTEGER) AS year FROM curated
        WHERE review_date IS NOT NULL),
f AS (SELECT customer_id, min(year) AS cohort_year FROM a GROUP BY 1),
s AS (SELECT cohort_year, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_year, a.year, count(*) AS active_reviewers, s.cohort_size
FROM a JOIN f USING (customer_id) JOIN s USING (cohort_year)
GROUP BY f.cohort_year, a.year, s.cohort_size
"""
