"""Merging re-crawled vote counts into the curated reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import helpful_ratio, rounded_ratio_units
from reviewlake.schemas import CURATED_COLUMNS
from reviewlake.streaming.votes import latest_votes


# A review's updated counts, their ratio and the crawl time they come from.
VOTE_COLUMNS = ["review_id", "helpful_votes", "total_votes", "helpful_ratio", "votes_as_of"]


def apply_latest_votes(curated: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Curated reviews carrying their most recent usable crawled counts, plus ``votes_as_of``.

    Snapshots are first reduced to one row per review (partial aggregation
    keeps a heavily crawled review cheap), then joined to the curated rows by
    review id; reviews without a usable snapshot keep their counts. Applying
    the same snapshots again changes nothing.
    """
    latest = latest_votes(snapshots).select(
        "review_id", F.col("crawled_at").alias("votes_as_of"),
        F.col("helpful_votes").alias("_h"), F.col("total_votes").alias("_t"))
    base = curated.drop("votes_as_of") if "votes_as_of" in curated.columns else curated
    joined = base.join(latest, "review_id", "left")
    helpful = F.coalesce("_h", "helpful_votes")
    total = F.coalesce("_t", "total_votes")
    updated = joined.withColumn("helpful_votes", helpful).withColumn("total_votes", total)
    return updated.withColumn("helpful_ratio", helpful_ratio("helpful_votes", "total_votes")) \
                  .select(*CURATED_COLUMNS, "votes_as_of")


# Fixed-point scale for sums of ratios, so that a review's share can be taken out of a sum again exactly.
RATIO_UNITS = 10 ** 15


def helpfulness_as_of_month_end(curated: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per category and month: reviews crawled by its end, those with votes then, and their mean helpfulness.

    A review counts with its latest usable snapshot before the next month begins, however old. Only months in
    which its counts were crawled again are kept per review. Each gives the difference to the month before it,
    and the differences are summed per category over all months, so nothing is repeated for months without news.
    """
    usable = snapshots.where(F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull())
    latest = (usable.groupBy("review_id", F.trunc("crawled_at", "month").alias("month"))
              .agg(F.max(F.struct("crawled_at", "total_votes", "helpful_votes")).alias("votes")))
    categories = curated.where(F.col("product_category").isNotNull()).select("review_id", "product_category")
    voted = F.col("votes.total_votes") > 0
    known = latest.join(categories, "review_id").select(
        "review_id", "product_category", "month", voted.cast("long").alias("voted"),
        F.when(voted, rounded_ratio_units("votes.helpful_votes", "votes.total_votes", RATIO_UNITS)).otherwise(0).alias("units"))
    before = Window.partitionBy("review_id").orderBy("month")  # a row per month at most
    change = lambda c: F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))
    changes = (known.select("product_category", "month", F.lag("month").over(before).isNull().cast("long").alias("observed"),
                            change("voted").alias("voted"), change("units").alias("units"))
               .groupBy("product_category", "month")
               .agg(*[F.sum(c).alias(c) for c in ("observed", "voted", "units")]).checkpoint())
    last = changes.agg(F.max("month")).scalar()
    months = changes.groupBy("product_category").agg(F.explode(F.sequence(F.min("month"), last, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("product_category").orderBy("month")
    total = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far)
    sums = months.join(changes, ["product_category", "month"], "left").select(
        "product_category", "month", total("observed").alias("observed_reviews"), total("voted").alias("voted_reviews"),
        total("units").alias("units"))
    mean = F.col("units").cast("double") / F.col("voted_reviews") / F.lit(float(RATIO_UNITS))
    return sums.select("product_category", "month", "observed_reviews", "voted_reviews",
                       F.when(F.col("voted_reviews") > 0, mean).alias("avg_helpful_ratio"))


# Check SQL (DuckDB dialect), an independent statement of the result used by the tests, over review_rows and vote_snapshots.
def _sql() -> str:
    from reviewlake.plans.curation import CURATED_REVIEWS_SQL
    return "WITH curated AS (" + CURATED_REVIEWS_SQL + """),
latest AS (
  SELECT review_id, crawled_at, helpful_votes, total_votes FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
                                 ORDER BY crawled_at DESC, total_votes DESC, helpful_votes DESC) AS rn
    FROM vote_snapshots WHERE helpful_votes IS NOT NULL AND total_votes IS NOT NULL)
  WHERE rn = 1),
j AS (
  SELECT c.review_id, coalesce(l.helpful_votes, c.helpful_votes) AS helpful_votes,
         coalesce(l.total_votes, c.total_votes) AS total_votes, l.crawled_at AS votes_as_of
  FROM curated c LEFT JOIN latest l USING (review_id))
SELECT review_id, helpful_votes, total_votes,
       CASE WHEN total_votes > 0 THEN CAST(helpful_votes AS DOUBLE) / total_votes END AS helpful_ratio,
       votes_as_of
FROM j
"""


UPSERT_LATEST_VOTES_SQL = _sql()


def _month_end_sql() -> str:
    from reviewlake.plans.curation import CURATED_REVIEWS_SQL
    return "WITH curated AS (" + CURATED_REVIEWS_SQL + """),
s AS (
  SELECT review_id, product_category, crawled_at, v.helpful_votes, v.total_votes
  FROM vote_snapshots v JOIN curated USING (review_id)
  WHERE v.helpful_votes IS NOT NULL AND v.total_votes IS NOT NULL AND product_category IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(crawled_at)), max(crawled_at), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM s),
k AS (
  SELECT month, product_category, helpful_votes, total_votes,
         row_number() OVER (PARTITION BY month, review_id
                            ORDER BY crawled_at DESC, total_votes DESC, helpful_votes DESC) AS rn
  FROM m JOIN s ON crawled_at < month + INTERVAL 1 MONTH)
SELECT product_category, month, count(*) AS observed_reviews, count(*) FILTER (WHERE total_votes > 0) AS voted_reviews,
       avg(CAST(helpful_votes AS DOUBLE) / total_votes) FILTER (WHERE total_votes > 0) AS avg_helpful_ratio
FROM k WHERE rn = 1 GROUP BY ALL
"""


HELPFULNESS_AS_OF_MONTH_END_SQL = _month_end_sql()
