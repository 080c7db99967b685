"""Raw review lines to the curated review table.

Order of the rules matters and is kept: fields are parsed first, defaults
fill the gaps, lines missing a required field are dropped, then lines outside
the valid ranges, and only then is one line kept per review id. So an
unparseable vote count becomes 0 while an unparseable rating drops the line,
and an invalid copy of a review never displaces a valid one.

The kept line per review id is the one with the latest review date, then the
smallest value of each other output column in output order (NULLs last, text
by code point). That makes the result independent of file order and of how
Spark partitions the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import (
    blank_to_null, helpful_ratio, parse_review_date, parse_whole_number, yes_flag,
)
from reviewlake.operators import desc_nulls_last, expand_counts, pick_per_key
from reviewlake.schemas import CURATED_COLUMNS, MISSING_HEADLINE, RAW_COLUMNS, RAW_REVIEW_FIELDS

# Fields a curated review cannot lack.
REQUIRED_FIELDS = ["review_id", "customer_id", "product_id", "review_body", "star_rating"]

# Typed line columns in curated output order (without the derived ratio and run time).
LINE_COLUMNS = [c for c in CURATED_COLUMNS if c not in ("helpful_ratio", "etl_processed_at")]


def typed_fields() -> dict[str, Column]:
    """Expressions that turn the raw text fields into typed, defaulted review fields."""
    return {
        "review_id": blank_to_null("review_id"),
        "customer_id": blank_to_null("customer_id"),
        "product_id": blank_to_null("product_id"),
        "product_parent": blank_to_null("product_parent"),
        "product_category": blank_to_null("product_category"),
        "product_title": blank_to_null("product_title"),
        "review_headline": F.coalesce(blank_to_null("review_headline"), F.lit(MISSING_HEADLINE)),
        "review_body": blank_to_null("review_body"),
        "review_date": parse_review_date("review_date"),
        "star_rating": parse_whole_number("star_rating", "int"),
        "helpful_votes": F.coalesce(parse_whole_number("helpful_votes"), F.lit(0).cast("bigint")),
        "total_votes": F.coalesce(parse_whole_number("total_votes"), F.lit(0).cast("bigint")),
        "verified_purchase": yes_flag("verified_purchase"),
        "vine": yes_flag("vine"),
        "marketplace": blank_to_null("marketplace"),
    }


def type_lines(raw: DataFrame, *others: str) -> DataFrame:
    """Typed review fields of every raw line, in curated column order, and ``others`` as they are."""
    fields = typed_fields()
    return raw.select(*[fields[c].alias(c) for c in LINE_COLUMNS], *others)


def cast_raw_fields(raw: DataFrame) -> DataFrame:
    """Typed rating, votes, date, flags and headline of every raw line; nothing dropped."""
    fields = typed_fields()
    cols = ["review_id", "star_rating", "helpful_votes", "total_votes", "review_date",
            "verified_purchase", "vine", "review_headline"]
    return raw.select(F.col("review_id"), *[fields[c].alias(c) for c in cols[1:]])


def has_required() -> Column:
    missing = F.col(REQUIRED_FIELDS[0]).isNull()
    for c in REQUIRED_FIELDS[1:]:
        missing = missing | F.col(c).isNull()
    return ~missing


def in_range() -> Column:
    return F.col("star_rating").between(1, 5)


def non_negative_votes() -> Column:
    return (F.col("helpful_votes") >= 0) & (F.col("total_votes") >= 0)


def valid_lines(typed: DataFrame) -> DataFrame:
    """Typed lines that pass the required-field and range rules."""
    return typed.filter(has_required()).filter(in_range()).filter(non_negative_votes())


def survivor_order() -> list:
    """The total order that picks the kept line of a review id."""
    order: list = [desc_nulls_last("review_date", "date")]
    order += [c for c in LINE_COLUMNS if c not in ("review_id", "review_date")]
    return order


def finish_curated(kept: DataFrame, processed_at: datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Add the helpfulness ratio and processing time and project the curated columns, and those in ``keep``."""
    stamp = F.lit(processed_at).cast("timestamp") if processed_at else F.current_timestamp()
    return (kept.withColumn("helpful_ratio", helpful_ratio("helpful_votes", "total_votes"))
                .withColumn("etl_processed_at", stamp)
                .select(*CURATED_COLUMNS, *keep))


def curate_reviews(raw: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Raw lines (16 string columns) to one curated row per review id."""
    kept = pick_per_key(valid_lines(type_lines(raw)), ["review_id"], survivor_order(),
                        [c for c in LINE_COLUMNS if c != "review_id"])
    return finish_curated(kept, processed_at)


def curation_funnel(raw: DataFrame) -> DataFrame:
    """Line counts at each curation stage, as one row.

    Lines are first summed per review id (partial aggregation keeps a hot id
    cheap), then the per-id sums are totalled; the deduplicated count is the
    number of ids with at least one valid line.
    """
    typed = type_lines(raw).select(
        "review_id",
        has_required().alias("ok_required"),
        (has_required() & in_range() & non_negative_votes()).alias("ok_all"))
    per_id = typed.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("ok_required").cast("long")).alias("after_null_drops"),
        F.sum(F.col("ok_all").cast("long")).alias("after_range_filters"))
    kept = F.sum((F.col("after_range_filters") > 0).cast("long"))
    return per_id.agg(
        F.sum("lines").cast("long").alias("raw_rows"),
        F.sum("after_null_drops").cast("long").alias("after_null_drops"),
        F.sum("after_range_filters").cast("long").alias("after_range_filters"),
        kept.alias("after_dedup"),
        kept.alias("final_rows"))


def rejected_raw_rows(raw: DataFrame) -> DataFrame:
    """Every raw line that curation does not keep, unchanged, with the first rule it broke.

    Identical lines are collapsed into one version with a count first, so the
    rule checks and the survivor pick run once per distinct line. The winning
    version of each review id gives back all copies but one as duplicates;
    other versions give back all their copies.
    """
    fields = typed_fields()
    versions = raw.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    typed = versions.select(
        *RAW_COLUMNS, "_n",
        *[fields[c].alias(f"_t_{c}") for c in LINE_COLUMNS])
    t = {c: F.col(f"_t_{c}") for c in LINE_COLUMNS}
    missing = (t["review_id"].isNull() | t["customer_id"].isNull() | t["product_id"].isNull()
               | t["review_body"].isNull() | t["star_rating"].isNull())
    reason = (F.when(missing, "missing_required")
               .when(~t["star_rating"].between(1, 5), "rating_out_of_range")
               .when((t["helpful_votes"] < 0) | (t["total_votes"] < 0), "negative_votes"))
    typed = typed.withColumn("_reason", reason)
    candidates = typed.filter(F.col("_reason").isNull())
    order: list = [desc_nulls_last("_t_review_date", "date")]
    order += [f"_t_{c}" for c in LINE_COLUMNS if c not in ("review_id", "review_date")]
    order += list(RAW_COLUMNS)
    winners = pick_per_key(candidates, ["_t_review_id"], order, RAW_COLUMNS)
    winners = winners.select("_t_review_id", *[F.col(c).alias(f"_w_{c}") for c in RAW_COLUMNS])
    same = None
    for c in RAW_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"_w_{c}"))
        same = eq if same is None else same & eq
    judged = candidates.join(winners, "_t_review_id", "left").withColumn("_winner", same)
    duplicates = judged.select(
        *RAW_COLUMNS,
        F.when(F.col("_winner"), F.col("_n") - 1).otherwise(F.col("_n")).alias("_n"),
        F.lit("duplicate").alias("reason"))
    broken = typed.filter(F.col("_reason").isNotNull()).select(
        *RAW_COLUMNS, "_n", F.col("_reason").alias("reason"))
    return expand_counts(broken.unionByName(duplicates), "_n")


# Check SQL (DuckDB dialect), an independent statement of the result used by the tests, over a table named review_rows: the typed
# lines and the curated reviews without the run-time column.
TYPED_LINES_SQL = r"""
SELECT
  CASE WHEN trim(review_id) <> '' THEN review_id END AS review_id,
  CASE WHEN trim(customer_id) <> '' THEN customer_id END AS customer_id,
  CASE WHEN trim(product_id) <> '' THEN product_id END AS product_id,
  CASE WHEN trim(product_parent) <> '' THEN product_parent END AS product_parent,
  CASE WHEN trim(product_category) <> '' THEN product_category END AS product_category,
  CASE WHEN trim(product_title) <> '' THEN product_title END AS product_title,
  coalesce(CASE WHEN trim(review_headline) <> '' THEN review_headline END, '[No Title]') AS review_headline,
  CASE WHEN trim(review_body) <> '' THEN review_body END AS review_body,
  CASE WHEN regexp_full_match(trim(review_date), '[0-9]{4}(-[0-9]{1,2}){0,2}')
       THEN try_cast(split_part(trim(review_date), '-', 1)
                     || '-' || lpad(coalesce(nullif(split_part(trim(review_date), '-', 2), ''), '1'), 2, '0')
                     || '-' || lpad(coalesce(nullif(split_part(trim(review_date), '-', 3), ''), '1'), 2, '0')
                     AS DATE) END AS review_date,
  CASE WHEN regexp_full_match(trim(star_rating), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN try_cast(regexp_extract(trim(star_rating), '^[+-]?[0-9]+') AS INTEGER) END AS star_rating,
  coalesce(CASE WHEN regexp_full_match(trim(helpful_votes), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN try_cast(regexp_extract(trim(helpful_votes), '^[+-]?[0-9]+') AS BIGINT) END, 0) AS helpful_votes,
  coalesce(CASE WHEN regexp_full_match(trim(total_votes), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN try_cast(regexp_extract(trim(total_votes), '^[+-]?[0-9]+') AS BIGINT) END, 0) AS total_votes,
  coalesce(verified_purchase = 'Y', false) AS verified_purchase,
  coalesce(vine = 'Y', false) AS vine,
  CASE WHEN trim(marketplace) <> '' THEN marketplace END AS marketplace,
  review_id AS raw_review_id
FROM review_rows
"""

CURATED_REVIEWS_SQL = r"""
WITH typed AS (""" + TYPED_LINES_SQL + r"""),
valid AS (
  SELECT * FROM typed
  WHERE review_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND review_body IS NOT NULL AND star_rating IS NOT NULL
    AND star_rating BETWEEN 1 AND 5 AND helpful_votes >= 0 AND total_votes >= 0),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_date DESC NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST,
             product_parent NULLS LAST, product_category NULLS LAST, product_title NULLS LAST,
             review_headline NULLS LAST, review_body NULLS LAST, star_rating NULLS LAST,
             helpful_votes NULLS LAST, total_votes NULLS LAST, verified_purchase NULLS LAST,
             vine NULLS LAST, marketplace NULLS LAST) AS rn
  FROM valid)
SELECT review_id, customer_id, product_id, product_parent, product_category, product_title,
       review_headline, review_body, review_date, star_rating, helpful_votes, total_votes,
       CASE WHEN total_votes > 0 THEN CAST(helpful_votes AS DOUBLE) / total_votes END AS helpful_ratio,
       verified_purchase, vine, marketplace
FROM ranked WHERE rn = 1
"""

CAST_RAW_FIELDS_SQL = r"""
WITH typed AS (""" + TYPED_LINES_SQL + r""")
SELECT raw_review_id AS review_id, star_rating, helpful_votes, total_votes, review_date,
       verified_purchase, vine, review_headline
FROM typed
"""

CURATION_FUNNEL_SQL = r"""
WITH typed AS (""" + TYPED_LINES_SQL + r"""),
flags AS (
  SELECT review_id,
         (review_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
          AND review_body IS NOT NULL AND star_rating IS NOT NULL) AS ok_required,
         (review_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
          AND review_body IS NOT NULL AND star_rating IS NOT NULL
          AND star_rating BETWEEN 1 AND 5 AND helpful_votes >= 0 AND total_votes >= 0) AS ok_all
  FROM typed)
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE ok_required) AS BIGINT) AS after_null_drops,
       CAST(count(*) FILTER (WHERE ok_all) AS BIGINT) AS after_range_filters,
       CAST(count(DISTINCT review_id) FILTER (WHERE ok_all) AS BIGINT) AS after_dedup,
       CAST(count(DISTINCT review_id) FILTER (WHERE ok_all) AS BIGINT) AS final_rows
FROM flags
"""
