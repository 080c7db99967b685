"""Data-quality checks and previews of the raw and curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import blank_to_null, date_key, parse_review_date, parse_whole_number
from reviewlake.schemas import CURATED_COLUMNS, DIMENSION_KEYS, RAW_COLUMNS, RAW_REVIEW_FIELDS


def preview_raw_rows(raw: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` raw lines, unchanged, to confirm that schema and data landed."""
    return raw.select(*RAW_COLUMNS).limit(n)


def preview_curated_rows(curated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` curated reviews with the smallest review ids."""
    return curated.select(*CURATED_COLUMNS).orderBy("review_id").limit(n)


def undated_review_sample(curated: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` undated curated reviews, smallest review ids first."""
    return (curated.filter(F.col("review_date").isNull()).select(*CURATED_COLUMNS)
                   .orderBy("review_id").limit(n))


def curated_value_ranges(curated: DataFrame) -> DataFrame:
    """Minimum and maximum of rating, review date and helpfulness ratio."""
    cols = ["star_rating", "review_date", "helpful_ratio"]
    return curated.agg(*[f(c).alias(f"{p}_{c}") for c in cols
                         for p, f in (("min", F.min), ("max", F.max))])


def verified_flag_counts(curated: DataFrame) -> DataFrame:
    """Reviews per value of the verified-purchase flag."""
    return curated.groupBy("verified_purchase").agg(F.count(F.lit(1)).alias("review_count"))


def validate_curated_zone(curated: DataFrame) -> DataFrame:
    """The post-curation checks in one pass: name, min, max and violation count per check."""
    rating, ratio, day = F.col("star_rating"), F.col("helpful_ratio"), date_key("review_date")
    totals = curated.agg(
        F.min(rating).alias("r_min"), F.max(rating).alias("r_max"),
        F.count_if(~F.coalesce(rating.between(1, 5), F.lit(False))).alias("r_bad"),
        F.min(ratio).alias("h_min"), F.max(ratio).alias("h_max"),
        F.count_if(ratio > 1).alias("h_bad"),
        F.count_if(F.col("review_body").isNull()).alias("b_bad"),
        F.count_if(F.col("verified_purchase").isNull()).alias("v_bad"),
        F.min(day).alias("d_min"), F.max(day).alias("d_max"),
        F.count_if(F.col("review_date").isNull()).alias("d_bad"))
    none = F.lit(None).cast("double")

    def check(name, lo, hi, bad):
        return F.struct(F.lit(name).alias("check_name"), lo.cast("double").alias("min_value"),
                        hi.cast("double").alias("max_value"), F.col(bad).cast("long").alias("violations"))

    return totals.select(F.inline(F.array(
        check("star_rating", F.col("r_min"), F.col("r_max"), "r_bad"),
        check("helpful_ratio", F.col("h_min"), F.col("h_max"), "h_bad"),
        check("review_body", none, none, "b_bad"),
        check("verified_purchase", none, none, "v_bad"),
        check("review_date", F.col("d_min"), F.col("d_max"), "d_bad"))))


def _fails_parse(name: str):
    value = F.col("value")
    if name in ("star_rating",):
        return parse_whole_number(value, "int").isNull()
    if name in ("helpful_votes", "total_votes"):
        return parse_whole_number(value, "bigint").isNull()
    if name == "review_date":
        return parse_review_date(value).isNull()
    if name in ("vine", "verified_purchase"):
        return ~value.isin("Y", "N")
    return F.lit(False)


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw review field: missing values, distinct values and values that fail their parse.

    The fields are unpivoted into (column, value) pairs and counted per
    distinct value first, so each distinct value is parsed once and a value
    shared by most lines (``US``, ``N``) is reduced before the shuffle.
    """
    pairs = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), blank_to_null(c).alias("value"))
        for c in RAW_REVIEW_FIELDS])))
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    invalid = F.lit(False)
    for name in RAW_REVIEW_FIELDS:
        invalid = F.when(F.col("column_name") == name, _fails_parse(name)).otherwise(invalid)
    present = F.col("value").isNotNull()
    return counted.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(~present, F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count_if(present).cast("long").alias("distinct_count"),
        F.coalesce(F.sum(F.when(present & invalid, F.col("_n"))), F.lit(0)).cast("long")
         .alias("invalid_count"))


def star_integrity_checks(curated: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Six counts that are all 0 for a correct star schema build."""
    fact = star["fact_reviews"]
    dup_fact = (fact.groupBy("review_id").agg(F.count(F.lit(1)).alias("n"))
                    .filter("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v")))
    dup_keys = None
    dense = None
    unresolved = None
    for table, key in DIMENSION_KEYS.items():
        dim = star[table]
        d = (dim.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v")))
        dup_keys = d if dup_keys is None else dup_keys.unionByName(d)
        if table != "dim_date":
            stats = dim.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"),
                            F.max(key).alias("hi"), F.count_distinct(key).alias("k"))
            bad = ((F.col("n") > 0) & ((F.col("lo") != 1) | (F.col("hi") != F.col("n"))
                                       | (F.col("k") != F.col("n"))))
            s = stats.select(bad.cast("long").alias("v"))
            dense = s if dense is None else dense.unionByName(s)
        keys = dim.select(F.col(key).alias("_k")).distinct()
        u = (fact.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
                 .join(keys, "_k", "left_anti").agg(F.count(F.lit(1)).alias("v")))
        unresolved = u if unresolved is None else unresolved.unionByName(u)
    missing = fact.agg(F.count_if(F.col("customer_key").isNull() | F.col("product_key").isNull())
                        .alias("v"))

    def row(name, df):
        return df.agg(F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("violations")) \
                 .select(F.lit(name).alias("check_name"), "violations")

    diff = fact.select(F.lit(1).alias("v")).unionByName(curated.select(F.lit(-1).alias("v")))
    return (row("fact_count_difference", diff)
            .unionByName(row("duplicate_fact_reviews", dup_fact))
            .unionByName(row("duplicate_dimension_keys", dup_keys))
            .unionByName(row("non_dense_keys", dense))
            .unionByName(row("unresolved_fact_keys", unresolved))
            .unionByName(row("missing_customer_or_product_key", missing)))


# Check SQL (DuckDB dialect), an independent statement of the result used by the tests, over review_rows.
def _with_curated() -> str:
    from reviewlake.plans.curation import CURATED_REVIEWS_SQL
    return "WITH curated AS (" + CURATED_REVIEWS_SQL + ")\n"


CURATED_VALUE_RANGES_SQL = _with_curated() + """
SELECT min(star_rating) AS min_star_rating, max(star_rating) AS max_star_rating,
       min(review_date) AS min_review_date, max(review_date) AS max_review_date,
       min(helpful_ratio) AS min_helpful_ratio, max(helpful_ratio) AS max_helpful_ratio
FROM curated
"""

VERIFIED_FLAG_COUNTS_SQL = _with_curated() + """
SELECT verified_purchase, count(*) AS review_count FROM curated GROUP BY 1
"""

VALIDATE_CURATED_ZONE_SQL = _with_curated() + """
, d AS (SELECT *, year(review_date) * 10000 + month(review_date) * 100 + day(review_date) AS dk FROM curated)
SELECT 'star_rating' AS check_name, CAST(min(star_rating) AS DOUBLE) AS min_value,
       CAST(max(star_rating) AS DOUBLE) AS max_value,
       count(*) FILTER (WHERE NOT coalesce(star_rating BETWEEN 1 AND 5, false)) AS violations FROM d
UNION ALL SELECT 'helpful_ratio', min(helpful_ratio), max(helpful_ratio),
       count(*) FILTER (WHERE helpful_ratio > 1) FROM d
UNION ALL SELECT 'review_body', NULL, NULL, count(*) FILTER (WHERE review_body IS NULL) FROM d
UNION ALL SELECT 'verified_purchase', NULL, NULL, count(*) FILTER (WHERE verified_purchase IS NULL) FROM d
UNION ALL SELECT 'review_date', CAST(min(dk) AS DOUBLE), CAST(max(dk) AS DOUBLE),
       count(*) FILTER (WHERE review_date IS NULL) FROM d
"""


def _profile_sql() -> str:
    number = "regexp_full_match(trim(v), '[+-]?[0-9]+(\\.[0-9]+)?')"
    checks = {
        "star_rating": f"NOT coalesce({number} AND try_cast(regexp_extract(trim(v), '^[+-]?[0-9]+') AS INTEGER) IS NOT NULL, false)",
        "helpful_votes": f"NOT coalesce({number} AND try_cast(regexp_extract(trim(v), '^[+-]?[0-9]+') AS BIGINT) IS NOT NULL, false)",
        "total_votes": f"NOT coalesce({number} AND try_cast(regexp_extract(trim(v), '^[+-]?[0-9]+') AS BIGINT) IS NOT NULL, false)",
        "review_date": "NOT coalesce(regexp_full_match(trim(v), '[0-9]{4}(-[0-9]{1,2}){0,2}') AND "
                       "try_cast(split_part(trim(v), '-', 1) || '-' || "
                       "lpad(coalesce(nullif(split_part(trim(v), '-', 2), ''), '1'), 2, '0') || '-' || "
                       "lpad(coalesce(nullif(split_part(trim(v), '-', 3), ''), '1'), 2, '0') AS DATE) IS NOT NULL, false)",
        "vine": "v NOT IN ('Y', 'N')",
        "verified_purchase": "v NOT IN ('Y', 'N')",
    }
    parts = []
    for c in RAW_REVIEW_FIELDS:
        bad = checks.get(c, "false")
        parts.append(f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE v IS NULL) AS null_count,
       count(DISTINCT v) AS distinct_count,
       count(*) FILTER (WHERE v IS NOT NULL AND {bad}) AS invalid_count
FROM (SELECT CASE WHEN trim({c}) <> '' THEN {c} END AS v FROM review_rows)""")
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_PROFILE_SQL = _profile_sql()


def _star_integrity_sql() -> str:
    from reviewlake.plans.star import STAR_TABLES_SQL
    dense = " + ".join(
        f"(SELECT CASE WHEN count(*) > 0 AND (min({k}) <> 1 OR max({k}) <> count(*) "
        f"OR count(DISTINCT {k}) <> count(*)) THEN 1 ELSE 0 END FROM {t})"
        for t, k in [("dim_category", "category_key"), ("dim_product", "product_key"),
                     ("dim_customer", "customer_key")])
    dups = " + ".join(
        f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} GROUP BY {k} HAVING count(*) > 1))"
        for t, k in DIMENSION_KEYS.items())
    unresolved = " + ".join(
        f"(SELECT count(*) FROM fact_reviews f WHERE f.{k} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {t} d WHERE d.{k} = f.{k}))"
        for t, k in DIMENSION_KEYS.items())
    return STAR_TABLES_SQL + f"""
SELECT 'fact_count_difference' AS check_name,
       CAST((SELECT count(*) FROM fact_reviews) - (SELECT count(*) FROM curated) AS BIGINT) AS violations
UNION ALL SELECT 'duplicate_fact_reviews', CAST((SELECT coalesce(sum(n), 0) FROM (
       SELECT count(*) AS n FROM fact_reviews GROUP BY review_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'duplicate_dimension_keys', CAST({dups} AS BIGINT)
UNION ALL SELECT 'non_dense_keys', CAST({dense} AS BIGINT)
UNION ALL SELECT 'unresolved_fact_keys', CAST({unresolved} AS BIGINT)
UNION ALL SELECT 'missing_customer_or_product_key', CAST((SELECT count(*) FROM fact_reviews
       WHERE customer_key IS NULL OR product_key IS NULL) AS BIGINT)
"""


STAR_INTEGRITY_CHECKS_SQL = _star_integrity_sql()
