"""Entry points over a folder of landed tables.

Each function takes a session and a folder holding ``review_rows.parquet``
(raw review lines, one string column per field plus ``source_file``),
``landed_files.parquet`` (the listing of raw files) and
``vote_snapshots.parquet`` (the vote-count crawl feed), and returns the job's
result as a DataFrame. Everything is computed from those tables: raw lines are
curated first wherever a job works on curated reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.components import connected_components
from reviewlake.operators.joins import broadcast_if_small
from reviewlake.operators.near_duplicates import near_duplicate_pairs
from reviewlake.plans import aggregates as A
from reviewlake.plans import approximate as P
from reviewlake.plans import analytics as X
from reviewlake.plans import curation as C
from reviewlake.plans import landing as L
from reviewlake.plans import quality as Q
from reviewlake.plans import reports as R
from reviewlake.plans import star as S
from reviewlake.plans import terms as W
from reviewlake.plans import text_model as T
from reviewlake.plans import recommendations as N
from reviewlake.plans import refresh, warehouse
from reviewlake.plans import votes as V
from reviewlake.schemas import CURATED_COLUMNS, DIMENSION_KEYS
from reviewlake.session import scratch_path, shared_dir
from reviewlake.sources import read_parquet, read_table, write_parquet
from reviewlake.sources.catalog import point_table, write_clustered, write_tiled
from reviewlake.sources.parquet import stored_bytes


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_rows")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def curated_reviews(spark: SparkSession, folder: str, columns: list[str] = CURATED_COLUMNS) -> DataFrame:
    """``columns`` of the curated reviews of the folder's raw lines, pinned in the shared folder.

    Pinning (a reliable checkpoint) lets the several passes of the star
    schema and reports read curation's result instead of recomputing it.
    """
    shared_dir(spark)
    return C.curate_reviews(raw_lines(spark, folder)).select(*columns).checkpoint(eager=True)


def star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return S.build_star(curated_reviews(spark, folder, S.STAR_INPUTS))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the catalog table ``name``, replacing the previous one, and return it as stored.

    The rows go to a fresh folder below the shared folder and the table then points there: readers of the
    previous table keep their files, and a job that stops partway leaves the previous table in force.
    """
    path = scratch_path(spark, name)
    write_parquet(df, path)
    point_table(spark, name, path)
    return read_parquet(spark, path)


# Raw lines and curation.
def cast_raw_fields(spark, folder):
    return C.cast_raw_fields(raw_lines(spark, folder))


def rejected_raw_rows(spark, folder):
    """Rejected lines with their reason, written to a quarantine table."""
    return stored(spark, C.rejected_raw_rows(raw_lines(spark, folder)), "quarantine")


def curation_funnel(spark, folder):
    return C.curation_funnel(raw_lines(spark, folder))


def preview_raw_rows(spark, folder):
    return Q.preview_raw_rows(raw_lines(spark, folder))


def raw_column_profile(spark, folder):
    return Q.raw_column_profile(raw_lines(spark, folder))


# Landing zone.
def duplicate_review_ids_report(spark, folder):
    return L.duplicate_review_ids_report(raw_lines(spark, folder))


def retried_file_detection(spark, folder):
    return L.retried_file_detection(raw_lines(spark, folder), landed_files(spark, folder))


def late_arriving_reviews(spark, folder):
    return L.late_arriving_reviews(raw_lines(spark, folder), landed_files(spark, folder))


def batch_landing_summary(spark, folder):
    return L.batch_landing_summary(raw_lines(spark, folder), landed_files(spark, folder))


# Aggregate tables.
def _curated(spark, folder):
    return C.curate_reviews(raw_lines(spark, folder))


def agg_rating_by_category_year(spark, folder):
    return stored(spark, A.agg_rating_by_category_year(_curated(spark, folder)), "agg_rating_by_category_year")


def agg_helpfulness_by_category(spark, folder):
    return stored(spark, A.agg_helpfulness_by_category(_curated(spark, folder)), "agg_helpfulness_by_category")


def agg_verified_vs_unverified(spark, folder):
    return stored(spark, A.agg_verified_vs_unverified(_curated(spark, folder)), "agg_verified_vs_unverified")


def agg_vine_vs_non_vine(spark, folder):
    return stored(spark, A.agg_vine_vs_non_vine(_curated(spark, folder)), "agg_vine_vs_non_vine")


def agg_top_products(spark, folder):
    return stored(spark, A.agg_top_products(_curated(spark, folder)), "agg_top_products")


# Validation of the curated zone.
def preview_curated_rows(spark, folder):
    return Q.preview_curated_rows(_curated(spark, folder))


def curated_value_ranges(spark, folder):
    return Q.curated_value_ranges(_curated(spark, folder))


def verified_flag_counts(spark, folder):
    return Q.verified_flag_counts(_curated(spark, folder))


def undated_review_sample(spark, folder):
    return Q.undated_review_sample(_curated(spark, folder))


def validate_curated_zone(spark, folder):
    return Q.validate_curated_zone(_curated(spark, folder))


# Further analyses.
def rating_distribution_by_category(spark, folder):
    return X.rating_distribution_by_category(_curated(spark, folder))


def voted_share_by_category(spark, folder):
    return X.voted_share_by_category(_curated(spark, folder))


def verified_rating_gap(spark, folder):
    return X.verified_rating_gap(_curated(spark, folder))


def vine_rating_gap(spark, folder):
    return X.vine_rating_gap(_curated(spark, folder))


def helpfulness_by_rating(spark, folder):
    return X.helpfulness_by_rating(_curated(spark, folder))


def yearly_review_volume_growth(spark, folder):
    return X.yearly_review_volume_growth(_curated(spark, folder))


def monthly_rating_moving_average(spark, folder):
    return X.monthly_rating_moving_average(_curated(spark, folder))


def category_rating_drift(spark, folder):
    return X.category_rating_drift(_curated(spark, folder))


def top_products_per_category(spark, folder):
    return X.top_products_per_category(_curated(spark, folder))


def top_reviewers(spark, folder):
    return X.top_reviewers(_curated(spark, folder))


def product_title_variants(spark, folder):
    return X.product_title_variants(_curated(spark, folder))


def repeat_customer_product_reviews(spark, folder):
    return X.repeat_customer_product_reviews(_curated(spark, folder))


def review_count_rollup(spark, folder):
    return X.review_count_rollup(_curated(spark, folder))


def verified_share_by_year(spark, folder):
    return X.verified_share_by_year(_curated(spark, folder))


def product_review_lifecycle(spark, folder):
    return X.product_review_lifecycle(_curated(spark, folder))


def review_length_by_rating(spark, folder):
    return X.review_length_by_rating(_curated(spark, folder))


def reviewer_cohorts(spark, folder):
    return X.reviewer_cohorts(_curated(spark, folder))


# Star schema.
def dim_date(spark, folder):
    return stored(spark, S.dim_date(_curated(spark, folder)), "dim_date")


def dim_category(spark, folder):
    return stored(spark, S.dim_category(_curated(spark, folder)), "dim_category")


def dim_product(spark, folder):
    return stored(spark, S.dim_product(_curated(spark, folder)), "dim_product")


def dim_customer(spark, folder):
    return stored(spark, S.dim_customer(_curated(spark, folder)), "dim_customer")


def fact_reviews(spark, folder):
    """The fact, keyed by dimensions written in the same run, written as a staged table."""
    curated = curated_reviews(spark, folder, S.STAR_INPUTS)
    dims = {"dim_customer": stored(spark, S.dim_customer(curated), "dim_customer"),
            "dim_product": stored(spark, S.dim_product(curated), "dim_product"),
            "dim_category": stored(spark, S.dim_category(curated), "dim_category")}
    fact = S.fact_reviews(curated, dims["dim_customer"], dims["dim_product"], dims["dim_category"])
    return stored(spark, fact, "fact_reviews")


def star_integrity_checks(spark, folder):
    curated = curated_reviews(spark, folder, S.STAR_INPUTS)
    staged = {name: stored(spark, table, name) for name, table in S.build_star(curated).items()}
    return Q.star_integrity_checks(curated, staged)


# Reports. Each looks up only the keys it uses.
def _report_tables(spark, folder, with_products=False):
    curated = curated_reviews(spark, folder, S.STAR_INPUTS)
    categories = S.dim_category(curated)
    products = S.dim_product(curated) if with_products else None
    return S.fact_reviews(curated, None, products, categories), categories, products, S.dim_date(curated)


def rating_trends(spark, folder):
    fact, categories, _, dates = _report_tables(spark, folder)
    return R.rating_trends(fact, categories, dates)


def helpfulness_analysis(spark, folder):
    fact, categories, *_ = _report_tables(spark, folder)
    return R.helpfulness_analysis(fact, categories)


def verified_vs_unverified(spark, folder):
    fact, categories, *_ = _report_tables(spark, folder)
    return R.verified_vs_unverified(fact, categories)


def vine_program_impact(spark, folder):
    fact, categories, *_ = _report_tables(spark, folder)
    return R.vine_program_impact(fact, categories)


def product_performance(spark, folder):
    fact, categories, products, _ = _report_tables(spark, folder, with_products=True)
    return R.product_performance(fact, categories, products)


# Vote counts.
def upsert_latest_votes_into_curated(spark, folder):
    """The curated table rewritten with each review's latest vote counts; returns the counts as stored."""
    merged = V.apply_latest_votes(_curated(spark, folder), read_table(spark, folder, "vote_snapshots"))
    return stored(spark, merged, "curated_reviews").select(*V.VOTE_COLUMNS)


def helpfulness_as_of_month_end(spark, folder):
    """Mean helpfulness per category at every month's end, from the votes known then."""
    snapshots = read_table(spark, folder, "vote_snapshots")
    return V.helpfulness_as_of_month_end(_curated(spark, folder), snapshots)


# Landing batches.
def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of all listed files, with the batch that each file landed in."""
    files = landed_files(spark, folder).select("source_file", "batch_id")
    return raw_lines(spark, folder).join(broadcast_if_small(files), "source_file")


def incremental_warehouse_load(spark, folder, database="review_history"):
    """The star schema loaded batch by batch; returns the fact with its customers' and products' ids."""
    lines = landed_lines(spark, folder)
    # One row per batch.
    batches = sorted(r["batch_id"] for r in landed_files(spark, folder).select("batch_id").distinct().collect())
    root = scratch_path(spark, "warehouse")
    for batch in batches:
        warehouse.load_batch(spark, lines.where(F.col("batch_id") == batch), batch, root)
    warehouse.publish(spark, root, database)
    return warehouse.fact_with_ids(spark, database)


def withdraw_landed_batch(spark, folder, batch=6):
    """The stored curated table after one landing batch was taken back."""
    root = scratch_path(spark, "curated-state")
    refresh.append_lines(spark, landed_lines(spark, folder), root)
    refresh.withdraw_batch(spark, root, batch)
    return stored(spark, refresh.curated_state(spark, root), "curated_reviews")


# What customers have in common.
def also_reviewed_products(spark, folder):
    """Per product the ten others that most of its reviewers also reviewed."""
    return N.also_reviewed_products(curated_reviews(spark, folder, ["customer_id", "product_id"]))


def product_recommendations(spark, folder):
    """Ten suggestions per customer, learned from the reviews that the text model trains on too."""
    curated = curated_reviews(spark, folder, ["review_id", "customer_id", "product_id"])
    return N.product_recommendations(T.training(curated), scratch_path(spark, "preference-model"))


def complaint_terms_by_category(spark, folder):
    """Per category the words that mark unhappy reviews."""
    return W.complaint_terms_by_category(_curated(spark, folder))


# Approximate summaries.
def approx_distinct_customers_by_category(spark, folder):
    return P.approx_distinct_customers_by_category(_curated(spark, folder))


def approx_helpful_ratio_quantiles(spark, folder):
    return P.approx_helpful_ratio_quantiles(_curated(spark, folder))


def approx_heavy_hitter_products(spark, folder):
    return P.heavy_hitter_products(curated_reviews(spark, folder, ["product_id"]))


# Graph, text similarity and text model.
def co_review_product_components(spark, folder):
    """Products linked through shared reviewers, each labelled with its component's smallest id.

    Nodes are prefixed so that products ("0...") sort before customers
    ("1..."); the smallest node of a component is therefore a product.
    """
    curated = curated_reviews(spark, folder, ["customer_id", "product_id"])
    edges = curated.select(F.concat(F.lit("1"), "customer_id").alias("a"),
                           F.concat(F.lit("0"), "product_id").alias("b")).distinct()
    labels = connected_components(edges).filter(F.col("node").startswith("0"))
    products = labels.select(F.substring("node", 2, 1 << 30).alias("product_id"),
                             F.substring("component", 2, 1 << 30).alias("component_id"))
    sizes = products.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return products.join(sizes, "component_id").select("product_id", "component_id", "component_size")


def _components_sql() -> str:
    from reviewlake.plans.curation import CURATED_REVIEWS_SQL
    return "WITH RECURSIVE curated AS (" + CURATED_REVIEWS_SQL + """),
e AS (SELECT DISTINCT customer_id, product_id FROM curated),
pp AS (SELECT DISTINCT a.product_id AS p, b.product_id AS q FROM e a JOIN e b USING (customer_id)),
r(p, l) AS (SELECT DISTINCT product_id, product_id FROM e
            UNION SELECT pp.q, r.l FROM r JOIN pp ON r.p = pp.p),
c AS (SELECT p AS product_id, min(l) AS component_id FROM r GROUP BY p)
SELECT product_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c
"""


# Check SQL (DuckDB dialect) for product components, used by the tests; it pairs every
# reviewer's products, so it suits small tables only.
CO_REVIEW_COMPONENTS_SQL = _components_sql()


def near_duplicate_reviews(spark, folder):
    curated = curated_reviews(spark, folder, ["review_id", "review_body"])
    pairs = near_duplicate_pairs(curated, "review_id", "review_body")
    return pairs.select(F.col("id_a").alias("review_id_a"), F.col("id_b").alias("review_id_b"),
                        "similarity")


def rating_from_text_model(spark, folder):
    curated = curated_reviews(spark, folder, ["review_id", "star_rating", "review_headline", "review_body"])
    return T.rating_from_text(curated, scratch_path(spark, "rating-model"))


# Landing-zone freshness and storage.
def data_freshness_check(spark, folder, as_of=None, max_age_hours=24.0):
    """Folder staleness at ``as_of``; by default the moment the newest listed file landed."""
    landed = landed_files(spark, folder)
    if as_of is None:
        as_of = landed.agg(F.max("landed_at")).scalar()
    return L.data_freshness_check(landed, as_of, max_age_hours)


def storage_footprint_report(spark, folder):
    path = scratch_path(spark, "curated-footprint")
    write_parquet(_curated(spark, folder), path)
    return L.storage_footprint(landed_files(spark, folder), read_parquet(spark, path),
                               stored_bytes(spark, path))


def write_clustered_fact(spark, folder, database="review_star", buckets=16):
    """Save the star schema as catalog tables: the fact bucketed by product and sorted by
    date and category key, each dimension sorted by its key; returns the fact read back."""
    star = star_tables(spark, folder)
    root = scratch_path(spark, "clustered")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, key in DIMENSION_KEYS.items():
        write_clustered(star[name].repartitionByRange(key), f"`{database}`.`{name}`",
                        f"{root}/{name}", sort_by=[key])
    return write_clustered(star["fact_reviews"], f"`{database}`.`fact_reviews`", f"{root}/fact_reviews",
                           bucket_by="product_key", sort_by=["date_key", "category_key"],
                           buckets=buckets)


def store_fact_for_two_filters(spark, folder, database="review_star"):
    """The fact stored so that one product and one day are both found in few files, with each row's file."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    table = write_tiled(star_tables(spark, folder)["fact_reviews"], f"`{database}`.`fact_reviews_tiled`",
                        scratch_path(spark, "tiled"), ("product_key", "date_key"))
    return table.select(*[c for c in table.columns if c != "tile"], F.col("_metadata.file_path").alias("file_name"))
