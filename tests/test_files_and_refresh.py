import gzip
import os

import pytest
from pyspark.sql import functions as F

from reviewlake.plans import curation as C
from reviewlake.plans import refresh
from reviewlake.schemas import RAW_REVIEW_FIELDS
from reviewlake.sources import read_raw_tsv
from reviewlake.sources.catalog import (
    bulk_load, create_star_tables, point_table, register_tables, rows_by_category,
)
from reviewlake.sources.parts import latest_commit


def _write(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\t".join(header) + "\n")
        for row in rows:
            f.write("\t".join(row) + "\n")


def _line(**kw):
    base = {"marketplace": "US", "customer_id": "10", "review_id": "R1", "product_id": "P1",
            "product_parent": "1", "product_title": "Cable", "product_category": "Video Games",
            "star_rating": "5", "helpful_votes": "1", "total_votes": "2", "vine": "N",
            "verified_purchase": "Y", "review_headline": "Good", "review_body": "fine",
            "review_date": "2015-08-31"}
    base.update(kw)
    return base


def _landing(root):
    header = list(RAW_REVIEW_FIELDS)
    flipped = list(reversed(RAW_REVIEW_FIELDS))
    a = [_line(), _line(review_id="R2", review_headline='"unclosed quote', review_body="")]
    _write(f"{root}/raw/product_category=Video_Games/a.tsv.gz", header, [[r[c] for c in header] for r in a])
    b = [_line(review_id="R3", product_title="Pad ™ é"), _line(review_id="R3", product_title="Pad ™ é")]
    _write(f"{root}/raw/product_category=Video_Games/deep/b.tsv.gz", flipped,
           [[r[c] for c in flipped] for r in b])
    _write(f"{root}/raw/product_category=Wireless/empty.tsv.gz", header, [])


def test_reader_maps_headers_and_keeps_text(spark, scratch):
    _landing(scratch)
    rows = read_raw_tsv(spark, scratch).collect()
    assert len(rows) == 4
    by_file = sorted((r["source_file"], r["review_id"]) for r in rows)
    assert by_file[0] == ("raw/product_category=Video_Games/a.tsv.gz", "R1")
    r2 = [r for r in rows if r["review_id"] == "R2"][0]
    assert r2["review_headline"] == '"unclosed quote' and r2["review_body"] is None
    assert r2["review_date"] == "2015-08-31" and r2["product_category"] == "Video Games"
    r3 = [r for r in rows if r["review_id"] == "R3"]
    assert len(r3) == 2 and r3[0]["product_title"] == "Pad ™ é" and r3[0]["star_rating"] == "5"
    assert "product_category" in read_raw_tsv(spark, scratch).columns
    assert len(read_raw_tsv(spark, scratch).columns) == 16


def test_registered_views_see_new_files_from_another_session(spark, scratch):
    landing = f"{scratch}/landing"
    _landing(landing)
    refresh.refresh_curated(spark, landing, f"{scratch}/out", "reviews_t0")
    register_tables(spark, landing, "reviews_t0.curated", raw_view="raw_t", curated_view="curated_t")
    registering, spark = spark, spark.newSession()
    assert spark.table("raw_t").count() == 4
    assert spark.table("curated_t").count() == 2
    _write(f"{landing}/raw/product_category=Wireless/late.tsv.gz", list(RAW_REVIEW_FIELDS),
           [[_line(review_id="R9")[c] for c in RAW_REVIEW_FIELDS]])
    assert spark.table("raw_t").count() == 5
    # The refresh itself shows under the name; nothing is registered again.
    refresh.refresh_curated(registering, landing, f"{scratch}/out", "reviews_t0")
    assert {tuple(r) for r in rows_by_category(spark, ["raw_t", "curated_t"]).collect()} == {
        ("raw_t", "Video Games", 5), ("curated_t", "Video Games", 3)}
    assert spark.table("raw_t").columns == list(RAW_REVIEW_FIELDS)
    assert sorted(tuple(r) for r in spark.table("raw_t").collect()) == sorted(
        tuple(r) for r in read_raw_tsv(spark, landing).drop("source_file").collect())


def test_full_refresh_is_repeatable_after_a_stop(spark, scratch):
    _landing(f"{scratch}/landing")
    out = f"{scratch}/out"
    with pytest.raises(refresh.RefreshStopped):
        refresh.full_refresh(spark, f"{scratch}/landing", out, "reviews_t1", until="aggregates")
    first = sorted(tuple(r) for r in refresh.full_refresh(spark, f"{scratch}/landing", out, "reviews_t1").collect())
    second = sorted(tuple(r) for r in refresh.full_refresh(spark, f"{scratch}/landing", out, "reviews_t1").collect())
    assert first == second
    counts = dict(first)
    assert counts["curated"] == 2 and counts["fact_reviews"] == 2 and counts["reviews_t1.fact_reviews"] == 2
    loaded = spark.table("reviews_t1.dim_date").schema["review_date"].dataType.simpleString()
    assert loaded == "timestamp"


def test_refresh_to_a_new_folder_loads_there(spark, scratch):
    _landing(f"{scratch}/landing")
    refresh.full_refresh(spark, f"{scratch}/landing", f"{scratch}/one", "reviews_t3")
    before = sorted(tuple(r) for r in spark.table("reviews_t3.fact_reviews").collect())
    _write(f"{scratch}/landing/raw/late.tsv.gz", list(RAW_REVIEW_FIELDS), [_line(review_id="R9").values()])
    # A run that stops leaves the loaded tables as they were.
    with pytest.raises(refresh.RefreshStopped):
        refresh.full_refresh(spark, f"{scratch}/landing", f"{scratch}/two", "reviews_t3", until="star_staging")
    assert sorted(tuple(r) for r in spark.table("reviews_t3.fact_reviews").collect()) == before
    refresh.full_refresh(spark, f"{scratch}/landing", f"{scratch}/two", "reviews_t3", fact_buckets=3)
    fact = spark.table("reviews_t3.fact_reviews")
    assert fact.count() == len(before) + 1
    assert all(f"{scratch}/two/" in f for f in fact.inputFiles())


def test_managed_tables_are_left_alone(spark, scratch):
    spark.range(3).write.saveAsTable("kept_t")
    with pytest.raises(ValueError, match="kept_t"):
        point_table(spark, "kept_t", scratch)
    assert spark.table("kept_t").count() == 3


def test_stored_reports_keep_their_order(spark, scratch):
    _landing(f"{scratch}/landing")
    header = list(RAW_REVIEW_FIELDS)
    _write(f"{scratch}/landing/raw/more.tsv.gz", header,
           [[_line(review_id=f"Y{y}", review_date=f"{y}-01-01")[c] for c in header] for y in range(2014, 1999, -1)])
    refresh.full_refresh(spark, f"{scratch}/landing", f"{scratch}/out", "reviews_t4")
    refresh.run_star_reports(spark, "reviews_t4", f"{scratch}/out/reports")
    assert [r["year"] for r in spark.table("reviews_t4.rating_trends").collect()] == list(range(2000, 2016))


def test_warehouse_load_rejects_text_longer_than_declared(spark, scratch):
    _landing(f"{scratch}/landing")
    out = f"{scratch}/out"
    refresh.curate_landing(spark, f"{scratch}/landing", f"{out}/curated")
    refresh.build_star_staging(spark, f"{out}/curated", f"{out}/staging")
    cats = spark.read.parquet(f"{out}/staging/dim_category").withColumn("marketplace", F.lit("TOOLONG"))
    create_star_tables(spark, "reviews_t2", f"{out}/warehouse")
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        bulk_load(cats, "reviews_t2", "dim_category")


def test_incremental_equals_one_shot(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{folder}/review_rows.parquet")
    landed = spark.read.parquet(f"{folder}/landed_files.parquet")
    root = f"{scratch}/landing"
    header = list(RAW_REVIEW_FIELDS)
    for f in landed.select("source_file").collect():
        lines = rows.filter(F.col("source_file") == f["source_file"]).collect()
        _write(f"{root}/{f['source_file']}", header,
               [["" if r[c] is None else r[c].replace("\t", " ").replace("\n", " ").replace("\r", " ")
                 for c in header] for r in lines])
    state = f"{scratch}/state"
    refresh.curate_incrementally(spark, root, landed, state, [1, 2, 3])
    # A batch writes its own rows only.
    newest = latest_commit(spark, state)["curated"][-1]
    names = [r["source_file"] for r in landed.filter("batch_id = 3").collect()]
    assert 0 < spark.read.parquet(newest).count() <= read_raw_tsv(spark, root, files=names).count()
    # A repeated batch is a no-op, and later batches continue from the bookmark.
    got = refresh.curate_incrementally(spark, root, landed, state, range(1, 13), most_parts=5)
    assert len(latest_commit(spark, state)["curated"]) <= 5
    want = C.curate_reviews(read_raw_tsv(spark, root))
    cols = [c for c in want.columns if c != "etl_processed_at"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def test_clustered_fact_groups_by_product_without_a_shuffle(spark, data_dir):
    from reviewlake import jobs

    folder = os.path.join(data_dir, "sf0.001")
    fact = jobs.write_clustered_fact(spark, folder, database="clustered_t", buckets=4)
    assert fact.count() == jobs.fact_reviews(spark, folder).count()
    grouped = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"))
    grouped.collect()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    files = fact.inputFiles()
    assert len(files) == 4  # one sorted file a bucket
    for file in files:
        rows = [(r["date_key"] or 0, r["category_key"] or 0) for r in spark.read.parquet(file).collect()]
        assert rows == sorted(rows)
    assert sum(r["n"] for r in grouped.collect()) == fact.count()


def test_reader_takes_columns_by_name_and_keeps_paths(spark, scratch):
    header = ["Extra", *(f.upper() for f in RAW_REVIEW_FIELDS)]
    _write(f"{scratch}/raw/a b+c/x.tsv.gz", header, [["?", *_line().values()]])
    row = read_raw_tsv(spark, scratch).collect()[0]
    assert row["source_file"] == "raw/a b+c/x.tsv.gz"
    assert [row[f] for f in RAW_REVIEW_FIELDS] == [_line()[f] for f in RAW_REVIEW_FIELDS]


def test_lines_are_scanned_once_for_data(spark, scratch):
    _landing(scratch)
    plan = read_raw_tsv(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [value") == 1  # the headers come from a pinned table


def test_reader_names_a_file_without_a_header(spark, scratch):
    _landing(scratch)
    _write(f"{scratch}/raw/bad.tsv.gz", list(RAW_REVIEW_FIELDS)[:-1], [["x"] * 14])
    with pytest.raises(Exception, match="no header with all review fields in .*bad.tsv.gz"):
        read_raw_tsv(spark, scratch).collect()


def test_late_files_and_broken_commits(spark, scratch):
    root, state = f"{scratch}/landing", f"{scratch}/state"
    _landing(root)
    names = ["raw/product_category=Video_Games/a.tsv.gz", "raw/product_category=Video_Games/deep/b.tsv.gz"]
    landed = spark.createDataFrame([(names[0], 1)], "source_file string, batch_id bigint")
    assert refresh.curate_incrementally(spark, root, landed, state, [1], most_parts=1).count() == 1
    # A stop while a commit was written must not count as a commit.
    open(f"{state}/_commits/000000000002", "w").close()
    late = spark.createDataFrame([(n, 1) for n in names], "source_file string, batch_id bigint")
    for _ in range(2):
        got = refresh.curate_incrementally(spark, root, late, state, [1], most_parts=1)
        assert {r["review_id"] for r in got.collect()} == {"R1", "R3"}


def test_helpfulness_means_on_rounding_boundaries(spark):
    from reviewlake.plans.aggregates import agg_helpfulness_by_category

    votes = {"thirds": [(1, 3)] * 3 + [(0, 1)] * 5,  # 1/8 = 0.125
             "mixed": [(1, 2), (1, 3), (1, 6)] + [(0, 4)] * 5 + [(0, 0)],
             "none": [(0, 0)]}
    rows = [(c, h, t) for c, pairs in votes.items() for h, t in pairs]
    got = agg_helpfulness_by_category(spark.createDataFrame(
        rows, "product_category string, helpful_votes int, total_votes int")).collect()
    assert {tuple(r) for r in got} == {("thirds", 0.13, 8), ("mixed", 0.13, 9), ("none", None, 1)}
