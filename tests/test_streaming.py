import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from reviewlake.plans import aggregates as A
from reviewlake.plans import curation as C
from reviewlake.schemas import RAW_REVIEW_FIELDS
from reviewlake.sources import read_raw_tsv
from reviewlake.sources.tsv import raw_tsv_sql
from reviewlake.streaming import curation as SC
from reviewlake.streaming import votes as SV


def _file(path, lines, stamp):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\t".join(RAW_REVIEW_FIELDS) + "\n")
        for line in lines:
            f.write("\t".join(line.get(c, "") for c in RAW_REVIEW_FIELDS) + "\n")
    os.utime(path, (stamp, stamp))


def _review(rid, rating, day, votes="0", cat="Audio"):
    return {"marketplace": "US", "customer_id": "7", "review_id": rid, "product_id": "P1",
            "product_category": cat, "star_rating": rating, "helpful_votes": "0",
            "total_votes": votes, "vine": "N", "verified_purchase": "Y", "review_headline": "h",
            "review_body": "b", "review_date": day}


def test_stream_curation_equals_batch_and_retracts(spark, scratch):
    landing = f"{scratch}/landing"
    base = dt.datetime(2015, 1, 1).timestamp()
    # A later file replaces R1 with a newer copy in another year; R2 is invalid in one copy.
    _file(f"{landing}/raw/c=A/f1.tsv.gz", [_review("R1", "5", "2014-05-01"), _review("R2", "9", "2015-01-01")], base)
    _file(f"{landing}/raw/c=A/f2.tsv.gz", [_review("R2", "2", "2015-01-01")], base + 10)
    _file(f"{landing}/raw/c=A/f3.tsv.gz", [_review("R1", "1", "2015-06-01"), _review("R3", "4", "x")], base + 20)
    state = f"{scratch}/state"
    SC.run_curation_stream(spark, landing, state, files_per_batch=1)
    got = SC.streamed_curated(spark, state)
    want = C.curate_reviews(read_raw_tsv(spark, landing))
    cols = [c for c in want.columns if c != "etl_processed_at"]
    assert sorted(tuple(r) for r in got.select(cols).collect()) == sorted(tuple(r) for r in want.select(cols).collect())
    agg = sorted((tuple(r) for r in SC.streamed_rating_by_category_year(spark, state).collect()), key=repr)
    assert agg == sorted((tuple(r) for r in A.agg_rating_by_category_year(want).collect()), key=repr)
    assert ("Audio", 2014, 5.0, 1) not in agg
    # A restart with no new files changes nothing.
    SC.run_curation_stream(spark, landing, state, files_per_batch=1)
    assert SC.streamed_curated(spark, state).count() == got.count()


def test_vote_streams_match_batch_answers(spark, scratch):
    feed = f"{scratch}/feed"
    t = dt.datetime
    rows = [("R1", t(2015, 1, 1, 10, 5), t(2015, 1, 1, 11), 1, 2),
            ("R1", t(2015, 1, 1, 10, 5), t(2015, 1, 1, 11), 1, 2),      # repeated delivery
            ("R1", t(2015, 1, 3, 9, 0), t(2015, 1, 3, 9, 30), None, 5),  # unusable counts
            ("R2", t(2015, 1, 2, 8, 0), t(2015, 1, 2, 8, 10), 3, 3),
            ("R1", t(2014, 12, 31, 23, 0), t(2015, 1, 20, 0, 0), 9, 9)]  # arrives weeks late
    schema = "review_id string, crawled_at timestamp_ntz, received_at timestamp_ntz, helpful_votes bigint, total_votes bigint"
    df = spark.createDataFrame(rows, schema)
    for i, day in enumerate(sorted({r[2].date() for r in rows})):
        part = df.filter(F.to_date("received_at") == F.lit(day))
        part.coalesce(1).write.parquet(f"{feed}/d{i:02d}")
    source = f"{feed}/*/*.parquet"
    latest = SV.run_latest_votes_stream(spark, source, df.schema, f"{scratch}/latest")
    assert sorted(tuple(r) for r in latest.collect()) == sorted(tuple(r) for r in SV.latest_votes(df).collect())
    assert sorted((r["review_id"], r["total_votes"]) for r in latest.collect()) == [("R1", 2), ("R2", 3)]
    hours = SV.run_hourly_activity_stream(spark, source, df.schema, f"{scratch}/hours")
    got = sorted((r["window_start"], r["snapshot_count"], r["review_count"]) for r in hours.collect())
    assert got == [(t(2014, 12, 31, 23), 1, 1), (t(2015, 1, 1, 10), 1, 1), (t(2015, 1, 2, 8), 1, 1),
                   (t(2015, 1, 3, 9), 1, 1)]


def test_stream_resumes_with_files_landed_after_a_restart(spark, scratch):
    landing = f"{scratch}/landing"
    base = dt.datetime(2015, 2, 1).timestamp()
    _file(f"{landing}/raw/c=A/f1.tsv.gz", [_review("R1", "3", "2015-01-01"), _review("R2", "4", "2015-01-02")], base)
    state = f"{scratch}/state"
    SC.run_curation_stream(spark, landing, state, files_per_batch=1)
    assert SC.streamed_curated(spark, state).count() == 2
    # New files land while the stream is down: one replaces R2, one adds R3.
    _file(f"{landing}/raw/c=A/f2.tsv.gz", [_review("R2", "1", "2015-03-01")], base + 10)
    _file(f"{landing}/raw/c=A/f3.tsv.gz", [_review("R3", "5", "2015-03-02", cat="Games")], base + 20)
    SC.run_curation_stream(spark, landing, state, files_per_batch=1)
    got = {r["review_id"]: r["star_rating"] for r in SC.streamed_curated(spark, state).collect()}
    assert got == {"R1": 3, "R2": 1, "R3": 5}
    agg = sorted((tuple(r) for r in SC.streamed_rating_by_category_year(spark, state).collect()), key=repr)
    want = A.agg_rating_by_category_year(C.curate_reviews(read_raw_tsv(spark, landing)))
    assert agg == sorted((tuple(r) for r in want.collect()), key=repr)


def test_long_backlog_is_taken_in_few_steps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SC, "MOST_BATCHES", 2)
    landing, taken = tmp_path / "landing", []
    landing.mkdir()
    for i in range(6):
        (landing / f"{i}.tsv").write_text("\t".join(RAW_REVIEW_FIELDS) + "\n")
    monkeypatch.setattr(SC, "_apply_batch", lambda *args: taken.append(args[4]))
    SC.run_curation_stream(spark, str(landing), str(tmp_path / "state"), files_per_batch=1)
    assert taken == [0, 1]


def test_raw_view_does_not_shuffle_the_lines(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("\t".join(RAW_REVIEW_FIELDS) + "\n" + "\t".join("x" * len(RAW_REVIEW_FIELDS)) + "\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = spark.sql(raw_tsv_sql(spark, str(tmp_path)))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and lines.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
