"""Hand-written cases: votes over time, what the vote merge stores, common reviewers, suggestions, terms and tiles."""

import datetime as dt
import random
from collections import defaultdict

from reviewlake import jobs
from reviewlake.plans import terms as W
from reviewlake.plans import votes as V
from reviewlake.schemas import CURATED_COLUMNS
from reviewlake.sources.catalog import write_tiled


def test_month_ends_use_the_votes_known_then(spark):
    day = lambda month, day: dt.datetime(2015, month, day, 23, 59)
    crawled = [("a", day(1, 31), 1, 2), ("a", day(1, 31), 1, 2), ("a", day(1, 3), 9, 9), ("a", day(3, 1), 0, 0),
               ("b", day(2, 1), 3, 3), ("b", day(2, 1), 1, 4), ("b", day(2, 2), None, 4), ("b", day(4, 1), 4, 2),
               ("other", day(5, 1), 1, 1), ("none", day(6, 1), 1, 1), ("unknown", day(7, 1), 1, 1)]
    snapshots = spark.createDataFrame(crawled, "review_id string, crawled_at timestamp_ntz, helpful_votes long, total_votes long")
    curated = spark.createDataFrame([("a", "X"), ("b", "X"), ("other", "Y"), ("none", None)], "review_id string, product_category string")
    got = [tuple(r) for r in V.helpfulness_as_of_month_end(curated, snapshots).orderBy("product_category", "month").collect()]
    month = lambda m: dt.date(2015, m, 1)
    assert got == [("X", month(1), 1, 1, 0.5), ("X", month(2), 2, 2, 0.375), ("X", month(3), 2, 1, 0.25),
                   ("X", month(4), 2, 1, 2.0), ("X", month(5), 2, 1, 2.0), ("Y", month(5), 1, 1, 1.0)]


def test_the_vote_merge_stores_whole_reviews(spark, data_dir):
    returned = jobs.upsert_latest_votes_into_curated(spark, f"{data_dir}/sf0.001")
    assert returned.columns == V.VOTE_COLUMNS
    stored = spark.table("curated_reviews")
    assert stored.columns == [*CURATED_COLUMNS, "votes_as_of"]
    assert sorted(map(tuple, stored.select(*V.VOTE_COLUMNS).collect())) == sorted(map(tuple, returned.collect()))
    assert stored.where("review_body is null").count() == 0


def test_complaint_terms(spark):
    texts = [("X", 1, "Broken<BR />broken Été"), ("X", 2, "broken a1b"), ("X", 5, "a fine, fine day"), ("X", 4, "b"), ("X", 3, "ignored"),
             ("Y", 2, "only-low"), (None, 1, "nowhere"), ("Z", 5, "never low")]
    rows = spark.createDataFrame(texts, "product_category string, star_rating int, review_body string")
    got = sorted(map(tuple, W.complaint_terms_by_category(rows).collect()))
    assert got == [("X", 1, "broken", 2, 0, 1.0), ("X", 2, "été", 1, 0, 0.5), ("X", 3, "a", 1, 1, 0.0), ("X", 4, "b", 1, 1, 0.0),
                   ("Y", 1, "low", 1, 0, 1.0), ("Y", 2, "only", 1, 0, 1.0)]


def test_tiles_let_both_filters_skip_files(spark, scratch):
    rng = random.Random(9)
    rows = [(min(rng.randrange(1, 400), 200), rng.choice([None, *range(300)]), i) for i in range(4000)]  # half are product 200
    for folder in ("first", "second"):
        table = write_tiled(spark.createDataFrame(rows, "product_key int, date_key int, n int"), "tiled_t", f"{scratch}/{folder}",
                            ("product_key", "date_key"))
    assert sorted(map(tuple, table.drop("tile").collect()), key=lambda r: r[2]) == rows
    files = defaultdict(list)
    for row in table.select("*", "_metadata.file_path").collect():
        files[row["file_path"]].append(row)
    for column in ("product_key", "date_key"):
        ranges = [(min(v), max(v)) for v in ([r[column] for r in f if r[column] is not None] for f in files.values()) if v]
        values = {r[column] for f in files.values() for r in f} - {None}
        assert sum(low <= v <= high for v in values for low, high in ranges) < 0.2 * len(values) * len(files)
