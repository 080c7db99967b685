"""A thirteen-line raw fixture (made up for the test) covering every curation rule."""

import datetime as dt

import pytest

from reviewlake.plans import aggregates as A
from reviewlake.plans import curation as C
from reviewlake.plans import reports as R
from reviewlake.plans import star as S
from reviewlake.schemas import RAW_COLUMNS

N = None
# review_id, customer_id, product_id, title, category, rating, helpful, total, vine, verified,
# headline, body, date
LINES = [
    ("R01", "10", "P1", "Cable", "Audio", "5", "3", "4", "N", "Y", "Good", "ok", "2015-08-30"),
    ("R01", "10", "P1", "Cable", "Audio", "5", "3", "4", "N", "Y", "Good", "ok", "2015-08-30"),
    ("R02", "9", "P1", "Cable v2", "Audio", "4", N, N, N, N, N, "ok", "2015-08-31"),
    ("R03", "9", "P2", "Pad", "Games", "3", "5", "2", "Y", "y", "Hm", "ok", "2014-01-01"),
    ("R04", "11", "P2", "Pad", "Games", "1", "x", "3", "N", "Y", "Bad", "ok", "junk"),
    ("R05", "11", "P3", "Case", N, "2", "0", "0", "N", "N", "Meh", "ok", "2014-01-01"),
    ("R06", N, "P1", "Cable", "Audio", "5", "0", "0", "N", "Y", "A", "ok", "2015-01-01"),
    ("R07", "10", "P1", "Cable", "Audio", "5", "0", "0", "N", "Y", "B", N, "2015-01-01"),
    ("R08", "10", "P1", "Cable", "Audio", "N", "0", "0", "N", "Y", "C", "ok", "2015-01-01"),
    ("R09", "12", "P1", "Cable", "Audio", "6", "1", "2", "N", "N", "D", "ok", "2015-09-01"),
    ("R09", "12", "P1", "Cable", "Audio", "4", "1", "2", "N", "N", "D", "ok", "2015-08-31"),
    ("R10", "10", "P1", "Cable", "Audio", "5", "-1", "2", "N", "Y", "E", "ok", "2015-01-01"),
    ("R11", "10", "P1", "Cable", "Audio", "5", "0", "-1", "N", "Y", "F", "ok", "2015-01-01"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for (rid, cid, pid, title, cat, rating, helpful, total, vine, verified, head, body, day) in LINES:
        values = {"marketplace": "US", "customer_id": cid, "review_id": rid, "product_id": pid,
                  "product_parent": "1", "product_title": title, "product_category": cat,
                  "star_rating": rating, "helpful_votes": helpful, "total_votes": total,
                  "vine": vine, "verified_purchase": verified, "review_headline": head,
                  "review_body": body, "review_date": day, "source_file": "raw/x.tsv.gz"}
        rows.append(tuple(values[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


@pytest.fixture(scope="module")
def curated(raw):
    return C.curate_reviews(raw).checkpoint(eager=True)


def test_funnel(raw):
    assert tuple(C.curation_funnel(raw).first()) == (13, 10, 7, 6, 6)


def test_curated_rows(curated):
    rows = {r["review_id"]: r for r in curated.collect()}
    assert sorted(rows) == ["R01", "R02", "R03", "R04", "R05", "R09"]
    assert rows["R01"]["helpful_ratio"] == 0.75
    assert rows["R02"]["helpful_votes"] == 0 and rows["R02"]["helpful_ratio"] is None
    assert rows["R02"]["review_headline"] == "[No Title]" and rows["R02"]["vine"] is False
    assert rows["R03"]["helpful_ratio"] == 2.5 and rows["R03"]["verified_purchase"] is False
    assert rows["R04"]["review_date"] is None and rows["R04"]["helpful_ratio"] == 0.0
    assert rows["R09"]["star_rating"] == 4


def test_rejected_lines_complete_the_table(raw, curated):
    rejected = C.rejected_raw_rows(raw)
    reasons = sorted((r["review_id"], r["reason"]) for r in rejected.collect())
    assert reasons == [("R01", "duplicate"), ("R06", "missing_required"), ("R07", "missing_required"),
                       ("R08", "missing_required"), ("R09", "rating_out_of_range"),
                       ("R10", "negative_votes"), ("R11", "negative_votes")]
    assert rejected.count() + curated.count() == raw.count()


def test_dimensions(curated):
    dates = sorted((r["date_key"], r["day_of_week"]) for r in S.dim_date(curated).collect())
    assert dates == [(20140101, 4), (20150830, 1), (20150831, 2)]
    cats = sorted((r["category_key"], r["product_category"]) for r in S.dim_category(curated).collect())
    assert cats == [(1, "Audio"), (2, "Games")]
    products = sorted((r["product_key"], r["product_id"], r["product_title"])
                      for r in S.dim_product(curated).collect())
    assert products == [(1, "P1", "Cable"), (2, "P2", "Pad"), (3, "P3", "Case")]
    customers = sorted((r["customer_key"], r["customer_id"]) for r in S.dim_customer(curated).collect())
    assert customers == [(1, "10"), (2, "11"), (3, "12"), (4, "9")]


def test_aggregates(curated):
    a1 = sorted((tuple(r) for r in A.agg_rating_by_category_year(curated).collect()), key=repr)
    assert a1 == sorted([("Audio", 2015, 4.33, 3), ("Games", 2014, 3.0, 1),
                                           ("Games", None, 1.0, 1), (None, 2014, 2.0, 1)], key=repr)
    a2 = sorted((tuple(r) for r in A.agg_helpfulness_by_category(curated).collect()), key=repr)
    assert a2 == sorted([("Audio", 0.63, 3), ("Games", 1.25, 2), (None, None, 1)], key=repr)
    a5 = sorted((tuple(r) for r in A.agg_top_products(curated).collect()), key=repr)
    assert a5 == sorted([("Audio", "P1", "Cable", 2, 4.5), ("Audio", "P1", "Cable v2", 1, 4.0),
                         ("Games", "P2", "Pad", 2, 2.0), (None, "P3", "Case", 1, 2.0)], key=repr)


def test_reports_in_order(curated):
    star = S.build_star(curated)
    fact = star["fact_reviews"]
    keys = {r["review_id"]: r for r in fact.collect()}
    assert fact.count() == 6
    assert keys["R04"]["date_key"] is None and keys["R05"]["category_key"] is None
    reports = R.run_reports(star)
    assert [tuple(r) for r in reports["rating_trends"].collect()] == [("Audio", 2015, 4.33, 3),
                                                                    ("Games", 2014, 3.0, 1)]
    assert [tuple(r) for r in reports["helpfulness_analysis"].collect()] == [("Games", 1.25, 2),
                                                                           ("Audio", 0.625, 2)]
    assert [tuple(r) for r in reports["product_performance"].collect()] == [
        ("Audio", "P1", "Cable", 3, 4.33), ("Games", "P2", "Pad", 2, 2.0)]
    assert [tuple(r) for r in reports["verified_vs_unverified"].collect()] == [
        ("Audio", False, 4.0, 2), ("Audio", True, 5.0, 1), ("Games", False, 3.0, 1),
        ("Games", True, 1.0, 1)]


def test_survivor_does_not_depend_on_partitioning(raw):
    one = sorted(tuple(r) for r in C.curate_reviews(raw.coalesce(1), dt.datetime(2020, 1, 1)).collect())
    many = sorted(tuple(r) for r in C.curate_reviews(raw.repartition(7), dt.datetime(2020, 1, 1)).collect())
    assert one == many


def test_previews_show_the_first_rows_by_id(spark):
    """Made-up reviews: the previews return whole rows, in order, and no more than asked for."""
    from reviewlake.plans import quality as Q
    from reviewlake.schemas import CURATED_SCHEMA, ddl

    def review(number, day):
        return (f"R{number:02d}", "C", "P", None, "X", "T", "H", f"text {number}", day, 5, 1, 2, 0.5, True, False, "US", None)

    day = dt.date(2015, 1, 2)
    rows = [review(n, None if n % 3 == 0 else day) for n in reversed(range(40))]
    curated = spark.createDataFrame(rows, ddl(CURATED_SCHEMA)).repartition(3)
    assert [tuple(r) for r in Q.preview_curated_rows(curated).collect()] == [review(n, None if n % 3 == 0 else day) for n in range(10)]
    assert [tuple(r) for r in Q.undated_review_sample(curated).collect()] == [review(n, None) for n in range(0, 30, 3)]
    assert Q.undated_review_sample(curated.where("review_date is not null")).collect() == []
