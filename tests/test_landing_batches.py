"""Jobs that follow the landing batches: warehouse loads, withdrawals and repeated files."""

import pytest
from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.plans import curation as C
from reviewlake.plans import landing, refresh, warehouse
from reviewlake.plans import star as S
from reviewlake.schemas import RAW_REVIEW_FIELDS

FACTS = ["review_id", "date_key", "star_rating", "helpful_votes", "total_votes", "helpful_ratio",
         "verified_purchase_flag", "vine_flag", "customer_id", "product_id"]


def line(review, batch, **fields):
    """A made-up raw line of a batch."""
    row = {"marketplace": "US", "customer_id": "C1", "review_id": review, "product_id": "P1", "product_parent": "7",
           "product_title": "Cable", "product_category": "Wireless", "star_rating": "5", "helpful_votes": "1",
           "total_votes": "2", "vine": "N", "verified_purchase": "Y", "review_headline": "Good", "review_body": "fine",
           "review_date": "2015-01-02"} | fields
    return (*(row[c] for c in RAW_REVIEW_FIELDS), f"f{batch}", batch)


@pytest.fixture()
def lines(spark):
    rows = [
        line("R1", 1), line("R2", 1, customer_id="C2", product_id="P2", product_category=None),
        line("R3", 1, review_body=None),
        # A later version of R1 names another customer and product; R4 gives P2 a category.
        line("R1", 2, customer_id="C3", product_id="P3", review_date="2015-02-01"), line("R2", 2, customer_id="C2", product_id="P2", product_category=None),
        line("R4", 2, product_id="P2", marketplace=None),
        # R0 is now the first review of P2 and gives it its title; an older version of R1 changes nothing.
        line("R0", 3, product_id="P2", product_title="Tape"), line("R1", 3, review_date="2014-12-31"),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*RAW_REVIEW_FIELDS, "source_file"]) + ", batch_id bigint")


def rows(df, columns=None):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def expected_fact(lines):
    curated = C.curate_reviews(lines)
    return rows(curated.select("review_id", S.fact_columns()[3], "star_rating", "helpful_votes", "total_votes", "helpful_ratio",
                               "verified_purchase", "vine", "customer_id", "product_id"))


@pytest.mark.parametrize("most_folders", [1, 32])
def test_warehouse_keys_never_change(spark, scratch, lines, most_folders):
    keys = {}
    for batch in (1, 2, 2, 3):
        warehouse.load_batch(spark, lines.where(F.col("batch_id") == batch), batch, scratch, most_folders)
        warehouse.publish(spark, scratch, "history_t")
        fact = warehouse.fact_with_ids(spark, "history_t")
        assert rows(fact, FACTS) == expected_fact(lines.where(F.col("batch_id") <= batch))
        assert rows(spark.table("history_t.fact_reviews")) == rows(fact.drop("customer_id", "product_id"))
        for table, key, *members in (("customer", "customer_key", "customer_id"), ("product", "product_key", "product_id"),
                                     ("category", "category_key", "product_category", "marketplace")):
            found = {tuple(r[m] for m in members): r[key] for r in spark.table(f"history_t.dim_{table}").collect()}
            before = keys.get(table, {})
            assert len(set(found.values())) == len(found) == spark.table(f"history_t.dim_{table}").count()
            assert all(found[m] == k for m, k in before.items())
            assert all(k > max(before.values(), default=0) for m, k in found.items() if m not in before)
            keys[table] = found
        for r in fact.collect():
            assert r["customer_key"] == keys["customer"][r["customer_id"],]
            assert r["product_key"] == keys["product"][r["product_id"],]
    assert {m[0] for m in keys["customer"]} == {"C1", "C2", "C3"}
    titles = {r["product_id"]: r["product_title"] for r in spark.table("history_t.dim_product").collect()}
    assert titles == {"P1": "Cable", "P2": "Tape", "P3": "Cable"}
    categories = {r["review_id"]: r["category_key"] for r in spark.table("history_t.fact_reviews").collect()}
    assert categories["R2"] is None and categories["R4"] == keys["category"]["Wireless", None]
    assert categories["R0"] == categories["R1"] == keys["category"]["Wireless", "US"]


def without_time(df):
    return rows(df.drop("etl_processed_at"))


@pytest.mark.parametrize("most_parts", [1, 32])
def test_withdrawn_batches(spark, scratch, lines, most_parts):
    for batch in (1, 2, 3):
        refresh.append_lines(spark, lines.where(F.col("batch_id") == batch), scratch, most_parts=most_parts)
    assert without_time(refresh.curated_state(spark, scratch)) == without_time(C.curate_reviews(lines))
    left = lines
    for batch in (2, 99, 2, 3):
        refresh.withdraw_batch(spark, scratch, batch)
        left = left.where(F.col("batch_id") != batch)
        assert without_time(refresh.curated_state(spark, scratch)) == without_time(C.curate_reviews(left))
    # A merge after the withdrawal drops the rows for good.
    refresh.append_lines(spark, lines.where("batch_id = 3").withColumn("batch_id", F.lit(4).cast("bigint")), scratch, most_parts=1)
    want = C.curate_reviews(lines.where("batch_id != 2"))
    assert without_time(refresh.curated_state(spark, scratch)) == without_time(want)


def test_withdrawal_on_the_landed_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    want = C.curate_reviews(jobs.landed_lines(spark, folder).where("batch_id != 6"))
    assert without_time(jobs.withdraw_landed_batch(spark, folder)) == without_time(want)
    assert without_time(spark.table("curated_reviews")) == without_time(want)


def test_repeated_files(spark):
    """F repeats G if G landed before it and has all its lines, however often each occurs."""
    contents = {"a": "1 2 3", "b": "2 3 3", "c": "1 2 3 4", "d": "3 2 1 1", "e": "4 5", "f": "1", "g": "", "same": "4 5", "unlisted": "1", "nulls": "1 0"}
    fields = lambda n: line("R" + n, 0, review_body=None if n == "0" else n)[:15]
    raw = [(*fields(n), name) for name, text in contents.items() for n in text.split()]
    schema = ", ".join(f"{c} string" for c in [*RAW_REVIEW_FIELDS, "source_file"])
    landed = [(name, i // 2) for i, name in enumerate(contents) if name != "unlisted"]
    got = landing.retried_file_detection(spark.createDataFrame(raw, schema), spark.createDataFrame(landed, "source_file string, landed_at int"))
    assert rows(got) == [("b", "a", 3), ("d", "a", 4), ("f", "a", 1), ("same", "e", 2)]
