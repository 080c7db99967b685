"""Landing-zone diagnostics over raw lines and the listing of landed files.

Lines are always reduced per file (and per value that matters) before they
meet the file listing, so the joins carry one row per file and value rather
than one per line, and a file holding a large share of all lines is reduced
inside the scan tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import blank_to_null, parse_review_date
from reviewlake.operators.joins import broadcast_if_small
from reviewlake.schemas import RAW_REVIEW_FIELDS


def duplicate_review_ids_report(raw: DataFrame) -> DataFrame:
    """Review ids on two or more raw lines, with their line, version and file counts."""
    lines = raw.filter(blank_to_null("review_id").isNotNull())
    versions = (lines.groupBy(*RAW_REVIEW_FIELDS, "source_file")
                     .agg(F.count(F.lit(1)).alias("_n")))
    per_version = versions.groupBy(*RAW_REVIEW_FIELDS).agg(F.sum("_n").alias("_n"))
    per_id = per_version.groupBy("review_id").agg(
        F.sum("_n").cast("long").alias("line_count"),
        F.count(F.lit(1)).cast("long").alias("version_count"))
    files = (versions.select("review_id", "source_file").distinct()
                     .groupBy("review_id").agg(F.count(F.lit(1)).cast("long").alias("file_count")))
    return (per_id.filter(F.col("line_count") >= 2)
                  .join(files, "review_id")
                  .select("review_id", "line_count", "version_count", "file_count"))


def _line_digest():
    """A SHA-256 of the review fields; NULL differs from every text."""
    fields = [F.coalesce(F.concat(F.char_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in RAW_REVIEW_FIELDS]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def retried_file_detection(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Files whose every line already occurs in one earlier-landed file.

    Files with the same set of lines are compared as one. A set that contains another holds its rarest line
    too, so only the sets with that line are candidates, and these are compared line for line. Lines travel
    as digests.
    """
    lines = raw.groupBy("source_file", _line_digest().alias("_line")).agg(F.count(F.lit(1)).alias("_n"))
    half = lambda start: F.conv(F.hex(F.substring("_line", start, 8)), 16, 10).cast("decimal(38,0)")
    files = (lines.groupBy("source_file")
             .agg(F.sum("_n").cast("long").alias("line_count"), F.count(F.lit(1)).alias("_size"),
                  F.sum(half(1)).alias("_h1"), F.sum(half(9)).alias("_h2"))
             .join(landed.select("source_file", F.struct("landed_at", "source_file").alias("_place")), "source_file")
             .checkpoint())
    same = ["_size", "_h1", "_h2"]
    sets = files.groupBy(*same).agg(F.min("_place").alias("_first"), F.max("_place").alias("_last"))
    members = (lines.join(sets.select(F.col("_first.source_file").alias("source_file"), "_size", "_first", "_last"), "source_file")
               .select("_first", "_last", "_size", "_line").checkpoint())
    held = members.groupBy("_line").agg(F.count(F.lit(1)).alias("_files"))
    rarest = (members.join(held, "_line").groupBy("_first", "_last", "_size")
              .agg(F.min(F.struct("_files", "_line")).alias("_rarest"))
              .select("_first", "_last", "_size", F.col("_rarest._line").alias("_line")))
    other = members.select(F.col("_first").alias("_other"), F.col("_size").alias("_other_size"), "_line")
    candidates = (rarest.join(other, "_line").where("_other_size > _size and _other < _last")
                  .select("_first", "_size", "_other"))
    matched = (members.select("_first", "_line").join(candidates, "_first").join(other.drop("_other_size"), ["_other", "_line"])
               .groupBy("_first", "_size", "_other").agg(F.count(F.lit(1)).alias("_common")).where("_common = _size")
               .groupBy("_first").agg(F.min("_other").alias("_other")))
    originals = (sets.join(matched, "_first", "left")
                 .select(*same, F.least("_first", F.coalesce("_other", "_first")).alias("_original")))
    return (files.join(originals, same).where("_original < _place")
            .select("source_file", F.col("_original.source_file").alias("original_file"), "line_count"))


def late_arriving_reviews(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Per batch: lines, lines dated before the previous batch landed, oldest parsed date."""
    batches = landed.groupBy("batch_id").agg(F.to_date(F.min("landed_at")).alias("_day"))
    # One row per batch; the window runs over the batch listing, not over lines.
    previous = batches.select(
        "batch_id", F.lag("_day").over(Window.orderBy("batch_id")).alias("_previous_day"))
    dated = (raw.select("source_file", parse_review_date("review_date").alias("review_date"))
                .groupBy("source_file", "review_date").agg(F.count(F.lit(1)).alias("_n")))
    per_batch_day = (dated.join(landed.select("source_file", "batch_id"), "source_file")
                          .groupBy("batch_id", "review_date").agg(F.sum("_n").alias("_n")))
    late = F.col("review_date") < F.col("_previous_day")
    stats = (per_batch_day.join(broadcast_if_small(previous), "batch_id")
                          .groupBy("batch_id")
                          .agg(F.sum("_n").alias("line_count"),
                               F.sum(F.when(late, F.col("_n"))).alias("late_line_count"),
                               F.min("review_date").alias("oldest_review_date")))
    return (previous.select("batch_id").join(stats, "batch_id", "left")
                    .select(F.col("batch_id").cast("long"),
                            F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                            F.coalesce("late_line_count", F.lit(0)).cast("long").alias("late_line_count"),
                            "oldest_review_date"))


def batch_landing_summary(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Per batch: files, lines, distinct review ids and the window its files landed in."""
    per_file = (raw.groupBy("source_file", blank_to_null("review_id").alias("_rid"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    per_batch_id = (per_file.join(landed.select("source_file", "batch_id"), "source_file")
                            .groupBy("batch_id", "_rid").agg(F.sum("_n").alias("_n")))
    lines = per_batch_id.groupBy("batch_id").agg(
        F.sum("_n").alias("line_count"), F.count("_rid").alias("distinct_review_ids"))
    files = landed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("file_count"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    return (files.join(lines, "batch_id", "left")
                 .select(F.col("batch_id").cast("long"), F.col("file_count").cast("long"),
                         F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                         F.coalesce("distinct_review_ids", F.lit(0)).cast("long")
                          .alias("distinct_review_ids"),
                         "first_landed_at", "last_landed_at"))


def data_freshness_check(landed: DataFrame, as_of: datetime | str, max_age_hours: float) -> DataFrame:
    """Per category folder: newest file landed by ``as_of``, its age in hours and staleness.

    Times are compared as wall-clock values without time zone.
    """
    check_time = (as_of if not isinstance(as_of, (str, datetime)) else F.lit(str(as_of))).cast("timestamp_ntz")
    landed_at = F.col("landed_at").cast("timestamp_ntz")
    newest = (landed.filter(landed_at <= check_time)
                    .groupBy("category_folder").agg(F.max("landed_at").alias("last_landed_at")))
    age = F.timestamp_diff("MICROSECOND", F.col("last_landed_at").cast("timestamp_ntz"), check_time)
    hours = (age.cast("double") / 3.6e9)
    return newest.select("category_folder", "last_landed_at", hours.alias("hours_since"),
                         (hours > F.lit(float(max_age_hours))).alias("is_stale"))


# Check SQL (DuckDB dialect), an independent statement of the result used by the tests, over review_rows and landed_files.
_FIELDS = ", ".join(RAW_REVIEW_FIELDS)
_PARSED_DATE = """CASE WHEN regexp_full_match(trim(review_date), '[0-9]{4}(-[0-9]{1,2}){0,2}')
       THEN try_cast(split_part(trim(review_date), '-', 1)
                     || '-' || lpad(coalesce(nullif(split_part(trim(review_date), '-', 2), ''), '1'), 2, '0')
                     || '-' || lpad(coalesce(nullif(split_part(trim(review_date), '-', 3), ''), '1'), 2, '0')
                     AS DATE) END"""

DUPLICATE_REVIEW_IDS_SQL = f"""
WITH l AS (SELECT * FROM review_rows WHERE trim(review_id) <> ''),
v AS (SELECT review_id, count(*) AS n FROM l GROUP BY {_FIELDS}),
a AS (SELECT review_id, sum(n) AS line_count, count(*) AS version_count FROM v GROUP BY review_id),
f AS (SELECT review_id, count(DISTINCT source_file) AS file_count FROM l GROUP BY review_id)
SELECT a.review_id, CAST(line_count AS BIGINT) AS line_count, version_count, file_count
FROM a JOIN f USING (review_id) WHERE line_count >= 2
"""

LATE_ARRIVING_SQL = f"""
WITH b AS (SELECT batch_id, CAST(min(landed_at) AS DATE) AS day FROM landed_files GROUP BY batch_id),
p AS (SELECT batch_id, lag(day) OVER (ORDER BY batch_id) AS prev_day FROM b),
l AS (SELECT f.batch_id, {_PARSED_DATE} AS d
      FROM review_rows r JOIN landed_files f USING (source_file))
SELECT p.batch_id, count(l.batch_id) AS line_count,
       count(*) FILTER (WHERE l.d < p.prev_day) AS late_line_count, min(l.d) AS oldest_review_date
FROM p LEFT JOIN l USING (batch_id) GROUP BY p.batch_id
"""

BATCH_LANDING_SUMMARY_SQL = """
WITH f AS (SELECT batch_id, count(*) AS file_count, min(landed_at) AS first_landed_at,
                  max(landed_at) AS last_landed_at FROM landed_files GROUP BY batch_id),
l AS (SELECT f.batch_id, count(*) AS line_count,
             count(DISTINCT CASE WHEN trim(r.review_id) <> '' THEN r.review_id END) AS distinct_review_ids
      FROM review_rows r JOIN landed_files f USING (source_file) GROUP BY f.batch_id)
SELECT f.batch_id, f.file_count, coalesce(l.line_count, 0) AS line_count,
       coalesce(l.distinct_review_ids, 0) AS distinct_review_ids, f.first_landed_at, f.last_landed_at
FROM f LEFT JOIN l USING (batch_id)
"""

RETRIED_FILE_DETECTION_SQL = f"""
WITH l AS (SELECT DISTINCT source_file, struct_pack({", ".join(f"{c} := {c}" for c in RAW_REVIEW_FIELDS)}) AS line FROM review_rows),
f AS (SELECT source_file, landed_at, count(*) AS line_count FROM review_rows JOIN landed_files USING (source_file) GROUP BY ALL),
p AS (
  SELECT a.source_file, a.line_count, b.source_file AS original_file, b.landed_at
  FROM f a JOIN f b ON (b.landed_at, b.source_file) < (a.landed_at, a.source_file)
  WHERE NOT EXISTS (SELECT line FROM l WHERE l.source_file = a.source_file
                    EXCEPT SELECT line FROM l WHERE l.source_file = b.source_file))
SELECT source_file, arg_min(original_file, (landed_at, original_file)) AS original_file, any_value(line_count) AS line_count
FROM p GROUP BY source_file
"""


def storage_footprint(landed: DataFrame, curated: DataFrame, curated_bytes: int) -> DataFrame:
    """Stored bytes of the raw files against the curated columnar table, as one row.

    ``curated_bytes`` is the size of the curated table's data files (see
    :func:`reviewlake.sources.parquet.stored_bytes`).
    """
    rows = curated.agg(F.count(F.lit(1))).scalar()
    raw = landed.agg(F.count(F.lit(1)).alias("raw_files"),
                     F.sum("size_bytes").cast("long").alias("raw_bytes"),
                     F.count_if(F.col("content_encoding") != "gzip").alias("uncompressed_files"))
    curated_b = F.lit(curated_bytes).cast("long")
    return raw.select(
        "raw_files", "uncompressed_files", "raw_bytes",
        rows.alias("curated_rows"), curated_b.alias("curated_bytes"),
        (F.col("raw_bytes") - curated_b).alias("bytes_saved"),
        F.when(F.col("raw_bytes") > 0, 1 - curated_b / F.col("raw_bytes")).alias("reduction"))

DATA_FRESHNESS_AT_LAST_LANDING_SQL = """
WITH a AS (SELECT max(landed_at) AS as_of FROM landed_files),
f AS (SELECT category_folder, max(landed_at) AS last_landed_at FROM landed_files, a
      WHERE landed_at <= a.as_of GROUP BY 1)
SELECT category_folder, last_landed_at,
       CAST(epoch_us(a.as_of) - epoch_us(last_landed_at) AS DOUBLE) / 3600000000 AS hours_since,
       CAST(epoch_us(a.as_of) - epoch_us(last_landed_at) AS DOUBLE) / 3600000000 > 24.0 AS is_stale
FROM f, a
"""
