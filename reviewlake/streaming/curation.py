"""Curation of raw files as they land, as a Structured Streaming job.

The file stream source picks up new files in the landing folder, oldest
first, and records in its checkpoint which files it has taken, so a restart
neither skips nor repeats a file. Each micro-batch holds whole files: their
lines are mapped through their headers, typed and filtered, then merged into
the curated table by review id under the same survivor rule as the batch job,
so the result does not depend on how files fall into micro-batches.

Each micro-batch appends its own surviving lines to the curated state (see
:mod:`reviewlake.sources.parts`), and the survivor per review id is picked when
the table is read, so a micro-batch writes what it holds and not the table. The
rating-by-category-and-year aggregate is updated by differences: the rows a
batch replaced are subtracted and their replacements added. A commit file per
micro-batch names the folders in force; a batch replayed after a failure finds
its commit file and is skipped. Each micro-batch looks through the stored rows for
those it replaces, so a long backlog is taken in larger steps, not in more of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import half_up_mean
from reviewlake.operators.joins import broadcast_if_small
from reviewlake.plans import curation as C
from reviewlake.plans.refresh import MOST_PARTS, merge_if_many, surviving_rows
from reviewlake.schemas import CURATED_SCHEMA, ddl
from reviewlake.sources.parquet import read_parquet, write_parquet
from reviewlake.sources.parts import commit, latest_commit, read_folders
from reviewlake.sources.tsv import lines_to_fields, qualified_path

# Micro-batches that a backlog is taken in, at most.
MOST_BATCHES = 8

_AGG_SCHEMA = "product_category string, year int, _n bigint, _s bigint"


def _rating_contributions(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select("product_category", F.year("review_date").alias("year"),
                       F.lit(sign).cast("bigint").alias("_n"),
                       (F.col("star_rating") * sign).cast("bigint").alias("_s"))


def _apply_batch(spark: SparkSession, root: str, root_path: str, batch: DataFrame, epoch: int,
                 most_parts: int) -> None:
    state = latest_commit(spark, root)
    if epoch <= state.get("epoch", -1):
        return
    tag = f"{epoch:012d}-{uuid.uuid4().hex[:8]}"
    part, rating = f"{root}/curated-{tag}", f"{root}/rating-{tag}"
    write_parquet(C.curate_reviews(lines_to_fields(batch, root_path)), part)
    fresh = read_parquet(spark, part)
    stored = read_folders(spark, state.get("curated", []), ddl(CURATED_SCHEMA))
    before = surviving_rows(stored.join(broadcast_if_small(fresh.select("review_id")), "review_id", "left_semi"))
    after = surviving_rows(before.unionByName(fresh))
    totals = (read_folders(spark, state.get("rating", []), _AGG_SCHEMA)
              .unionByName(_rating_contributions(before, -1)).unionByName(_rating_contributions(after, 1))
              .groupBy("product_category", "year").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    write_parquet(totals.filter(F.col("_n") != 0), rating)
    commit(spark, root, {"curated": merge_if_many(spark, root, [*state.get("curated", []), part], most_parts),
                         "rating": [rating], "epoch": epoch})


def run_curation_stream(spark: SparkSession, landing_root: str, state_root: str,
                        files_per_batch: int = 4, most_parts: int = MOST_PARTS) -> None:
    """Take in every file now in ``landing_root`` as a stream of micro-batches, then stop.

    A micro-batch holds ``files_per_batch`` files, or more if that would take over ``MOST_BATCHES`` of them.
    """
    root = state_root.rstrip("/")
    root_path = qualified_path(spark, landing_root)
    files = len(spark.read.option("recursiveFileLookup", "true").text(landing_root).inputFiles())
    lines = (spark.readStream.option("maxFilesPerTrigger", max(files_per_batch, -(-files // MOST_BATCHES)))
                  .option("recursiveFileLookup", "true").text(landing_root)
                  .select("value", F.col("_metadata.file_path").alias("_path")))
    query = (lines.writeStream
             .foreachBatch(lambda batch, epoch: _apply_batch(spark, root, root_path, batch, epoch,
                                                             most_parts))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def streamed_curated(spark: SparkSession, state_root: str) -> DataFrame:
    """The curated table as of the last committed micro-batch."""
    parts = latest_commit(spark, state_root.rstrip("/")).get("curated", [])
    return surviving_rows(read_folders(spark, parts, ddl(CURATED_SCHEMA)))


def streamed_rating_by_category_year(spark: SparkSession, state_root: str) -> DataFrame:
    """The rating aggregate as of the last committed micro-batch."""
    rows = read_folders(spark, latest_commit(spark, state_root.rstrip("/")).get("rating", []), _AGG_SCHEMA)
    return rows.select("product_category", "year",
                       half_up_mean("_s", "_n").alias("avg_star_rating"),
                       F.col("_n").alias("review_count"))
