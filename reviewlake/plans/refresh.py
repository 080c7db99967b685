"""Full refresh from raw files, and incremental curation batch by batch.

The full refresh runs four steps in one application: curate the landing
folder into the curated table, write the five analytics tables, stage the
star schema (dimensions written first, the fact built from the written
dimensions) and load the typed warehouse tables. Each run writes to a fresh
folder below the output folder. Once a step is complete, the catalog tables of
its results are pointed there, so a run that stops leaves the previous tables
whole, and running again, or twice, gives exactly the tables of one clean run.
Earlier runs' folders stay until their owner removes them.

Incremental curation appends each batch's surviving lines to the curated state
and picks the survivor per review id when the table is read, so a batch costs
what the batch holds and can be withdrawn again. Now and then the appended parts are merged into one. A
commit file per batch names the folders in force, together with the list of
files taken in, so a restart neither loses nor re-applies a file.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import helpful_ratio
from reviewlake.operators import pick_per_key
from reviewlake.plans import aggregates as A
from reviewlake.plans import curation as C
from reviewlake.plans import reports as R
from reviewlake.plans import star as S
from reviewlake.schemas import CURATED_SCHEMA, STAR_TABLES, ddl
from reviewlake.sources.catalog import (
    FACT_BUCKETS, bulk_load, create_star_tables, point_table, point_view, publish_star_tables,
)
from reviewlake.sources.parquet import read_parquet, write_parquet
from reviewlake.sources.parts import commit, latest_commit, read_folders
from reviewlake.sources.tsv import read_raw_tsv

REFRESH_STEPS = ("curate", "aggregates", "star_staging", "warehouse")

log = logging.getLogger(__name__)


class RefreshStopped(RuntimeError):
    """Raised when a refresh is asked to stop after a given step."""


def _count(spark: SparkSession, path: str) -> int:
    return read_parquet(spark, path).count()


def curate_landing(spark: SparkSession, raw_root: str, curated_path: str,
                   processed_at: datetime | None = None) -> dict[str, int]:
    """Curate every raw file below ``raw_root`` into ``curated_path`` in one pass.

    Returns the funnel counts (raw, after NULL drops, after range filters,
    after deduplication) and the rows written. The counts are summed per
    review id in the same aggregation that picks the surviving line and are
    observed after the shuffle, in the stage that writes the table, where a
    retried task's counts are applied once.
    """
    seen = Observation("funnel")
    typed = C.type_lines(read_raw_tsv(spark, raw_root))
    valid = C.has_required() & C.in_range() & C.non_negative_votes()
    per_id = pick_per_key(
        typed, ["review_id"], C.survivor_order(), [c for c in C.LINE_COLUMNS if c != "review_id"],
        where=valid,
        extra=[F.count(F.lit(1)).alias("_lines"),
               F.count_if(C.has_required()).alias("_required"),
               F.count_if(valid).alias("_valid")])
    kept = F.col("_valid") > 0
    observed = per_id.observe(
        seen, F.sum("_lines").alias("raw_rows"), F.sum("_required").alias("after_null_drops"),
        F.sum("_valid").alias("after_range_filters"), F.count_if(kept).alias("after_dedup"))
    write_parquet(C.finish_curated(observed.filter(kept), processed_at), curated_path)
    counts = {k: int(v or 0) for k, v in seen.get.items()}
    counts["final_rows"] = _count(spark, curated_path)
    log.info("curation funnel for %s: %s", raw_root, counts)
    return counts


def refresh_curated(spark: SparkSession, raw_root: str, out_root: str, database: str,
                    processed_at: datetime | None = None) -> dict[str, int]:
    """Curate the landing folder into a new folder and let ``curated`` of ``database`` show it; the funnel counts."""
    path = f"{out_root.rstrip('/')}/curated-{uuid.uuid4().hex[:12]}"
    funnel = curate_landing(spark, raw_root, path, processed_at)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    point_view(spark, f"`{database}`.`curated`", path)
    return funnel


def build_analytics_aggregates(spark: SparkSession, curated_path: str,
                               out_root: str) -> dict[str, int]:
    """Write the five analytics tables from the curated table; rows per table."""
    curated = read_parquet(spark, curated_path)
    counts = {}
    for name, build in A.ANALYTICS_TABLES.items():
        path = f"{out_root.rstrip('/')}/{name}"
        write_parquet(build(curated), path)
        counts[name] = _count(spark, path)
    return counts


def build_star_staging(spark: SparkSession, curated_path: str, stage_root: str,
                       partitions: int | None = None) -> dict[str, int]:
    """Stage the four dimensions, then the fact keyed by the written dimensions; rows per table."""
    root = stage_root.rstrip("/")
    curated = read_parquet(spark, curated_path)
    builders = {"dim_date": lambda: S.dim_date(curated),
                "dim_category": lambda: S.dim_category(curated, partitions),
                "dim_product": lambda: S.dim_product(curated, partitions),
                "dim_customer": lambda: S.dim_customer(curated, partitions)}
    for name, build in builders.items():
        write_parquet(build(), f"{root}/{name}")
    dims = {name: read_parquet(spark, f"{root}/{name}") for name in builders}
    fact = S.fact_reviews(curated, dims["dim_customer"], dims["dim_product"], dims["dim_category"])
    write_parquet(fact, f"{root}/fact_reviews")
    counts = {"curated": curated.count()}
    counts.update({name: _count(spark, f"{root}/{name}") for name in STAR_TABLES})
    return counts


def load_star_warehouse(spark: SparkSession, stage_root: str, database: str, warehouse_root: str,
                        fact_buckets: int = FACT_BUCKETS) -> dict[str, int]:
    """Load the staged dimensions, then the fact, into typed tables below ``warehouse_root``.

    The tables take their names only when all are loaded; until then those of an
    earlier load stay in force. Returns the rows per table.
    """
    loading = "_loading"
    create_star_tables(spark, database, warehouse_root, fact_buckets, suffix=loading)
    for name in STAR_TABLES:
        bulk_load(read_parquet(spark, f"{stage_root.rstrip('/')}/{name}"), database, name, loading, fact_buckets)
    publish_star_tables(spark, database, loading)
    return {name: spark.table(f"`{database}`.`{name}`").count() for name in STAR_TABLES}


def run_star_reports(spark: SparkSession, database: str, out_root: str) -> DataFrame:
    """Run the five reports on the loaded tables and store each, in order, as one result file.

    Every result is a table of the database, named after its report.
    """
    star = {name: spark.table(f"`{database}`.`{name}`") for name in STAR_TABLES}
    run = f"{out_root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    rows = []
    for name, report in R.run_reports(star).items():
        path = f"{run}/{name}"
        # A report has a row per category and year at most, or its first ten rows.
        numbered = report.withColumn("_place", F.monotonically_increasing_id())
        write_parquet(numbered.repartition(1).sortWithinPartitions("_place").drop("_place"), path)
        point_table(spark, f"`{database}`.`{name}`", path)
        rows.append((name, _count(spark, path)))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def full_refresh(spark: SparkSession, raw_root: str, out_root: str, database: str,
                 until: str | None = None, processed_at: datetime | None = None,
                 fact_buckets: int = FACT_BUCKETS) -> DataFrame:
    """Rerun everything from the raw files; one row per written table with its row count.

    The curated, analytics and star tables are then found by name in ``database``.
    ``until`` names the last step to run (see ``REFRESH_STEPS``); the run then
    stops with :class:`RefreshStopped`, as an interrupted run would.
    """
    root = f"{out_root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    curated_path = f"{root}/curated"
    counts: list[tuple[str, int]] = []

    def step_done(step: str) -> None:
        if until == step:
            raise RefreshStopped(f"stopped after {step}")

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    funnel = curate_landing(spark, raw_root, curated_path, processed_at)
    point_view(spark, f"`{database}`.`curated`", curated_path)
    counts.append(("curated", funnel["final_rows"]))
    step_done("curate")
    aggregates = build_analytics_aggregates(spark, curated_path, f"{root}/analytics")
    for name in aggregates:
        point_table(spark, f"`{database}`.`{name}`", f"{root}/analytics/{name}")
    counts += list(aggregates.items())
    step_done("aggregates")
    staged = build_star_staging(spark, curated_path, f"{root}/staging")
    counts += [(name, staged[name]) for name in STAR_TABLES]
    step_done("star_staging")
    loaded = load_star_warehouse(spark, f"{root}/staging", database, f"{root}/warehouse", fact_buckets)
    counts += [(f"{database}.{name}", loaded[name]) for name in STAR_TABLES]
    step_done("warehouse")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Incremental curation.
# Appended parts that a read has to merge, at most; one more and they are merged for good.
MOST_PARTS = 32
# Parts hold the best line of each review in each batch, so that any batch can be taken back later.
PART_SCHEMA = [*CURATED_SCHEMA, ("batch_id", "bigint")]


def surviving_rows(rows: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One row per review id (and ``per``) under the survivor rule, out of rows with the curated columns.

    Equal lines keep the earliest processing time. The rule is a minimum, so
    rows may be merged in any grouping and order.
    """
    payload = [c for c in C.LINE_COLUMNS if c != "review_id"] + ["etl_processed_at"]
    kept = pick_per_key(rows, ["review_id", *per], C.survivor_order() + ["etl_processed_at"], payload)
    return (kept.withColumn("helpful_ratio", helpful_ratio("helpful_votes", "total_votes"))
                .select(*[name for name, _ in CURATED_SCHEMA], *per))


def merge_if_many(spark: SparkSession, root: str, folders: list[str], most: int = MOST_PARTS,
                  per: Sequence[str] = (), withdrawn: Sequence[int] = ()) -> list[str]:
    """``folders``, or one new folder with their surviving rows if there are more than ``most``."""
    if len(folders) <= most:
        return folders
    merged = f"{root}/curated-merged-{uuid.uuid4().hex[:12]}"
    schema = PART_SCHEMA if per else CURATED_SCHEMA
    rows = read_folders(spark, folders, ddl(schema))
    if withdrawn:
        rows = rows.where(~F.col("batch_id").isin(*withdrawn))
    write_parquet(surviving_rows(rows, per), merged)
    return [merged]


def append_lines(spark: SparkSession, lines: DataFrame, state_root: str, taken: str | None = None,
                 most_parts: int = MOST_PARTS) -> None:
    """Add raw lines with a ``batch_id`` to the curated state and commit it, with a listing of files taken in."""
    root = state_root.rstrip("/")
    state = latest_commit(spark, root)
    part = f"{root}/curated-{uuid.uuid4().hex[:12]}"
    write_parquet(surviving_rows(C.finish_curated(C.valid_lines(C.type_lines(lines, "batch_id")), keep=["batch_id"]),
                                 ["batch_id"]), part)
    parts = merge_if_many(spark, root, [*state.get("curated", []), part], most_parts, ["batch_id"], state.get("withdrawn", []))
    commit(spark, root, {**state, "curated": parts, "files": [*state.get("files", []), *([taken] if taken else [])]})


def withdraw_batch(spark: SparkSession, state_root: str, batch: int) -> None:
    """Take back what ``batch`` brought into the curated state; reviews fall back to their best line of another batch.

    Only the commit changes: reads pass over the batch's rows, and the next merge of parts leaves them out. Its
    files stay known and are not taken in again. Withdrawing an unknown batch, or one twice, changes nothing.
    """
    root = state_root.rstrip("/")
    state = latest_commit(spark, root)
    if state and batch not in state.get("withdrawn", []):
        commit(spark, root, {**state, "withdrawn": [*state.get("withdrawn", []), batch]})


def curated_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The curated table as of the last commit, without withdrawn batches."""
    state = latest_commit(spark, state_root.rstrip("/"))
    rows = read_folders(spark, state.get("curated", []), ddl(PART_SCHEMA))
    if state.get("withdrawn"):
        rows = rows.where(~F.col("batch_id").isin(*state["withdrawn"]))
    return surviving_rows(rows)


def curate_increment(spark: SparkSession, raw_root: str, landed: DataFrame, state_root: str,
                     batch: int, most_parts: int = MOST_PARTS) -> None:
    """Apply one batch: read its files not yet taken in, append their survivors, commit."""
    root = state_root.rstrip("/")
    state = latest_commit(spark, root)
    if batch in state.get("withdrawn", []):
        return
    known = read_folders(spark, state.get("files", []), "source_file string, batch_id bigint")
    todo = (landed.filter(F.col("batch_id") == batch).select("source_file", "batch_id")
                  .join(known.select("source_file"), "source_file", "left_anti"))
    taken = f"{root}/files-{uuid.uuid4().hex[:12]}"
    write_parquet(todo, taken)
    # The file names of one batch: a listing the size of the batch, not of the data.
    files = [r["source_file"] for r in read_parquet(spark, taken).select("source_file").collect()]
    if files:
        lines = read_raw_tsv(spark, raw_root, files=files).withColumn("batch_id", F.lit(batch).cast("bigint"))
        append_lines(spark, lines, root, taken, most_parts)


def curate_incrementally(spark: SparkSession, raw_root: str, landed: DataFrame, state_root: str,
                         batches: Sequence[int], most_parts: int = MOST_PARTS) -> DataFrame:
    """Apply ``batches`` in order and return the curated table as of the last committed batch."""
    for batch in batches:
        curate_increment(spark, raw_root, landed, state_root, batch, most_parts)
    return curated_state(spark, state_root)
