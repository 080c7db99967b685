"""Vote-count crawl feed as a stream.

Both jobs keep their state in Structured Streaming's state store under the
checkpoint folder, so a restart resumes where it stopped. Each micro-batch
appends the groups it changed to a change log; because every stored measure
only grows (a later crawl, or a larger count), the current value of a group
is the maximum over its change-log rows, which also makes a replayed batch
harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT_COLUMNS = ["review_id", "crawled_at", "received_at", "helpful_votes", "total_votes"]


def event_instant(wall_clock: Column | str) -> Column:
    """A wall-clock time without zone as the instant of that time in UTC.

    Watermarks need zoned timestamps; going through microseconds since the
    epoch keeps calendar hours aligned whatever the session time zone.
    """
    c = F.col(wall_clock) if isinstance(wall_clock, str) else wall_clock
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz")))


def latest_votes(snapshots: DataFrame) -> DataFrame:
    """Per review id, the usable snapshot with the latest crawl (then larger total, helpful).

    Works on a batch table or a stream; a snapshot is usable when both counts are present.
    """
    usable = snapshots.filter(F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull())
    best = F.max(F.struct("crawled_at", "total_votes", "helpful_votes")).alias("_best")
    return usable.groupBy("review_id").agg(best).select(
        "review_id", F.col("_best.crawled_at").alias("crawled_at"),
        F.col("_best.helpful_votes").alias("helpful_votes"),
        F.col("_best.total_votes").alias("total_votes"))


def _append_changes(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(path)
    return write


def run_latest_votes_stream(spark: SparkSession, source: str, schema: StructType, out_root: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Stream the snapshot files under ``source`` and return each review's latest usable counts.

    Late snapshots are applied by crawl time: the state keeps one row per
    review and has no watermark, so no snapshot is dropped for arriving late.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                   .parquet(source))
    changes = f"{out_root.rstrip('/')}/changes"
    query = (latest_votes(stream).writeStream.outputMode("update")
             .foreachBatch(_append_changes(changes))
             .option("checkpointLocation", f"{out_root.rstrip('/')}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_latest_votes(spark, changes)


def current_latest_votes(spark: SparkSession, changes: str) -> DataFrame:
    """The latest counts per review from the change log written by the stream."""
    return latest_votes(spark.read.parquet(changes))


def hourly_activity(snapshots: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Per crawl hour and review id, the number of distinct snapshots (stream or batch).

    Identical deliveries are dropped first; state for an hour is kept until
    the watermark, ``lateness`` behind the latest crawl time seen, passes it.
    """
    timed = snapshots.withColumn("_event", event_instant("crawled_at"))
    if snapshots.isStreaming:
        timed = timed.withWatermark("_event", lateness)
    distinct = timed.dropDuplicates(["_event", *SNAPSHOT_COLUMNS])
    return (distinct.groupBy(F.window("_event", "1 hour").alias("_w"),
                             F.date_trunc("HOUR", F.col("crawled_at").cast("timestamp_ntz"))
                              .alias("window_start"),
                             "review_id")
                    .agg(F.count(F.lit(1)).alias("snapshots"))
                    .drop("_w"))


def summarize_hours(per_review: DataFrame) -> DataFrame:
    """Hourly totals from per-(hour, review) snapshot counts."""
    latest = per_review.groupBy("window_start", "review_id").agg(F.max("snapshots").alias("n"))
    return latest.groupBy("window_start").agg(
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.sum("n").cast("long").alias("snapshot_count"),
        F.count(F.lit(1)).cast("long").alias("review_count"))


def run_hourly_activity_stream(spark: SparkSession, source: str, schema: StructType, out_root: str,
                               files_per_batch: int = 1, lateness: str = "30 days") -> DataFrame:
    """Stream the snapshot files and return snapshot and review counts per crawl hour."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                   .parquet(source))
    changes = f"{out_root.rstrip('/')}/changes"
    query = (hourly_activity(stream, lateness).writeStream.outputMode("update")
             .foreachBatch(_append_changes(changes))
             .option("checkpointLocation", f"{out_root.rstrip('/')}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return summarize_hours(spark.read.parquet(changes))
