"""Turn rows carrying a repeat count back into that many rows.

A count can be huge for a hot value, so rows are first cut into chunks of at
most ``chunk`` copies and the chunks are spread over tasks before the copies
are generated; no task emits more than one chunk per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_counts(df: DataFrame, count_col: str, chunk: int = 100_000,
                  partitions: int | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with 0 vanish) and drop ``count_col``."""
    others = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = (df.filter(n > 0)
                .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))))
                .withColumn("_copies", F.least(F.lit(chunk), n - F.col("_chunk") * chunk).cast("int")))
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(parts)
    return (spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
                  .select(*others))
