"""Dense surrogate keys 1..N in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task.
Instead the rows are range-partitioned on the order, sorted inside each
partition and pinned with a reliable checkpoint (so the sampled range bounds
cannot change between the two passes below). One pass counts rows per
partition, giving each partition its starting offset; the other numbers rows
inside their partition. Only the per-partition counts, one row per partition,
are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import shared_dir

# Low bits of monotonically_increasing_id() that hold the row's index in its partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def dense_keys(df: DataFrame, order: Sequence[Column], key: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``key``: 1..N as an int, following ``order`` (sort expressions over unique rows)."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .checkpoint(eager=True))
    part = F.spark_partition_id()
    sizes = pinned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # At most one row per partition: a bounded, broadcast-sized table.
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    numbered = pinned.select(
        part.alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_INDEX_MASK)).alias("_index"),
        *df.columns)
    return (numbered.join(F.broadcast(offsets), "_part")
                    .select((F.col("_offset") + F.col("_index") + 1).cast("int").alias(key),
                            *df.columns))
