"""Dense surrogate ids in a global order, computed without a single-partition window.

Published ids are 0-based ranks in document order. A window over the whole
table would pull every row into one task, so ids are assigned in three steps:

1. range-partition the rows by the order key and sort each partition, so that
   partition ``p`` holds a contiguous run of the global order (a key that is
   very common is split across partitions by the rest of the order key);
2. checkpoint that layout, together with each row's partition number and
   position, to the session's checkpoint folder, so that recomputation after
   an executor loss can never reshuffle rows and change an id;
3. count rows per partition (one small row per partition), turn the counts into
   running offsets, broadcast them - their size is bounded by the partition
   count - and add each row's position within its partition.

The order key must be a total order (no ties) for ids to be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlake.session import checkpoint_root


def dense_index(df: DataFrame, order: list[str | Column], name: str = "id",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based rank of each row in ``order`` (ids are dense)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_rid", F.monotonically_increasing_id()))
    fixed = laid_out.checkpoint(eager=True)
    # monotonically_increasing_id puts the partition number in the upper 31 bits.
    part = F.shiftright(F.col("_rid"), 33)
    offsets = (fixed.groupBy(part.alias("_part"))
               .agg(F.count(F.lit(1)).alias("_rows"), F.min("_rid").alias("_first"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_rows").over(Window.orderBy("_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    joined = fixed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return (joined.withColumn(name, F.col("_offset") + F.col("_rid") - F.col("_first"))
            .drop("_part", "_rows", "_first", "_offset", "_rid"))
