"""How many intervals are open at once, by a sweep over their ends instead of a join of overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 86_400


def open_levels(changes: DataFrame, keys: list[str], bucket: int = BUCKET_SECONDS) -> DataFrame:
    """(keys, at, until, level) from (keys, at, change): the running total of changes and how long it holds.

    Changes at one time are summed first. The time line is cut into buckets, each swept by
    itself; a window over one row per bucket carries totals from one to the next.
    """
    steps = (changes.groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change != 0")
             .withColumn("bucket", F.floor(F.col("at") / bucket)))
    across = Window.partitionBy(*keys).orderBy("bucket")
    buckets = (steps.groupBy(*keys, "bucket").agg(F.sum("change").alias("total"), F.min("at").alias("start"))
               .withColumn("before", F.coalesce(F.sum("total").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("next_start", F.lead("start").over(across)).drop("total", "start"))
    within = Window.partitionBy(*keys, "bucket").orderBy("at")
    swept = (steps.withColumn("sum", F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("next", F.lead("at").over(within)).join(buckets, [*keys, "bucket"]))
    return swept.select(*keys, "at", F.coalesce("next", "next_start").alias("until"), (F.col("before") + F.col("sum")).alias("level"))


def peak_open_attempts(attempts: DataFrame) -> DataFrame:
    """Greatest number of quiz attempts open at once, per course and overall (course null).

    An attempt is open from its start up to, but not including, the second of its end.
    Attempts without both times, or that don't end after they start, are left out.
    ``peak_start`` is the first second of the peak, ``peak_seconds`` how long it lasts in all.
    """
    lasting = attempts.where("time_finished > time_started")
    scopes = F.array(F.struct(F.lit(0).alias("overall"), F.col("course_id").alias("course")),
                     F.struct(F.lit(1).alias("overall"), F.lit(-1).cast("bigint").alias("course")))
    ends = F.array(F.struct(F.col("time_started").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("time_finished").alias("at"), F.lit(-1).alias("change")))
    changes = lasting.select(F.explode(scopes).alias("scope"), "time_started", "time_finished").select(
        "scope.*", F.inline(ends))
    levels = open_levels(changes, ["overall", "course"]).groupBy("overall", "course", "level").agg(
        F.min("at").alias("peak_start"), F.sum(F.col("until") - F.col("at")).alias("peak_seconds"))
    peaks = levels.groupBy("overall", "course").agg(F.max(F.struct("level", "peak_start", "peak_seconds")).alias("p"))
    return peaks.select(F.when(F.col("overall") == 0, F.col("course")).alias("course_id"), F.col("p.level").alias("peak"),
                        "p.peak_start", "p.peak_seconds")
