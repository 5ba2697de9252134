"""Quantiles of attempt durations over any period, from one stored summary per course and day."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.columns import utc_day

# Size of the quantile sketches: ranks are off by about 0.4% at most.
SKETCH_SIZE = 1000
SUMMARY = "course_id bigint, attempts bigint, durations binary, day date"


def add_days(attempts: DataFrame, store: str) -> None:
    """Summarize quiz attempts by course and UTC day and add the summaries to the store.

    Stored summaries stay as they are, so each attempt must be handed over once. Summaries
    of one day may come in several parts. Attempts without both times, or that end before they
    start, are left out.
    """
    timed = attempts.withColumn("seconds", F.col("time_finished") - F.col("time_started")).where("seconds >= 0")
    (timed.groupBy("course_id", utc_day(F.col("time_started") * 1000).alias("day"))
     .agg(F.count(F.lit(1)).alias("attempts"), F.kll_sketch_agg_bigint("seconds", SKETCH_SIZE).alias("durations"))
     .repartition("day").write.mode("append").partitionBy("day").parquet(store))


def read_days(spark: SparkSession, store: str) -> DataFrame:
    """The stored summaries."""
    return spark.read.schema(SUMMARY).parquet(store)


def calendar_periods(first: datetime.date, last: datetime.date) -> list[tuple[datetime.date, datetime.date]]:
    """All calendar months, quarters and years with a day from ``first`` to ``last``."""
    periods = []
    for year in range(first.year, last.year + 1):
        for months in (1, 3, 12):
            for month in range(1, 13, months):
                after = datetime.date(year + (month + months > 12), (month + months - 1) % 12 + 1, 1)
                periods.append((datetime.date(year, month, 1), after - datetime.timedelta(days=1)))
    return [p for p in periods if p[0] <= last and p[1] >= first]


def period_durations(days: DataFrame, periods: list[tuple[datetime.date, datetime.date]]) -> DataFrame:
    """Attempts, approximate median and 90th percentile of their duration per course and period.

    ``periods`` are (first day, last day), both included; they may overlap. Only summaries are read.
    """
    listed = F.array(*[F.struct(F.lit(a).alias("period_start"), F.lit(b).alias("period_end")) for a, b in periods])
    covering = F.filter(listed, lambda p: F.col("day").between(p.period_start, p.period_end))
    merged = (days.select("course_id", "attempts", "durations", F.inline(covering))
              .groupBy("course_id", "period_start", "period_end")
              .agg(F.sum("attempts").alias("attempts"), F.kll_merge_agg_bigint("durations", SKETCH_SIZE).alias("durations")))
    return merged.select("course_id", "period_start", "period_end", "attempts",
                         F.kll_sketch_get_quantile_bigint("durations", F.lit(0.5)).alias("p50"),
                         F.kll_sketch_get_quantile_bigint("durations", F.lit(0.9)).alias("p90"))
