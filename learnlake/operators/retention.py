"""How long students stay active in a course, with those still active at its end taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.functions.columns import MS_PER_DAY


def dropout_curves(enrollments: DataFrame, events: DataFrame, idle_days: int = 28) -> DataFrame:
    """Kaplan-Meier estimate of staying active, per course and week.

    A student's week is the number of full weeks from the first to the last event in
    the course. Who had no event in the last ``idle_days`` of the course dropped out then; the
    others are censored: they stayed that long at least. Students without events don't count.
    """
    timed = events.where(F.col("timestamp").isNotNull())
    spans = timed.groupBy("course_id", "user_uuid").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    ends = spans.groupBy("course_id").agg(F.max("last").alias("end"))
    students = enrollments.where(F.col("role") == "student").select("course_id", "user_uuid")
    left = F.col("end") - F.col("last") > idle_days * MS_PER_DAY
    weeks = (spans.join(students, ["course_id", "user_uuid"], "left_semi").join(ends, "course_id")
             .groupBy("course_id", F.floor((F.col("last") - F.col("first")) / (7 * MS_PER_DAY)).alias("week"))
             .agg(F.count_if(left).alias("dropouts"), F.count_if(~left).alias("censored")))
    # One row per course and week from here on.
    by_week = Window.partitionBy("course_id").orderBy("week")
    staying = by_week.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    kept = weeks.withColumn("at_risk", F.sum(F.col("dropouts") + F.col("censored")).over(staying))
    survival = F.product(1 - F.col("dropouts") / F.col("at_risk")).over(
        by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return kept.select("course_id", "week", "at_risk", "dropouts", "censored", survival.alias("survival"))
