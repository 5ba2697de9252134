"""Quiz questions that are harder for one district's learners than for equally able ones elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def course_districts(consent: DataFrame) -> DataFrame:
    """Distinct (course_id, district); courses without a named district are left out."""
    return consent.where("district != ''").select(F.col("course_id").cast("bigint"), "district").distinct()


def question_bias(credit: DataFrame, attempts: DataFrame, districts: DataFrame) -> DataFrame:
    """Mantel-Haenszel odds ratio per question and district: below 1, the question is harder inside.

    ``credit`` holds one row per attempt and question. Attempts are compared only with those at
    the same assessment that got as many questions right. They are counted per course before
    they meet the districts, so the joins handle counts, not attempts.
    """
    right = F.coalesce(F.col("credit") >= 1, F.lit(False)).cast("bigint")
    scored = credit.select("attempt_id", "question_id", right.alias("right")).withColumn(
        "score", F.sum("right").over(Window.partitionBy("attempt_id")))
    level = ["question_id", "assessment_id", "score"]
    per_course = (scored.join(attempts.select(F.col("id").alias("attempt_id"), "assessment_id", "course_id"), "attempt_id")
                  .groupBy(*level, "course_id").agg(F.sum("right").alias("right"), F.count(F.lit(1)).alias("n")))
    everyone = (per_course.join(districts, "course_id", "left_semi")
                .groupBy(*level).agg(F.sum("right").alias("all_right"), F.sum("n").alias("all_n")))
    inside = (per_course.join(districts, "course_id")
              .groupBy(*level, "district").agg(F.sum("right").alias("a"), F.sum("n").alias("inside")))
    answered = everyone.groupBy("question_id").agg(F.sum("all_n").alias("answered"))

    b, c = F.col("inside") - F.col("a"), F.col("all_right") - F.col("a")
    d = F.col("all_n") - F.col("inside") - c
    # Levels without an attempt inside add nothing to either sum.
    sums = (inside.join(everyone, level).groupBy("question_id", "district")
            .agg(F.sum("inside").alias("inside"), F.sum(F.col("a") * d / F.col("all_n")).alias("above"),
                 F.sum(b * c / F.col("all_n")).alias("below")))
    return (sums.join(answered, "question_id").withColumn("outside", F.col("answered") - F.col("inside"))
            .where("outside > 0")
            .select("question_id", "district", "inside", "outside", F.try_divide("above", "below").alias("odds_ratio")))
