"""Learner- and course-level summaries over enrollments, grades, attempts and events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.contracts import ROLES


def enrollment_role_counts(enrollments: DataFrame) -> DataFrame:
    """Distinct students, teachers and users with any other (or no) role, per course."""
    role = F.col("role")
    other = ~F.coalesce(role.isin(*ROLES), F.lit(False))
    return enrollments.groupBy("course_id").agg(
        F.count_distinct(F.when(role == F.lit("student"), F.col("user_uuid"))).alias("students"),
        F.count_distinct(F.when(role == F.lit("teacher"), F.col("user_uuid"))).alias("teachers"),
        F.count_distinct(F.when(other, F.col("user_uuid"))).alias("other_roles"))


def multi_course_learners(enrollments: DataFrame) -> DataFrame:
    """Users enrolled in at least two distinct courses, with the sorted course ids."""
    pairs = enrollments.select("user_uuid", "course_id").distinct()
    return (pairs.groupBy("user_uuid")
            .agg(F.count(F.lit(1)).alias("courses"),
                 F.array_sort(F.collect_list("course_id")).alias("course_ids"))
            .where(F.col("courses") >= 2))


def _students(enrollments: DataFrame) -> DataFrame:
    return (enrollments.where(F.col("role") == F.lit("student"))
            .select("user_uuid", "course_id").distinct())


def grade_item_coverage(grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Share of a course's students holding a grade, per course and graded assessment."""
    students = _students(enrollments)
    items = grades.select("course_id", "assessment_id").distinct()
    graded = (grades.select("course_id", "assessment_id", "user_uuid").distinct()
              .join(students, ["user_uuid", "course_id"], "left_semi")
              .groupBy("course_id", "assessment_id").agg(F.count(F.lit(1)).alias("graded")))
    roster = students.groupBy("course_id").agg(F.count(F.lit(1)).alias("students"))
    joined = (items.join(graded, ["course_id", "assessment_id"], "left")
              .join(roster, "course_id", "left"))
    return joined.select(
        "course_id", "assessment_id",
        F.coalesce("graded", F.lit(0)).cast("bigint").alias("graded"),
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
        F.when(F.col("students") > 0, F.coalesce("graded", F.lit(0)) / F.col("students"))
        .alias("coverage"))


_PROFILE_COUNTS = ("grades", "quiz_attempts", "loads", "submissions", "problem_attempts",
                   "correct_attempts")


def learner_course_profile(enrollments: DataFrame, grades: DataFrame, quiz_attempts: DataFrame,
                           loads: DataFrame, submissions: DataFrame,
                           attempts: DataFrame) -> DataFrame:
    """One activity profile per enrolled student and course.

    Every source is pre-aggregated per (user_uuid, course_id) on its own, the
    partial results are stacked and summed in one shuffle, and the students
    are joined to that single summary.
    """
    keys = ["user_uuid", "course_id"]

    def part(df: DataFrame, **aggs) -> DataFrame:
        named = df.groupBy(*keys).agg(*[a.alias(n) for n, a in aggs.items()])
        for c in (*_PROFILE_COUNTS, "grade_sum", "graded", "first_ms", "last_ms"):
            if c not in aggs:
                named = named.withColumn(c, F.lit(None).cast(
                    "double" if c == "grade_sum" else "bigint"))
        return named

    one = F.count(F.lit(1))
    parts = [
        part(grades, grades=one, graded=F.count("grade_percentage"),
             grade_sum=F.sum("grade_percentage")),
        part(quiz_attempts, quiz_attempts=one),
        part(loads, loads=one, first_ms=F.min("timestamp"), last_ms=F.max("timestamp")),
        part(submissions, submissions=one, first_ms=F.min("timestamp"),
             last_ms=F.max("timestamp")),
        part(attempts, problem_attempts=one,
             correct_attempts=F.count_if(F.coalesce(F.col("correct"), F.lit(False))),
             first_ms=F.min("timestamp"), last_ms=F.max("timestamp")),
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    summary = stacked.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in _PROFILE_COUNTS], F.sum("grade_sum").alias("grade_sum"),
        F.sum("graded").alias("graded"),
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    joined = _students(enrollments).join(summary, keys, "left")
    return joined.select(
        *keys,
        F.coalesce("grades", F.lit(0)).cast("bigint").alias("grades"),
        F.try_divide(F.col("grade_sum"), F.col("graded")).alias("mean_grade"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in _PROFILE_COUNTS[1:]],
        "first_ms", "last_ms")
