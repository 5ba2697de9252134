"""Analyses across several published academic years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.sources import dataset


def multi_year_grades(spark: SparkSession, published_root: str, years: list[str]) -> DataFrame:
    """Grades of several years with the name of their own year's assessment.

    Ids restart with each compile, so the join key includes the academic year:
    an assessment id never matches an assessment of another year. Only the
    requested years' folders are read.
    """
    grades = dataset.read_years(spark, published_root, years, "grades")
    names = dataset.read_years(spark, published_root, years, "assessments").select(
        "academic_year", F.col("id").alias("assessment_id"), "name")
    return grades.join(names, ["academic_year", "assessment_id"]).select(
        "academic_year", "assessment_id", "name", "user_uuid", "course_id",
        "grade_percentage", "time_submitted")
