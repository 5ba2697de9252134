"""Quiz attempts of different learners whose answers agree suspiciously, wrong ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WRONG = 3
MIN_SIMILARITY = 0.8
# Attempts meet when all ROWS minimum hashes of one of the BANDS agree. At a similarity of 0.8 a pair
# is missed with probability (1 - 0.8**3)**8, or 0.3%.
BANDS, ROWS = 8, 3


def answer_sets(responses: DataFrame, choices: DataFrame) -> DataFrame:
    """(attempt_id, answers, wrong): the distinct answers of each attempt and those worth nothing."""
    worthless = choices.where(F.col("grade") == 0).select(F.col("id").alias("answer_id"), F.lit(True).alias("is_wrong"))
    answer = F.struct("question_number", "answer_id")
    return (responses.select("attempt_id", "question_number", "answer_id").join(worthless, "answer_id", "left")
            .groupBy("attempt_id").agg(F.collect_set(answer).alias("answers"),
                                       F.collect_set(F.when(F.col("is_wrong"), answer)).alias("wrong")))


def copied_answers(attempts: DataFrame, responses: DataFrame, choices: DataFrame) -> DataFrame:
    """Pairs of attempts at one assessment in one course that share wrong answers and most others.

    ``attempts`` are the numbered quiz attempts with their ``lms_attempt_id``: rows of one
    exported attempt never pair. Only attempts with ``MIN_WRONG`` wrong answers can pair, and of
    these only such are compared that meet in a bucket of an index over minimum hashes.
    Every returned pair is checked exactly.
    """
    suspects = (answer_sets(responses, choices).where(F.size("wrong") >= MIN_WRONG)
                .join(attempts.select(F.col("id").alias("attempt_id"), "course_id", "assessment_id", "user_uuid", "lms_attempt_id"),
                      "attempt_id"))

    def smallest(seed: int):
        return F.array_min(F.transform("answers", lambda a: F.xxhash64(a, F.lit(seed))))

    buckets = F.array(*[F.xxhash64(F.lit(band), *[smallest(band * ROWS + row) for row in range(ROWS)]) for band in range(BANDS)])
    placed = suspects.withColumn("bucket", F.explode(F.array_distinct(buckets)))
    a, b = placed.alias("a"), placed.alias("b")
    same = ["course_id", "assessment_id", "bucket"]
    met = a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in same]).where(
        (F.col("a.attempt_id") < F.col("b.attempt_id")) & (F.col("a.user_uuid") != F.col("b.user_uuid"))
        & (F.col("a.lms_attempt_id") != F.col("b.lms_attempt_id")))
    shared = F.size(F.array_intersect("a.answers", "b.answers")).cast("bigint")
    return (met.select(F.col("a.course_id").alias("course_id"), F.col("a.assessment_id").alias("assessment_id"),
                       F.col("a.attempt_id").alias("attempt_a"), F.col("b.attempt_id").alias("attempt_b"), shared.alias("shared"),
                       F.size(F.array_intersect("a.wrong", "b.wrong")).cast("bigint").alias("shared_wrong"), "a.answers", "b.answers")
            .toDF("course_id", "assessment_id", "attempt_a", "attempt_b", "shared", "shared_wrong", "of_a", "of_b")
            .withColumn("similarity", F.col("shared") / (F.size("of_a") + F.size("of_b") - F.col("shared")))
            .where((F.col("shared_wrong") >= MIN_WRONG) & (F.col("similarity") >= MIN_SIMILARITY))
            .drop("of_a", "of_b").distinct())
