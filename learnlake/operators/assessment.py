"""Analyses of grades, quiz attempts and multiple-choice responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EQUAL_TOLERANCE = 0.01


def grades_with_names(grades: DataFrame, assessments: DataFrame) -> DataFrame:
    """Grades joined to the assessment whose id equals their assessment_id."""
    return grades.join(assessments.select(F.col("id").alias("assessment_id"), "name"),
                       "assessment_id")


def course_quiz_summary(named_grades: DataFrame) -> DataFrame:
    """Grade rows per course and assessment name."""
    return (named_grades.groupBy("course_id", "name")
            .agg(F.count(F.lit(1)).alias("grade_count")))


def quiz_summary(named_grades: DataFrame) -> DataFrame:
    """Grade rows per assessment name over all courses."""
    return named_grades.groupBy("name").agg(F.count(F.lit(1)).alias("grade_count"))


def attempt_score_stats(attempts: DataFrame) -> DataFrame:
    """Per course and assessment: attempt counts and statistics of the percentages.

    The median is the lower middle value (``percentile_disc(0.5)``).
    """
    pct = F.col("grade_percentage")
    return attempts.groupBy("course_id", "assessment_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(pct).alias("scored"),
        F.count_distinct("user_uuid").alias("learners"),
        F.avg(pct).alias("mean_pct"), F.min(pct).alias("min_pct"), F.max(pct).alias("max_pct"),
        F.stddev_samp(pct).alias("stddev_pct"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY grade_percentage)")
        .alias("median_pct"))


def gradebook_vs_best_attempt(grades: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each learner's gradebook grade against their best attempt on the same assessment and course."""
    keys = ["user_uuid", "course_id", "assessment_id"]
    graded = grades.groupBy(*keys).agg(F.max("grade_percentage").alias("grade"))
    tried = attempts.groupBy(*keys).agg(F.max("grade_percentage").alias("best_attempt"),
                                        F.count(F.lit(1)).alias("attempts"))
    both = graded.join(tried, keys, "full")
    status = (F.when(F.col("grade").isNull(), F.lit("attempts_only"))
              .when(F.col("best_attempt").isNull(), F.lit("grade_only"))
              .when(F.abs(F.col("grade") - F.col("best_attempt")) <= EQUAL_TOLERANCE,
                    F.lit("equal"))
              .otherwise(F.lit("differs")))
    return both.select(*keys, "grade", "best_attempt",
                       F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                       status.alias("status"))


def attempt_seconds(attempts: DataFrame) -> DataFrame:
    """Attempts with ``seconds`` = time_finished - time_started (null when negative or unknown)."""
    seconds = F.col("time_finished") - F.col("time_started")
    return attempts.withColumn("seconds", F.when(seconds >= 0, seconds))


def attempt_durations(attempts: DataFrame) -> DataFrame:
    """Per assessment: valid attempts, skipped ones and duration statistics in seconds."""
    timed = attempt_seconds(attempts)
    s = F.col("seconds")
    return timed.groupBy("assessment_id").agg(
        F.count(s).alias("attempts"), F.count_if(s.isNull()).alias("skipped"),
        F.avg(s).alias("mean_seconds"), F.min(s).alias("min_seconds"),
        F.max(s).alias("max_seconds"))


def attempt_gaps(attempts: DataFrame) -> DataFrame:
    """Time and score change between a learner's consecutive attempts at one assessment."""
    order = (Window.partitionBy("user_uuid", "course_id", "assessment_id")
             .orderBy("time_started", "id"))
    stepped = (attempts.withColumn("previous_id", F.lag("id").over(order))
               .withColumn("_prev_finish", F.lag("time_finished").over(order))
               .withColumn("_prev_pct", F.lag("grade_percentage").over(order)))
    return stepped.where(F.col("previous_id").isNotNull()).select(
        "id", "previous_id",
        (F.col("time_started") - F.col("_prev_finish")).alias("gap_seconds"),
        (F.col("grade_percentage") - F.col("_prev_pct")).alias("pct_change"))


def attempt_percentile_rank(attempts: DataFrame) -> DataFrame:
    """Each learner's best attempt ranked within course and assessment (ties share a rank)."""
    best = (attempts.where(F.col("grade_percentage").isNotNull())
            .groupBy("course_id", "assessment_id", "user_uuid")
            .agg(F.max("grade_percentage").alias("best_pct")))
    # Learners are counted per distinct score, so that no task ranks a whole large course.
    group = ["course_id", "assessment_id"]
    scores = best.groupBy(*group, "best_pct").agg(F.count(F.lit(1)).alias("_tied"))
    better = (Window.partitionBy(*group).orderBy(F.desc("best_pct"))
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (scores.withColumn("_better", F.coalesce(F.sum("_tied").over(better), F.lit(0)))
             .withColumn("_others", F.sum("_tied").over(Window.partitionBy(*group)) - 1))
    keys = [*group, "best_pct"]
    ranks = ranks.select(*[F.col(c).alias(f"_{c}") for c in keys], "_better", "_others")
    return best.join(ranks, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]).select(
        *best.columns, (F.col("_better") + 1).cast("bigint").alias("rank"),
        F.coalesce(F.try_divide("_better", "_others"), F.lit(0.0)).alias("percent_rank"))


def choice_frequencies(responses: DataFrame, choices: DataFrame) -> DataFrame:
    """Selections per answer choice, its share of the question's selections and its grade."""
    counts = (responses.groupBy("question_id", "answer_id")
              .agg(F.count(F.lit(1)).alias("selections")))
    per_question = Window.partitionBy("question_id")
    grades = choices.select(F.col("id").alias("answer_id"), "grade")
    return (counts.withColumn("share", F.col("selections")
                              / F.sum("selections").over(per_question))
            .join(grades, "answer_id", "left")
            .select("question_id", "answer_id", "selections", "share", "grade"))


def top_distractors(frequencies: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most selected zero-credit choices of each question."""
    order = Window.partitionBy("question_id").orderBy(F.desc("selections"), "answer_id")
    return (frequencies.where(F.col("grade") == 0)
            .withColumn("rank", F.row_number().over(order).cast("bigint"))
            .where(F.col("rank") <= top)
            .select("question_id", "rank", "answer_id", "selections"))


def question_credit(responses: DataFrame, choices: DataFrame) -> DataFrame:
    """Credit per (attempt_id, question_id): sum of the selected choices' grades, capped at 1.

    Choices without a grade add nothing; the credit is null when none has a grade.
    """
    grades = choices.select(F.col("id").alias("answer_id"), "grade")
    return (responses.join(grades, "answer_id")
            .groupBy("attempt_id", "question_id")
            .agg(F.sum("grade").alias("_sum"))
            .select("attempt_id", "question_id",
                    F.when(F.col("_sum") > 1, F.lit(1.0)).otherwise(F.col("_sum")).alias("credit")))


def question_difficulty(credit: DataFrame) -> DataFrame:
    """Share of answered attempts with full credit, and mean credit, per question."""
    return (credit.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("answered"),
        F.count_if(F.col("credit") >= 1).alias("full_credit"),
        F.avg("credit").alias("mean_credit"))
        .withColumn("p_value", F.col("full_credit") / F.col("answered"))
        .select("question_id", "answered", "full_credit", "p_value", "mean_credit"))


def item_discrimination(credit: DataFrame, attempts: DataFrame) -> DataFrame:
    """Point-biserial correlation of full credit with the attempt percentage, per question."""
    pct = attempts.select(F.col("id").alias("attempt_id"), "grade_percentage")
    pairs = (credit.join(pct, "attempt_id").where(F.col("grade_percentage").isNotNull())
             .select("question_id", F.when(F.col("credit") >= 1, 1.0).otherwise(0.0).alias("full"),
                     "grade_percentage"))
    stats = pairs.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_pop("full", "grade_percentage").alias("_cov"),
        F.var_pop("full").alias("_vf"), F.var_pop("grade_percentage").alias("_vp"))
    defined = (F.col("pairs") >= 3) & (F.col("_vf") > 0) & (F.col("_vp") > 0)
    r = F.try_divide("_cov", F.sqrt(F.col("_vf") * F.col("_vp")))
    return stats.select("question_id", "pairs", F.when(defined, r).alias("r"))


def quiz_reliability(attempts: DataFrame, responses: DataFrame, choices: DataFrame) -> DataFrame:
    """Cronbach's alpha per assessment over all attempts with a response.

    An unanswered question counts as no credit, so each question's variance follows
    from the sums over its answered attempts and the number of all attempts.
    """
    credit = (question_credit(responses, choices)
              .join(attempts.select(F.col("id").alias("attempt_id"), "assessment_id"), "attempt_id")
              .withColumn("credit", F.coalesce("credit", F.lit(0.0))))
    totals = (credit.groupBy("assessment_id", "attempt_id").agg(F.sum("credit").alias("total"))
              .groupBy("assessment_id").agg(F.count(F.lit(1)).alias("attempts"),
                                            F.var_samp("total").alias("_total_var"),
                                            (F.max("total") - F.min("total")).alias("_spread")))
    n = F.col("attempts")
    squares = F.col("_sq") - F.col("_sum") * F.col("_sum") / n
    items = (credit.groupBy("assessment_id", "question_id")
             .agg(F.sum("credit").alias("_sum"), F.sum(F.col("credit") * F.col("credit")).alias("_sq"))
             .join(totals, "assessment_id").groupBy("assessment_id")
             .agg(F.count(F.lit(1)).alias("items"),
                  F.sum(F.try_divide(squares, n - 1)).alias("_item_vars")))
    k = F.col("items")
    alpha = F.try_divide(k, k - 1) * (1 - F.try_divide("_item_vars", "_total_var"))
    defined = (k >= 2) & (n >= 2) & (F.col("_spread") > 1e-12)
    return totals.join(items, "assessment_id").select(
        "assessment_id", "attempts", "items", F.when(defined, alpha).alias("alpha"))


def grade_distribution(grades: DataFrame, assessments: DataFrame, width: int = 10) -> DataFrame:
    """Grades per course, assessment and bin of ``width`` points, with their share.

    Bins from 0 to 100 are always listed, empty ones too; a grade of exactly 100
    belongs to the last of them. Grades outside have bins of their own. Grades that are
    no finite number share a bin without a start.
    """
    keys = ["course_id", "assessment_id"]
    grade = F.col("grade_percentage")
    # NaN counts as greater than any number; 2**53 is the last up to which doubles hold every whole number.
    bin_start = F.when(grade == 100, 100 - width).when(F.abs(grade) < 2**53, F.floor(grade / width) * width)
    counts = grades.groupBy(*keys, bin_start.cast("bigint").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("grades"))
    listed = counts.select(*keys).distinct().select(
        *keys, F.explode(F.array(*[F.lit(b).cast("bigint") for b in range(0, 100, width)])).alias("bin_start"),
        F.lit(0).cast("bigint").alias("grades"))
    bins = counts.unionByName(listed).groupBy(*keys, "bin_start").agg(F.sum("grades").alias("grades"))
    return (bins.withColumn("share", F.col("grades") / F.sum("grades").over(Window.partitionBy(*keys)))
            .join(assessments.select(F.col("id").alias("assessment_id"), "name"), "assessment_id")
            .select(*keys, "name", "bin_start", "grades", "share"))
