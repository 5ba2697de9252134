"""Analyses that relate what learners do over time to how well they solve problems."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlake.functions.columns import MS_PER_DAY

PRACTICE_DAYS = 7


def learner_timeline(tables: dict[str, DataFrame]) -> DataFrame:
    """Every dated row of the published tables as (learner, course, time, kind, item, value).

    Quiz attempts give a start and a finish. Times are epoch milliseconds; rows
    without a time are left out.
    """
    nothing = F.lit(None).cast("double")
    names = tables["assessments"].select(F.col("id").alias("assessment_id"), "name")
    quizzes = tables["quiz_attempts"].join(names, "assessment_id")
    grades = tables["grades"].join(names, "assessment_id")

    def rows(table: DataFrame, kind: str, time_ms: Column, item: str, value: Column) -> DataFrame:
        return table.select("user_uuid", "course_id", time_ms.alias("time_ms"),
                            F.lit(kind).alias("kind"), F.col(item).alias("item"),
                            value.cast("double").alias("value"))

    at, percentage = F.col("timestamp"), F.col("grade_percentage")
    parts = [
        rows(tables["content_loads"], "load", at, "content_id", nothing),
        rows(tables["ib_input_submissions"], "submission", at, "input_content_id", nothing),
        rows(tables["ib_pset_problem_attempts"], "problem", at, "pset_problem_content_id",
             F.col("correct").cast("int")),
        rows(quizzes, "quiz_start", F.col("time_started") * 1000, "name", nothing),
        rows(quizzes, "quiz_finish", F.col("time_finished") * 1000, "name", percentage),
        rows(grades, "grade", F.col("time_submitted") * 1000, "name", percentage),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("time_ms").isNotNull())


def variant_comparison(loads: DataFrame, problems: DataFrame) -> DataFrame:
    """First-try success on each variant of a page against the page's other variants.

    ``z`` is the two-proportion z statistic; it is null when either side has no
    tries or when all tries ended alike.
    """
    key = ["content_id", "variant"]
    first_try = (F.col("attempt") == 1) & F.col("correct").isNotNull()
    seen = (loads.select(*key, "user_uuid", F.lit(1).alias("load"), F.lit(0).alias("tried"),
                         F.lit(0).alias("solved"))
            .unionByName(problems.select(
                *key, "user_uuid", F.lit(0).alias("load"),
                F.when(first_try, 1).otherwise(0).alias("tried"),
                F.when(first_try & F.col("correct"), 1).otherwise(0).alias("solved")))
            .where(F.col("content_id").isNotNull() & F.col("variant").isNotNull()))
    variants = seen.groupBy(*key).agg(
        F.sum("load").alias("loads"), F.count_distinct("user_uuid").alias("learners"),
        F.sum("tried").alias("tries"), F.sum("solved").alias("solved"))
    pages = variants.groupBy("content_id").agg(F.sum("tries").alias("page_tries"),
                                               F.sum("solved").alias("page_solved"))
    n, m = F.col("tries"), F.col("page_tries") - F.col("tries")
    share = F.try_divide("page_solved", "page_tries")
    spread = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), m)))
    return (variants.join(pages, "content_id")
            .withColumn("rate", F.try_divide("solved", "tries"))
            .withColumn("rest_rate", F.try_divide(F.col("page_solved") - F.col("solved"), m))
            .withColumn("difference", F.col("rate") - F.col("rest_rate"))
            .select(*key, "loads", "learners", "tries", "rate", "rest_rate", "difference",
                    F.try_divide(F.col("difference"), spread).alias("z")))


def practice_before_quiz(attempts: DataFrame, loads: DataFrame, submissions: DataFrame,
                         problems: DataFrame) -> DataFrame:
    """What each quiz attempt's learner did in the course in the week before the attempt.

    An attempt puts two marks on its learner's time axis, at its start and a week
    earlier; the activity in between is the difference of the running totals there.
    Totals run within a day and over day sums, so no pairs of events and attempts
    arise and a busy learner's events are spread by day.
    """
    learner = ["user_uuid", "course_id"]
    counts = ["loads", "submissions", "problem_attempts", "correct"]

    def events(table: DataFrame, **ones: Column) -> DataFrame:
        return table.where(F.col("timestamp").isNotNull()).select(
            *learner, "timestamp", *[ones.get(c, F.lit(0)).cast("long").alias(c) for c in counts])

    one = F.lit(1)
    activity = (events(loads, loads=one).unionByName(events(submissions, submissions=one))
                .unionByName(events(problems, problem_attempts=one,
                                    correct=F.when(F.col("correct"), 1).otherwise(0))))
    start = F.col("time_started") * 1000
    marks = attempts.where(F.col("time_started").isNotNull()).select(
        *learner, F.struct(F.col("id").alias("attempt_id"), "assessment_id", "course_id",
                           "grade_percentage").alias("quiz"),
        F.inline(F.array(F.struct(start.alias("timestamp"), F.lit(1).alias("sign")),
                         F.struct((start - PRACTICE_DAYS * MS_PER_DAY).alias("timestamp"),
                                  F.lit(-1).alias("sign")))))
    axis = (activity.unionByName(marks, allowMissingColumns=True)
            .withColumn("day", F.floor(F.col("timestamp") / MS_PER_DAY)))
    earlier_today = (Window.partitionBy(*learner, "day").orderBy("timestamp")
                     .rangeBetween(Window.unboundedPreceding, -1))
    earlier_days = (Window.partitionBy(*learner).orderBy("day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    today = (axis.select(*learner, "day", "quiz", "sign",
                         *[F.coalesce(F.sum(c).over(earlier_today), F.lit(0)).alias(c)
                           for c in counts])
             .where(F.col("sign").isNotNull()))
    before = (axis.groupBy(*learner, "day").agg(*[F.sum(c).alias(c) for c in counts])
              .select(*learner, "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0))
                                         .alias(f"{c}_before") for c in counts]))
    return (today.join(before, [*learner, "day"]).groupBy("quiz")
            .agg(*[F.sum(F.col("sign") * (F.col(c) + F.col(f"{c}_before"))).alias(c)
                   for c in counts])
            .select("quiz.*", *counts))


def misconception_pairs(responses: DataFrame, attempts: DataFrame,
                        choices: DataFrame) -> DataFrame:
    """Wrong choices of different questions that the same attempts selected.

    ``lift`` compares how often a pair occurs with how often it would by chance.
    Pairs form within one attempt, which holds the choices of one quiz at most.
    """
    answered = (responses.select("attempt_id", "question_id", "answer_id").distinct()
                .join(attempts.select(F.col("id").alias("attempt_id"), "assessment_id"),
                      "attempt_id"))
    sizes = answered.groupBy("assessment_id").agg(F.count_distinct("attempt_id").alias("n"))
    wrong = answered.join(choices.where(F.col("grade") == 0)
                          .select(F.col("id").alias("answer_id")), "answer_id")
    chosen = wrong.groupBy("assessment_id", "answer_id").agg(
        F.count_distinct("attempt_id").alias("attempts"))

    def side(name: str) -> DataFrame:
        return wrong.select("assessment_id", "attempt_id", F.col("answer_id").alias(f"answer_{name}"),
                            F.col("question_id").alias(f"question_{name}"))

    def totals(name: str) -> DataFrame:
        return chosen.select("assessment_id", F.col("answer_id").alias(f"answer_{name}"),
                             F.col("attempts").alias(f"attempts_{name}"))

    pairs = (side("a").join(side("b"), ["assessment_id", "attempt_id"])
             .where((F.col("answer_a") < F.col("answer_b"))
                    & (F.col("question_a") != F.col("question_b")))
             .groupBy("assessment_id", "answer_a", "answer_b")
             .agg(F.count_distinct("attempt_id").alias("together")))
    return (pairs.join(totals("a"), ["assessment_id", "answer_a"])
            .join(totals("b"), ["assessment_id", "answer_b"]).join(sizes, "assessment_id")
            .select("assessment_id", "answer_a", "answer_b", "together", "attempts_a", "attempts_b",
                    (F.col("together") * F.col("n") / (F.col("attempts_a") * F.col("attempts_b")))
                    .alias("lift")))


def learning_curves(attempts: DataFrame) -> DataFrame:
    """Share of learners right at once on the first, second and each further problem of a set.

    A learner's problems of a set are numbered by their first attempt, equal times by id.
    Attempts are reduced to one row per learner and problem before they are numbered.
    """
    learner = ["user_uuid", "course_id", "pset_content_id"]
    wrong = ~F.coalesce(F.col("correct"), F.lit(False))
    firsts = (attempts.where("timestamp is not null and pset_content_id is not null and pset_problem_content_id is not null")
              .groupBy(*learner, "pset_problem_content_id")
              .agg(F.min(F.struct("timestamp", wrong.alias("wrong"))).alias("first")))
    order = Window.partitionBy(*learner).orderBy("first.timestamp", "pset_problem_content_id")
    return (firsts.withColumn("opportunity", F.row_number().over(order).cast("bigint"))
            .groupBy("pset_content_id", "opportunity")
            .agg(F.count(F.lit(1)).alias("learners"), F.count_if(~F.col("first.wrong")).alias("right_at_once"))
            .withColumn("rate", F.col("right_at_once") / F.col("learners")))
