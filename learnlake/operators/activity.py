"""Analyses of learner events: loads, activity, sessions, funnels and dump quality.

Inputs are the published event tables (already restricted to enrolled
learners) unless stated otherwise. Aggregations combine partially on each
task before shuffling, so a very busy course or page never arrives whole at
one task; windows only run over already-aggregated rows or bounded buckets.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlake.functions.columns import MS_PER_DAY, utc_day, utc_week_start
from learnlake.operators.sessions import assign_sessions, sessions

ROLLUP_UNKNOWN = "(unknown)"


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("timestamp").isNotNull())


def all_events(loads: DataFrame, submissions: DataFrame, attempts: DataFrame) -> DataFrame:
    """The three published event tables as (user_uuid, course_id, timestamp, content_id, kind)."""
    cols = ["user_uuid", "course_id", "timestamp", "content_id"]
    return (loads.select(*cols, F.lit("load").alias("kind"))
            .unionByName(submissions.select(*cols, F.lit("submit").alias("kind")))
            .unionByName(attempts.select(*cols, F.lit("attempt").alias("kind"))))


def daily_content_loads(loads: DataFrame) -> DataFrame:
    """Loads and distinct learners per course, page and UTC day."""
    return (_timed(loads).groupBy("course_id", "content_id", utc_day("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("loads"),
                 F.count_distinct("user_uuid").alias("learners")))


def weekly_active_learners(events: DataFrame) -> DataFrame:
    """Distinct learners and events per course and ISO week (Monday start, UTC)."""
    return (_timed(events)
            .groupBy("course_id", utc_week_start("timestamp").alias("week_start"))
            .agg(F.count_distinct("user_uuid").alias("learners"),
                 F.count(F.lit(1)).alias("events")))


def learner_sessions(events: DataFrame) -> DataFrame:
    """Sessions per learner and course (30-minute gap): start, end, events, pages."""
    return sessions(events, ["user_uuid", "course_id"])


def time_on_task(session_rows: DataFrame) -> DataFrame:
    """Sessions and minutes per learner, course and UTC day of the session start."""
    return (session_rows.groupBy("user_uuid", "course_id", utc_day("start_ms").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 (F.sum(F.col("end_ms") - F.col("start_ms")) / F.lit(60000.0)).alias("minutes")))


def impression_funnel(loads: DataFrame, submissions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per impression: loads, submissions, problem attempts, correct attempts and how far it got."""
    keys = ["impression_id", "user_uuid", "course_id"]
    tall = (loads.select(*keys, F.lit(1).alias("l"), F.lit(0).alias("s"), F.lit(0).alias("a"),
                         F.lit(0).alias("c"))
            .unionByName(submissions.select(*keys, F.lit(0).alias("l"), F.lit(1).alias("s"),
                                            F.lit(0).alias("a"), F.lit(0).alias("c")))
            .unionByName(attempts.select(*keys, F.lit(0).alias("l"), F.lit(0).alias("s"),
                                         F.lit(1).alias("a"),
                                         F.when(F.col("correct"), 1).otherwise(0).alias("c"))))
    counted = tall.groupBy(*keys).agg(
        F.sum("l").cast("bigint").alias("loads"), F.sum("s").cast("bigint").alias("submissions"),
        F.sum("a").cast("bigint").alias("problem_attempts"),
        F.sum("c").cast("bigint").alias("correct"))
    reached = (F.when(F.col("problem_attempts") > 0, F.lit("attempt"))
               .when(F.col("submissions") > 0, F.lit("submit")).otherwise(F.lit("load")))
    return counted.withColumn("reached", reached)


def page_transitions(loads: DataFrame) -> DataFrame:
    """Moves from one page to a different page within a load-only session, per course."""
    marked = assign_sessions(_timed(loads).select("user_uuid", "course_id", "timestamp",
                                                  "content_id"),
                             ["user_uuid", "course_id"], item="content_id")
    moves = marked.where(F.col("prev_item").isNotNull()
                         & (F.col("prev_item") != F.col("content_id")))
    return (moves.groupBy("course_id", F.col("prev_item").alias("from_content_id"),
                          F.col("content_id").alias("to_content_id"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def outline_activity_rollup(loads: DataFrame, outline: DataFrame) -> DataFrame:
    """Loads rolled up by course, section and activity, with subtotals and a grand total.

    A page listed under several sections counts in each; unknown pages are
    grouped under '(unknown)'.
    """
    pages = outline.select("content_id", "section", "activity_name").distinct()
    # Counted per course and page first, so that sections and subtotals multiply few rows.
    counted = loads.groupBy("course_id", "content_id").agg(F.count(F.lit(1)).alias("loads"))
    placed = (counted.join(pages, "content_id", "left")
              .select("course_id", "loads",
                      F.coalesce("section", F.lit(ROLLUP_UNKNOWN)).alias("section"),
                      F.coalesce("activity_name", F.lit(ROLLUP_UNKNOWN)).alias("activity_name")))
    rolled = placed.rollup("course_id", "section", "activity_name").agg(
        F.sum("loads").alias("loads"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("activity")).when(F.col("_gid") == 1, F.lit("section"))
             .when(F.col("_gid") == 3, F.lit("course")).otherwise(F.lit("all")))
    return rolled.select("course_id", "section", "activity_name", level.alias("level"), "loads")


def cumulative_course_loads(loads: DataFrame) -> DataFrame:
    """Loads per course and UTC day with the running total up to that day.

    The running sum is a window over the per-day counts (one row per course
    and day), never over the raw loads.
    """
    daily = (_timed(loads).groupBy("course_id", utc_day("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("loads")))
    running = (Window.partitionBy("course_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative", F.sum("loads").over(running))


def problem_success(attempts: DataFrame) -> DataFrame:
    """Per problem: attempts, learners, first-try correctness and share of learners who solved it."""
    correct = F.coalesce(F.col("correct"), F.lit(False))
    first = F.col("attempt") == 1
    return (attempts.groupBy("pset_problem_content_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("user_uuid").alias("learners"),
        F.try_divide(F.count_if(first & correct), F.count_if(first)).alias("first_try_rate"),
        F.count_distinct(F.when(correct, F.col("user_uuid"))).alias("_solvers"))
        .withColumn("solved_rate", F.col("_solvers") / F.col("learners"))
        .drop("_solvers"))


def attempts_to_first_correct(attempts: DataFrame) -> DataFrame:
    """Per learner, course and problem: attempts up to the first correct one, total, solved.

    Rows are ordered by (timestamp, attempt). Identical events are first
    collapsed into counted rows, so the per-learner window sees one row per
    distinct (timestamp, attempt) however often an event repeats; among rows
    with the same (timestamp, attempt) a correct one is taken first.
    """
    keys = ["user_uuid", "course_id", "pset_problem_content_id"]
    steps = (_timed(attempts).groupBy(*keys, "timestamp", "attempt")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.coalesce(F.col("correct"), F.lit(False))).alias("n_correct")))
    before = (Window.partitionBy(*keys).orderBy("timestamp", "attempt")
              .rowsBetween(Window.unboundedPreceding, -1))
    steps = steps.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return steps.groupBy(*keys).agg(
        F.min(F.when(F.col("n_correct") > 0, F.col("_before") + 1)).cast("bigint").alias("tries"),
        F.sum("n").cast("bigint").alias("total"),
        (F.max("n_correct") > 0).alias("solved"))


def case_foldings() -> dict[str, str]:
    """Every letter that full Unicode case folding changes, with what it becomes."""
    return {c: c.casefold() for c in map(chr, range(sys.maxunicode + 1)) if c.casefold() != c}


def fold_case(text: Column) -> Column:
    """Full Unicode case folding: letters that become several, such as the sharp s, are written out."""
    changed = case_foldings()
    single = {c: f for c, f in changed.items() if len(f) == 1}
    several = {c: f for c, f in changed.items() if len(f) > 1}
    folded = F.translate(text, "".join(single), "".join(single.values()))
    pairs = F.array(*[F.struct(F.lit(c).alias("letter"), F.lit(f).alias("written")) for c, f in several.items()])
    written_out = F.aggregate(pairs, folded, lambda done, pair: F.replace(done, pair.letter, pair.written))
    # Few texts have such letters.
    return F.when(folded.rlike("[" + "".join(several) + "]"), written_out).otherwise(folded)


def normalized_response(response: Column) -> Column:
    """Trimmed, white space collapsed to one space, case folded."""
    return fold_case(F.btrim(F.regexp_replace(response, r"(?U)\s+", " "), F.lit(" ")))


def shared_input_responses(submissions: DataFrame, min_learners: int = 3) -> DataFrame:
    """Identical normalized open-input answers given by at least ``min_learners`` learners."""
    normal = submissions.select("input_content_id", "user_uuid",
                                normalized_response(F.col("response")).alias("response_norm"))
    return (normal.where(F.col("response_norm") != F.lit(""))
            .groupBy("input_content_id", "response_norm")
            .agg(F.count_distinct("user_uuid").alias("learners"),
                 F.count(F.lit(1)).alias("submissions"))
            .where(F.col("learners") >= min_learners))


def event_arrival_audit(raw_events: dict[str, DataFrame]) -> DataFrame:
    """Per kind and dump file: events, repeated events, late arrivals and missing times.

    A repeat is a row equal to another row of the same dump in every column
    but ``dump_file`` (nulls equal). An event is late when its UTC date is more
    than one day before the date in the dump file's name.
    """
    parts = []
    for kind, df in raw_events.items():
        body = F.struct(*[F.col(c) for c in df.columns if c != "dump_file"])
        dump_date = F.try_to_date(F.regexp_extract(F.col("dump_file"),
                                               r"(\d{4}-\d{2}-\d{2})[^/]*$", 1), "yyyy-MM-dd")
        late = utc_day("timestamp") < F.date_sub(dump_date, 1)
        parts.append(df.groupBy("dump_file").agg(
            F.count(F.lit(1)).alias("events"),
            (F.count(F.lit(1)) - F.count_distinct(body)).alias("repeats"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
            F.count_if(F.col("timestamp").isNull()).alias("no_time"))
            .select(F.lit(kind).alias("kind"), "dump_file", "events", "repeats", "late",
                    "no_time"))
    return reduce(DataFrame.unionByName, parts)


def dropped_event_report(raw_events: dict[str, DataFrame], enrolled_pairs: DataFrame,
                         user_uuids: DataFrame) -> DataFrame:
    """Raw events left out of the published tables, counted by kind, course and reason.

    Reasons, in order: 'unknown_user' (no published user has the UUID),
    'null_course', 'not_enrolled_here'.
    """
    known = user_uuids.select(F.col("uuid").alias("user_uuid")).distinct() \
        .withColumn("_known", F.lit(True))
    parts = []
    for kind, df in raw_events.items():
        dropped = (df.select("user_uuid", "course_id")
                   .join(enrolled_pairs, ["user_uuid", "course_id"], "left_anti")
                   .join(known, "user_uuid", "left"))
        reason = (F.when(F.col("_known").isNull(), F.lit("unknown_user"))
                  .when(F.col("course_id").isNull(), F.lit("null_course"))
                  .otherwise(F.lit("not_enrolled_here")))
        parts.append(dropped.groupBy("course_id", reason.alias("reason"))
                     .agg(F.count(F.lit(1)).alias("events"))
                     .select(F.lit(kind).alias("kind"), "course_id", "reason", "events"))
    return reduce(DataFrame.unionByName, parts)


def inactive_students(loads: DataFrame, enrollments: DataFrame, idle_days: int = 28) -> DataFrame:
    """Students with no load in the ``idle_days`` before their course's latest load."""
    timed = _timed(loads)
    ends = timed.groupBy("course_id").agg(F.max("timestamp").alias("_end"))
    students = (enrollments.where(F.col("role") == F.lit("student"))
                .select("course_id", "user_uuid").distinct())
    last = timed.groupBy("course_id", "user_uuid").agg(F.max("timestamp").alias("last_ms"))
    joined = (students.join(ends, "course_id").join(last, ["course_id", "user_uuid"], "left"))
    idle = joined.where(F.col("last_ms").isNull()
                        | (F.col("last_ms") < F.col("_end") - F.lit(idle_days * MS_PER_DAY)))
    return idle.select("course_id", "user_uuid", "last_ms",
                       F.floor((F.col("_end") - F.col("last_ms")) / F.lit(MS_PER_DAY))
                       .cast("bigint").alias("days_idle"))


def course_content_engagement(outline: DataFrame, loads: DataFrame, submissions: DataFrame,
                              attempts: DataFrame) -> DataFrame:
    """Pages, events by kind and learners per section and activity of the course outline.

    Activities without any event are listed too. Events are counted per page and
    learner before they meet the outline, so a busy page moves few rows.
    """
    kinds = {"loads": loads, "submissions": submissions, "attempts": attempts}
    events = reduce(DataFrame.unionByName, [
        df.select("content_id", "user_uuid", F.lit(kind).alias("kind")) for kind, df in kinds.items()])
    counts = (events.where(F.col("content_id").isNotNull()).groupBy("content_id", "user_uuid")
              .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]))
    pages = outline.select("section", "activity_name", "content_id").distinct()
    return (pages.join(counts, "content_id", "left").groupBy("section", "activity_name")
            .agg(F.count_distinct("content_id").alias("pages"),
                 *[F.coalesce(F.sum(kind), F.lit(0)).cast("bigint").alias(kind) for kind in kinds],
                 F.count_distinct("user_uuid").alias("learners")))
