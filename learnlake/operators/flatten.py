"""Flatten nested course exports into rows.

Every function takes the *current* export documents of each course (see
``sources.exports.current_exports``), which carry ``course_id`` and
``source_path``. Where document order later decides an id or a winner, rows
carry an ``_ord`` struct of (source_path, positions...), built with
``posexplode`` so that positions come from the documents themselves and never
from physical partitioning. Structs compare field by field, so ``_ord`` sorts
rows in document order across files.

A document is one row and cannot be split across tasks; everything after the
explode is ordinary rows that later stages shuffle by their own keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.functions.columns import generated_uuid


def grade_items(gradebooks: DataFrame) -> DataFrame:
    """One row per course, user and grade item (repeated items stay repeated).

    Columns: course_id, user_id, assessment_name (null kept), grade_text
    (unchanged), time_submitted, _ord = (source_path, user position, item position).
    """
    users = gradebooks.select("course_id", "source_path",
                              F.posexplode("usergrades").alias("u_pos", "u"))
    items = users.select("course_id", "source_path", "u_pos",
                         F.col("u.userid").alias("user_id"),
                         F.posexplode("u.gradeitems").alias("i_pos", "i"))
    return items.select(
        "course_id", "user_id",
        F.col("i.itemname").alias("assessment_name"),
        F.col("i.percentageformatted").alias("grade_text"),
        F.col("i.gradedatesubmitted").alias("time_submitted"),
        F.struct("source_path", "u_pos", "i_pos").alias("_ord"))


def quizzes(gradebooks: DataFrame) -> DataFrame:
    """One row per quiz listed in a gradebook; ``course_id`` is the quiz's own field.

    Columns: quiz_id, quiz_name, max_grade, course_id, _ord = (source_path, position).
    """
    listed = gradebooks.select("source_path", F.posexplode("quizzes").alias("q_pos", "q"))
    return listed.select(
        F.col("q.id").alias("quiz_id"), F.col("q.name").alias("quiz_name"),
        F.col("q.sumgrades").alias("max_grade"), F.col("q.course").alias("course_id"),
        F.struct("source_path", "q_pos").alias("_ord"))


def _attempt_groups(gradebooks: DataFrame) -> DataFrame:
    users = gradebooks.select("course_id", "source_path",
                              F.posexplode("attempts").alias("u_pos", "u_key", "u_val"))
    return users.select("course_id", "source_path", "u_pos",
                        F.posexplode("u_val").alias("q_pos", "q_key", "q_val"))


def attempt_summaries(gradebooks: DataFrame) -> DataFrame:
    """One row per quiz attempt summary; map keys are ignored, values come from the summary.

    Columns: course_id (file), user_id, quiz_id, attempt_id, attempt_number,
    time_started, time_finished, attempt_grade (null kept),
    _ord = (source_path, user map position, quiz map position, summary position).
    """
    groups = _attempt_groups(gradebooks)
    rows = groups.select("course_id", "source_path", "u_pos", "q_pos",
                         F.posexplode("q_val.summaries").alias("s_pos", "s"))
    return rows.select(
        "course_id",
        F.col("s.userid").alias("user_id"), F.col("s.quiz").alias("quiz_id"),
        F.col("s.id").alias("attempt_id"), F.col("s.attempt").alias("attempt_number"),
        F.col("s.timestart").alias("time_started"), F.col("s.timefinish").alias("time_finished"),
        F.col("s.sumgrades").alias("attempt_grade"),
        F.struct("source_path", "u_pos", "q_pos", "s_pos").alias("_ord"))


def selected_answers(gradebooks: DataFrame) -> DataFrame:
    """One row per selected answer text of each question of each attempt.

    Unanswered questions (empty or null ``answer``) give no row; several
    selections give several rows. Ids come from the detail's ``attempt`` struct.
    Columns: course_id, user_id, quiz_id, attempt_id, attempt_number,
    question_number (the slot), answer (unchanged).
    """
    groups = _attempt_groups(gradebooks)
    details = groups.select("course_id", F.explode("q_val.details").alias("d_key", "d"))
    questions = details.select("course_id", "d.attempt", F.explode("d.questions").alias("q"))
    answers = questions.select("course_id", "attempt", F.col("q.slot").alias("question_number"),
                               F.explode("q.answer").alias("answer"))
    return answers.where(F.col("answer").isNotNull()).select(
        "course_id",
        F.col("attempt.userid").alias("user_id"), F.col("attempt.quiz").alias("quiz_id"),
        F.col("attempt.id").alias("attempt_id"),
        F.col("attempt.attempt").alias("attempt_number"),
        "question_number", "answer")


def roster_entries(rosters: DataFrame) -> DataFrame:
    """One row per roster entry, with its position: course_id, source_path, e_pos, entry."""
    return rosters.select("course_id", "source_path",
                          F.posexplode("users").alias("e_pos", "entry"))


def enrollments(rosters: DataFrame) -> DataFrame:
    """One enrollment per roster entry with the entry's first role (null when none).

    Columns: user_id, course_id, role.
    """
    entries = roster_entries(rosters)
    return entries.select(
        F.col("entry.id").alias("user_id"), "course_id",
        F.get(F.col("entry.roles"), 0).getField("shortname").alias("role"))


def courses(rosters: DataFrame) -> DataFrame:
    """Course names from the first entry of each roster.

    For each ``enrolledcourses`` item of the first user whose id equals the
    file's course id, one row (id, name). An empty roster or a first user who
    does not list the course gives no row.
    """
    first = rosters.select("course_id", F.get(F.col("users"), 0).alias("first"))
    matches = first.select(F.filter(F.col("first.enrolledcourses"),
                                    lambda c: c.getField("id") == F.col("course_id"))
                           .alias("m"))
    return matches.select(F.inline("m")).select(F.col("id"), F.col("fullname").alias("name"))


def users(rosters: DataFrame, uuid_namespace: str) -> DataFrame:
    """One user per distinct exact email; the first entry in document order wins.

    Document order is roster files by ascending path, then entry position. The
    winner is picked with ``min_by`` in a grouped aggregation, which combines
    partially on each task before the shuffle, so a very common email never
    lands whole on one task. A null or empty UUID is replaced by a name-based
    UUID of (user id, raw email) under the run's namespace: the same in every
    table the run writes, and unchanged when a partition is recomputed.

    Columns: user_id, uuid, first_name, last_name, email, _ord.
    """
    entries = roster_entries(rosters).select(
        F.col("entry.email").alias("email"),
        F.struct(F.col("entry.id").alias("user_id"), F.col("entry.uuid").alias("uuid"),
                 F.col("entry.firstname").alias("first_name"),
                 F.col("entry.lastname").alias("last_name")).alias("u"),
        F.struct("source_path", "e_pos").alias("_ord"))
    firsts = entries.groupBy("email").agg(F.min_by("u", "_ord").alias("u"),
                                          F.min("_ord").alias("_ord"))
    raw_uuid = F.col("u.uuid")
    return firsts.select(
        F.col("u.user_id").alias("user_id"),
        F.when(raw_uuid.isNull() | (raw_uuid == F.lit("")),
               generated_uuid(uuid_namespace, F.col("u.user_id"), F.col("email")))
        .otherwise(raw_uuid).alias("uuid"),
        F.col("u.first_name").alias("first_name"), F.col("u.last_name").alias("last_name"),
        "email", "_ord")


def gradebook_revisions(exports: DataFrame) -> DataFrame:
    """Grades that each re-sent gradebook adds to or drops from the file before it.

    ``exports`` are all gradebook files with ``course_id``; a course's files follow
    each other by path. Entries are compared as distinct (user, item, text).
    """
    order = Window.partitionBy("course_id").orderBy("source_path")
    followed = (exports.select("course_id", "source_path")
                .withColumn("next_path", F.lead("source_path").over(order))
                .withColumn("resent", F.lag("source_path").over(order).isNotNull())
                .select(F.col("source_path").alias("file"), "next_path", "resent"))
    entry = ["course_id", "user_id", "assessment_name", "grade_text"]
    entries = (grade_items(exports).where(F.col("assessment_name").isNotNull())
               .select(*entry, F.col("_ord.source_path").alias("file")).distinct().join(followed, "file"))
    sides = F.array(F.struct(F.when(F.col("resent"), F.col("file")).alias("source_path"), F.lit("added").alias("change")),
                    F.struct(F.col("next_path").alias("source_path"), F.lit("removed").alias("change")))
    return (entries.select(*entry, F.explode(sides).alias("side")).where(F.col("side.source_path").isNotNull())
            .groupBy("course_id", F.col("side.source_path").alias("source_path"), *entry[1:])
            .agg(F.count(F.lit(1)).alias("_files"), F.max("side.change").alias("change"))
            .where(F.col("_files") == 1)
            .select("course_id", "source_path", *entry[1:], "change"))
