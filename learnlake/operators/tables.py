"""Builders of the sixteen published research tables.

``PublishedTables`` wraps the raw inputs of one compile and exposes one method
per published table. Intermediate plans (current exports, deduplicated users,
numbered assessments and attempts) are built once per instance and shared, so
that every table of a run uses the same generated UUIDs and surrogate ids.

Joins follow the data contract: inner equi-joins whose unmatched rows drop,
and semi-joins where a table only acts as a filter (so a repeated filter row
never multiplies facts). Dimension-sized sides (assessments, quizzes,
catalogs) are broadcast by adaptive execution when their run-time size is
small; fact-to-fact joins shuffle on their keys.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.contracts import CONTRACTS
from learnlake.functions.columns import (attempt_percentage, generated_uuid_namespace,
                                         parse_percentage, response_arms)
from learnlake.operators import flatten
from learnlake.operators.joins import broadcast_if_small
from learnlake.operators.keys import dense_index
from learnlake.session import checkpoint_root
from learnlake.sources.exports import current_exports
from learnlake.sources.inputs import RawInputs


class PublishedTables:
    """The published tables of one compile, built lazily from ``inputs``.

    ``salt`` fixes the namespace of generated user UUIDs; by default each
    instance (one run) draws a random one.
    """

    def __init__(self, inputs: RawInputs, salt: str | None = None):
        self.inputs = inputs
        self.salt = salt if salt is not None else uuid.uuid4().hex
        self.uuid_namespace = generated_uuid_namespace(self.salt)

    def keep_rows(self) -> PublishedTables:
        """Flatten each export once and store the rows, for jobs that build many tables."""
        checkpoint_root(self.inputs.gradebook_exports.sparkSession)
        for name in ("grade_items", "quiz_list", "summaries", "answers", "roster_users", "roster_enrollments"):
            setattr(self, name, getattr(self, name).checkpoint(eager=True))
        return self

    # ----- current documents and flattened rows -------------------------------------

    @cached_property
    def gradebooks(self) -> DataFrame:
        return current_exports(self.inputs.gradebook_exports)

    @cached_property
    def rosters(self) -> DataFrame:
        return current_exports(self.inputs.roster_exports)

    @cached_property
    def grade_items(self) -> DataFrame:
        return flatten.grade_items(self.gradebooks)

    @cached_property
    def quiz_list(self) -> DataFrame:
        return flatten.quizzes(self.gradebooks)

    @cached_property
    def summaries(self) -> DataFrame:
        return flatten.attempt_summaries(self.gradebooks)

    @cached_property
    def answers(self) -> DataFrame:
        return flatten.selected_answers(self.gradebooks)

    @cached_property
    def roster_users(self) -> DataFrame:
        """Deduplicated roster users with their LMS id, before e-mails are lower-cased."""
        return flatten.users(self.rosters, self.uuid_namespace)

    @cached_property
    def roster_enrollments(self) -> DataFrame:
        return flatten.enrollments(self.rosters)

    @cached_property
    def user_keys(self) -> DataFrame:
        """LMS user id to published UUID; an id under two e-mails maps to two UUIDs."""
        return self.roster_users.select("user_id", F.col("uuid").alias("user_uuid"), "_ord")

    # ----- dimensions ---------------------------------------------------------------

    @cached_property
    def assessments_numbered(self) -> DataFrame:
        """Distinct assessment names numbered by first appearance in document order."""
        named = self.grade_items.where(F.col("assessment_name").isNotNull())
        firsts = (named.groupBy(F.col("assessment_name").alias("name"))
                  .agg(F.min("_ord").alias("_ord")))
        return dense_index(firsts, ["_ord"], "id").select("id", "name")

    def assessments(self) -> DataFrame:
        return CONTRACTS["assessments"].project(self.assessments_numbered)

    def users(self) -> DataFrame:
        return CONTRACTS["users"].project(
            self.roster_users.withColumn("email", F.lower("email")))

    def courses(self) -> DataFrame:
        return CONTRACTS["courses"].project(flatten.courses(self.rosters))

    def enrollments(self) -> DataFrame:
        joined = self.roster_enrollments.join(self.user_keys, "user_id")
        return CONTRACTS["enrollments"].project(joined)

    @cached_property
    def enrolled_pairs(self) -> DataFrame:
        """Distinct (user_uuid, course_id) pairs of any role: the event allow-list.

        Stored once, as every event table and every micro-batch of a stream joins them,
        and broadcast while they are few enough, so that events aren't shuffled for it.
        """
        checkpoint_root(self.inputs.roster_exports.sparkSession)
        pairs = self.enrollments().select("user_uuid", "course_id").distinct()
        return broadcast_if_small(pairs.checkpoint(eager=True))

    # ----- grades ---------------------------------------------------------------

    @cached_property
    def graded_items(self) -> DataFrame:
        """Named gradebook entries with their parsed percentage (null when ungraded or bad)."""
        return (self.grade_items.where(F.col("assessment_name").isNotNull())
                .withColumn("grade_percentage", parse_percentage(F.col("grade_text"))))

    def grades(self) -> DataFrame:
        graded = self.graded_items.where(F.col("grade_percentage").isNotNull())
        joined = (graded
                  .join(self.assessments_numbered.select(
                      F.col("id").alias("assessment_id"),
                      F.col("name").alias("assessment_name")), "assessment_name")
                  .join(self.user_keys.drop("_ord"), "user_id"))
        return CONTRACTS["grades"].project(joined)

    # ----- catalogs -------------------------------------------------------------

    def quiz_questions(self) -> DataFrame:
        slots = self.inputs.quiz_slots.select("quiz_name", "question_number", "question_id")
        joined = slots.join(self.assessments_numbered.select(
            F.col("id").alias("assessment_id"), F.col("name").alias("quiz_name")), "quiz_name")
        return CONTRACTS["quiz_questions"].project(joined)

    def quiz_question_contents(self) -> DataFrame:
        return CONTRACTS["quiz_question_contents"].project(self.inputs.question_texts)

    @cached_property
    def choices_numbered(self) -> DataFrame:
        choices = self.inputs.answer_choices.select("line_no", "question_id", "text",
                                                    "grade", "feedback")
        return dense_index(choices, ["line_no"], "id")

    def quiz_multichoice_answers(self) -> DataFrame:
        return CONTRACTS["quiz_multichoice_answers"].project(self.choices_numbered)

    def ib_input_instances(self) -> DataFrame:
        return CONTRACTS["ib_input_instances"].project(self.inputs.ib_inputs)

    def ib_pset_problems(self) -> DataFrame:
        return CONTRACTS["ib_pset_problems"].project(self.inputs.ib_problems)

    def course_contents(self) -> DataFrame:
        return CONTRACTS["course_contents"].project(self.inputs.course_outline)

    # ----- events ---------------------------------------------------------------

    def enrolled_events(self, events: DataFrame) -> DataFrame:
        """Events whose (user_uuid, course_id) is an enrolled pair, each kept once.

        A semi-join: repeated enrollments never repeat an event. The pair list
        is broadcast up to a checked size; beyond it both sides shuffle on the
        pair and adaptive execution splits a hot pair's partition.
        """
        return events.join(self.enrolled_pairs, ["user_uuid", "course_id"], "left_semi")

    def published_events(self, table: str, events: DataFrame) -> DataFrame:
        """Rows of a published event table from raw events of its kind."""
        kept = self.enrolled_events(events)
        if table == "ib_pset_problem_attempts":
            text, items = response_arms(F.col("response"))
            kept = kept.withColumn("response_string", text).withColumn("response_array", items)
        return CONTRACTS[table].project(kept)

    def content_loads(self) -> DataFrame:
        return self.published_events("content_loads", self.inputs.content_loaded)

    def ib_input_submissions(self) -> DataFrame:
        return self.published_events("ib_input_submissions", self.inputs.input_submitted)

    def ib_pset_problem_attempts(self) -> DataFrame:
        return self.published_events("ib_pset_problem_attempts", self.inputs.problem_attempted)

    # ----- quiz attempts and responses ----------------------------------------------

    @cached_property
    def attempts_numbered(self) -> DataFrame:
        """Attempt summaries matched to quiz, user and assessment, numbered in document order.

        Order: the summary's own position, then the matched quiz entry and user
        row, so a summary that fans out to several matches still has a total
        order. Keeps the LMS attempt id for resolving responses.
        """
        quiz = self.quiz_list.select("quiz_id", "quiz_name", "max_grade",
                                     F.col("_ord").alias("_quiz_ord"))
        users = self.user_keys.withColumnRenamed("_ord", "_user_ord")
        named = self.assessments_numbered.select(F.col("id").alias("assessment_id"),
                                                 F.col("name").alias("quiz_name"))
        matched = (self.summaries.withColumnRenamed("attempt_id", "lms_attempt_id")
                   .join(quiz, "quiz_id").join(users, "user_id").join(named, "quiz_name"))
        ordered = matched.withColumn("_ord", F.struct("_ord", "_quiz_ord", "_user_ord"))
        numbered = dense_index(ordered, ["_ord"], "id")
        return numbered.select(
            "id", "assessment_id", "user_uuid", "course_id", "attempt_number",
            attempt_percentage(F.col("attempt_grade"), F.col("max_grade"))
            .alias("grade_percentage"),
            "time_started", "time_finished", "lms_attempt_id")

    def quiz_attempts(self) -> DataFrame:
        return CONTRACTS["quiz_attempts"].project(self.attempts_numbered)

    def quiz_attempt_multichoice_responses(self) -> DataFrame:
        attempts = self.attempts_numbered.select(
            "course_id", F.col("lms_attempt_id").alias("attempt_id"),
            F.col("id").alias("published_attempt_id"))
        quiz_names = self.quiz_list.select("quiz_id", "quiz_name")
        slots = self.inputs.quiz_slots.select("quiz_name", "question_number", "question_id")
        choices = self.choices_numbered.select(
            "question_id", F.col("text").alias("answer"), F.col("id").alias("answer_id"))
        # The catalogs come first: only answers that are a known choice meet the attempts.
        # A document holds far more answers than the planner reckons from its size, so
        # that it would broadcast them all; the hint makes it shuffle them instead.
        options = quiz_names.join(slots, "quiz_name").join(choices, "question_id")
        joined = (self.answers.hint("merge")
                  .join(options, ["quiz_id", "question_number", "answer"])
                  .join(attempts, ["course_id", "attempt_id"]))
        return CONTRACTS["quiz_attempt_multichoice_responses"].project(
            joined.withColumn("attempt_id", F.col("published_attempt_id")))

    # ----- all tables -------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)()

    def all_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in CONTRACTS}
