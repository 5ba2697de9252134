"""The raw inputs of one compile, gathered under one root folder.

A root holds one table per input: ``gradebook_exports``, ``roster_exports``,
the catalogs (``quiz_slots``, ``question_texts``, ``answer_choices``,
``ib_inputs``, ``ib_problems``, ``course_outline``, ``research_consent``) and
the event dumps (``content_loaded``, ``input_submitted``, ``problem_attempted``).
By default each is ``<root>/<name>.parquet``; ``read_delivery`` opens the raw files instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from learnlake.sources.catalogs import read_catalog_csv, read_catalog_table
from learnlake.sources.events import EVENT_KINDS, read_event_dumps, read_event_table
from learnlake.sources.exports import (read_gradebook_files, read_gradebook_table,
                                       read_roster_files, read_roster_table)


@dataclass
class RawInputs:
    gradebook_exports: DataFrame
    roster_exports: DataFrame
    quiz_slots: DataFrame
    question_texts: DataFrame
    answer_choices: DataFrame
    ib_inputs: DataFrame
    ib_problems: DataFrame
    course_outline: DataFrame
    content_loaded: DataFrame
    input_submitted: DataFrame
    problem_attempted: DataFrame
    research_consent: DataFrame | None = None

    def events(self, kind: str) -> DataFrame:
        return getattr(self, kind)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_inputs(spark: SparkSession, root: str) -> RawInputs:
    """Lazily open every input table under ``root`` (nothing is read until an action)."""
    def path(name: str) -> str:
        return table_path(root, name)

    return RawInputs(
        gradebook_exports=read_gradebook_table(spark, path("gradebook_exports")),
        roster_exports=read_roster_table(spark, path("roster_exports")),
        quiz_slots=read_catalog_table(spark, "quiz_slots", path("quiz_slots")),
        question_texts=read_catalog_table(spark, "question_texts", path("question_texts")),
        answer_choices=read_catalog_table(spark, "answer_choices", path("answer_choices")),
        ib_inputs=read_catalog_table(spark, "ib_inputs", path("ib_inputs")),
        ib_problems=read_catalog_table(spark, "ib_problems", path("ib_problems")),
        course_outline=read_catalog_table(spark, "course_outline", path("course_outline")),
        content_loaded=read_event_table(spark, "content_loaded", path("content_loaded")),
        input_submitted=read_event_table(spark, "input_submitted", path("input_submitted")),
        problem_attempted=read_event_table(spark, "problem_attempted",
                                           path("problem_attempted")),
        research_consent=read_catalog_table(spark, "research_consent",
                                            path("research_consent")),
    )


# File of each content catalog in a delivery.
CATALOG_FILES = {
    "quiz_slots": "quiz_questions.csv",
    "question_texts": "quiz_question_contents.csv",
    "answer_choices": "quiz_multichoice_answers.csv",
    "ib_inputs": "ib_input_instances.csv",
    "ib_problems": "ib_pset_problems.csv",
    "course_outline": "course_contents.csv",
}


def read_delivery(spark: SparkSession, folder: str) -> RawInputs:
    """The inputs from raw files: course exports, catalogs and event dumps.

    ``lms/grades`` and ``lms/users`` hold one JSON file per course, ``content`` the
    headed CSV catalogs, and ``events/<kind>`` JSON files whose ``data`` lists events.
    """
    folder = folder.rstrip("/")
    return RawInputs(
        gradebook_exports=read_gradebook_files(spark, f"{folder}/lms/grades"),
        roster_exports=read_roster_files(spark, f"{folder}/lms/users"),
        **{name: read_catalog_csv(spark, name, f"{folder}/content/{file}")
           for name, file in CATALOG_FILES.items()},
        **{kind: read_event_dumps(spark, kind, f"{folder}/events/{kind}") for kind in EVENT_KINDS})
