"""The sixteen published research tables: names, column order, types and rules.

These are the data contract researchers rely on. Column order is the order in
which tables are written; types are Spark SQL types. UUID columns are stored as
text and checked with a pattern; enumerated columns list their allowed values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[tuple[str, str], ...]
    uuid_columns: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    nullable: tuple[str, ...] = ()
    course_bound: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, _parse_datatype_string(t), True)
                           for c, t in self.columns])

    def project(self, df: DataFrame) -> DataFrame:
        """Select the contract columns, in contract order, cast to their types."""
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in self.columns])


# Allowed values of the enumerated published columns.
ROLES = ("student", "teacher")
QUESTION_TYPES = ("multichoice", "multianswer", "numerical", "essay")
PROBLEM_TYPES = ("input", "dropdown", "multiselect", "multiplechoice")

_EVENT_BASE = (("user_uuid", "string"), ("course_id", "bigint"),
               ("impression_id", "string"), ("timestamp", "bigint"),
               ("content_id", "string"))

CONTRACTS: dict[str, TableContract] = {t.name: t for t in [
    TableContract("users", (("uuid", "string"), ("first_name", "string"),
                            ("last_name", "string"), ("email", "string")),
                  uuid_columns=("uuid",), course_bound=True),
    TableContract("courses", (("id", "bigint"), ("name", "string")), course_bound=True),
    TableContract("enrollments", (("user_uuid", "string"), ("course_id", "bigint"),
                                  ("role", "string")),
                  uuid_columns=("user_uuid",), enums={"role": ROLES}, course_bound=True),
    TableContract("assessments", (("id", "bigint"), ("name", "string"))),
    TableContract("grades", (("assessment_id", "bigint"), ("user_uuid", "string"),
                             ("course_id", "bigint"), ("grade_percentage", "double"),
                             ("time_submitted", "bigint")),
                  uuid_columns=("user_uuid",), course_bound=True),
    TableContract("quiz_questions", (("assessment_id", "bigint"),
                                     ("question_number", "bigint"),
                                     ("question_id", "string")),
                  uuid_columns=("question_id",)),
    TableContract("quiz_question_contents", (("id", "string"), ("text", "string"),
                                             ("type", "string")),
                  uuid_columns=("id",), enums={"type": QUESTION_TYPES}),
    TableContract("quiz_multichoice_answers", (("id", "bigint"), ("question_id", "string"),
                                               ("text", "string"), ("grade", "double"),
                                               ("feedback", "string")),
                  uuid_columns=("question_id",)),
    TableContract("ib_input_instances", (("id", "string"), ("content_id", "string"),
                                         ("variant", "string"), ("content", "string"),
                                         ("prompt", "string")),
                  uuid_columns=("id", "content_id")),
    TableContract("ib_pset_problems", (("id", "string"), ("content_id", "string"),
                                       ("variant", "string"), ("pset_id", "string"),
                                       ("content", "string"), ("problem_type", "string"),
                                       ("solution", "string"),
                                       ("solution_options", "string")),
                  uuid_columns=("id", "content_id", "pset_id"),
                  enums={"problem_type": PROBLEM_TYPES}),
    TableContract("course_contents", (("section", "string"), ("activity_name", "string"),
                                      ("lesson_page", "string"), ("content_id", "string")),
                  uuid_columns=("content_id",)),
    TableContract("content_loads", _EVENT_BASE + (("variant", "string"),),
                  uuid_columns=("user_uuid", "impression_id", "content_id"),
                  course_bound=True),
    TableContract("ib_input_submissions",
                  _EVENT_BASE + (("input_content_id", "string"), ("variant", "string"),
                                 ("response", "string")),
                  uuid_columns=("user_uuid", "impression_id", "content_id",
                                "input_content_id"),
                  course_bound=True),
    TableContract("ib_pset_problem_attempts",
                  _EVENT_BASE + (("pset_content_id", "string"),
                                 ("pset_problem_content_id", "string"),
                                 ("variant", "string"), ("problem_type", "string"),
                                 ("response_string", "string"),
                                 ("response_array", "array<string>"),
                                 ("correct", "boolean"), ("attempt", "bigint"),
                                 ("final_attempt", "boolean")),
                  uuid_columns=("user_uuid", "impression_id", "content_id",
                                "pset_content_id", "pset_problem_content_id"),
                  nullable=("response_string", "response_array"),
                  course_bound=True),
    TableContract("quiz_attempts", (("id", "bigint"), ("assessment_id", "bigint"),
                                    ("user_uuid", "string"), ("course_id", "bigint"),
                                    ("attempt_number", "bigint"),
                                    ("grade_percentage", "double"),
                                    ("time_started", "bigint"),
                                    ("time_finished", "bigint")),
                  uuid_columns=("user_uuid",), nullable=("grade_percentage",),
                  course_bound=True),
    TableContract("quiz_attempt_multichoice_responses",
                  (("attempt_id", "bigint"), ("question_number", "bigint"),
                   ("question_id", "string"), ("answer_id", "bigint")),
                  uuid_columns=("question_id",), course_bound=True),
]}

TABLE_NAMES: tuple[str, ...] = tuple(CONTRACTS)
COURSE_BOUND: tuple[str, ...] = tuple(n for n, c in CONTRACTS.items() if c.course_bound)
CATALOG_TABLES: tuple[str, ...] = tuple(n for n, c in CONTRACTS.items() if not c.course_bound)
EVENT_TABLES: tuple[str, ...] = ("content_loads", "ib_input_submissions",
                                 "ib_pset_problem_attempts")
