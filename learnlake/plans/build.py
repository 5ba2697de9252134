"""Jobs over one input root: scans, flattened rows, published tables and checks.

Every job takes a session and the folder holding the raw input tables
(``sources.inputs``) and returns a lazy DataFrame with the job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.operators import flatten, quality
from learnlake.operators.consent import consenting_courses as consenting
from learnlake.operators.containers import missing_containers
from learnlake.operators.tables import PublishedTables
from learnlake.sources.catalogs import CATALOG_COLUMNS
from learnlake.sources.exports import current_exports, with_course_id
from learnlake.sources.inputs import load_inputs


def published(spark: SparkSession, root: str, salt: str | None = None) -> PublishedTables:
    """The published-table builder over the inputs under ``root``."""
    return PublishedTables(load_inputs(spark, root), salt)


# ----- scans -------------------------------------------------------------------------

def scan_gradebooks(spark: SparkSession, root: str) -> DataFrame:
    """Current gradebook per course with its user, quiz and attempt-summary counts."""
    docs = current_exports(load_inputs(spark, root).gradebook_exports)
    summaries = F.aggregate(
        F.map_values(F.col("attempts")), F.lit(0).cast("bigint"),
        lambda acc, quizzes: acc + F.coalesce(F.aggregate(
            F.map_values(quizzes), F.lit(0).cast("bigint"),
            lambda a, q: a + F.coalesce(F.size(q.getField("summaries")), F.lit(0))), F.lit(0)))
    return docs.select(
        "course_id", "source_path",
        F.coalesce(F.size("usergrades"), F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce(F.size("quizzes"), F.lit(0)).cast("bigint").alias("n_quizzes"),
        F.coalesce(summaries, F.lit(0)).cast("bigint").alias("n_attempts"))


def gradebook_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Grades that re-sent gradebook exports add or drop."""
    exports = with_course_id(load_inputs(spark, root).gradebook_exports)
    return flatten.gradebook_revisions(exports.where(F.col("course_id").isNotNull()))


def scan_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Current roster per course: entries, entries without a UUID and the first entry's id."""
    docs = current_exports(load_inputs(spark, root).roster_exports)
    missing = F.filter("users", lambda u: u.getField("uuid").isNull()
                       | (u.getField("uuid") == F.lit("")))
    return docs.select(
        "course_id", "source_path",
        F.coalesce(F.size("users"), F.lit(0)).cast("bigint").alias("n_entries"),
        F.coalesce(F.size(missing), F.lit(0)).cast("bigint").alias("n_missing_uuid"),
        F.get(F.col("users"), 0).getField("id").alias("first_user_id"))


def consenting_courses(spark: SparkSession, root: str) -> DataFrame:
    """Courses taking part in research."""
    return consenting(load_inputs(spark, root).research_consent)


# ----- flattened rows --------------------------------------------------------------------

def flatten_grades(spark: SparkSession, root: str) -> DataFrame:
    """One row per course, user and grade item of the current gradebooks."""
    return published(spark, root).grade_items.drop("_ord")


def flatten_quizzes(spark: SparkSession, root: str) -> DataFrame:
    """One row per quiz listed in a current gradebook."""
    return published(spark, root).quiz_list.drop("_ord")


def flatten_attempts(spark: SparkSession, root: str) -> DataFrame:
    """One row per quiz attempt summary."""
    return published(spark, root).summaries.drop("_ord")


def flatten_answers(spark: SparkSession, root: str) -> DataFrame:
    """One row per selected answer text."""
    return published(spark, root).answers


def flatten_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """One enrollment per roster entry with its first role."""
    return published(spark, root).roster_enrollments


def flatten_courses(spark: SparkSession, root: str) -> DataFrame:
    """Course names from the first roster entry of each course."""
    return flatten.courses(published(spark, root).rosters)


def flatten_users(spark: SparkSession, root: str) -> DataFrame:
    """One user per distinct e-mail, first entry wins, missing UUIDs generated."""
    return published(spark, root).roster_users.drop("_ord")


# ----- published tables ------------------------------------------------------------------

def _model(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return published(spark, root).table(name)
    job.__name__ = f"model_{name}"
    job.__doc__ = f"The published ``{name}`` table."
    return job


model_users = _model("users")
model_courses = _model("courses")
model_enrollments = _model("enrollments")
model_assessments = _model("assessments")
model_grades = _model("grades")
model_quiz_questions = _model("quiz_questions")
model_question_contents = _model("quiz_question_contents")
model_multichoice_answers = _model("quiz_multichoice_answers")
model_input_instances = _model("ib_input_instances")
model_pset_problems = _model("ib_pset_problems")
model_course_contents = _model("course_contents")
model_content_loads = _model("content_loads")
model_input_submissions = _model("ib_input_submissions")
model_pset_attempts = _model("ib_pset_problem_attempts")
model_quiz_attempts = _model("quiz_attempts")
model_quiz_responses = _model("quiz_attempt_multichoice_responses")


# ----- checks ------------------------------------------------------------------------------

def check_grade_values(spark: SparkSession, root: str) -> DataFrame:
    """Gradebook entries whose grade breaks the published grade rules."""
    return quality.grade_value_problems(published(spark, root).grade_items)


def check_roles(spark: SparkSession, root: str) -> DataFrame:
    """Roster entries whose first role is missing or unknown."""
    return quality.role_problems(published(spark, root).roster_enrollments)


def check_uuid_values(spark: SparkSession, root: str) -> DataFrame:
    """Non-UUID values per UUID column of the published tables."""
    return quality.uuid_value_problems(published(spark, root).all_tables())


def check_enum_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the allowed sets of the enumerated columns."""
    p = published(spark, root)
    return quality.enum_value_problems({n: p.table(n) for n in
                                        ("enrollments", "quiz_question_contents",
                                         "ib_pset_problems")})


def check_response_shape(spark: SparkSession, root: str) -> DataFrame:
    """Problem attempts whose response shape contradicts the problem type."""
    return quality.response_shape_problems(published(spark, root).ib_pset_problem_attempts())


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Null counts per column of every published table."""
    p = published(spark, root)
    return quality.required_field_nulls(p.all_tables(), p.inputs.course_outline)


def check_closed_schema(spark: SparkSession, root: str) -> DataFrame:
    """Catalog columns the published contract does not allow."""
    inputs = load_inputs(spark, root)
    allowed = {name: tuple(c for c, _ in CATALOG_COLUMNS[name])
               for name in ("question_texts", "answer_choices")}
    return quality.closed_schema_problems({
        "question_texts": (inputs.question_texts, allowed["question_texts"]),
        "answer_choices": (inputs.answer_choices, allowed["answer_choices"])})


def check_export_containers(spark: SparkSession, root: str) -> DataFrame:
    """Course exports that lack a list or map the compile needs."""
    p = published(spark, root)
    return missing_containers(p.gradebooks, p.rosters)


def identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """E-mails under several ids and ids under several spellings of one e-mail."""
    entries = flatten.roster_entries(published(spark, root).rosters)
    return quality.identity_conflicts(entries.select(F.col("entry.id").alias("user_id"),
                                                     F.col("entry.email").alias("email")))


def catalog_repeated_ids(spark: SparkSession, root: str) -> DataFrame:
    """Catalog ids that should be unique but repeat."""
    inputs = load_inputs(spark, root)

    def declared(name: str, df: DataFrame) -> DataFrame:
        return df.select(*[c for c, _ in CATALOG_COLUMNS[name]])

    return quality.repeated_catalog_ids({
        "question_texts": (declared("question_texts", inputs.question_texts), "id"),
        "ib_inputs": (declared("ib_inputs", inputs.ib_inputs), "id"),
        "ib_problems": (declared("ib_problems", inputs.ib_problems), "id"),
        "course_outline": (declared("course_outline", inputs.course_outline), "content_id"),
    })


def reference_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Published rows whose documented join key finds no referenced row."""
    events = ("content_loads", "ib_input_submissions", "ib_pset_problem_attempts")
    responses = "quiz_attempt_multichoice_responses"
    references = [(table, column, referenced) for column, referenced, tables in (
        ("user_uuid", "users.uuid", ("enrollments", "grades", "quiz_attempts", *events)),
        ("course_id", "courses.id", ("enrollments", "grades", "quiz_attempts", *events)),
        ("assessment_id", "assessments.id", ("grades", "quiz_questions", "quiz_attempts")),
        ("question_id", "quiz_question_contents.id", ("quiz_questions", responses, "quiz_multichoice_answers")),
        ("attempt_id", "quiz_attempts.id", (responses,)),
        ("answer_id", "quiz_multichoice_answers.id", (responses,)),
        ("content_id", "course_contents.content_id", events),
        ("input_content_id", "ib_input_instances.id", ("ib_input_submissions",)),
        ("pset_problem_content_id", "ib_pset_problems.id", ("ib_pset_problem_attempts",)),
        ("pset_content_id", "ib_pset_problems.pset_id", ("ib_pset_problem_attempts",))) for table in tables]
    return quality.orphan_counts(published(spark, root).keep_rows().all_tables(), references)
