"""Analysis jobs over the published tables of one input root.

Each job builds the published tables it needs (lazily, sharing one builder)
and returns a lazy DataFrame with the analysis result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.contracts import COURSE_BOUND
from learnlake.operators import (activity, approx, assessment, capacity, centrality, copying, durations, learners, paths,
                                 practice, retention)
from learnlake.operators.anonymity import anonymized_groups, member_figures
from learnlake.operators.consent import consent_impact as impact
from learnlake.operators.consent import consenting_courses
from learnlake.operators.fairness import course_districts
from learnlake.operators.fairness import question_bias as bias
from learnlake.operators.profile import column_profile
from learnlake.operators.redaction import redact_responses as redacted
from learnlake.plans.build import published
from learnlake.session import scratch_path


def _events(p) -> DataFrame:
    return activity.all_events(p.content_loads(), p.ib_input_submissions(),
                               p.ib_pset_problem_attempts())


def _raw_events(p) -> dict[str, DataFrame]:
    return {"content_loaded": p.inputs.content_loaded,
            "input_submitted": p.inputs.input_submitted,
            "problem_attempted": p.inputs.problem_attempted}


# ----- events --------------------------------------------------------------------------

def daily_content_loads(spark: SparkSession, root: str) -> DataFrame:
    """Loads and distinct learners per course, page and UTC day."""
    return activity.daily_content_loads(published(spark, root).content_loads())


def weekly_active_learners(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active learners per course and ISO week over all event kinds."""
    return activity.weekly_active_learners(_events(published(spark, root)))


def learner_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each learner in each course (30-minute gap)."""
    return activity.learner_sessions(_events(published(spark, root)))


def time_on_task(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of activity per learner, course and UTC day, from sessions."""
    return activity.time_on_task(activity.learner_sessions(_events(published(spark, root))))


def impression_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Loads, submissions and problem attempts per page impression."""
    p = published(spark, root)
    return activity.impression_funnel(p.content_loads(), p.ib_input_submissions(),
                                      p.ib_pset_problem_attempts())


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Moves between pages within load sessions."""
    return activity.page_transitions(published(spark, root).content_loads())


def outline_activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Loads by course, section and activity with subtotals."""
    p = published(spark, root)
    return activity.outline_activity_rollup(p.content_loads(), p.course_contents())


def cumulative_course_loads(spark: SparkSession, root: str) -> DataFrame:
    """Running total of loads per course by UTC day."""
    return activity.cumulative_course_loads(published(spark, root).content_loads())


def problem_success(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, learners and correctness per problem."""
    return activity.problem_success(published(spark, root).ib_pset_problem_attempts())


def attempts_to_first_correct(spark: SparkSession, root: str) -> DataFrame:
    """Attempts each learner needed to solve each problem."""
    return activity.attempts_to_first_correct(
        published(spark, root).ib_pset_problem_attempts())


def shared_input_responses(spark: SparkSession, root: str) -> DataFrame:
    """Identical open-input answers given by several learners."""
    return activity.shared_input_responses(published(spark, root).ib_input_submissions())


def event_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and late events per raw dump file."""
    return activity.event_arrival_audit(_raw_events(published(spark, root)))


def dropped_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw events left out of the published tables, by reason."""
    p = published(spark, root)
    return activity.dropped_event_report(_raw_events(p), p.enrolled_pairs, p.users())


def inactive_students(spark: SparkSession, root: str) -> DataFrame:
    """Students without a load in the 28 days before their course's latest load."""
    p = published(spark, root)
    return activity.inactive_students(p.content_loads(), p.enrollments())


# ----- learners and courses ------------------------------------------------------------

def enrollment_role_counts(spark: SparkSession, root: str) -> DataFrame:
    """Students and teachers per course."""
    return learners.enrollment_role_counts(published(spark, root).enrollments())


def multi_course_learners(spark: SparkSession, root: str) -> DataFrame:
    """Users enrolled in more than one course."""
    return learners.multi_course_learners(published(spark, root).enrollments())


def grade_item_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of a course's students graded on each assessment."""
    p = published(spark, root)
    return learners.grade_item_coverage(p.grades(), p.enrollments())


def learner_course_profile(spark: SparkSession, root: str) -> DataFrame:
    """Activity profile per enrolled student and course."""
    p = published(spark, root)
    return learners.learner_course_profile(p.enrollments(), p.grades(), p.quiz_attempts(),
                                           p.content_loads(), p.ib_input_submissions(),
                                           p.ib_pset_problem_attempts())


def consented_users(spark: SparkSession, root: str) -> DataFrame:
    """Users keeping an enrollment in a consenting course, each once."""
    p = published(spark, root)
    kept = p.enrollments().join(consenting_courses(p.inputs.research_consent), "course_id",
                                "left_semi")
    return p.users().join(kept.select(F.col("user_uuid").alias("uuid")), "uuid",
                                "left_semi")


def consented_quiz_responses(spark: SparkSession, root: str) -> DataFrame:
    """Quiz responses of attempts in consenting courses (ids assigned before the cut)."""
    p = published(spark, root)
    kept = (p.quiz_attempts().join(consenting_courses(p.inputs.research_consent),
                                   "course_id", "left_semi")
            .select(F.col("id").alias("attempt_id")))
    return p.quiz_attempt_multichoice_responses().join(kept, "attempt_id", "left_semi")


def consent_impact(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each course-bound table before and after the consent filter."""
    p = published(spark, root).keep_rows()
    return impact({name: p.table(name) for name in COURSE_BOUND}, consenting_courses(p.inputs.research_consent))


# ----- grades, attempts and responses ------------------------------------------------------

def course_quiz_summary(spark: SparkSession, root: str) -> DataFrame:
    """Grade rows per course and assessment name."""
    p = published(spark, root)
    return assessment.course_quiz_summary(
        assessment.grades_with_names(p.grades(), p.assessments()))


def quiz_summary(spark: SparkSession, root: str) -> DataFrame:
    """Grade rows per assessment name."""
    p = published(spark, root)
    return assessment.quiz_summary(assessment.grades_with_names(p.grades(), p.assessments()))


def attempt_score_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quiz attempt percentage statistics per course and assessment."""
    return assessment.attempt_score_stats(published(spark, root).quiz_attempts())


def gradebook_vs_best_attempt(spark: SparkSession, root: str) -> DataFrame:
    """Gradebook grades against best attempts."""
    p = published(spark, root)
    return assessment.gradebook_vs_best_attempt(p.grades(), p.quiz_attempts())


def attempt_durations(spark: SparkSession, root: str) -> DataFrame:
    """Attempt duration statistics per assessment."""
    return assessment.attempt_durations(published(spark, root).quiz_attempts())


def attempt_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time and score change between consecutive attempts."""
    return assessment.attempt_gaps(published(spark, root).quiz_attempts())


def attempt_percentile_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each learner's best attempt within course and assessment."""
    return assessment.attempt_percentile_rank(published(spark, root).quiz_attempts())


def choice_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How often each answer choice was selected."""
    p = published(spark, root)
    return assessment.choice_frequencies(p.quiz_attempt_multichoice_responses(),
                                         p.quiz_multichoice_answers())


def top_distractors(spark: SparkSession, root: str) -> DataFrame:
    """The most selected wrong choices per question."""
    p = published(spark, root)
    return assessment.top_distractors(assessment.choice_frequencies(
        p.quiz_attempt_multichoice_responses(), p.quiz_multichoice_answers()))


def question_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Classical difficulty per question."""
    p = published(spark, root)
    return assessment.question_difficulty(assessment.question_credit(
        p.quiz_attempt_multichoice_responses(), p.quiz_multichoice_answers()))


def item_discrimination(spark: SparkSession, root: str) -> DataFrame:
    """Point-biserial discrimination per question."""
    p = published(spark, root)
    credit = assessment.question_credit(p.quiz_attempt_multichoice_responses(),
                                        p.quiz_multichoice_answers())
    return assessment.item_discrimination(credit, p.quiz_attempts())


def quiz_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Cronbach's alpha per assessment."""
    p = published(spark, root)
    return assessment.quiz_reliability(p.quiz_attempts(), p.quiz_attempt_multichoice_responses(),
                                       p.quiz_multichoice_answers())


def grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of grades per course and assessment."""
    p = published(spark, root)
    return assessment.grade_distribution(p.grades(), p.assessments())


def course_content_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Activity per section and activity of the course outline."""
    p = published(spark, root)
    return activity.course_content_engagement(p.course_contents(), p.content_loads(),
                                              p.ib_input_submissions(), p.ib_pset_problem_attempts())


# ----- approximate summaries ------------------------------------------------------------

def approx_learners_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct learners per page."""
    return approx.approx_learners_per_page(published(spark, root).content_loads())


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration quartiles and 90th percentile per assessment."""
    return approx.approx_duration_quantiles(published(spark, root).quiz_attempts())


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """The most loaded pages."""
    return approx.approx_top_pages(published(spark, root).content_loads())


# ----- practice and success ----------------------------------------------------------------

def learner_timeline(spark: SparkSession, root: str) -> DataFrame:
    """All dated events, quiz attempts and grades of each learner on one time axis."""
    p = published(spark, root)
    return practice.learner_timeline({name: p.table(name) for name in (
        "assessments", "grades", "quiz_attempts", "content_loads", "ib_input_submissions",
        "ib_pset_problem_attempts")})


def variant_comparison(spark: SparkSession, root: str) -> DataFrame:
    """First-try success on each content variant against the page's other variants."""
    p = published(spark, root)
    return practice.variant_comparison(p.content_loads(), p.ib_pset_problem_attempts())


def practice_before_quiz(spark: SparkSession, root: str) -> DataFrame:
    """Activity in the week before each quiz attempt."""
    p = published(spark, root)
    return practice.practice_before_quiz(p.quiz_attempts(), p.content_loads(),
                                         p.ib_input_submissions(), p.ib_pset_problem_attempts())


def misconception_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of wrong choices that the same quiz attempts selected."""
    p = published(spark, root)
    return practice.misconception_pairs(p.quiz_attempt_multichoice_responses(), p.quiz_attempts(),
                                        p.quiz_multichoice_answers())


def learning_curves(spark: SparkSession, root: str) -> DataFrame:
    """Share of learners right at once on each further problem of a set."""
    return practice.learning_curves(published(spark, root).ib_pset_problem_attempts())


def question_bias(spark: SparkSession, root: str) -> DataFrame:
    """Odds ratio of each question for one district's learners against equally able ones elsewhere."""
    p = published(spark, root)
    credit = assessment.question_credit(p.quiz_attempt_multichoice_responses(), p.quiz_multichoice_answers())
    return bias(credit, p.quiz_attempts(), course_districts(p.inputs.research_consent))


# ----- release, integrity and capacity -----------------------------------------------------

def anonymized_release(spark: SparkSession, root: str) -> DataFrame:
    """Activity and grades of learners in groups of at least five."""
    p = published(spark, root)
    return anonymized_groups(member_figures(p.enrollments(), p.content_loads(), p.ib_pset_problem_attempts(), p.grades()), k=5)


def copied_answers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of quiz attempts whose answers, wrong ones included, agree closely."""
    p = published(spark, root)
    return copying.copied_answers(p.attempts_numbered, p.quiz_attempt_multichoice_responses(), p.quiz_multichoice_answers())


def dropout_curves(spark: SparkSession, root: str) -> DataFrame:
    """Share of students still active, per course and week."""
    p = published(spark, root)
    return retention.dropout_curves(p.enrollments(), _events(p))


def frequent_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Orders of pages that many learners follow within a week."""
    return paths.frequent_paths(paths.weekly_sequences(published(spark, root).content_loads()))


def peak_open_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Most quiz attempts open at once, per course and overall."""
    return capacity.peak_open_attempts(published(spark, root).quiz_attempts())


def central_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages by how much of the learners' movement leads to them."""
    return centrality.central_pages(activity.page_transitions(published(spark, root).content_loads()))


def period_durations(spark: SparkSession, root: str) -> DataFrame:
    """Attempt durations per course and calendar month, quarter and year, from stored daily summaries."""
    store = scratch_path(spark, "duration-days")
    durations.add_days(published(spark, root).quiz_attempts(), store)
    days = durations.read_days(spark, store)
    first, last = days.agg(F.min("day"), F.max("day")).first()
    return durations.period_durations(days, durations.calendar_periods(first, last) if first else [])


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Figures on every column of the published tables."""
    return column_profile(published(spark, root).keep_rows().all_tables())


def redact_responses(spark: SparkSession, root: str) -> DataFrame:
    """Open-input submissions without names of the course's people and email addresses."""
    p = published(spark, root)
    return redacted(p.ib_input_submissions(), p.users(), p.enrollments())
