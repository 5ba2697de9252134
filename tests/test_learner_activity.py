"""Analyses of learners, quizzes and events on made-up rows, against results by hand or plain loops."""

from __future__ import annotations

import random

import pytest

from learnlake.functions.columns import MS_PER_DAY as DAY
from learnlake.operators import activity, approx, assessment, learners, practice

ID = "0b0e2c52-7c55-4b5c-9c7c-0c2b0d9f1a11"
ATTEMPTS = "id long, assessment_id long, user_uuid string, course_id long, grade_percentage double, time_started long, time_finished long"
PROBLEMS = ("user_uuid string, course_id long, timestamp long, impression_id string, content_id string, "
            "pset_problem_content_id string, correct boolean, attempt long")
EVENTS = "user_uuid string, course_id long, timestamp long, impression_id string, content_id string"


def found(frame):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in frame.collect()}


def test_quiz_attempt_figures(spark):
    attempts = spark.createDataFrame([
        (1, 5, "a", 1, 40.0, 100, 160), (2, 5, "a", 1, 90.0, 200, 190), (3, 5, "b", 1, 120.0, 300, 420),
        (4, 5, "b", 1, None, 500, None), (5, 6, "b", 2, None, 10, 10)], ATTEMPTS)
    stats = {r["assessment_id"]: r.asDict() for r in assessment.attempt_score_stats(attempts).collect()}
    assert [stats[5][k] for k in ("attempts", "scored", "learners", "min_pct", "max_pct", "median_pct")] == [4, 3, 2, 40.0, 120.0, 90.0]
    assert stats[5]["mean_pct"] == pytest.approx(250 / 3) and stats[5]["stddev_pct"] == pytest.approx(40.414519)
    assert [stats[6][k] for k in ("attempts", "scored", "mean_pct", "stddev_pct", "median_pct")] == [1, 0, None, None, None]
    # The second attempt ends before it starts, the fourth never ends.
    assert found(assessment.attempt_durations(attempts)) == {(5, 2, 2, 90.0, 60, 120), (6, 1, 0, 0.0, 0, 0)}
    assert found(assessment.attempt_gaps(attempts)) == {(2, 1, 40, 50.0), (4, 3, 80, None)}
    assert found(approx.approx_duration_quantiles(attempts)) == {(5, 60, 60, 120, 120), (6, 0, 0, 0, 0)}


def test_gradebook_against_best_attempt(spark):
    attempts = spark.createDataFrame([(i, 5, u, 1, p, 0, 1) for i, (u, p) in enumerate(
        [("same", 50.0), ("same", 20.0), ("other", 70.0), ("tried", 10.0), ("unscored", None)])], ATTEMPTS)
    grades = spark.createDataFrame([("same", 1, 5, 50.0), ("other", 1, 5, 60.0), ("graded", 1, 5, 1.0)],
                                   "user_uuid string, course_id long, assessment_id long, grade_percentage double")
    rows = {r["user_uuid"]: (r["grade"], r["best_attempt"], r["attempts"], r["status"])
            for r in assessment.gradebook_vs_best_attempt(grades, attempts).collect()}
    assert rows.pop("unscored")[:3] == (None, None, 1)
    assert rows == {"same": (50.0, 50.0, 2, "equal"), "other": (60.0, 70.0, 1, "differs"), "tried": (None, 10.0, 1, "attempts_only"),
                    "graded": (1.0, None, 0, "grade_only")}


def test_chosen_answers(spark):
    chosen = spark.createDataFrame([(1, "q", a) for a in (1, 1, 2, 3, 3, 4, 4, 5)], "attempt_id long, question_id string, answer_id long")
    choices = spark.createDataFrame([(1, 1.0), (2, 0.0), (3, 0.0), (4, 0.0), (5, 0.0), (6, 0.0)], "id long, grade double")
    frequencies = assessment.choice_frequencies(chosen, choices)
    assert found(frequencies) == {("q", 1, 2, 0.25, 1.0), ("q", 2, 1, 0.125, 0.0), ("q", 3, 2, 0.25, 0.0), ("q", 4, 2, 0.25, 0.0), ("q", 5, 1, 0.125, 0.0)}
    assert found(assessment.top_distractors(frequencies)) == {("q", 1, 3, 2), ("q", 2, 4, 2), ("q", 3, 2, 1)}


def test_tries_until_correct(spark):
    rows = [("a", 1, t, "i", "c", "p", right, n) for t, n, right in [(30, 3, True), (10, 1, False), (20, 2, None), (20, 2, None), (40, 4, False)]]
    rows += [("b", 1, 5, "i", "c", "p", False, 1), ("b", 1, None, "i", "c", "p", True, 2)]
    assert found(activity.attempts_to_first_correct(spark.createDataFrame(rows, PROBLEMS))) == {("a", 1, "p", 4, 5, True), ("b", 1, "p", None, 1, False)}


def test_what_follows_an_impression(spark):
    events = lambda *ids: spark.createDataFrame([("u", 1, 0, i, "c") for i in ids], EVENTS)
    attempts = spark.createDataFrame([("u", 1, 0, "z", "c", "p", right, 1) for right in (True, False, None)], PROBLEMS)
    assert found(activity.impression_funnel(events("x", "x", "y", "z"), events("y"), attempts)) == {
        ("x", "u", 1, 2, 0, 0, 0, "load"), ("y", "u", 1, 1, 1, 0, 0, "submit"), ("z", "u", 1, 1, 0, 3, 1, "attempt")}


def test_loads_roll_up_through_the_outline(spark):
    loads = spark.createDataFrame([("u", c, 0, "i", p) for c, p in [(1, "p"), (1, "p"), (1, "q"), (2, None), (2, "x")]], EVENTS)
    outline = spark.createDataFrame([("p", "s", "a"), ("p", "s", "a"), ("p", "t", "b"), ("q", "s", "c")], "content_id string, section string, activity_name string")
    none = "(unknown)"
    assert found(activity.outline_activity_rollup(loads, outline)) == {
        (1, "s", "a", "activity", 2), (1, "s", "c", "activity", 1), (1, "t", "b", "activity", 2), (2, none, none, "activity", 2),
        (1, "s", None, "section", 3), (1, "t", None, "section", 2), (2, none, None, "section", 2),
        (1, None, None, "course", 5), (2, None, None, "course", 2), (None, None, None, "all", 7)}


def test_dumps_are_audited(spark):
    schema = "dump_file string, user_uuid string, course_id long, timestamp long"
    rows = [("d/1970-01-05.json", "u", 1, 4 * DAY), ("d/1970-01-05.json", "u", 1, 4 * DAY), ("d/1970-01-05.json", "u", None, None),
            ("d/1970-01-05.json", "u", None, None), ("d/1970-01-05.json", "v", 2, 3 * DAY), ("d/1970-01-05.json", "v", 2, 3 * DAY - 1), ("d/none.json", "w", 1, 0)]
    raw = {"loads": spark.createDataFrame(rows, schema)}
    assert found(activity.event_arrival_audit(raw)) == {("loads", "d/1970-01-05.json", 6, 2, 1, 2), ("loads", "d/none.json", 1, 0, 0, 0)}
    enrolled = spark.createDataFrame([("u", 1)], "user_uuid string, course_id long")
    users = spark.createDataFrame([("u",), ("v",)], "uuid string")
    assert found(activity.dropped_event_report(raw, enrolled, users)) == {
        ("loads", None, "null_course", 2), ("loads", 2, "not_enrolled_here", 2), ("loads", 1, "unknown_user", 1)}


def test_students_of_a_course(spark):
    enrolled = spark.createDataFrame([("a", 1, "student"), ("b", 1, "student"), ("b", 1, "student"), ("c", 1, "student"), ("t", 1, "teacher"),
                                      ("a", 2, "student"), ("t", 2, "teacher"), ("a", 3, "student")], "user_uuid string, course_id long, role string")
    assert found(learners.multi_course_learners(enrolled)) == {("a", 3, (1, 2, 3)), ("t", 2, (1, 2))}
    loads = spark.createDataFrame([("a", 1, 40 * DAY, "i", "p"), ("b", 1, 12 * DAY - 1, "i", "p"), ("a", 2, None, "i", "p")], EVENTS)
    assert found(activity.inactive_students(loads, enrolled)) == {(1, "b", 12 * DAY - 1, 28), (1, "c", None, None)}
    on_the_day = loads.replace(12 * DAY - 1, 12 * DAY)
    assert found(activity.inactive_students(on_the_day, enrolled)) == {(1, "c", None, None)}
    grades = spark.createDataFrame([("a", 1, 5, 50.0), ("a", 1, 5, 70.0), ("t", 1, 6, 1.0), ("x", 9, 5, 1.0)],
                                   "user_uuid string, course_id long, assessment_id long, grade_percentage double")
    assert found(learners.grade_item_coverage(grades, enrolled)) == {(1, 5, 1, 3, 1 / 3), (1, 6, 0, 3, 0.0), (9, 5, 0, 0, None)}
    quizzes = spark.createDataFrame([(1, 5, "a", 1, 40.0, 0, 1)], ATTEMPTS)
    problems = spark.createDataFrame([("a", 1, 50 * DAY, "i", "c", "p", right, 1) for right in (True, None)], PROBLEMS)
    profile = {(r["user_uuid"], r["course_id"]): tuple(r)[2:] for r in
               learners.learner_course_profile(enrolled, grades, quizzes, loads, loads.limit(0), problems).collect()}
    assert profile == {("a", 1): (2, 60.0, 1, 1, 0, 2, 1, 40 * DAY, 50 * DAY), ("b", 1): (0, None, 0, 1, 0, 0, 0, 12 * DAY - 1, 12 * DAY - 1),
                       ("c", 1): (0, None, 0, 0, 0, 0, 0, None, None), ("a", 2): (0, None, 0, 1, 0, 0, 0, None, None), ("a", 3): (0, None, 0, 0, 0, 0, 0, None, None)}


def test_minutes_count_on_the_day_a_session_starts(spark):
    rows = [("u", 1, DAY - 60_000, DAY + 60_000), ("u", 1, 0, 30_000), ("u", 1, DAY, DAY)]
    times = activity.time_on_task(spark.createDataFrame(rows, "user_uuid string, course_id long, start_ms long, end_ms long"))
    assert {(r["day"].isoformat(), r["sessions"], r["minutes"]) for r in times.collect()} == {("1970-01-01", 2, 2.5), ("1970-01-02", 1, 0.0)}


def test_leading_pages(spark):
    """Thirty pages, two of them busy; estimates may exceed the truth by a thousandth of all loads."""
    true = {f"p{i}": 500 if i < 2 else i for i in range(30)}
    loads = spark.createDataFrame([(f"u{n % 7}", 1, 0, "i", p) for p, count in true.items() for n in range(count)], EVENTS)
    listed = dict(found(approx.approx_top_pages(loads)))
    assert {"p0", "p1"} <= set(listed) and len(listed) >= 20
    assert all(true[p] <= n <= true[p] + sum(true.values()) / 1000 for p, n in listed.items())
    assert {p for p, n in true.items() if n >= sum(true.values()) / 100} <= set(listed)
    assert dict(found(approx.approx_learners_per_page(loads))) == {p: min(7, n) for p, n in true.items() if n}


def test_timeline_holds_every_dated_row(spark):
    tables = {"assessments": spark.createDataFrame([(5, "Quiz")], "id long, name string"),
              "quiz_attempts": spark.createDataFrame([(1, 5, "u", 1, 40.0, 3, 4), (2, 5, "u", 1, 40.0, 5, None)], ATTEMPTS),
              "grades": spark.createDataFrame([("u", 1, 5, 50.0, 6)], "user_uuid string, course_id long, assessment_id long, grade_percentage double, time_submitted long"),
              "content_loads": spark.createDataFrame([("u", 1, 7, "i", "p"), ("u", 1, None, "i", "p")], EVENTS),
              "ib_input_submissions": spark.createDataFrame([("u", 1, 8, "b")], "user_uuid string, course_id long, timestamp long, input_content_id string"),
              "ib_pset_problem_attempts": spark.createDataFrame([("u", 1, 9, "i", "c", "x", True, 1)], PROBLEMS)}
    assert found(practice.learner_timeline(tables)) == {
        ("u", 1, 3000, "quiz_start", "Quiz", None), ("u", 1, 4000, "quiz_finish", "Quiz", 40.0), ("u", 1, 5000, "quiz_start", "Quiz", None),
        ("u", 1, 6000, "grade", "Quiz", 50.0), ("u", 1, 7, "load", "p", None), ("u", 1, 8, "submission", "b", None), ("u", 1, 9, "problem", "x", 1.0)}
