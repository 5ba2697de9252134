"""Analyses on small made-up rows with results worked out by hand or another way."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from learnlake.functions.columns import is_uuid
from learnlake.operators import activity, assessment, flatten
from pyspark.sql import functions as F

DAY = 86_400_000
LOADS = "user_uuid string, course_id long, timestamp long, content_id string"
RESPONSES = "attempt_id long, question_id string, answer_id long"


def by_key(frame, *keys):
    """Rows as a dict from the key columns to the others."""
    return {tuple(r[k] for k in keys): tuple(r[c] for c in frame.columns if c not in keys) for r in frame.collect()}


def test_question_statistics(spark):
    choices = spark.createDataFrame([(1, 1.0), (2, 0.5), (3, None), (4, 0.7)], "id long, grade double")
    responses = spark.createDataFrame(
        [(1, "q", 1), (1, "q", 2), (2, "q", 3), (3, "q", 2), (3, "q", 3), (1, "r", 2), (1, "r", 4), (4, "r", 3)], RESPONSES)
    credit = assessment.question_credit(responses, choices)
    assert by_key(credit, "attempt_id", "question_id") == {
        (1, "q"): (1.0,), (2, "q"): (None,), (3, "q"): (0.5,), (1, "r"): (1.0,), (4, "r"): (None,)}
    assert by_key(assessment.question_difficulty(credit), "question_id")[("q",)][:2] == (3, 1)
    same = spark.createDataFrame([(i, 5, "u", 2, 80.0) for i in range(1, 5)],
                                 "id long, assessment_id long, user_uuid string, course_id long, grade_percentage double")
    assert by_key(assessment.item_discrimination(credit, same), "question_id") == {("q",): (3, None), ("r",): (2, None)}
    other = same.withColumn("grade_percentage", F.when(F.col("id") == 1, 90.0).otherwise(50.0))
    assert by_key(assessment.item_discrimination(credit, other), "question_id")[("q",)][1] == pytest.approx(1.0)
    # Credits q: 1, 0, .5, 0 and r: 1, 0, 0, 0 over the four attempts.
    q, r = np.array([1, 0, 0.5, 0]), np.array([1.0, 0, 0, 0])
    alpha = 2 * (1 - (q.var(ddof=1) + r.var(ddof=1)) / (q + r).var(ddof=1))
    assert by_key(assessment.quiz_reliability(same, responses, choices), "assessment_id") == {(5,): (4, 2, pytest.approx(alpha))}


def test_percentile_ranks_with_ties(spark):
    rows = [(1, 5, u, p) for u, p in zip("abcde", [90.0, 70.0, 90.0, 10.0, None])] + [(2, 5, "a", 3.0)]
    ranks = assessment.attempt_percentile_rank(spark.createDataFrame(
        rows, "course_id long, assessment_id long, user_uuid string, grade_percentage double"))
    assert by_key(ranks.select("course_id", "user_uuid", "rank", "percent_rank"), "course_id", "user_uuid") == {
        (1, "a"): (1, 0.0), (1, "c"): (1, 0.0), (1, "b"): (3, 2 / 3), (1, "d"): (4, 1.0), (2, "a"): (1, 0.0)}


def test_grade_bins(spark):
    grades = spark.createDataFrame([(1, 5, g) for g in (100.0, 99.9, 0.0, 104.5, -4.0)], "course_id long, assessment_id long, grade_percentage double")
    found = by_key(assessment.grade_distribution(grades, spark.createDataFrame([(5, "Quiz")], "id long, name string")), "bin_start")
    assert {b: v[3] for (b,), v in found.items()} == {-10: 1, 0: 1, **{b: 0 for b in range(10, 90, 10)}, 90: 2, 100: 1}
    assert found[(90,)] == (1, 5, "Quiz", 2, 0.4)


def test_no_move_across_a_null_page(spark):
    loads = spark.createDataFrame([("u", 1, DAY - 3, "A"), ("u", 1, DAY + 1, None), ("u", 1, DAY + 2, "B"), ("u", 1, DAY + 3, "C")], LOADS)
    assert by_key(activity.page_transitions(loads), "from_content_id", "to_content_id") == {("B", "C"): (1, 1)}


def test_engagement_lists_quiet_activities(spark):
    outline = spark.createDataFrame([("s", "a", "p"), ("s", "a", "p"), ("s", "a", "q"), ("s", "b", "p"), ("t", "", "z")],
                                    "section string, activity_name string, content_id string")
    events = spark.createDataFrame([("u", 1, 1, "p"), ("u", 1, 1, "p"), ("v", 1, 1, "q"), ("w", 1, 1, None), ("w", 1, 1, "x")], LOADS)
    found = activity.course_content_engagement(outline, events, events.limit(0), events.where("content_id = 'q'"))
    assert by_key(found, "section", "activity_name") == {("s", "a"): (2, 3, 0, 1, 2), ("s", "b"): (1, 2, 0, 0, 1), ("t", ""): (1, 0, 0, 0, 0)}


def test_uuid_ends_with_its_last_digit(spark):
    plain = "0123456789abcdef0123456789abcdef"
    rows = spark.createDataFrame([(plain,), (plain + "\n",)], "u string")
    assert [r[0] for r in rows.select(is_uuid(F.col("u"))).collect()] == [True, False]


def test_revisions_compare_neighbouring_files(spark):
    item = lambda name, text: (name, text, None)
    schema = ("course_id long, source_path string, usergrades array<struct<userid long, "
              "gradeitems array<struct<itemname string, percentageformatted string, gradedatesubmitted long>>>>")
    exports = spark.createDataFrame([
        (1, "a", [(9, [item("Q", "50 %"), item("R", None)])]), (1, "b", [(9, [item("Q", "60 %"), item("R", None)])]),
        (1, "c", None), (2, "d", [(9, [item("Q", "1 %")])])], schema)
    found = {(r["source_path"], r["assessment_name"], r["grade_text"], r["change"]) for r in flatten.gradebook_revisions(exports).collect()}
    assert found == {("b", "Q", "50 %", "removed"), ("b", "Q", "60 %", "added"), ("c", "Q", "60 %", "removed"), ("c", "R", None, "removed")}


def test_responses_fold_case(spark):
    rows = spark.createDataFrame([(" STRASSE  1 ",), ("Straße 1",), ("ΟΔΟΣ",), ("οδος",), ("οδοσ",)], "t string")
    found = [r[0] for r in rows.select(activity.normalized_response(F.col("t"))).collect()]
    assert found == ["strasse 1", "strasse 1", "οδοσ", "οδοσ", "οδοσ"]
