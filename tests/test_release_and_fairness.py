"""Learning curves, question bias, column profiles and redacted responses against plain Python."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import defaultdict

import pytest

from learnlake.operators.fairness import course_districts, question_bias
from learnlake.operators.practice import learning_curves
from learnlake.operators.profile import column_profile
from learnlake.operators.redaction import name_key, redact, redact_responses


def test_learning_curves(spark):
    """Ties in time go by problem id; one correct row among a problem's earliest rows is enough."""
    rows = [("a", 1, "s", "p2", 5, False), ("a", 1, "s", "p1", 5, None), ("a", 1, "s", "p2", 5, True), ("a", 1, "s", "p1", 9, True),
            ("a", 2, "s", "p3", 1, True), ("b", 1, "s", "p2", 7, True), ("b", 1, "s", "p2", 7, True), ("b", 1, "t", "p9", 7, False),
            ("b", 1, "s", None, 1, True), ("b", 1, None, "p1", 1, True), ("b", 1, "s", "p1", None, True)]
    attempts = spark.createDataFrame(rows, "user_uuid string, course_id long, pset_content_id string, "
                                           "pset_problem_content_id string, timestamp long, correct boolean")
    assert sorted(map(tuple, learning_curves(attempts).collect())) == [
        ("s", 1, 3, 2, 2 / 3), ("s", 2, 1, 1, 1.0), ("t", 1, 1, 0, 0.0)]
    assert learning_curves(attempts.limit(0)).collect() == []


def test_question_bias_equals_summing_every_level(spark):
    rng = random.Random(3)
    districts = [(1, "north", 1), (1, "north", 0), (2, "south", None), (3, "north", 1), (3, "south", 1), (4, "", 1), (5, None, 1)]
    attempts = [(i, rng.choice([7, 8]), rng.choice([1, 2, 3, 4, 5, 6])) for i in range(400)]
    credit = [(i, f"q{q}", rng.choice([None, 0.0, 0.5, 1.0, 1.0])) for i, _, _ in attempts for q in range(4) if rng.random() < 0.8]
    credit += [(i, "one", 1.0) for i, _, course in attempts if course == 1]
    found = question_bias(spark.createDataFrame(credit, "attempt_id long, question_id string, credit double"),
                          spark.createDataFrame(attempts, "id long, assessment_id long, course_id long"),
                          course_districts(spark.createDataFrame(districts, "course_id long, district string, part long"))).collect()

    places = defaultdict(set)
    for course, district, _ in districts:
        if district:
            places[course].add(district)
    at = {i: (assessment, places[course]) for i, assessment, course in attempts}
    score = defaultdict(int)
    for i, _, c in credit:
        score[i] += c == 1.0
    expected = {}
    for question in {q for _, q, _ in credit}:
        for district in ("north", "south"):
            cells = defaultdict(lambda: [0, 0, 0, 0])
            for i, q, c in credit:
                if q == question and at[i][1]:
                    cells[at[i][0], score[i]][2 * (district not in at[i][1]) + (c != 1.0)] += 1
            inside, outside = (sum(x[k] + x[k + 1] for x in cells.values()) for k in (0, 2))
            if inside and outside:
                above = sum(a * d / (a + b + c + d) for a, b, c, d in cells.values())
                below = sum(b * c / (a + b + c + d) for a, b, c, d in cells.values())
                expected[question, district] = (inside, outside, pytest.approx(above / below) if below else None)
    assert len(expected) == 8
    assert {(r["question_id"], r["district"]): (r["inside"], r["outside"], r["odds_ratio"]) for r in found} == expected


def test_column_profile(spark):
    """Odd values: NaN, both zeros, white space of all kinds, lists with nulls, long texts, an empty table."""
    rows = [(1, 0.0, "a", True, ["x", None]), (2, -0.0, "  ", None, ["x", "null"]), (2, math.nan, "", False, []),
            (None, math.nan, "A", True, None), (5, None, "é" * 100, True, ["x", None]), (5, 2.5, "é" * 99 + "e", True, ["x,"]),
            (5, math.inf, None, True, ["x"])]
    full = spark.createDataFrame(rows, "n long, x double, t string, b boolean, l array<string>")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in column_profile({"full": full, "none": full.limit(0)}).collect()}
    assert found == {
        ("full", "n"): (7, 1, 3, 0, 1.0, 5.0), ("full", "x"): (7, 1, 4, 0, 0.0, math.inf), ("full", "t"): (7, 1, 6, 2, 0.0, 100.0),
        ("full", "b"): (7, 1, 2, 0, None, None), ("full", "l"): (7, 1, 5, 1, 0.0, 2.0),
        **{("none", c): (0, 0, 0, 0, None, None) for c in "nxtbl"}}


@pytest.mark.parametrize("text, expected, count", [
    ("ask JOSÉ or Weiss,  then\tAnn-Lee", "ask [name] or [name],  then\t[name]-Lee", 3),
    (unicodedata.normalize("NFD", "José's idea"), "[name]'s idea", 1),
    ("write to (ann@mail.example.org), ok", "write to [email] ok", 1),
    ("@ann a@ @ é@x 3@4", "@[name] a@ @ [email] [email]", 3),
    ("Annie annex O o", "Annie annex O o", 0),
    ("", "", 0)])
def test_redaction_of_one_text(text, expected, count):
    """The names and addresses are made up for this test."""
    assert redact(text, {"josé", "weiss", "ann", "o"}) == (expected, count)


def test_responses_lose_only_names_of_their_course(spark):
    """People, courses and answers are made up for this test."""
    users = spark.createDataFrame([("u1", "Ann Marie", "O'Weiß"), ("u2", "Bo", None), ("u2", "Bo", "Kim"), ("u3", "Else", "Where")],
                                  "uuid string, first_name string, last_name string")
    enrollments = spark.createDataFrame([("u1", 1, "teacher"), ("u1", 1, "student"), ("u2", 1, "student"), ("u3", 2, None)],
                                        "user_uuid string, course_id long, role string")
    answers = [(1, "marie and WEISS o else"), (1, "marie and WEISS o else"), (2, "marie and else"), (1, None), (1, ""), (1, "kim\n bo@x")]
    found = redact_responses(spark.createDataFrame(answers, "course_id long, response string"), users, enrollments)
    assert found.columns == ["course_id", "response", "redactions"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, "[name] and [name] o else", 2), (1, "[name] and [name] o else", 2), (2, "marie and [name]", 1), (1, None, 0), (1, "", 0),
        (1, "[name]\n [email]", 2)], key=str)
