"""Compile a small delivery of raw files made up for the test, and run analyses on small rows."""

from __future__ import annotations

import csv
import json
import os
import random
import uuid

from pyspark.sql import functions as F
from learnlake.operators.practice import (misconception_pairs, practice_before_quiz,
                                          variant_comparison)
from learnlake.plans.analysis import published_year, run_analysis


def name_id(name: str) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_OID, name))


ANN, BOB = name_id("ann"), name_id("bob")


def write_json(path: str, value) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        json.dump(value, f, ensure_ascii=False, indent=1)


def write_rows(path: str, header: list[str], *rows: list) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


def write_course(folder: str, course: int, user: int, user_uuid: str, email: str) -> None:
    attempt = {"id": 70, "quiz": course + 100, "userid": user, "attempt": 1}
    write_json(f"{folder}/lms/users/{course}.json", [{
        "id": user, "uuid": user_uuid, "firstname": "Zoë", "lastname": "Test", "email": email,
        "roles": [{"shortname": "student"}],
        "enrolledcourses": [{"id": course, "fullname": f"Course {course}"}]}])
    write_json(f"{folder}/lms/grades/{course}.json", {
        "usergrades": [{"userid": user, "gradeitems": [
            {"itemname": "Quiz 1", "percentageformatted": "80.00 %", "gradedatesubmitted": 1000},
            {"itemname": "Essay", "percentageformatted": "-", "gradedatesubmitted": None}]}],
        "quizzes": [{"id": course + 100, "name": "Quiz 1", "sumgrades": 5.0, "course": course}],
        "attempts": {str(user): {str(course + 100): {
            "summaries": [{**attempt, "timestart": 900, "timefinish": 1000, "sumgrades": 4.0}],
            "details": {"70": {"attempt": attempt,
                               "questions": [{"slot": 1, "answer": ["two\nlines"]},
                                             {"slot": 2, "answer": []}]}}}}}})


def write_delivery(folder: str) -> None:
    write_course(folder, 1, 11, ANN, "Ann@example.org")
    write_course(folder, 2, 12, BOB, "bob@example.org")
    content, question, page = f"{folder}/content", name_id("question"), name_id("page")
    write_rows(f"{content}/quiz_questions.csv", ["question_id", "quiz_name", "question_number"],
               [question, "Quiz 1", 1])
    write_rows(f"{content}/quiz_question_contents.csv", ["id", "text", "type"],
               [question, 'Say "hi",\nthen leave', "multichoice"])
    write_rows(f"{content}/quiz_multichoice_answers.csv",
               ["question_id", "text", "grade", "feedback"],
               [question, "one", 0, ""], [question, "two\nlines", 1, "Good"])
    write_rows(f"{content}/ib_input_instances.csv",
               ["id", "content_id", "variant", "content", "prompt"],
               [name_id("input"), page, "main", "<p>", ""])
    write_rows(f"{content}/ib_pset_problems.csv",
               ["id", "content_id", "variant", "content", "pset_id", "problem_type", "solution",
                "solution_options"],
               [name_id("problem"), page, "main", "<p>", name_id("pset"), "multiselect", "a", ""])
    write_rows(f"{content}/course_contents.csv",
               ["section", "content_id", "activity_name", "lesson_page", "visible"],
               ["1", page, "Start", "", 1])
    for kind, more in {
            "content_loaded": {},
            "input_submitted": {"response": "", "input_content_id": name_id("input")},
            "problem_attempted": {
                "pset_content_id": name_id("pset"), "pset_problem_content_id": name_id("problem"),
                "problem_type": "multiselect", "response": {"string": "", "array": ["a", "b"]},
                "correct": True, "attempt": 1, "final_attempt": False}}.items():
        events = [{"user_uuid": user, "course_id": course, "impression_id": name_id("view"),
                   "source_uri": "", "timestamp": 5, "eventname": kind, "content_id": page,
                   "variant": "main", **more}
                  for user, course in ((ANN, 1), (BOB, 2), (BOB, 1))]
        write_json(f"{folder}/events/{kind}/2025-01-01.json", {"data": events})


def published_rows(spark, root: str) -> dict[str, list[tuple]]:
    return {name: sorted(map(tuple, df.collect()), key=repr)
            for name, df in published_year(spark, root, "y").items()}


def test_any_analysis_runs(spark, scratch):
    grades = spark.createDataFrame([(1, 50.0), (1, 70.0)], "course_id bigint, grade_percentage double")

    def best(tables):
        return {"best": tables["grades"].groupBy("course_id").agg(
            F.max("grade_percentage").alias("best"), F.lit(True).alias("final"))}

    results = run_analysis(best, {"grades": grades}, scratch)
    assert list(results) == ["best"] and os.path.isdir(f"{scratch}/best")
    assert [tuple(r) for r in results["best"].collect()] == [(1, 70.0, True)]


def test_practice_before_quiz_against_brute_force(spark):
    rng, week = random.Random(3), 7 * 86_400
    event = "user_uuid string, course_id bigint, timestamp bigint, correct boolean"
    quizzes = [(i, 0, rng.choice("ab"), rng.choice([1, 2]), 50.0, rng.randrange(week * 2))
               for i in range(30)] + [(30, 0, "a", 1, None, None), (31, 0, "c", 1, None, week)]
    kinds = [[(rng.choice("ab"), rng.choice([1, 2]), rng.choice([None, rng.randrange(week * 2) * 1000]),
               rng.choice([True, False, None])) for _ in range(300)] for _ in range(3)]
    edge = quizzes[0]
    kinds[0] += [(edge[2], edge[3], (edge[5] - back) * 1000, None) for back in (0, week, week, week + 1)]
    got = practice_before_quiz(
        spark.createDataFrame(quizzes, "id bigint, assessment_id bigint, user_uuid string, "
                                       "course_id bigint, grade_percentage double, time_started bigint"),
        *[spark.createDataFrame(rows, event) for rows in kinds]).collect()
    expected = []
    for quiz, assessment, user, course, grade, start in quizzes:
        if start is None:
            continue
        found = [[r for r in rows if r[:2] == (user, course) and r[2] is not None
                  and (start - week) * 1000 <= r[2] < start * 1000] for rows in kinds]
        expected.append((quiz, assessment, course, grade, *map(len, found),
                         sum(r[3] is True for r in found[2])))
    assert sorted(map(tuple, got)) == expected


def test_variant_comparison(spark):
    loads = spark.createDataFrame([("p", "a", "u"), ("p", None, "u"), ("p", "c", "w")],
                                  "content_id string, variant string, user_uuid string")
    tries = ([("p", "a", "u", 1, True)] * 3 + [("p", "a", "v", 1, False), ("p", "a", "v", 2, True),
             ("p", "b", "v", 1, None), ("p", None, "v", 1, True)]
             + [("p", "b", "v", 1, False)] * 3 + [("p", "b", "v", 1, True)])
    problems = spark.createDataFrame(tries, "content_id string, variant string, user_uuid string, "
                                            "attempt bigint, correct boolean")
    got = {r["variant"]: tuple(r)[2:] for r in variant_comparison(loads, problems).collect()}
    z = 0.5 / (0.5 * 0.5 * (1 / 4 + 1 / 4)) ** 0.5
    assert got == {"a": (1, 2, 4, 0.75, 0.25, 0.5, z), "b": (0, 1, 4, 0.25, 0.75, -0.5, -z),
                   "c": (1, 1, 0, None, 0.5, None, None)}


def test_misconception_pairs(spark):
    responses = spark.createDataFrame(
        [(1, "q1", 10), (1, "q1", 10), (1, "q2", 20), (1, "q1", 11), (2, "q1", 10), (2, "q2", 21),
         (3, "q2", 20), (4, "q2", 22)], "attempt_id bigint, question_id string, answer_id bigint")
    attempts = spark.createDataFrame([(i, 5) for i in range(1, 6)], "id bigint, assessment_id bigint")
    choices = spark.createDataFrame([(10, 0.0), (11, 0.0), (20, 0.0), (21, 1.0), (22, None)],
                                    "id bigint, grade double")
    got = sorted(map(tuple, misconception_pairs(responses, attempts, choices).collect()))
    assert got == [(5, 10, 20, 1, 2, 2, 1.0), (5, 11, 20, 1, 1, 2, 2.0)]
