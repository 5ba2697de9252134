"""Validation rules with rows that break them, odd letters and grades, empty exports and repeated deliveries."""

from __future__ import annotations

import glob
import sys

from pyspark.sql import functions as F

from learnlake.contracts import CONTRACTS
from learnlake.operators import flatten
from learnlake.operators.activity import fold_case
from learnlake.operators.assessment import grade_distribution
from learnlake.operators.tables import PublishedTables
from learnlake.sources.catalogs import CATALOG_COLUMNS
from learnlake.sources.exports import GRADEBOOK_SCHEMA, ROSTER_SCHEMA, current_exports
from learnlake.sources.inputs import RawInputs

ID = "0b0e2c52-7c55-4b5c-9c7c-0c2b0d9f1a11"


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), CONTRACTS[name].schema)


def test_every_letter_folds_as_in_python(spark):
    letters = [c for c in map(chr, range(1, sys.maxunicode + 1)) if not 0xD800 <= ord(c) < 0xE000 and (c.casefold() != c or c.isalpha() and ord(c) < 0x3000)]
    rows = spark.createDataFrame([(c, f"a{c}b") for c in letters], "letter string, text string")
    assert [r["letter"] for r in rows.withColumn("folded", fold_case(F.col("text"))).collect()
            if r["folded"] != f"a{r['letter']}b".casefold()] == []


def test_grades_that_are_no_finite_number(spark):
    values = [float("inf"), float("-inf"), float("nan"), 1e300, 104.5, -4.0, 100.0, 0.0]
    found = grade_distribution(table(spark, "grades", *[(1, ID, 7, v, 5) for v in values]), table(spark, "assessments", (1, "Quiz"))).collect()
    held = {r["bin_start"]: r["grades"] for r in found if r["grades"]}
    assert held == {None: 4, 100: 1, -10: 1, 90: 1, 0: 1}
    assert len(found) == 13 and abs(sum(r["share"] for r in found) - 1) < 1e-9


def attempt(kind, text, items):
    return (ID, 1, ID, 5, ID, ID, ID, "main", kind, text, items, True, 1, True)


def test_empty_exports_give_no_rows(spark):
    """Exports with empty and with missing lists."""
    books = current_exports(spark.createDataFrame([("g/1.json", [], [], {}), ("g/2.json", None, None, None)], GRADEBOOK_SCHEMA))
    rosters = current_exports(spark.createDataFrame([("u/1.json", []), ("u/2.json", None)], ROSTER_SCHEMA))
    for rows_of in (flatten.grade_items, flatten.quizzes, flatten.attempt_summaries, flatten.selected_answers):
        assert rows_of(books).collect() == []
    assert flatten.enrollments(rosters).collect() == flatten.courses(rosters).collect() == flatten.users(rosters, "00" * 16).collect() == []


def test_quiz_answers_are_never_broadcast(spark, scratch):
    """A small gradebook file with 40,000 answers of one made-up attempt."""
    attempt = {"id": 5, "quiz": 2, "userid": 3, "attempt": 1}
    summary = {**attempt, "timestart": 1, "timefinish": 2, "sumgrades": 1.0}
    book = {"source_path": "g/1.json", "quizzes": [{"id": 2, "name": "Quiz", "sumgrades": 1.0, "course": 1}],
            "usergrades": [{"userid": 3, "gradeitems": [{"itemname": "Quiz", "percentageformatted": "1 %", "gradedatesubmitted": 2}]}],
            "attempts": {"3": {"2": {"summaries": [summary], "details": {"5": {
                "attempt": attempt, "questions": [{"slot": 1, "answer": ["yes"] * 40_000}]}}}}}}
    roster = {"source_path": "u/1.json", "users": [{"id": 3, "uuid": ID, "email": "e", "roles": [], "enrolledcourses": []}]}
    spark.createDataFrame([book], GRADEBOOK_SCHEMA).write.parquet(f"{scratch}/books")
    catalogs = {"quiz_slots": [("Quiz", 1, "q")], "answer_choices": [(1, "q", "yes", 1.0, ""), (2, "q", "no", 0.0, "")]}
    inputs = RawInputs(spark.read.schema(GRADEBOOK_SCHEMA).parquet(f"{scratch}/books"), spark.createDataFrame([roster], ROSTER_SCHEMA), **{
        name: spark.createDataFrame(catalogs.get(name, []), ", ".join(f"{c} {t}" for c, t in columns))
        for name, columns in CATALOG_COLUMNS.items()}, content_loaded=None, input_submitted=None, problem_attempted=None)
    responses = PublishedTables(inputs).quiz_attempt_multichoice_responses()
    assert [tuple(r) for r in responses.distinct().collect()] == [(0, 1, "q", 0)] and responses.count() == 40_000
    inside = None
    for line in responses._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if inside is not None and depth <= inside:
            inside = None
        if inside is None and "BroadcastExchange" in line:
            inside = depth
        assert inside is None or "Generate explode(q" not in line
