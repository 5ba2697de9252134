"""Dropout, capacity, centrality, durations, copying, anonymity and page paths against plain Python."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlake.operators.anonymity import anonymized_groups, member_figures
from learnlake.operators.capacity import peak_open_attempts
from learnlake.operators.centrality import central_pages
from learnlake.operators.copying import copied_answers
from learnlake.operators.durations import add_days, calendar_periods, period_durations, read_days
from learnlake.operators.paths import frequent_paths, weekly_sequences
from learnlake.operators.retention import dropout_curves

WEEK = 604_800_000
DAY = 86_400_000


def test_dropout_curve_by_hand(spark):
    """Five students: two leave after week 0 and 2, two stay to the end, one has a single late event."""
    spans = {"a": (0, 0), "b": (0, 2 * WEEK + 5), "c": (0, 9 * WEEK), "d": (WEEK, 9 * WEEK), "e": (9 * WEEK, 9 * WEEK)}
    events = [(u, 1, t) for u, both in spans.items() for t in both] * 2 + [("t", 1, 10 * WEEK), ("a", 1, None)]
    roles = [(u, 1, "student") for u in spans] + [("t", 1, "teacher"), ("x", 1, "student")]
    found = dropout_curves(spark.createDataFrame(roles, "user_uuid string, course_id long, role string"),
                           spark.createDataFrame(events, "user_uuid string, course_id long, timestamp long")).collect()
    assert sorted((r["week"], r["at_risk"], r["dropouts"], r["censored"], round(r["survival"], 9)) for r in found) == [
        (0, 5, 1, 1, 0.8), (2, 3, 1, 0, round(0.8 * 2 / 3, 9)), (8, 2, 0, 1, round(0.8 * 2 / 3, 9)), (9, 1, 0, 1, round(0.8 * 2 / 3, 9))]


def test_peaks_match_counting_every_second(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(3), s, s + rng.randrange(-5, 90)) for s in (86_400 - 200 + rng.randrange(400) for _ in range(90))]
    found = peak_open_attempts(spark.createDataFrame([*rows, (1, None, 5), (9, 7, 7)], "course_id long, time_started long, time_finished long"))
    expected = set()
    for course in (0, 1, 2, None):
        open_at = Counter(t for c, a, b in rows if course in (c, None) for t in range(a, b))
        peak = max(open_at.values())
        at = [t for t, n in open_at.items() if n == peak]
        expected.add((course, peak, min(at), len(at)))
    assert {tuple(r) for r in found.collect()} == expected
    assert peak_open_attempts(spark.createDataFrame([(9, 7, 7)], "course_id long, time_started long, time_finished long")).collect() == []


def test_page_scores_match_the_linear_system(spark):
    rng = random.Random(8)
    pages = [f"p{i}" for i in range(25)]
    moves = Counter((rng.choice(pages[:20]), rng.choice(pages)) for _ in range(120))
    rows = [(a, b, n, c) for (a, b), n in moves.items() if a != b for c in (1, 2)] + [(None, "p1", 9, 1), ("p1", None, 9, 1)]
    found = central_pages(spark.createDataFrame(rows, "from_content_id string, to_content_id string, transitions long, course_id long")).collect()
    names = sorted({p for a, b, *_ in rows if a and b for p in (a, b)})
    weight = np.zeros((len(names), len(names)))
    for a, b, n, _ in rows:
        if a and b:
            weight[names.index(a), names.index(b)] += n
    out = weight.sum(axis=1)
    step = np.where(out[:, None] > 0, weight / np.maximum(out, 1)[:, None], 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * step.T, np.full(len(names), 0.15 / len(names)))
    assert {r["content_id"]: (r["moves_in"], r["moves_out"]) for r in found} == {
        n: (weight[:, i].sum(), out[i]) for i, n in enumerate(names)}
    for row in found:
        assert row["score"] == pytest.approx(exact[names.index(row["content_id"])], rel=1e-3)


def test_durations_of_any_period(spark, scratch):
    """Days added later count like the first ones; quantiles are durations near the right rank."""
    rng = random.Random(3)
    start = int(datetime.datetime(2024, 11, 1, tzinfo=datetime.timezone.utc).timestamp())
    rows = [(c, s, s + int(rng.lognormvariate(6, 1))) for c in (1, 2) for s in (start + rng.randrange(100 * 86_400) for _ in range(4000))]
    attempts = spark.createDataFrame(rows + [(1, start, None), (1, start, start - 9)], "course_id long, time_started long, time_finished long")
    early = F.col("time_started") < start + 30 * 86_400
    add_days(attempts.where(early), f"{scratch}/days")
    add_days(attempts.where(~early), f"{scratch}/days")
    periods = calendar_periods(datetime.date(2024, 11, 1), datetime.date(2025, 2, 8))
    assert len(periods) == 4 + 2 + 2 and (datetime.date(2024, 10, 1), datetime.date(2024, 12, 31)) in periods
    values = defaultdict(list)
    for course, a, b in rows:
        day = datetime.datetime.fromtimestamp(a, datetime.timezone.utc).date()
        for period in periods:
            if period[0] <= day <= period[1]:
                values[course, *period].append(b - a)
    found = period_durations(read_days(spark, f"{scratch}/days"), periods).collect()
    assert {(r[0], r[1], r[2]): r[3] for r in found} == {k: len(v) for k, v in values.items()}
    for course, first, last, n, p50, p90 in found:
        ordered = sorted(values[course, first, last])
        for share, value in ((0.5, p50), (0.9, p90)):
            ranks = [i for i, v in enumerate(ordered, 1) if v == value]
            assert ranks and min(abs(r - share * n) for r in ranks) <= max(1, 0.02 * n)


def test_copied_answers_match_all_pairs(spark):
    """Made-up answer sheets, some copied with a few changes; one exported attempt stands on two rows."""
    rng = random.Random(6)
    sheets: list[list[int]] = []
    for _ in range(60):
        sheet = [rng.randrange(4) for _ in range(12)]
        sheets += [[a if rng.random() > 0.04 else rng.randrange(4) for a in sheet] for _ in range(4)]
    attempts = [(i, i % 2, i % 3, f"u{i % 90}", 1000 + i) for i in range(len(sheets))]
    attempts = [(i, c // 9, a // 9, u, x) for i, c, a, u, x in attempts] + [(900, 0, 0, "other", 1000)]
    sheets_of = {i: s for i, s in enumerate(sheets)} | {900: sheets[0]}
    responses = [(i, q, q * 4 + a) for i, s in sheets_of.items() for q, a in enumerate(s)] * 2
    choices = [(q * 4 + a, 1.0 if a == 0 else None if a == 1 else 0.0) for q in range(12) for a in range(4)]
    found = copied_answers(
        spark.createDataFrame(attempts, "id long, course_id long, assessment_id long, user_uuid string, lms_attempt_id long"),
        spark.createDataFrame(responses, "attempt_id long, question_number long, answer_id long"),
        spark.createDataFrame(choices, "id long, grade double")).collect()
    expected = {}
    for x, y in itertools.combinations(attempts, 2):
        a, b = set(enumerate(sheets_of[x[0]])), set(enumerate(sheets_of[y[0]]))
        shared = a & b
        wrong = sum(answer > 1 for _, answer in shared)
        if x[1:3] == y[1:3] and x[3] != y[3] and x[4] != y[4] and wrong >= 3 and len(shared) >= 0.8 * len(a | b):
            expected[x[0], y[0]] = (len(shared), wrong, len(shared) / len(a | b))
    pairs = {(r["attempt_a"], r["attempt_b"]): (r["shared"], r["shared_wrong"], r["similarity"]) for r in found}
    assert len(pairs) == len(found) and len(expected) > 100
    assert all(expected[pair] == figures for pair, figures in pairs.items())
    assert len(pairs) >= 0.9 * len(expected)


def cut_by_hand(members: list[tuple], k: int) -> list[list[tuple]]:
    """Members are (loads, problems, grade)."""
    options = []
    for axis in (0, 1):
        for limit in {m[axis] for m in members}:
            low = sum(m[axis] <= limit for m in members)
            if min(low, len(members) - low) >= k:
                options.append((-min(low, len(members) - low), axis, limit))
    if not options:
        return [members]
    _, axis, limit = min(options)
    return cut_by_hand([m for m in members if m[axis] <= limit], k) + cut_by_hand([m for m in members if m[axis] > limit], k)


def test_anonymized_groups_match_recursive_cuts(spark):
    """Small courses are pooled per role; a null role is a role of its own."""
    rng = random.Random(9)
    members = [(course, role, rng.randrange(30), rng.randrange(12), rng.choice([None, 40.0, 80.0]))
               for course, role, n in [(1, "student", 70), (2, "student", 3), (3, "student", 4), (1, "teacher", 2), (2, None, 6), (3, None, 1)]
               for _ in range(n)]
    found = anonymized_groups(spark.createDataFrame(members, "course_id long, role string, loads long, problems long, grade double")).collect()
    sizes = Counter(m[:2] for m in members)
    pools = defaultdict(list)
    for course, role, *figures in members:
        pools[course if sizes[course, role] >= 5 else None, role].append(tuple(figures))
    expected = set()
    for key, group in pools.items():
        for part in cut_by_hand(group, 5) if len(group) >= 5 else []:
            grades = [g for *_, g in part if g is not None]
            expected.add((*key, len(part), min(m[0] for m in part), max(m[0] for m in part), min(m[1] for m in part), max(m[1] for m in part),
                          round(sum(grades) / len(grades), 9) if len(grades) >= 5 else None))
    assert {(*r[:7], None if r[7] is None else round(r[7], 9)) for r in found} == expected
    assert min(r["members"] for r in found) >= 5


def test_member_figures(spark):
    """Repeated enrollments are one member; members without activity have zeros."""
    pair = "user_uuid string, course_id long"
    figures = member_figures(spark.createDataFrame([("a", 1, "student")] * 2 + [("b", 1, None)], f"{pair}, role string"),
                             spark.createDataFrame([("a", 1)] * 3 + [("a", 2)], pair), spark.createDataFrame([("a", 1)], pair),
                             spark.createDataFrame([("a", 1, 50.0), ("a", 1, 100.0)], f"{pair}, grade_percentage double"))
    assert {tuple(r) for r in figures.collect()} == {(1, "student", 3, 1, 75.0), (1, None, 0, 0, None)}


def test_frequent_paths_match_all_subsequences(spark):
    """Short weeks of few pages; repeated events and unnamed pages don't matter."""
    rng = random.Random(4)
    loads = [(f"u{u}", 1, (4 + 7 * week) * DAY + rng.randrange(5 * DAY), rng.choice("ABCD")) for u in range(40) for week in (0, 1)
             for _ in range(rng.randrange(1, 6))]
    rows = loads + loads[:30] + [("u1", 1, None, "A"), ("u1", 1, 5 * DAY, None)]
    found = frequent_paths(weekly_sequences(spark.createDataFrame(rows, "user_uuid string, course_id long, timestamp long, content_id string")))
    weeks = defaultdict(set)
    for user, _, at, page in loads:
        weeks[user, (at - 4 * DAY) // (7 * DAY)].add((at, page))
    followers = defaultdict(set)
    for (user, _), visits in weeks.items():
        pages = [page for page, _ in itertools.groupby(page for _, page in sorted(visits))]
        for length in range(2, len(pages) + 1):
            for path in itertools.combinations(pages, length):
                followers[path].add(user)
    expected = {path: len(users) for path, users in followers.items() if len(users) >= 5}
    assert max(map(len, expected)) >= 3
    rows = found.collect()
    assert len(rows) == len(expected) and {tuple(r["pages"]): r["learners"] for r in rows} == expected


def read_counted(spark, rows, schema):
    """The rows as a table, with a counter of how often one is read."""
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema), reads


def test_sequences_of_pages_are_read_once(spark):
    sequences, reads = read_counted(spark, [(f"u{i}", ["a", "b", "c"]) for i in range(6)], "user_uuid string, pages array<string>")
    assert {tuple(r["pages"]) for r in frequent_paths(sequences).collect()} == {("a", "b"), ("a", "c"), ("b", "c"), ("a", "b", "c")}
    assert reads.value == 6
