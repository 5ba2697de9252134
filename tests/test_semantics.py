"""Semantics of the building blocks on small rows built here, checked by brute force."""

from __future__ import annotations

import json
import os
import random
import uuid

from pyspark.sql import functions as F

from learnlake.functions.columns import (generated_uuid, generated_uuid_namespace,
                                         grade_problem, is_uuid, parse_percentage)
from learnlake.operators import flatten
from learnlake.operators.keys import dense_index
from learnlake.operators.sessions import SESSION_GAP_MS, sessions
from learnlake.sources.exports import current_exports, quarantined_exports, read_roster_files


def test_generated_uuid_matches_python_uuid5(spark):
    ns = generated_uuid_namespace("fixed-salt")
    rows = [(1, "a@example.org"), (2, None), (3, "Ünï@example.org")]
    df = spark.createDataFrame(rows, "user_id bigint, email string")
    got = [r[0] for r in df.orderBy("user_id").select(
        generated_uuid(ns, F.col("user_id"), F.col("email"))).collect()]
    want = [str(uuid.uuid5(uuid.UUID(ns), f"{i}\u001f{e if e is not None else chr(0)}"))
            for i, e in rows]
    assert got == want


def test_percentages_and_grade_problems(spark):
    rows = [("80.00 %", 1), ("-", None), ("0.00 %", 1), ("abc", 1), ("100.01 %", 1),
            ("nan", 1), ("80d", 1), ("55 %", None), (None, 1), ("%  12.5 %", 1)]
    df = spark.createDataFrame(rows, "t string, ts bigint")
    got = df.select(parse_percentage(F.col("t")).alias("p"),
                    grade_problem(F.col("t"), F.col("ts")).alias("q")).collect()
    values = [r["p"] for r in got]
    assert values[0] == 80.0 and values[1] is None and values[2] == 0.0
    assert values[3] is None and values[6] is None and values[9] == 12.5
    assert [r["q"] for r in got] == [None, "unparsable", None, "unparsable", "out_of_range",
                                     "nan", "unparsable", "missing_time", "unparsable", None]


def test_uuid_forms(spark):
    u = "0f8fad5b-d9cb-469f-a165-70867728950e"
    rows = [(u,), (u.upper(),), (u.replace("-", ""),), ("{" + u + "}",), ("urn:uuid:" + u,),
            ("undefined",), (None,), (u[:-1],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(is_uuid(F.col("v")))
           .collect()]
    assert got == [True, True, True, True, True, False, False, False]


def test_dense_index_is_dense_and_ordered(spark):
    keys = list(range(0, 3000, 3))
    random.Random(7).shuffle(keys)
    df = spark.createDataFrame([(k, f"row{k}") for k in keys], "k bigint, v string").repartition(5)
    got = dense_index(df, ["k"], "id").collect()
    by_key = sorted((r["k"], r["id"]) for r in got)
    assert [i for _, i in by_key] == list(range(len(keys)))


def _brute_sessions(events):
    out = []
    groups = {}
    for u, c, t, p in events:
        groups.setdefault((u, c), []).append((t, p))
    for (u, c), evs in groups.items():
        evs.sort()
        start = None
        for t, p in evs:
            if start is None or t - last > SESSION_GAP_MS:
                if start is not None:
                    out.append((u, c, start, last, n, len(pages)))
                start, n, pages = t, 0, set()
            last, n = t, n + 1
            pages.add(p)
        out.append((u, c, start, last, n, len(pages)))
    return sorted(out)


def test_bucketed_sessions_match_brute_force(spark):
    rng = random.Random(3)
    day = 86_400_000
    events = []
    for user in ("a", "b"):
        t = 5 * day - 10 * 60_000
        for _ in range(300):
            t += rng.choice([0, 60_000, SESSION_GAP_MS, SESSION_GAP_MS + 1, 3 * 3_600_000,
                             day + 7])
            events.append((user, 1, t, f"p{rng.randint(1, 4)}"))
    events.append(("a", 2, 7 * day - 1, "p1"))
    events.append(("a", 2, 7 * day + SESSION_GAP_MS - 1, "p2"))
    df = spark.createDataFrame(events, "user_uuid string, course_id bigint, timestamp bigint, "
                                      "content_id string")
    got = sorted(tuple(r) for r in sessions(df, ["user_uuid", "course_id"]).collect())
    assert got == _brute_sessions(events)


def test_current_export_is_greatest_path_and_bad_names_are_quarantined(spark):
    rows = [("lms/grades/2.json",), ("lms/grades/10.json",), ("lms/grades/resent/2.json",),
            ("lms/grades/notes.json",), ("lms/grades/2.json.bak",)]
    df = spark.createDataFrame(rows, "source_path string")
    current = sorted((r["course_id"], r["source_path"]) for r in current_exports(df).collect())
    assert current == [(2, "lms/grades/resent/2.json"), (10, "lms/grades/10.json")]
    assert [r[0] for r in quarantined_exports(df).collect()] == ["lms/grades/notes.json"]


def test_roster_files_keep_entry_order_and_first_email_wins(spark, scratch):
    # Made-up roster entries for the test.
    docs = {"2.json": [{"id": 9, "uuid": "", "firstname": "Ana", "lastname": "B",
                        "email": "Same@x.org", "roles": [{"shortname": "student"}],
                        "enrolledcourses": [{"id": 2, "fullname": "Two"}]},
                       {"id": 7, "uuid": "11111111-1111-1111-1111-111111111111",
                        "firstname": "Bo", "lastname": "C", "email": "same@x.org",
                        "roles": [], "enrolledcourses": []}],
            "10.json": [{"id": 8, "uuid": "22222222-2222-2222-2222-222222222222",
                         "firstname": "Cy", "lastname": "D", "email": "Same@x.org",
                         "roles": [{"shortname": "teacher"}, {"shortname": "student"}],
                         "enrolledcourses": [{"id": 3, "fullname": "Other"}]}]}
    folder = os.path.join(scratch, "users")
    os.makedirs(folder)
    for name, doc in docs.items():
        with open(os.path.join(folder, name), "w") as fh:
            json.dump(doc, fh)
    rosters = current_exports(read_roster_files(spark, folder))
    users = {r["email"]: r for r in flatten.users(rosters, generated_uuid_namespace("t")).collect()}
    assert users["Same@x.org"]["user_id"] == 8
    assert users["same@x.org"]["user_id"] == 7
    enroll = sorted(tuple(r) for r in flatten.enrollments(rosters).collect())
    assert enroll == [(7, 2, None), (8, 10, "teacher"), (9, 2, "student")]
    assert flatten.courses(rosters).collect()[0]["name"] == "Two"
