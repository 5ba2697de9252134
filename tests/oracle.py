"""Compare a Spark result with DuckDB SQL over the same Parquet inputs, as multisets."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = ("gradebook_exports", "roster_exports", "quiz_slots", "question_texts",
                "answer_choices", "ib_inputs", "ib_problems", "course_outline",
                "research_consent", "content_loaded", "input_submitted", "problem_attempted")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.select(*cols).collect()
    exp_set, got_set = as_multiset(expected), as_multiset(got)
    missing = exp_set - got_set
    extra = got_set - exp_set
    assert not missing and not extra, (
        f"{len(expected)} expected vs {len(got)} rows; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
