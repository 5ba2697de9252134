"""Updating the published tables equals compiling everything anew."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from learnlake.operators.tables import PublishedTables
from learnlake.plans.incremental import course_changes, update_tables
from learnlake.sources.inputs import load_inputs

from .conftest import data_dir


def test_update_equals_full_compile(spark, scratch):
    """One export is new, one lost a user, one is withdrawn; the rest is taken from the run before."""
    now = load_inputs(spark, data_dir("sf0.001"))
    books = now.gradebook_exports
    paths = sorted(r[0] for r in books.where(~F.contains("source_path", F.lit("resent"))).select("source_path").collect())
    moved = F.when(F.endswith("source_path", F.lit("/" + paths[0].rsplit("/", 1)[1])), F.regexp_replace("source_path", r"[^/]*$", "99999.json"))
    earlier = replace(
        now, gradebook_exports=books.withColumn("source_path", F.coalesce(moved, "source_path")),
        roster_exports=now.roster_exports.withColumn("source_path", F.coalesce(moved, "source_path")).withColumn(
            "users", F.when(F.contains("source_path", F.lit(paths[1].rsplit("/", 1)[1])), F.slice("users", 2, 10**6)).otherwise(F.col("users"))))
    first, second = f"{scratch}/first", f"{scratch}/second"
    update_tables(earlier, first)
    tables = update_tables(now, second, previous=first)
    full = PublishedTables(now, "incremental").all_tables()
    for name, table in tables.items():
        assert table.count() == full[name].count(), name
        assert table.exceptAll(full[name]).isEmpty(), name
    changes = {r["course_id"]: r["change"] for r in course_changes(spark, second, first).collect()}
    course = [int(p.rsplit("/", 1)[1].split(".")[0]) for p in paths]
    assert changes == {99999: "removed", course[0]: "added", course[1]: "changed", **{c: "unchanged" for c in course[2:]}}
    built = {r[0] for r in spark.read.parquet(f"{second}/manifest").where(F.col("course_id") == course[2])
             .where("kind = 'gradebook'").select("built").collect()}
    assert built == {first}
