"""Events are kept by enrollment without being shuffled."""

from __future__ import annotations

from learnlake.operators.tables import PublishedTables
from learnlake.sources.events import event_schema
from learnlake.sources.exports import ROSTER_SCHEMA
from learnlake.sources.inputs import RawInputs

OTHERS = ("gradebook_exports", "quiz_slots", "question_texts", "answer_choices", "ib_inputs", "ib_problems",
          "course_outline", "input_submitted", "problem_attempted")


def test_enrolled_events_are_not_shuffled(spark):
    """Also where the planner would not broadcast by itself; repeated entries repeat no event."""
    entry = (7, "u-7", "Ann", "Made-up", "ann@example.org", [("student",)], [(1, "Course")])
    rosters = spark.createDataFrame([("lms/users/1.json", [entry, entry])], ROSTER_SCHEMA)
    event = ("i", "uri", 5, "loaded", "page", "v", "dump")
    events = spark.createDataFrame([("u-7", 1, *event), ("u-7", 2, *event), ("u-8", 1, *event), (None, 1, *event)],
                                   event_schema("content_loaded"))
    tables = PublishedTables(RawInputs(roster_exports=rosters, content_loaded=events, **dict.fromkeys(OTHERS)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loads = tables.content_loads()
        plan = loads._jdf.queryExecution().executedPlan().toString()
        assert [(r["user_uuid"], r["course_id"]) for r in loads.collect()] == [("u-7", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
