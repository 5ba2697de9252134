"""Pairs of page loads and attempts: the stream gives what the tables give, stops included."""

from __future__ import annotations

from learnlake.streaming.pairs import load_attempt_pairs, start_pairing

MINUTE, DAY = 60_000, 86_400_000
LOADS = "user_uuid string, course_id long, impression_id string, content_id string, timestamp long"
ATTEMPTS = LOADS + ", pset_problem_content_id string, correct boolean"


def test_stream_equals_batch_after_restarts(spark, scratch):
    """Attempts come before, with and 20 days after their loads; ends of the hour count, nulls and others don't."""
    loads, attempts = [[], [], []], [[], [], []]
    for i in range(60):
        at = (30 + i) * DAY
        key = (f"u{i % 7}", 1, f"i{i}", "page")
        loads[i % 3].append((*key, at))
        for late, right in ((0, True), (60 * MINUTE, False), (60 * MINUTE + 1, True), (-1, True)):
            attempts[(i + late) % 3].append((*key, at + late, "problem", right))
    loads[1] += [loads[1][0], ("u", None, "i", "page", 40 * DAY), ("u", 1, "i", "page", None)]
    attempts[2] += [("u", None, "i", "page", 40 * DAY, "problem", True), ("u", 1, "i", "page", 40 * DAY, "problem", True)]
    for part in range(3):
        spark.createDataFrame(loads[part], LOADS).write.parquet(f"{scratch}/loads/part={part}")
        spark.createDataFrame(attempts[part], ATTEMPTS).write.parquet(f"{scratch}/attempts/part={part}")
        streams = [spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/{name}")
                   for name, schema in (("loads", LOADS), ("attempts", ATTEMPTS))]
        start_pairing(load_attempt_pairs(*streams, lateness="70 days"), f"{scratch}/out", f"{scratch}/state").awaitTermination()
    batch = load_attempt_pairs(spark.createDataFrame(sum(loads, []), LOADS), spark.createDataFrame(sum(attempts, []), ATTEMPTS)).collect()
    found = spark.read.parquet(f"{scratch}/out").collect()
    assert len(batch) == 2 * 61
    assert sorted(map(str, found)) == sorted(map(str, batch))
