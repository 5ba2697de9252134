"""Learner event dumps: page loads, open-input submissions and problem attempts.

Events arrive in daily dump files (``events/<kind>/<date>.json``). A dump is
either a JSON object ``{"data": [event, ...]}`` or JSON Lines; already-loaded
dumps may also be stored as Parquet with a ``dump_file`` column. Readers
declare the event schema so that no inference pass runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_BASE = ("user_uuid STRING, course_id BIGINT, impression_id STRING, source_uri STRING, "
              "timestamp BIGINT, eventname STRING, content_id STRING, variant STRING")

EVENT_FIELDS: dict[str, str] = {
    "content_loaded": EVENT_BASE,
    "input_submitted": EVENT_BASE + ", response STRING, input_content_id STRING",
    "problem_attempted": (EVENT_BASE + ", pset_content_id STRING, pset_problem_content_id STRING, "
                          "problem_type STRING, "
                          "response STRUCT<string: STRING, array: ARRAY<STRING>>, "
                          "correct BOOLEAN, attempt BIGINT, final_attempt BOOLEAN"),
}

EVENT_KINDS: tuple[str, ...] = tuple(EVENT_FIELDS)


def event_schema(kind: str) -> str:
    """Declared schema of a stored event table (the event fields plus ``dump_file``)."""
    return EVENT_FIELDS[kind] + ", dump_file STRING"


def read_event_table(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Events of one kind stored as Parquet, one row per event."""
    return spark.read.schema(event_schema(kind)).parquet(path)


def read_event_dumps(spark: SparkSession, kind: str, path: str,
                     wrapped: bool = True) -> DataFrame:
    """Raw dump files of one kind.

    ``wrapped`` dumps hold one JSON object whose ``data`` array lists the
    events; each such file is one document read by one task. Otherwise files are
    JSON Lines and split freely. ``dump_file`` is the file the event arrived in.
    """
    fields = EVENT_FIELDS[kind]
    reader = spark.read.option("recursiveFileLookup", True)
    if wrapped:
        docs = (reader.schema(f"data ARRAY<STRUCT<{_struct_body(fields)}>>")
                .option("multiLine", True).json(path))
        events = docs.select(F.col("_metadata.file_path").alias("dump_file"),
                             F.inline("data"))
    else:
        events = (reader.schema(fields).json(path)
                  .withColumn("dump_file", F.col("_metadata.file_path")))
    names = [f.split()[0] for f in _split_fields(fields)]
    return events.select(*names, "dump_file")


def _split_fields(ddl: str) -> list[str]:
    parts, depth, current = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(current.strip())
            current = ""
        else:
            current += ch
    if current.strip():
        parts.append(current.strip())
    return parts


def _struct_body(ddl: str) -> str:
    return ", ".join(f"{f.split(' ', 1)[0]}: {f.split(' ', 1)[1]}" for f in _split_fields(ddl))
