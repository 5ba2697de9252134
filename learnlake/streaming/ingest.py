"""Continuous ingestion of event dump files into the published event tables.

Each event kind is read with Structured Streaming from a landing folder where
dump files arrive. Events are kept when their (user_uuid, course_id) is an
enrolled pair - a stream-static semi-join against the enrollments of the
current rosters - projected to the published columns and appended to the
published table. Progress lives in a checkpoint per kind: after a stop, the
query resumes with the first unprocessed file, and the file sink's commit log
makes each input file's rows land exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnlake.contracts import CONTRACTS
from learnlake.functions.columns import response_arms
from learnlake.sources.events import event_schema

# Published table fed by each event kind.
EVENT_TABLE_OF_KIND = {
    "content_loaded": "content_loads",
    "input_submitted": "ib_input_submissions",
    "problem_attempted": "ib_pset_problem_attempts",
}


def event_stream(spark: SparkSession, kind: str, landing: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw events of one kind from the dump files arriving under ``landing``."""
    reader = (spark.readStream.schema(event_schema(kind)).format(fmt)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def publish_events(events: DataFrame, kind: str, enrolled_pairs: DataFrame) -> DataFrame:
    """Raw events (batch or stream) to the rows of their published table."""
    kept = events.join(enrolled_pairs, ["user_uuid", "course_id"], "left_semi")
    if kind == "problem_attempted":
        text, items = response_arms(F.col("response"))
        kept = kept.withColumn("response_string", text).withColumn("response_array", items)
    return CONTRACTS[EVENT_TABLE_OF_KIND[kind]].project(kept)


@dataclass
class IngestPaths:
    landing_root: str
    output_root: str
    checkpoint_root: str

    def landing(self, kind: str) -> str:
        return f"{self.landing_root.rstrip('/')}/{kind}"

    def output(self, kind: str) -> str:
        return f"{self.output_root.rstrip('/')}/{EVENT_TABLE_OF_KIND[kind]}"

    def checkpoint(self, kind: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/ingest-{kind}"


def start_ingest(spark: SparkSession, paths: IngestPaths, enrolled_pairs: DataFrame,
                 available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start one appending stream per event kind; returns the running queries.

    With ``available_now`` each query processes every file present when it
    starts, then stops; otherwise it keeps polling the landing folder.
    """
    queries = []
    for kind in EVENT_TABLE_OF_KIND:
        rows = publish_events(event_stream(spark, kind, paths.landing(kind),
                                           max_files_per_trigger=max_files_per_trigger),
                              kind, enrolled_pairs)
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", paths.checkpoint(kind))
                  .queryName(f"ingest_{kind}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="30 seconds")
        queries.append(writer.start(paths.output(kind)))
    return queries


def ingested_counts(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rows per published event table written by the ingest streams."""
    parts = []
    for kind, table in EVENT_TABLE_OF_KIND.items():
        df = spark.read.schema(CONTRACTS[table].schema).parquet(paths.output(kind))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
