"""Tie problem attempts to the page loads they came from while both kinds of events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

KEYS = ("user_uuid", "course_id", "impression_id", "content_id")
WITHIN = "60 minutes"
# Events may arrive 30 days after their date; two more days cover the rest of both dates.
LATENESS = "32 days"


def load_attempt_pairs(loads: DataFrame, attempts: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Pairs of a load and an attempt on it within the hour after, from published events.

    Works on tables and on streams. A stream keeps each event until none that could pair
    with it may still arrive: ``lateness`` and the hour after it, measured against the latest
    event times seen on both sides. Repeated events give repeated pairs.
    """
    def timed(events: DataFrame, side: str, *more: str) -> DataFrame:
        at = F.timestamp_millis("timestamp").alias(f"{side}_at")
        kept = events.where("timestamp is not null").select(
            *[F.col(k).alias(f"{side}_{k}") for k in KEYS], F.col("timestamp").alias(f"{side}_ms"), at, *more)
        return kept.withWatermark(f"{side}_at", lateness)

    matches = [F.col(f"load_{k}") == F.col(f"attempt_{k}") for k in KEYS]
    soon = F.expr(f"attempt_at >= load_at and attempt_at <= load_at + interval {WITHIN}")
    joined = timed(loads, "load").join(timed(attempts, "attempt", "pset_problem_content_id", "correct"), [*matches, soon])
    return joined.select(*[F.col(f"load_{k}").alias(k) for k in KEYS], "pset_problem_content_id", "load_ms", "attempt_ms", "correct")


def start_pairing(pairs: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append pairs to a Parquet folder. The checkpoint holds waiting events and progress; each pair lands once."""
    writer = (pairs.writeStream.format("parquet").outputMode("append").queryName("load_attempt_pairs")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output)
