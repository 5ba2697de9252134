"""Gap-based sessionization that never puts a learner's whole history in one task.

A session is a run of a learner's events in one course with no gap longer than
``gap_ms``. The obvious plan, a window over each (learner, course) ordered by
time, sends a very active learner's full history to a single task. Here the
timeline is cut into fixed time buckets (one UTC day by default):

1. within each (key, bucket), ``lag`` finds each event's predecessor;
2. a summary row per (key, bucket) - first and last time, last item and the
   last session start inside the bucket - is carried across buckets with a
   window over the summaries, which are bounded by the number of buckets in
   the key's time span, not by its event count;
3. each event's session start is the latest start at or before it: a running
   maximum inside its bucket, else the start carried from earlier buckets.

The result matches the single-window definition exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MS = 1_800_000
BUCKET_MS = 86_400_000


def assign_sessions(events: DataFrame, keys: list[str], ts: str = "timestamp",
                    item: str | None = None, gap_ms: int = SESSION_GAP_MS,
                    bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add ``session_start`` (the session's first timestamp) to each event.

    Events must have a non-null ``ts``. With ``item``, events are ordered by
    (ts, item) and ``prev_item`` is added: the item of the previous event in
    the same session (null for a session's first event).
    """
    order = [F.col(ts)] + ([F.col(item)] if item else [])
    bucketed = events.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket_ms)))
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    stepped = bucketed.withColumn("_prev_ts", F.lag(ts).over(local))
    if item:
        stepped = stepped.withColumn("_prev_item", F.lag(item).over(local))
    inner_start = F.col("_prev_ts").isNotNull() & (F.col(ts) - F.col("_prev_ts") > gap_ms)

    summary_aggs = [F.min(ts).alias("_b_first"), F.max(ts).alias("_b_last"),
                    F.max(F.when(inner_start, F.col(ts))).alias("_b_inner_start")]
    if item:
        summary_aggs.append(F.max_by(item, F.struct(*order)).alias("_b_last_item"))
    summary = stepped.groupBy(*keys, "_bucket").agg(*summary_aggs)
    across = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.withColumn("_before_last", F.lag("_b_last").over(across))
    first_starts = (F.col("_before_last").isNull()
                    | (F.col("_b_first") - F.col("_before_last") > gap_ms))
    summary = (summary.withColumn("_first_starts", first_starts)
               .withColumn("_b_last_start", F.coalesce(
                   "_b_inner_start", F.when(F.col("_first_starts"), F.col("_b_first"))))
               .withColumn("_carried", F.max("_b_last_start").over(
                   across.rowsBetween(Window.unboundedPreceding, -1))))
    carried_cols = ["_first_starts", "_carried"]
    if item:
        summary = summary.withColumn("_before_item", F.lag("_b_last_item").over(across))
        carried_cols.append("_before_item")
    joined = stepped.join(summary.select(*keys, "_bucket", *carried_cols), [*keys, "_bucket"])

    is_first = F.col("_prev_ts").isNull()
    starts = F.when(is_first, F.col("_first_starts")).otherwise(inner_start)
    joined = joined.withColumn("_starts", starts)
    # A range frame includes every row tied on the order key, so the running
    # maximum cannot depend on how ties happen to be ordered.
    running = local.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    joined = joined.withColumn("session_start", F.coalesce(
        F.max(F.when(F.col("_starts"), F.col(ts))).over(running), F.col("_carried")))
    drop = ["_bucket", "_prev_ts", "_starts", *carried_cols]
    if item:
        joined = joined.withColumn("prev_item", F.when(
            ~F.col("_starts"), F.when(is_first, F.col("_before_item")).otherwise(F.col("_prev_item"))))
        drop.append("_prev_item")
    return joined.drop(*drop)


def sessions(events: DataFrame, keys: list[str], ts: str = "timestamp",
             item: str = "content_id", gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per session: keys, start_ms, end_ms, events, pages (distinct ``item``)."""
    marked = assign_sessions(events.where(F.col(ts).isNotNull()), keys, ts, gap_ms=gap_ms)
    return (marked.groupBy(*keys, F.col("session_start").alias("start_ms"))
            .agg(F.max(ts).alias("end_ms"), F.count(F.lit(1)).alias("events"),
                 F.count_distinct(item).alias("pages")))
