"""PageRank over weighted moves between pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.session import checkpoint_root

STEPS_PER_CHECK = 8


def central_pages(transitions: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """Rank pages by the share of movement that leads to them.

    ``transitions`` is (from_content_id, to_content_id, transitions); moves from or to a null
    page are left out. Scores sum to 1; a page without moves from it passes its score to all.

    Flow is pushed along the moves, starting with 1 at every page, and summed per page. What
    pages without moves would pass on only scales all sums alike, so dividing by the total
    settles it. A step keeps at most ``damping`` of the flow, which bounds all that is still to
    come. As every sum is 1 or more, the work ends once that bound is below ``tolerance``.
    """
    spark = transitions.sparkSession
    checkpoint_root(spark)
    moves = (transitions.where("from_content_id is not null and to_content_id is not null")
             .groupBy(F.col("from_content_id").alias("source"), F.col("to_content_id").alias("target"))
             .agg(F.sum("transitions").alias("moves")).checkpoint(eager=True))
    ends = F.array(F.struct(F.col("source").alias("page"), F.lit(0).cast("bigint").alias("moves_in"), F.col("moves").alias("moves_out")),
                   F.struct(F.col("target").alias("page"), F.col("moves").alias("moves_in"), F.lit(0).cast("bigint").alias("moves_out")))
    pages = (moves.select(F.inline(ends)).groupBy("page").agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
             .checkpoint(eager=True))
    shares = (moves.join(pages.select(F.col("page").alias("source"), "moves_out"), "source")
              .select("source", "target", (damping * F.col("moves") / F.col("moves_out")).alias("share")).checkpoint(eager=True))
    flow = pages.select("page", F.lit(1.0).alias("flow"))
    total = flow
    while True:
        parts = [total]
        for _ in range(STEPS_PER_CHECK):
            flow = (flow.join(shares, flow["page"] == shares["source"])
                    .groupBy(F.col("target").alias("page")).agg(F.sum(F.col("flow") * F.col("share")).alias("flow")))
            parts.append(flow)
        last = len(parts) - 1
        tagged = parts[0].withColumn("step", F.lit(0))
        for step, part in enumerate(parts[1:], 1):
            tagged = tagged.unionByName(part.withColumn("step", F.lit(step)))
        sums = (tagged.groupBy("page").agg(F.sum("flow").alias("total"), F.sum(F.when(F.col("step") == last, F.col("flow"))).alias("flow"))
                .checkpoint(eager=True))
        total = sums.select("page", F.col("total").alias("flow"))
        flow = sums.where("flow is not null").select("page", "flow")
        if (flow.agg(F.sum("flow")).first()[0] or 0.0) * damping / (1 - damping) <= tolerance:
            break
    whole = total.agg(F.sum("flow").alias("whole"))
    return (pages.join(total, "page").join(F.broadcast(whole))
            .select(F.col("page").alias("content_id"), "moves_in", "moves_out", (F.col("flow") / F.col("whole")).alias("score")))
