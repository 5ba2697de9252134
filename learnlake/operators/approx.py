"""Approximate summaries that stay cheap however large the event tables grow.

Each keeps a small, mergeable sketch per group instead of the raw values:
HyperLogLog++ registers for distinct counts and Greenwald-Khanna summaries for
quantiles, both combined partially on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.operators.assessment import attempt_seconds

# Binary logarithm of the hashes that a distinct-count sketch keeps.
SKETCH_LOG_SIZE = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_learners_per_page(loads: DataFrame) -> DataFrame:
    """Estimated distinct learners per page.

    A theta sketch counts up to 2**SKETCH_LOG_SIZE learners of a page exactly and
    more with a standard error below 1%.
    """
    return loads.groupBy("content_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_uuid", SKETCH_LOG_SIZE))
        .cast("bigint").alias("learners_est"))


def approx_duration_quantiles(attempts: DataFrame) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th percentiles of attempt durations per assessment."""
    timed = attempt_seconds(attempts).where(F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return (timed.groupBy("assessment_id").agg(q.alias("_q"))
            .select("assessment_id", *[F.col("_q")[i].cast("bigint").alias(n)
                                       for i, n in enumerate(["p25", "p50", "p75", "p90"])]))


def approx_top_pages(loads: DataFrame, top: int = 20, heavy_share: float = 0.01) -> DataFrame:
    """The most loaded pages: the ``top`` pages by loads, plus any page with ``heavy_share`` of all loads.

    Page counts are combined partially on each task (one small row per page
    per task), so the shuffle carries at most pages x tasks rows and the
    counts are exact, which meets any error bound on the estimate. The top comes
    from a sorted limit, the heavy pages from a comparison with the total.
    """
    counts = loads.groupBy("content_id").agg(F.count(F.lit(1)).alias("loads_est"))
    leading = counts.orderBy(F.desc("loads_est"), "content_id").limit(top)
    total = counts.agg(F.sum("loads_est").alias("_total"))
    heavy = (counts.join(F.broadcast(total), F.col("loads_est") >= F.col("_total") * F.lit(heavy_share))
             .drop("_total"))
    return leading.unionByName(heavy).distinct()
