"""Orders in which many learners work through pages, found by growing frequent paths page by page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions.columns import utc_week_start
from learnlake.operators.joins import broadcast_if_small
from learnlake.session import checkpoint_root


def weekly_sequences(loads: DataFrame) -> DataFrame:
    """(user_uuid, pages): the pages of each learner, course and ISO week in order of time.

    A page that directly follows itself counts once. Repeated events are one visit. Only the
    visits of one learner in one week and course are gathered in a row.
    """
    visits = loads.where("timestamp is not null and content_id is not null").select(
        "user_uuid", "course_id", utc_week_start("timestamp").alias("week"), F.struct("timestamp", "content_id").alias("visit"))
    ordered = (visits.groupBy("user_uuid", "course_id", "week").agg(F.array_sort(F.collect_set("visit")).alias("visits"))
               .select("user_uuid", F.col("visits.content_id").alias("all")))
    moved = F.filter("all", lambda page, i: (i == 0) | (page != F.get("all", i - 1)))
    return ordered.select("user_uuid", moved.alias("pages"))


def frequent_paths(sequences: DataFrame, min_learners: int = 5, min_percent: int = 1) -> DataFrame:
    """(pages, learners): all paths of two or more pages that enough learners followed.

    A sequence follows a path if it holds its pages in this order, others in between or not.
    Enough are at least ``min_learners`` and ``min_percent`` of all learners.

    Each turn makes the frequent paths one page longer. For every path only the rest of each
    sequence behind its earliest match is kept, since a longer path must go on there. These
    rests are many and long, the frequent paths few, so it is the paths that move to the rests.
    """
    checkpoint_root(sequences.sparkSession)
    # Stored once, as the count and the first turn read the sequences several times.
    sequences = sequences.checkpoint(eager=True)
    learners = sequences.agg(F.count_distinct("user_uuid")).first()[0]
    enough = (F.col("learners") >= min_learners) & (100 * F.col("learners") >= min_percent * learners)
    rests = sequences.select("user_uuid", F.array().cast("array<string>").alias("path"), F.col("pages").alias("rest"))
    found = []
    while True:
        steps = rests.select("user_uuid", "path", "rest", F.explode(F.array_distinct("rest")).alias("page"))
        # Distinct learners are counted after partial aggregation, so a path that all follow isn't gathered.
        longer = (steps.groupBy("path", "page").agg(F.count_distinct("user_uuid").alias("learners")).where(enough)
                  .checkpoint(eager=True))
        if longer.isEmpty():
            break
        found.append(longer.select(F.concat("path", F.array("page")).alias("pages"), "learners"))
        behind = F.slice("rest", F.array_position("rest", F.col("page")).cast("int") + 1, F.size("rest"))
        rests = (steps.join(broadcast_if_small(longer.select("path", "page")), ["path", "page"])
                 .select("user_uuid", F.concat("path", F.array("page")).alias("path"), behind.alias("rest"))
                 .where(F.size("rest") > 0).checkpoint(eager=True))
    empty = sequences.sparkSession.createDataFrame([], "pages array<string>, learners bigint")
    return reduce(DataFrame.unionByName, found[1:], empty)
