"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.llm.common import cut_lineage


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def _pairs(frame: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """(node, root) for each given pair of columns of each row."""
    both: list[Column] = [F.struct(F.col(a).alias("node"), F.col(b).alias("root")) for a, b in pairs]
    return frame.select(F.explode(F.array(*both)).alias("pair")).select("pair.*")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every linked node: root is the smallest node reachable from it.

    ``links`` has two columns of one orderable type, in any direction; loops and
    repeated links are allowed. Large-star and small-star steps alternate until no
    link changes: each step hangs the neighbours of a node below the smallest of
    them, so chains shrink quickly and no component is ever gathered in one task.
    Every step is stored in the checkpoint folder, which keeps plans short and
    lets the job go on after a lost executor.
    """
    first, second = links.columns
    links = (links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("root"))
             .where("node != root").distinct())
    links = cut_lineage(links)
    before, now = None, _state(links)
    while now != before and now[0]:
        both = _pairs(links, ("node", "root"), ("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = _pairs(both.join(lowest, "node").where("root > node"), ("root", "low")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node")
        links = cut_lineage(_pairs(small, ("node", "low"), ("root", "low")).where("node != root").distinct())
        before, now = now, _state(links)
    return _pairs(links, ("node", "root"), ("root", "root")).distinct()
