"""Join helpers that keep broadcasts behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (in rows) that is broadcast. Beyond it the join shuffles both
# sides, and adaptive execution splits skewed partitions.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The count runs one cheap job over the (usually narrow, column-pruned) side.
    When the side is larger it is returned unhinted, so the planner shuffles it.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
