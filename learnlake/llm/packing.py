"""Pack pieces of text into as few fixed-size sequences as possible.

The plan is made on the histogram of lengths, which has at most ``capacity``
entries however large the corpus is:

1. large lengths are put into groups of equal cardinality and rounded up to the
   largest of their group, which leaves few distinct sizes;
2. a linear programme over configurations (ways to fill one sequence with these
   sizes) finds how often to use each; columns are generated by a knapsack;
3. the actual lengths take the places of the rounded ones;
4. small lengths, and large ones left over by rounding down, go where they fit
   best, the longest first.

The plan says which ranks within a length go to which sequences. Spark ranks the
pieces within their lengths and places them by a join.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.llm.common import column, cut_lineage, replace_columns

# Lengths over this share of the capacity count as large.
LARGE_SHARE = 1 / 8
GROUPS = 24
# Pieces of one length are ranked in so many slices.
SLICES = 64
PLAN_SCHEMA = "length long, from_rank long, ranks long, first_sequence long, offset long"


def _size_groups(counts: np.ndarray, smallest: int) -> list[list[tuple[int, int]]]:
    """Large lengths, longest first, as groups of (length, count) with equal numbers of pieces."""
    capacity = len(counts) - 1
    total = int(counts[smallest:capacity].sum())
    share = max(1, -(-total // GROUPS))
    groups, room = [], 0
    for length in range(capacity - 1, smallest - 1, -1):
        left = int(counts[length])
        while left:
            if not room:
                groups.append([])
                room = share
            part = min(left, room)
            groups[-1].append((length, part))
            left, room = left - part, room - part
    return groups


def _best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The filling of one sequence with the highest total price (unbounded knapsack)."""
    value, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        worth = value[room - sizes[fits]] + prices[fits]
        best = int(worth.argmax())
        if worth[best] > value[room - 1] + 1e-12:
            value[room], pick[room] = worth[best], fits[best]
        else:
            value[room] = value[room - 1]
    content, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if pick[room] < 0 or value[room] == value[room - 1]:
            room -= 1
            continue
        content[pick[room]] += 1
        room -= int(sizes[pick[room]])
    return float(value[capacity]), content


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often each is used, rounded down, from the linear programme."""
    basis = np.diag((capacity // sizes).astype(float))
    while True:
        used = np.linalg.solve(basis, demand)
        worth, column_ = _best_configuration(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), capacity)
        if worth <= 1 + 1e-6:
            return [(basis[:, i].astype(int), int(used[i] + 1e-6)) for i in range(len(sizes)) if used[i] + 1e-6 >= 1]
        step = np.linalg.solve(basis, column_)
        ratio = np.where(step > 1e-9, np.maximum(used, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = column_


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, from_rank, ranks, first_sequence, offset) that place every piece once.

    Piece ``from_rank + i`` of a length lies in sequence ``first_sequence + i`` at ``offset``.
    Where rounding the lengths costs more than it saves, best fit alone needs fewer sequences
    and makes the plan.
    """
    return min((_plan(histogram, capacity, grouped) for grouped in (True, False)), key=lambda made: made[0])[1]


def _plan(histogram: dict[int, int], capacity: int, grouped: bool) -> tuple[int, list[tuple[int, int, int, int, int]]]:
    """Number of sequences and rows of a plan, with or without configurations of grouped lengths."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] = count
    next_rank = np.zeros(capacity + 1, dtype=np.int64)
    plan, open_at, sequences = [], [[] for _ in range(capacity + 1)], 0

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        plan.append((length, int(next_rank[length]), number, sequence, offset))
        next_rank[length] += number

    groups = _size_groups(counts, int(capacity * LARGE_SHARE) + 1) if grouped else []
    if groups:
        sizes = np.array([group[0][0] for group in groups])
        demand = np.array([sum(n for _, n in group) for group in groups], dtype=float)
        queues = [list(reversed(group)) for group in groups]
        for content, times in _configurations(sizes, demand, capacity):
            slots = [g for g, n in enumerate(content) for _ in range(n)]
            # Each place of the configuration takes the next ``times`` pieces of its group.
            runs = []
            for g in slots:
                run, left = [], times
                while left and queues[g]:
                    length, n = queues[g].pop()
                    part = min(n, left)
                    run.append([length, part])
                    left -= part
                    if n > part:
                        queues[g].append((length, n - part))
                runs.append(run + [[0, left]] * bool(left))
            done = 0
            while done < times:
                stretch = min(run[0][1] for run in runs)
                offset = 0
                for run in runs:
                    if run[0][0]:
                        place(run[0][0], stretch, sequences + done, offset)
                        offset += run[0][0]
                    run[0][1] -= stretch
                    if not run[0][1]:
                        run.pop(0)
                open_at[capacity - offset].append((sequences + done, stretch))
                done += stretch
            sequences += times

    for length in range(capacity, 0, -1):
        left = int(counts[length] - next_rank[length])
        room = length
        while left:
            while room <= capacity and not open_at[room]:
                room += 1
            if room > capacity:
                fresh = -(-left // (capacity // length))
                open_at[capacity].append((sequences, fresh))
                sequences, room = sequences + fresh, length
                continue
            sequence, number = open_at[room].pop()
            part = min(number, left)
            place(length, part, sequence, capacity - room)
            open_at[room - length].append((sequence, part))
            if number > part:
                open_at[room].append((sequence + part, number - part))
            left -= part
            room = length  # what was just filled may fit best again
    return sequences, plan


def pack_pieces(pieces: DataFrame, id_column: str = "doc_id", capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (columns id, ``piece``, ``length`` and any others).

    Pieces of a sequence follow each other without a gap from offset 0. Lengths must
    be from 1 to ``capacity``. Repeated rows are packed as often as they occur; null
    ids are packed like others. An empty table gives an empty result.
    """
    salt = F.pmod(F.xxhash64(column(id_column), "piece"), F.lit(SLICES)).cast("int")
    pieces = cut_lineage(pieces)
    slices = cut_lineage(pieces.groupBy("length", salt.alias("slice")).agg(F.count(F.lit(1)).alias("slice_rows")))
    histogram = {row["length"]: row["n"] for row in
                 slices.groupBy("length").agg(F.sum("slice_rows").alias("n")).collect()}
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    rows = packing_plan(histogram, capacity)
    plan = pieces.sparkSession.createDataFrame(rows, PLAN_SCHEMA)
    # Both tables are bounded by the capacity, not by the corpus, so they can be broadcast.
    before = (slices.withColumn("before", F.sum("slice_rows").over(Window.partitionBy("length").orderBy("slice"))
                                - F.col("slice_rows"))
              .select(F.col("length").alias("of_length"), F.col("slice").alias("of_slice"), "before"))
    order = Window.partitionBy("length", salt).orderBy(column(id_column), "piece")
    ranked = (pieces.withColumn("in_slice", F.row_number().over(order) - 1).withColumn("of_slice", salt)
              .join(F.broadcast(before.withColumnRenamed("of_slice", "at_slice")),
                    (F.col("length") == F.col("of_length")) & (F.col("of_slice") == F.col("at_slice")))
              .withColumn("rank", F.col("before") + F.col("in_slice")))
    places = plan.select(F.col("length").alias("plan_length"), "from_rank", "ranks", "first_sequence",
                         F.col("offset").alias("plan_offset"))
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("plan_length"))
                         & (F.col("rank") >= F.col("from_rank"))
                         & (F.col("rank") < F.col("from_rank") + F.col("ranks")))
    return placed.select(*[column(name) for name in pieces.columns],
                         (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"),
                         F.col("plan_offset").alias("offset"))
