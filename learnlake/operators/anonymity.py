"""Release figures on learners in groups of at least ``k``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.session import checkpoint_root

AXES = ("loads", "problems")


def member_figures(enrollments: DataFrame, loads: DataFrame, problems: DataFrame, grades: DataFrame) -> DataFrame:
    """(course_id, role, loads, problems, grade) for each distinct enrollment."""
    keys = ["user_uuid", "course_id"]
    members = enrollments.select(*keys, "role").distinct()
    return (members.join(loads.groupBy(*keys).agg(F.count(F.lit(1)).alias("loads")), keys, "left")
            .join(problems.groupBy(*keys).agg(F.count(F.lit(1)).alias("problems")), keys, "left")
            .join(grades.groupBy(*keys).agg(F.avg("grade_percentage").alias("grade")), keys, "left")
            .select("course_id", "role", *[F.coalesce(axis, F.lit(0)).alias(axis) for axis in AXES], "grade"))


def _best_cuts(members: DataFrame, k: int) -> DataFrame:
    """(cell, axis, limit): the cut of each cell whose smaller side is largest, if both sides keep ``k`` members.

    Ties go to loads, then to the lowest limit. Windows run over counts per value, not over members.
    """
    values = F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("value")) for axis in AXES])
    counts = members.select("cell", F.inline(values)).groupBy("cell", "axis", "value").agg(F.count(F.lit(1)).alias("n"))
    line = Window.partitionBy("cell", "axis")
    upto = F.sum("n").over(line.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sides = counts.select("cell", "axis", "value", F.least(upto, F.sum("n").over(line) - upto).alias("smaller"))
    best = sides.where(F.col("smaller") >= k).groupBy("cell").agg(F.max(F.struct(
        "smaller", (F.col("axis") == AXES[0]).alias("first"), (-F.col("value")).alias("minus_value"))).alias("cut"))
    return best.select("cell", F.when(F.col("cut.first"), AXES[0]).otherwise(AXES[1]).alias("axis"),
                       (-F.col("cut.minus_value")).alias("limit"))


def anonymized_groups(members: DataFrame, k: int = 5) -> DataFrame:
    """Cut the members of each course and role into groups of similar activity, none below ``k``.

    Courses with fewer than ``k`` members of a role are pooled per role under a null course; a
    pool that is too small is left out. ``mean_grade`` is null where fewer than ``k`` members have
    a grade. Each turn halves the groups that can still be cut, so turns grow with the logarithm of a group's size.
    """
    checkpoint_root(members.sparkSession)
    cell = F.to_json(F.struct("course_id", "role"))
    named = members.withColumn("cell", cell)
    sizes = named.groupBy("cell").agg(F.count(F.lit(1)).alias("size"))
    rest = (named.join(sizes, "cell").withColumn("course_id", F.when(F.col("size") >= k, F.col("course_id"))).drop("size")
            .withColumn("cell", cell).checkpoint(eager=True))
    done = []
    while not rest.isEmpty():
        cuts = _best_cuts(rest, k)
        value = F.when(F.col("axis") == AXES[0], F.col(AXES[0])).otherwise(F.col(AXES[1]))
        placed = rest.join(cuts, "cell", "left").checkpoint(eager=True)
        done.append(placed.where("axis is null").drop("axis", "limit"))
        rest = placed.where("axis is not null").withColumn(
            "cell", F.concat("cell", F.when(value <= F.col("limit"), "-").otherwise("+"))).drop("axis", "limit")
    groups = reduce(DataFrame.unionByName, done, rest).groupBy("cell", "course_id", "role").agg(
        F.count(F.lit(1)).alias("members"), F.min("loads").alias("loads_from"), F.max("loads").alias("loads_to"),
        F.min("problems").alias("problems_from"), F.max("problems").alias("problems_to"),
        F.when(F.count("grade") >= k, F.avg("grade")).alias("mean_grade"))
    return groups.where(F.col("members") >= k).drop("cell")
