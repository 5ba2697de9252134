"""Run a researcher's own analysis over the published tables and write its results.

An analysis is any function that takes the sixteen published tables by name and
returns named result tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.contracts import TABLE_NAMES
from learnlake.plans.build import published
from learnlake.session import scratch_path
from learnlake.sources import dataset


class TablesByName(Mapping[str, DataFrame]):
    """The published tables by name; each is opened only when it is asked for."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)


Analysis = Callable[[Mapping[str, DataFrame]], dict[str, DataFrame]]


def published_year(spark: SparkSession, published_root: str, year: str) -> TablesByName:
    """The tables published for one academic year."""
    return TablesByName(lambda name: dataset.read_published(spark, published_root, year, name))


def run_analysis(analysis: Analysis, tables: Mapping[str, DataFrame],
                 results_root: str) -> dict[str, DataFrame]:
    """Write each result as headed CSV under ``<results_root>/<result name>``.

    Returns the results as read back from there, with their own columns and types.
    """
    written = {}
    for name, result in analysis(tables).items():
        path = f"{results_root.rstrip('/')}/{name}"
        dataset.write_csv(result, path)
        written[name] = dataset.read_csv_columns(result.sparkSession, path, result.dtypes)
    return written


def grades_by_practice(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Mean grade per course, with and apart by whether the learner tried any problem there."""
    learner = ["user_uuid", "course_id"]
    practised = (tables["ib_pset_problem_attempts"].select(*learner).distinct()
                 .withColumn("learner_group", F.lit("practised")))
    grades = (tables["grades"].join(practised, learner, "left")
              .fillna("not_practised", ["learner_group"]))

    def summary(rows: DataFrame) -> DataFrame:
        return rows.groupBy("course_id", "learner_group").agg(
            F.count_distinct("user_uuid").alias("learners"),
            F.mean("grade_percentage").alias("mean_grade"))

    return {"by_practice": summary(grades),
            "overall": summary(tables["grades"].withColumn("learner_group", F.lit("all")))}


def custom_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Run ``grades_by_practice`` over the tables compiled from ``root``; both results in one."""
    tables = TablesByName(published(spark, root).table)
    results = run_analysis(grades_by_practice, tables, scratch_path(spark, "results"))
    tagged = [df.select(F.lit(name).alias("result"), "*") for name, df in results.items()]
    return tagged[0].unionByName(tagged[1])
