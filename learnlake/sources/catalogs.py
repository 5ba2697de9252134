"""Content catalogs: quiz slots, question texts, answer choices, interactive blocks,
problem sets, course outline and the research consent list.

Catalogs arrive as Parquet tables or as the headed CSV files the content team
exports. CSV cells hold multi-line, quoted HTML, so files are read with
``multiLine`` and doubled-quote escapes, every cell as text, columns bound by
header name, and empty cells kept as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of each catalog, in the order the published tables expect.
CATALOG_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "quiz_slots": (("quiz_name", "string"), ("question_number", "bigint"),
                   ("question_id", "string")),
    "question_texts": (("id", "string"), ("text", "string"), ("type", "string")),
    "answer_choices": (("line_no", "bigint"), ("question_id", "string"), ("text", "string"),
                       ("grade", "double"), ("feedback", "string")),
    "ib_inputs": (("id", "string"), ("content_id", "string"), ("variant", "string"),
                  ("content", "string"), ("prompt", "string")),
    "ib_problems": (("id", "string"), ("content_id", "string"), ("variant", "string"),
                    ("content", "string"), ("pset_id", "string"), ("problem_type", "string"),
                    ("solution", "string"), ("solution_options", "string")),
    "course_outline": (("section", "string"), ("content_id", "string"),
                       ("activity_name", "string"), ("lesson_page", "string"),
                       ("visible", "bigint")),
    "research_consent": (("course_id", "bigint"), ("district", "string"),
                         ("research_participation", "bigint")),
}


def read_catalog_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A catalog stored as Parquet, read with its full stored schema.

    Every stored column is kept so that the closed-schema check can see extra
    columns; builders project the declared ones.
    """
    if name not in CATALOG_COLUMNS:
        raise KeyError(f"unknown catalog {name!r}")
    return spark.read.parquet(path)


def read_catalog_csv(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A catalog exported as a headed CSV file (or folder of them).

    All cells are read as text and bound by header name; numeric columns are
    converted with ``try_cast`` (bad values become null and are reported by the
    validation rules). For answer choices, whose ids follow record order, the
    record position is captured on the scan as ``line_no``: a multi-line CSV
    file is read by a single task, in file order.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').option("mode", "FAILFAST")
           .csv(path))
    if name == "answer_choices" and "line_no" not in raw.columns:
        raw = raw.withColumn("line_no", F.monotonically_increasing_id())
    cols = []
    for column, dtype in CATALOG_COLUMNS[name]:
        if column not in raw.columns:
            cols.append(F.lit(None).cast(dtype).alias(column))
        elif dtype == "string":
            cols.append(F.coalesce(F.col(column), F.lit("")).alias(column))
        else:
            cols.append(F.col(column).try_cast(dtype).alias(column))
    extra = [F.col(c) for c in raw.columns if c not in dict(CATALOG_COLUMNS[name])]
    return raw.select(*cols, *extra)
