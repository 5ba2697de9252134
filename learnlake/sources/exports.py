"""Per-course LMS exports: gradebook and roster documents.

An export is one document per course file. The course id is the number in the
file's base name (``<dir>/<course_id>.json``). When a course was exported more
than once, the file with the greatest path (byte order) is the current one;
files whose name carries no integer course id are quarantined.

Exports arrive either as a table of already-parsed documents (one row per file,
``source_path`` plus the nested payload) or as the raw JSON files. Both readers
declare the nested schema, so no inference pass runs over the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.columns import course_id_from_path
from learnlake.operators.joins import broadcast_if_small

GRADEBOOK_PAYLOAD = (
    "usergrades ARRAY<STRUCT<userid: BIGINT, gradeitems: ARRAY<STRUCT<"
    "itemname: STRING, percentageformatted: STRING, gradedatesubmitted: BIGINT>>>>, "
    "quizzes ARRAY<STRUCT<id: BIGINT, name: STRING, sumgrades: DOUBLE, course: BIGINT>>, "
    "attempts MAP<STRING, MAP<STRING, STRUCT<"
    "summaries: ARRAY<STRUCT<id: BIGINT, quiz: BIGINT, userid: BIGINT, attempt: BIGINT, "
    "timestart: BIGINT, timefinish: BIGINT, sumgrades: DOUBLE>>, "
    "details: MAP<STRING, STRUCT<attempt: STRUCT<id: BIGINT, quiz: BIGINT, userid: BIGINT, "
    "attempt: BIGINT>, questions: ARRAY<STRUCT<slot: BIGINT, answer: ARRAY<STRING>>>>>>>>"
)
GRADEBOOK_SCHEMA = "source_path STRING, " + GRADEBOOK_PAYLOAD

ROSTER_ENTRY = (
    "STRUCT<id: BIGINT, uuid: STRING, firstname: STRING, lastname: STRING, email: STRING, "
    "roles: ARRAY<STRUCT<shortname: STRING>>, "
    "enrolledcourses: ARRAY<STRUCT<id: BIGINT, fullname: STRING>>>"
)
ROSTER_SCHEMA = f"source_path STRING, users ARRAY<{ROSTER_ENTRY}>"


def read_gradebook_table(spark: SparkSession, path: str) -> DataFrame:
    """Gradebook documents stored as a Parquet table, one row per export file."""
    return spark.read.schema(GRADEBOOK_SCHEMA).parquet(path)


def read_roster_table(spark: SparkSession, path: str) -> DataFrame:
    """Roster documents stored as a Parquet table, one row per export file."""
    return spark.read.schema(ROSTER_SCHEMA).parquet(path)


def read_gradebook_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw gradebook exports: a folder of ``<course_id>.json`` files, one JSON object each.

    Each file is one document and so one row; a document cannot be split across
    tasks, but files are read in parallel. Malformed files fail the read.
    """
    df = (spark.read.schema(GRADEBOOK_PAYLOAD)
          .option("multiLine", True).option("mode", "FAILFAST")
          .option("recursiveFileLookup", True)
          .json(path))
    return df.select(F.col("_metadata.file_path").alias("source_path"),
                     "usergrades", "quizzes", "attempts")


def read_roster_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw roster exports: a folder of ``<course_id>.json`` files, each a JSON array.

    The JSON reader would split a top-level array into rows and lose element
    positions, so each file is read as one text value and parsed with
    ``from_json``, which keeps the entries in document order.
    """
    text = (spark.read.option("recursiveFileLookup", True)
            .text(path, wholetext=True))
    return text.select(
        F.col("_metadata.file_path").alias("source_path"),
        F.from_json("value", f"ARRAY<{ROSTER_ENTRY}>", {"mode": "FAILFAST"}).alias("users"))


def with_course_id(exports: DataFrame) -> DataFrame:
    """Add ``course_id`` parsed from each export's file name (null when there is none)."""
    return exports.withColumn("course_id", course_id_from_path(F.col("source_path")))


def quarantined_exports(exports: DataFrame) -> DataFrame:
    """Export files whose base name gives no integer course id."""
    return (with_course_id(exports).where(F.col("course_id").isNull())
            .select("source_path"))


def current_exports(exports: DataFrame) -> DataFrame:
    """The current export per course: the greatest ``source_path`` among its files.

    Whole documents never move through a shuffle: only the paths are scanned
    and aggregated (one small row per course), and that list of winners is
    broadcast back to the document scan when its size allows.
    """
    keyed = with_course_id(exports).where(F.col("course_id").isNotNull())
    winners = (keyed.select("course_id", "source_path").groupBy("course_id")
               .agg(F.max("source_path").alias("source_path")))
    return keyed.join(broadcast_if_small(winners), ["course_id", "source_path"], "left_semi")
