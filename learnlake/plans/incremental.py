"""Keep the published tables up to date as course exports are added, changed and withdrawn.

Each run has a folder of its own, which later runs only read. Its manifest lists, for
every course, the current gradebook, roster and event rows: a digest of what they were
made from and the run that stored them. A new run compares digests and

- flattens only exports that are new or differ; the rows of all others are read from the
  runs that stored them, and those of withdrawn exports are no longer listed;
- filters and writes the events of a course only if its enrollments or its event dumps changed;
- builds the other tables from the stored rows. Their surrogate ids count through all courses
  in document order, so one new export can move every id behind it.

The manifest is written last: a run that stops halfway leaves the run before it as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.contracts import CONTRACTS, EVENT_TABLES, TABLE_NAMES
from learnlake.operators import flatten
from learnlake.operators.tables import PublishedTables
from learnlake.sources.exports import current_exports
from learnlake.sources.inputs import RawInputs

MANIFEST = "kind string, course_id bigint, source_path string, digest bigint, built string"
COURSE = "export_course"
GRADEBOOK, ROSTER = "gradebook", "roster"

# Rows that are kept of each gradebook, by the name under which the table builder looks for them.
GRADEBOOK_ROWS = {"grade_items": flatten.grade_items, "quiz_list": flatten.quizzes,
                  "summaries": flatten.attempt_summaries, "answers": flatten.selected_answers}
RAW_EVENTS = {"content_loads": "content_loaded", "ib_input_submissions": "input_submitted",
              "ib_pset_problem_attempts": "problem_attempted"}


def _gradebook_digest() -> Column:
    """Digest of a gradebook's content; maps can't be hashed as such, so their entries are."""
    attempts = F.transform(F.map_entries("attempts"), lambda user: F.struct(
        user.key, F.transform(F.map_entries(user.value), lambda quiz: F.struct(
            quiz.key, quiz.value.summaries, F.map_entries(quiz.value.details)))))
    return F.xxhash64("usergrades", "quizzes", attempts)


def _read_manifest(spark: SparkSession, run: str | None) -> DataFrame:
    return spark.createDataFrame([], MANIFEST) if run is None else spark.read.schema(MANIFEST).parquet(f"{run}/manifest")


def _carry_over(now: DataFrame, before: DataFrame, run: str) -> DataFrame:
    """Manifest rows for ``now``: built earlier where path and digest are the same, else in this run."""
    known = before.select("kind", "course_id", F.col("source_path").alias("old_path"), F.col("digest").alias("old_digest"),
                          F.col("built").alias("old_built"))
    same = F.col("source_path").eqNullSafe(F.col("old_path")) & (F.col("digest") == F.col("old_digest"))
    listed = (now.join(known, ["kind", "course_id"], "left")
              .select("kind", "course_id", "source_path", "digest",
                      F.when(same, F.col("old_built")).otherwise(F.lit(run)).alias("built")))
    # A few numbers per course, fixed now because reads and writes depend on them.
    return listed.checkpoint(eager=True)


def _courses(manifest: DataFrame, kind: str, built: str) -> DataFrame:
    return F.broadcast(manifest.where((F.col("kind") == kind) & (F.col("built") == built))
                       .select(F.col("course_id").alias(COURSE)))


def _store(rows: DataFrame, path: str) -> None:
    """Write rows by course. Rebalancing splits large courses over tasks and spares small files."""
    rows.hint("rebalance", COURSE).write.partitionBy(COURSE).parquet(path)


def _stored(like: DataFrame, manifest: DataFrame, kind: str, name: str) -> DataFrame:
    """The listed rows of one kind, from all runs that stored some; ``like`` has their columns."""
    spark = like.sparkSession
    runs = [row["built"] for row in manifest.where(F.col("kind") == kind).select("built").distinct().collect()]
    parts = [spark.read.schema(like.schema).parquet(f"{run}/{name}").join(_courses(manifest, kind, run), COURSE, "left_semi")
             for run in sorted(runs)]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], like.schema)).drop(COURSE)


def _update_exports(inputs: RawInputs, run: str, before: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Store the rows of new and changed exports; returns the manifest and all current rows."""
    gradebooks, rosters = current_exports(inputs.gradebook_exports), current_exports(inputs.roster_exports)
    now = (gradebooks.select(F.lit(GRADEBOOK).alias("kind"), "course_id", "source_path", _gradebook_digest().alias("digest"))
           .unionByName(rosters.select(F.lit(ROSTER).alias("kind"), "course_id", "source_path",
                                       F.xxhash64("users").alias("digest"))))
    manifest = _carry_over(now, before, run)
    new_books = gradebooks.withColumn(COURSE, F.col("course_id")).join(_courses(manifest, GRADEBOOK, run), COURSE, "left_semi")
    current = {}
    for name, rows_of in GRADEBOOK_ROWS.items():
        # A row's file gives its course: a quiz names another one at times.
        rows = _with_course(rows_of, new_books)
        _store(rows, f"{run}/{name}")
        current[name] = _stored(rows, manifest, GRADEBOOK, name)
    documents = (rosters.withColumn(COURSE, F.col("course_id")).join(_courses(manifest, ROSTER, run), COURSE, "left_semi"))
    _store(documents, f"{run}/rosters")
    current["rosters"] = _stored(documents, manifest, ROSTER, "rosters")
    return manifest, current


def _with_course(rows_of, gradebooks: DataFrame) -> DataFrame:
    rows = rows_of(gradebooks)
    if "_ord" not in rows.columns:
        return rows.withColumn(COURSE, F.col("course_id"))
    paths = F.broadcast(gradebooks.select(F.col("source_path").alias("_path"), COURSE))
    return rows.join(paths, F.col("_ord.source_path") == F.col("_path")).drop("_path")


def _update_events(builder: PublishedTables, run: str, before: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Store the events of courses whose enrolled users or dumps changed; returns the manifest and all current events."""
    enrolled = builder.enrolled_pairs.groupBy("course_id").agg(
        F.sum(F.xxhash64("user_uuid").cast("decimal(38,0)")).alias("users"))
    now = []
    for table, kind in RAW_EVENTS.items():
        dumps = builder.inputs.events(kind).groupBy("course_id", "dump_file").agg(F.count(F.lit(1)).alias("events"))
        arrived = dumps.groupBy("course_id").agg(
            F.sum(F.xxhash64("dump_file", "events").cast("decimal(38,0)")).alias("dumps"))
        now.append(enrolled.join(arrived, "course_id").select(
            F.lit(table).alias("kind"), "course_id", F.lit(None).cast("string").alias("source_path"),
            F.xxhash64("users", "dumps").alias("digest")))
    manifest = _carry_over(reduce(DataFrame.unionByName, now), before, run)
    current = {}
    for table, kind in RAW_EVENTS.items():
        raw = builder.inputs.events(kind)
        fresh = raw.join(_courses(manifest, table, run).withColumnRenamed(COURSE, "course_id"), "course_id", "left_semi")
        rows = builder.published_events(table, fresh).withColumn(COURSE, F.col("course_id"))
        _store(rows, f"{run}/{table}")
        current[table] = _stored(rows, manifest, table, table)
    return manifest, current


def update_tables(inputs: RawInputs, run: str, previous: str | None = None, salt: str = "incremental") -> dict[str, DataFrame]:
    """Bring the sixteen published tables up to date with ``inputs`` and return them.

    ``run`` is a new folder, ``previous`` the folder of the run before (none: everything is
    built). The tables equal a full compile of ``inputs``, surrogate ids included. ``salt`` must
    stay the same from run to run, so that generated user ids do. Rules are not checked here.
    """
    spark = inputs.gradebook_exports.sparkSession
    before = _read_manifest(spark, previous)
    builder = PublishedTables(inputs, salt)
    exports, rows = _update_exports(inputs, run, before)
    for name, df in rows.items():
        setattr(builder, name, df)
    for name in TABLE_NAMES:
        if name not in EVENT_TABLES:
            builder.table(name).write.parquet(f"{run}/tables/{name}")
    events, _ = _update_events(builder, run, before)
    exports.unionByName(events).coalesce(1).write.parquet(f"{run}/manifest")
    return stored_tables(spark, run)


def stored_tables(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    """The sixteen published tables as of one run."""
    manifest = _read_manifest(spark, run)
    tables = {}
    for name in TABLE_NAMES:
        empty = spark.createDataFrame([], CONTRACTS[name].schema)
        tables[name] = (_stored(empty.withColumn(COURSE, F.lit(0).cast("bigint")), manifest, name, name)
                        if name in EVENT_TABLES else spark.read.schema(empty.schema).parquet(f"{run}/tables/{name}"))
    return tables


def course_changes(spark: SparkSession, run: str, previous: str | None) -> DataFrame:
    """(course_id, change) for every course of either run: added, removed, changed or unchanged.

    A course has changed when the content of its current gradebook or roster differs.
    """
    exports = F.col("kind").isin(GRADEBOOK, ROSTER)
    new = _read_manifest(spark, run).where(exports).select("course_id", "kind", "digest", F.lit(1).alias("new"), F.lit(0).alias("old"))
    old = _read_manifest(spark, previous).where(exports).select("course_id", "kind", "digest", F.lit(0).alias("new"), F.lit(1).alias("old"))
    digests = (new.unionByName(old).groupBy("course_id", "kind", "digest")
               .agg(F.sum("new").alias("new"), F.sum("old").alias("old")))
    change = (F.when(F.sum("old") == 0, "added").when(F.sum("new") == 0, "removed")
              .when(F.count_if(F.col("new") != F.col("old")) > 0, "changed").otherwise("unchanged"))
    return digests.groupBy("course_id").agg(change.alias("change"))


def update_report(spark: SparkSession, run: str, previous: str | None) -> DataFrame:
    """What happened to each course in a run, and how many published rows it has now."""
    tables = stored_tables(spark, run)
    attempts = tables["quiz_attempts"]
    responses = tables["quiz_attempt_multichoice_responses"].join(
        attempts.select(F.col("id").alias("attempt_id"), "course_id"), "attempt_id")
    counted = {"enrollments": [tables["enrollments"]], "grades": [tables["grades"]], "quiz_attempts": [attempts],
               "quiz_responses": [responses], "events": [tables[name] for name in EVENT_TABLES]}
    rows = reduce(DataFrame.unionByName, [df.groupBy("course_id").agg(F.count(F.lit(1)).alias("n")).withColumn("what", F.lit(what))
                                          for what, dfs in counted.items() for df in dfs])
    counts = rows.groupBy("course_id").pivot("what", list(counted)).agg(F.sum("n"))
    return (course_changes(spark, run, previous).join(counts, "course_id", "left")
            .select("course_id", "change", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counted]))
