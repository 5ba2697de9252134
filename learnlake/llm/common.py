"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.session import checkpoint_root, ship_package

# Words are separated by the six ASCII white-space characters only.
WORD = r"[^\x20\x09-\x0D]+"
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 512


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def column(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Store ``frame`` in the session's shared checkpoint folder and read it from there."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def with_python(frame: DataFrame) -> DataFrame:
    """Prepare the session for the Python functions applied to ``frame``.

    Workers get this package, and at most ``TEXTS_PER_BATCH`` rows at a time: the
    session's larger default would hold gigabytes of long documents at once.
    """
    spark = frame.sparkSession
    ship_package(spark)
    if int(spark.conf.get(BATCH_SETTING)) > TEXTS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, str(TEXTS_PER_BATCH))
    return frame


def replace_columns(frame: DataFrame, **values: Column) -> DataFrame:
    """Add result columns; an input column of the same name (in any case) gives way."""
    taken = {name.lower() for name in values}
    kept = [column(name) for name in frame.columns if name.lower() not in taken]
    return frame.select(*kept, *[value.alias(name) for name, value in values.items()])
