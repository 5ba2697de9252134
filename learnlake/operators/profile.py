"""Figures on every column of the published tables, for the data dictionary of a release."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType

# Longer values are told apart by their SHA-256 digest, so that long texts aren't shuffled.
# A digest with its prefix is longer than any value that stands for itself.
LONGEST_VALUE = 64


def _figures(name: str, kind: DataType) -> Column:
    """(column_name, value, measure, blank) of one column of a row."""
    value, blank = F.col(f"`{name}`"), F.lit(False)
    if isinstance(kind, StringType):
        text, measure, blank = value, F.char_length(value), ~value.rlike(r"\P{IsWhite_Space}")
    elif isinstance(kind, ArrayType):
        text, measure, blank = F.to_json(value), F.size(value), F.size(value) == 0
    elif isinstance(kind, BooleanType):
        text, measure = value.cast("string"), F.lit(None)
    else:
        # Adding zero makes negative zero equal to zero.
        text, measure = (value + F.lit(0)).cast("string"), F.when(~F.isnan(value.cast("double")), value)
    short = F.when(F.octet_length(text) <= LONGEST_VALUE, text).otherwise(
        F.concat(F.lit("sha256:"), F.sha2(text.cast("binary"), 256)))
    return F.struct(F.lit(name).alias("column_name"), F.when(value.isNotNull(), short).alias("value"),
                    F.when(value.isNotNull(), measure.cast("double")).alias("measure"),
                    F.coalesce(blank, F.lit(False)).alias("blank"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values, blanks and extremes per column, also of empty tables.

    ``low`` and ``high`` are the extremes of numbers (NaN aside), of the length of texts and of
    the number of items in lists. Every table is read once: all columns' values are counted
    in one grouping that combines equal values before the shuffle.
    """
    values = reduce(DataFrame.unionByName, [
        df.select(F.lit(table).alias("table_name"), F.inline(F.array(*[_figures(f.name, f.dataType) for f in df.schema])))
        for table, df in tables.items()])
    spark = values.sparkSession
    listed = spark.createDataFrame([(table, name) for table, df in tables.items() for name in df.columns],
                                   "table_name string, column_name string")
    keys = ["table_name", "column_name"]
    counted = (values.groupBy(*keys, "value")
               .agg(F.count(F.lit(1)).alias("n"), F.first("measure").alias("measure"), F.first("blank").alias("blank"))
               .groupBy(*keys)
               .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                    F.count("value").alias("distinct_values"), F.sum(F.when(F.col("blank"), F.col("n"))).alias("blanks"),
                    F.min("measure").alias("low"), F.max("measure").alias("high")))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("rows", "nulls", "distinct_values", "blanks")]
    return listed.join(counted, keys, "left").select(*keys, *counts, "low", "high")
