"""Remove lines that recur across many sites.

Every line is reduced to a hash. A HyperLogLog sketch per hash estimates on how
many distinct sites the line occurs; sketches merge by aggregation, so a line
that fills a large part of the corpus costs one small sketch per task. Lines
whose estimate lies near the limit are counted exactly. Only built-in DataFrame
functions are used.

The first document (smallest id) that holds such a line keeps it, once: copies
of a whole document on many sites thus lose their copies, not their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.common import column, cut_lineage, replace_columns
from learnlake.operators.joins import broadcast_if_small

MIN_SITES = 10
# Estimates within this share of the limit are counted exactly; at 2**12 registers
# it is more than ten standard errors.
MARGIN = 0.2
LOG_REGISTERS = 12


def _lines(docs: DataFrame, id_column: str, text_column: str, site_column: str) -> DataFrame:
    """(id, text_hash, site, position, line): one row per line that has a visible character."""
    text = column(text_column)
    return (docs.select(column(id_column).alias("id"), F.xxhash64(text).alias("text_hash"),
                        column(site_column).alias("site"), F.posexplode(F.split(text, "\n")).alias("position", "line"))
            .withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\x0c"))).where("line != ''")
            .withColumn("line", F.xxhash64("line")))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, first): line hashes on at least ``min_sites`` distinct sites and where they occur first."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites"),
        F.min(F.struct("id", "text_hash", "position")).alias("first"))
    spread = cut_lineage(spread.where(F.col("sites") >= min_sites * (1 - MARGIN)))
    near = spread.where(F.col("sites") < min_sites * (1 + MARGIN))
    # Where the lines near the limit fit a broadcast, each task reduces a common one to its sites before the shuffle.
    exact = (lines.join(broadcast_if_small(near.select("line")), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("exact_sites")))
    return (spread.join(exact, "line", "left")
            .where(F.coalesce("exact_sites", "sites") >= min_sites).select("line", "first"))


def remove_widespread_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            site_column: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Return ``docs`` without the lines found on ``min_sites`` or more sites, plus ``removed_lines``.

    Lines are compared without surrounding white space; blank lines stay and are
    never counted. Null texts stay null and empty texts empty; a null site counts
    as no site. A document that consists of such lines only keeps its row with an
    empty text. Rows equal in id and text are treated alike. A column ``n_chars``,
    where there is one, gets the new length. An empty table gives an empty result.
    """
    lines = _lines(docs, id_column, text_column, site_column)
    # Stored first, so that the join below reads it by itself and can split a very common line.
    common = cut_lineage(widespread_lines(lines, min_sites))
    surplus = (lines.join(common, "line")
               .where(~F.struct("id", "text_hash", "position").eqNullSafe(F.col("first")))
               .groupBy(F.col("id").alias("cut_id"), F.col("text_hash").alias("cut_hash"))
               .agg(F.collect_set("position").alias("cut")))
    text = column(text_column)
    joined = docs.join(surplus, column(id_column).eqNullSafe(F.col("cut_id"))
                       & (F.xxhash64(text) == F.col("cut_hash")), "left")
    parts = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("cut"))
    cleaned = F.when(F.col("cut").isNull(), text).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n"))
    results = {text_column: cleaned, "removed_lines": F.coalesce(F.size("cut"), F.lit(0))}
    out = replace_columns(joined, **results).drop("cut_id", "cut_hash", "cut")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(column(text_column)).cast(docs.schema["n_chars"].dataType))
    return out
