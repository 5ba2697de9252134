"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a share of the wanted total by its weight, at most ``max_epochs``
times its own size; what a full source can't take is shared among the others. A
source that must be repeated first gets complete epochs. The rest is drawn by
Efraimidis-Spirakis sampling: every document gets the key ``-ln(u) / quality``
with a hash-based uniform number ``u``, and the documents with the smallest keys
are taken until their sizes fill the rest of the target.

Keys are cut into slices. Whole slices below the one that reaches the target are
taken by their totals alone, so only one slice of each source is ever sorted and
a source with a large share of all rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlake.llm.common import column, cut_lineage, replace_columns, word_count
from learnlake.operators.joins import broadcast_if_small

SLICES = 4096
SOURCE_WEIGHTS = (5, 2, 1)


def text_quality(text: Column) -> Column:
    """Sampling weight of a text, from 0.05 to 1: the square of its share of plain characters."""
    plain = F.length(F.translate(text, "#*$%&|<>!", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.05), F.coalesce(F.pow(plain, F.lit(2)), F.lit(0.05)))


def source_targets(sizes: DataFrame, total_share: float = 1.5, max_epochs: int = 2,
                   weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source (columns source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn. With sources
    ordered by how soon they are full, the level at which the open ones share the
    rest follows from running sums over this small table.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    cap = F.col("source_size") * max_epochs
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
            .withColumn("fill", cap / F.col("weight"))
            .withColumn("wanted", F.sum("source_size").over(whole) * F.lit(total_share))
            .withColumn("full_before", F.coalesce(F.sum(cap).over(
                by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("open_weight", F.sum("weight").over(
                by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .withColumn("level", (F.col("wanted") - F.col("full_before")) / F.col("open_weight"))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"),
                                              F.struct("fill", "level"))).over(whole)["level"])
            .select("source", "source_size",
                    F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target")))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", total_share: float = 1.5, max_epochs: int = 2,
                weights: tuple[int, ...] = SOURCE_WEIGHTS, seed: int = 17, quality: Column | None = None) -> DataFrame:
    """Decide how often each document enters the mix.

    ``quality`` is a column of ``docs`` or an expression on its columns: above 0, and higher
    for documents to be drawn sooner. By default it comes from the text's plain characters.

    Returns per input row: the id, ``text_hash``, ``size`` (words), ``source_size``,
    ``target`` and ``copies`` (0 to ``max_epochs``). Null and empty texts have size
    0; null sources form a source of their own. Keys depend on id and text alone, so
    reruns agree; repeated rows share a key and are drawn next to each other. A
    source's words differ from its target by less than the size of one document. An
    empty table gives an empty result.
    """
    text = column(text_column)
    quality = text_quality(text) if quality is None else F.greatest(quality, F.lit(0.001))
    uniform = (F.pmod(F.xxhash64(column(id_column), text, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = cut_lineage(
        docs.select(column(id_column).alias("id"), column(source_column).alias("source"),
                    F.xxhash64(text).alias("text_hash"), word_count(text).alias("size"),
                    (-F.log(uniform) / quality).alias("key"))
        .withColumn("slice", F.least(F.lit(SLICES - 1), F.floor(SLICES * (1 - F.exp(-F.col("key"))))).cast("int")))
    slices = drawn.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             total_share, max_epochs, weights)
    targets = (targets.withColumn("epochs", F.coalesce(F.floor(
                   F.try_divide("target", "source_size") + 1e-9), F.lit(0)).cast("int"))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size"))))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (slices.withColumn("through", F.sum("slice_size").over(running))
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .where("through > rest")
            .groupBy("source").agg(F.min(F.struct("slice", (F.col("through") - F.col("slice_size")).alias("below")))
                                   .alias("cut")))
    plan = (targets.join(cuts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("source").alias("of"), "source_size", "target", "epochs", "rest",
                    F.coalesce("cut.slice", F.lit(SLICES)).alias("cut"),
                    F.coalesce("cut.below", F.lit(0)).alias("below")))
    plan = broadcast_if_small(cut_lineage(plan))
    rows = drawn.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    in_slice = Window.partitionBy("source").orderBy("key", "id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    edge = cut_lineage(rows.where("slice = cut")
                       .withColumn("through", F.col("below") + F.sum("size").over(in_slice))
                       .withColumn("drawn", F.col("through") <= F.col("rest")))
    # What the draw leaves open is filled by the one undrawn document that fits it best.
    gap = edge.groupBy("source").agg(
        (F.first("rest") - F.coalesce(F.max(F.when(F.col("drawn"), F.col("through"))), F.first("below"))).alias("gap"))
    undrawn = rows.where("slice > cut").select("source", "id", "key", "text_hash", "size").unionByName(
        edge.where("not drawn").select("source", "id", "key", "text_hash", "size"))
    miss = F.abs(F.col("size") - F.col("gap"))
    last = (undrawn.join(broadcast_if_small(gap.withColumnRenamed("source", "of")),
                         F.col("source").eqNullSafe(F.col("of")))
            .where(miss < F.col("gap")).groupBy("source")
            .agg(F.min(F.struct(miss.alias("miss"), "key", "id", "text_hash")).alias("last"))
            .select(F.col("source").alias("last_source"), "last"))
    chosen = (rows.where("slice != cut").withColumn("drawn", F.col("slice") < F.col("cut"))
              .unionByName(edge.drop("through"))
              .join(broadcast_if_small(cut_lineage(last)), F.col("source").eqNullSafe(F.col("last_source")), "left"))
    is_last = F.coalesce((F.col("key") == F.col("last.key")) & F.col("id").eqNullSafe(F.col("last.id"))
                         & (F.col("text_hash") == F.col("last.text_hash")), F.lit(False))
    return chosen.select(F.col("id").alias(id_column), "text_hash", "size", "source_size", "target",
                         (F.col("epochs") + (F.col("drawn") | is_last).cast("int")).alias("copies"))


def repeat_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     source_column: str = "source", **options) -> DataFrame:
    """The mix itself: every document as often as it is drawn, with its own columns.

    Options are those of ``mix_sources``. Rows equal in id and text are mixed alike.
    """
    mix = mix_sources(docs, id_column, text_column, source_column, **options)
    copies = (mix.groupBy(F.col(f"`{id_column}`").alias("mix_id"), F.col("text_hash").alias("mix_hash"))
              .agg(F.max("copies").alias("mix_copies")).where("mix_copies > 0"))
    joined = docs.join(copies, column(id_column).eqNullSafe(F.col("mix_id"))
                       & (F.xxhash64(column(text_column)) == F.col("mix_hash")))
    return (joined.withColumn("mix_copies", F.explode(F.sequence(F.lit(1), "mix_copies")))
            .select(*[docs[f"`{name}`"] for name in docs.columns]))
