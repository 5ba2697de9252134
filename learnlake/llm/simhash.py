"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Two of them that differ in at most ``max_bits`` bits
differ in at most as many of their eight bytes, so at least ``8 - max_bits``
bytes agree at their positions. The search uses this guarantee:

1. an inverted index lists each distinct fingerprint under its bytes at pairs of
   positional blocks, chosen so that any two linked fingerprints share a posting;
2. for the pairs that meet in a posting, the positional bytes they share are
   tallied, and pairs below the guaranteed count are dropped;
3. the bit distance of the remaining pairs is verified.

Equal fingerprints are merged first, so exact copies never form pairs. A posting
with more than ``DENSE`` fingerprints isn't paired out: its members are linked
through the values one bit away from them, of which two fingerprints share one
exactly if they are at most two bits apart. Work therefore grows in proportion
to the fingerprints, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.llm.common import column, cut_lineage, with_python
from learnlake.llm.components import connected_components

# Most fingerprints of one posting that are compared pair by pair.
DENSE = 128
SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: each bit follows the majority of the shingles' XXH64."""
    # Lower-casing and splitting bytes touches ASCII letters and ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                          for i in range(count)), dtype=">u8", count=count)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 65536):  # bounds memory for very long texts
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column of a text column; a text without words (or null) gives 0."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


def _bits(mask: int) -> int:
    """A 64-bit mask as the signed number Spark stores."""
    return mask - (1 << 64) if mask >> 63 else mask


def _posting_masks(max_bits: int) -> list[int]:
    """Masks of two positional blocks each; ``max_bits`` byte errors spare one of them."""
    blocks = np.array_split(np.arange(8), max_bits + 2)
    masks = [sum(0xFF << (8 * int(i)) for i in block) for block in blocks]
    return [_bits(a | b) for a, b in combinations(masks, 2)]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of ``prints`` (column ``fp``).

    Every pair within ``max_bits`` (1 or 2) bits is linked directly or, in a dense
    posting, through other linked fingerprints.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    masks = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(m).alias("mask"))
                      for i, m in enumerate(_posting_masks(max_bits))])
    postings = (prints.select("fp", F.explode(masks).alias("at"))
                .select("fp", F.col("at.part").alias("part"),
                        F.col("fp").bitwiseAND(F.col("at.mask")).alias("bytes")))
    sizes = (postings.groupBy("part", "bytes").agg(F.count(F.lit(1)).alias("members"))
             .where("members > 1"))
    shared = cut_lineage(postings.join(sizes, ["part", "bytes"]))

    members = (shared.where(F.col("members") <= DENSE).groupBy("part", "bytes")
               .agg(F.collect_list("fp").alias("fps")))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    same_bytes = sum(F.when(F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0, 1)
                     .otherwise(0) for i in range(8))
    pairs = (members.select("fps", F.explode("fps").alias("a"))
             .select("a", F.explode(F.filter("fps", lambda b: b > F.col("a"))).alias("b"))
             .where(same_bytes >= 8 - max_bits)
             .where(F.bit_count(differing) <= max_bits).distinct())

    dense = shared.where(F.col("members") > DENSE).select("fp").distinct()
    flips = F.array(*[F.lit(_bits(m)) for m in [0, *(1 << i for i in range(64))]])
    near = dense.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("hub"))
    if max_bits == 1:
        near = near.join(dense.select(F.col("fp").alias("hub")), "hub", "left_semi")
        stars = near.select(F.col("hub").alias("a"), F.col("fp").alias("b"))
    else:
        centres = near.groupBy("hub").agg(F.min("fp").alias("a"), F.max("fp").alias("top")).where("a != top")
        stars = near.join(centres, "hub").select("a", F.col("fp").alias("b"))
    return pairs.unionByName(stars.where("a != b").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of its group (its own if it is alone).
    Null, empty and white-space texts have fingerprint 0 and are linked like any
    other. Repeated rows give repeated results; a null id takes the smallest id
    of its group, or null. An empty table gives an empty result.
    """
    prints = cut_lineage(with_python(docs).select(
        column(id_column).alias("id"), fingerprint(column(text_column), shingle_words).alias("fp")))
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(prints.select("fp").distinct(), max_bits))
    joined = (firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Drop every document but the one with the smallest id in its near-duplicate group.

    Columns stay as they are. Rows without an id stay; rows that repeat an id are
    one document and stay or go together.
    """
    groups = near_duplicates(docs, id_column, text_column, shingle_words, max_bits)
    surplus = groups.where(column(id_column) != F.col("component_id")).select(
        column(id_column).alias("surplus_id")).distinct()
    return docs.join(surplus, docs[f"`{id_column}`"] == surplus["surplus_id"], "left_anti")
