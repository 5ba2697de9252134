"""Groups of documents whose sets of word shingles overlap, found by partitioning the universe of shingles.

Two sets of Jaccard similarity ``percent`` or more differ in few shingles. Shingles
are dealt to segments by hash, with the number of segments set by size band, so that
of two similar sets some segments must agree (the pigeonhole principle). A set is
indexed under

- the whole content of its *exact* segments. A set may leave out its least telling
  ones, those with the fewest shingles: how many depends on its size, and since all
  sets rank equal segments alike, two similar sets still share one;
- for *one-deletion* segments, their content and all contents with one shingle less,
  so that segments that differ by one shingle meet. Such a segment counts for two.

How many segments of either kind a band gets follows from a cost estimate: entries in
the index against chance meetings, which grow with the number of sets in the band.

Sets that meet are compared exactly. Equal sets are merged first. Each set is compared
with one partner, then with all others it meets that lie in different groups. In a
large group of near copies nearly all pairs meet. There, sets are compared with one
in their middle, and two that aren't both similar to it only if they share changes to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlake.llm.common import column, cut_lineage, with_python
from learnlake.llm.components import connected_components
from learnlake.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
PERCENT = 80
# Cost of one comparison that chance brings about, in index entries.
COMPARISON = 20
# Numbers of 64 bits that sum up a set, to reject most pairs without reading the sets.
MARKS = 8
# Sets that share a key are paired out up to this many; more are compared through a set in their middle.
CROWD = 64
# Most of these middle sets that are broadcast.
CENTRES = 10_000


def spread(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    h = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a text with fewer words is one shingle, one without has none."""
    # Lower-casing and splitting bytes touches ASCII letters and ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < words_each:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), len(words))], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    count = len(words) - words_each + 1
    joined = np.zeros(count, dtype=np.uint64)
    for i in range(words_each):
        joined = spread(joined + hashes[i:i + count])
    return np.unique(joined)


# ----- index entries ---------------------------------------------------------------------

def band_of(size: int) -> int:
    """Size band: sets of 2**band up to twice as many shingles."""
    return size.bit_length() - 1


def most_differing(sizes: int, percent: int) -> int:
    """In how many shingles two similar sets can differ, given the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Bands that a set is indexed in, with the most shingles it can differ in from a partner there.

    Two sets meet in the band of the smaller one.
    """
    own = band_of(size)
    yield own, most_differing(size + size * 100 // percent, percent)
    below = (1 << own) - 1
    if below * 100 >= size * percent:
        yield own - 1, most_differing(size + below, percent)


def _cost(size: float, sets: int, exact: int, deletion: int, percent: int) -> float:
    """Index entries of a set with ``size`` shingles, plus comparisons with sets that it meets by chance."""
    used = min(exact, max(0, most_differing(int(size * (1 + 100 / percent)), percent) + 1 - 2 * deletion))
    filled = size / (exact + deletion)
    empty = math.exp(-filled)
    # Empty segments that the spare ones don't make up for, one deviation included.
    blank = max(0.0, exact * empty + math.sqrt(exact * empty) - (exact - used))
    # Contents of one or two shingles are shared by many texts that have a phrase in common.
    thin = used * math.exp(-3 * filled)
    chance = sets * (blank * empty + thin + deletion * (empty * (1 + filled)) ** 2)
    return used + deletion * (1 + filled) + COMPARISON * chance


def allocate(band: int, sets: int, percent: int = PERCENT) -> tuple[int, int]:
    """Numbers of exact and of one-deletion segments of a band that holds ``sets`` sets, by least cost."""
    smallest, largest = 1 << band, (2 << band) - 1
    credit = most_differing(largest + largest * 100 // percent, percent) + 1
    choices = [(max(0, credit + spare - 2 * deletion), deletion)
               for deletion in {*(round(credit * i / 24) for i in range(12)), math.ceil(credit / 2)}
               for spare in {0, 1, 2, *(round(credit * i / 16) for i in range(17))}]
    return min(choices, key=lambda c: (sum(_cost(size, sets, *c, percent) for size in (smallest, largest)), c))


def index_entries(shingles: np.ndarray, plan: dict[int, tuple[int, int]], percent: int) -> np.ndarray:
    """Keys under which a set is indexed; two similar sets share at least one."""
    keys = []
    for band, differing in bands(len(shingles), percent):
        if band not in plan:
            continue
        exact, deletion = plan[band]
        segments = exact + deletion
        at = (((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)).astype(np.int64)
        # Shingles are sorted, so those of a segment lie together.
        counts = np.bincount(at, minlength=segments)
        filled = np.flatnonzero(counts)
        contents = np.zeros(segments, dtype=np.uint64)
        contents[filled] = np.add.reduceat(shingles, (np.cumsum(counts) - counts)[filled])
        salts = spread(np.arange(segments, dtype=np.uint64) + np.uint64((band + 1) << 40))
        whole = spread(contents + salts)
        used = min(exact, max(0, differing + 1 - 2 * deletion))
        telling = np.lexsort((whole[:exact], counts[:exact]))[exact - used:]
        keys += [whole[:exact][telling], whole[exact:]]
        if deletion:
            part = at >= exact
            keys.append(spread(contents[at[part]] - shingles[part] + salts[at[part]]))
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, dtype=np.uint64)


# ----- candidate pairs ----------------------------------------------------------------------

def _described(text: Column, words_each: int) -> Column:
    """(digest, size) of each text's shingle set."""
    @F.pandas_udf("digest binary, size long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t, words_each) for t in texts]
            yield pd.DataFrame({"digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "size": [len(s) for s in sets]})
    return of(text)


def _entries(text: Column, words_each: int, plan: dict[int, tuple[int, int]], percent: int) -> Column:
    @F.pandas_udf("array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([index_entries(shingle_set(t, words_each), plan, percent).view(np.int64) for t in texts])
    return of(text)


def parities(shingles: np.ndarray) -> np.ndarray:
    """``MARKS`` numbers whose bits tell whether an odd number of shingles falls on them.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    odd = np.bincount((shingles % np.uint64(64 * MARKS)).astype(np.int64), minlength=64 * MARKS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _stored_set(text: Column, words_each: int) -> Column:
    @F.pandas_udf("shingles binary, marks array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t, words_each) for t in texts]
            yield pd.DataFrame({"shingles": [s.tobytes() for s in sets], "marks": [parities(s) for s in sets]})
    return of(text)


def _common(first: Column, second: Column) -> Column:
    """Number of shingles that two stored sets share."""
    @F.pandas_udf("long")
    def of(some: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                          for a, b in zip(some, others)], dtype="int64")
    return of(first, second)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    both = (pairs.join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("set").alias("b"), F.col("shingles").alias("of_b")), "b"))
    sizes = (F.octet_length("of_a") + F.octet_length("of_b")) / 8
    return (both.withColumn("common", _common(F.col("of_a"), F.col("of_b")))
            .where(100 * F.col("common") >= percent * (sizes - F.col("common"))).select("a", "b"))


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and parities of the rows ``x`` and ``y`` allow the similarity."""
    differing = sum(F.bit_count(F.get("x.marks", F.lit(i)).bitwiseXOR(F.get("y.marks", F.lit(i)))) for i in range(MARKS))
    return ((100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
            & (differing * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)))


def _best_partner(offers: DataFrame) -> DataFrame:
    """One pair (a, b) per set: the partner it shares most keys with. ``offers`` is (set, partner) per key."""
    counted = offers.groupBy("set", "partner").agg(F.count(F.lit(1)).alias("keys"))
    return counted.groupBy(F.col("set").alias("a")).agg(F.max_by("partner", F.struct("keys", "partner")).alias("b"))


def _regrouped(meetings: DataFrame, links: DataFrame) -> DataFrame:
    """``meetings`` after the groups of linked sets became one; keys that lie in one group are left out."""
    of = meetings.select("set", "group").distinct()
    joined = (links.join(of.select(F.col("set").alias("a"), F.col("group").alias("from")), "a")
              .join(of.select(F.col("set").alias("b"), F.col("group").alias("to")), "b").select("from", "to"))
    roots = connected_components(joined).select(F.col("node").alias("group"), "root")
    merged = (meetings.join(roots, "group", "left").select("key", "set", "size", F.coalesce("root", "group").alias("group")))
    of_key = Window.partitionBy("key")
    return cut_lineage(merged.withColumn("low", F.min("group").over(of_key)).withColumn("high", F.max("group").over(of_key))
                       .where("low != high").select("key", "set", "size", "group"))


def _changes(of_set: Column, of_centre: Column) -> Column:
    """Shingles that only one of two stored sets has; those that the centre lacks come first."""
    @F.pandas_udf("array<long>")
    def of(some: pd.Series, centres: pd.Series) -> pd.Series:
        pairs = [(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(some, centres)]
        return pd.Series([np.concatenate([np.setdiff1d(a, b, True), np.setdiff1d(b, a, True)]).view(np.int64)
                          for a, b in pairs])
    return of(of_set, of_centre)


def _crowd_links(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of crowded keys; ``crowded`` is (key, set, n) with n sets per key.

    Each key's sets are described by their changes against one set, the centre. With
    ``excess`` = (100 + percent) * changes - (100 - percent) * size, two sets are similar
    if their excesses add up to 2 * (100 + percent) * common changes or less. No excess is
    below the centre's. So sets without common changes are similar only if both are similar
    to the centre, and all others meet at a common change:

    - A set that adds more shingles than it may lack of a similar set, ``lead`` of them, is
      indexed under that many additions. Any similar set has one of these.
    - Others are indexed under their changes but for the last ``spare`` ones, as they have more
      than that in common with a similar set that isn't similar to the centre. That set is
      looked up by its changes but for the last ``idle`` ones, for the same reason. All sets
      list their changes in one order, so two that share enough meet in what is left.
    """
    weights = crowded.groupBy("set").agg(F.sum("n").alias("weight"))
    centres = (crowded.join(weights, "set").groupBy("key")
               .agg(F.max_by("set", F.struct("weight", "set")).alias("centre")))
    around = crowded.join(centres, "key").select("centre", "set").where("centre != set").distinct()
    of_centres = (sets.join(centres.select(F.col("centre").alias("set")).distinct(), "set", "left_semi")
                  .select(F.col("set").alias("centre"), F.col("shingles").alias("middle")))
    both, apart = 100 + percent, 100 - percent
    size, middle_size = [(F.octet_length(c) / 8).cast("long") for c in ("shingles", "middle")]
    folded = [F.get("marks", F.lit(i)).bitwiseXOR(F.get("marks", F.lit(i + MARKS // 2))).alias(f"m{i}")
              for i in range(MARKS // 2)]
    described = (around.join(sets, "set").join(broadcast_if_small(of_centres, CENTRES), "centre")
                 .select("centre", "set", size.alias("size"), middle_size.alias("middle_size"), *folded,
                         _changes(F.col("shingles"), F.col("middle")).alias("changes"))
                 .withColumn("n", F.size("changes"))
                 .withColumn("excess", both * F.col("n") - apart * F.col("size"))
                 .withColumn("added", ((F.col("n") + F.col("size") - F.col("middle_size")) / 2).cast("int"))
                 .withColumn("lead", (F.floor(apart * F.col("size") / 100) + 1).cast("int"))
                 .withColumn("spare", F.floor((F.col("excess") + apart * F.col("middle_size")) / (2 * both)).cast("int"))
                 .withColumn("idle", F.greatest(F.lit(0), F.floor(
                     (F.col("excess") - apart * F.floor(100 * F.col("size") / percent) - 1) / both)).cast("int")))
    described = cut_lineage(described)
    far, leads = F.col("excess") > apart * F.col("middle_size"), F.col("added") >= F.col("lead")
    near = described.where(~far).select(F.col("set").alias("a"), F.col("centre").alias("b"))

    def under(rows: DataFrame, count: Column, role: str, added: bool) -> DataFrame:
        figures = F.struct("set", "size", *[f"m{i}" for i in range(MARKS // 2)]).alias(role)
        return rows.select("centre", F.lit(added).alias("added"), figures,
                           F.explode(F.slice("changes", F.lit(1), F.greatest(count, F.lit(0)))).alias("change"))

    indexed = (under(described.where(leads), F.col("lead"), "y", True)
               .unionByName(under(described.where(~leads), F.col("n") - F.col("spare"), "y", False)))
    sought = (under(described, F.col("added"), "x", True)
              .unionByName(under(described.where(~leads & far), F.col("n") - F.col("idle"), "x", False)))
    differing = sum(F.bit_count(F.col(f"x.m{i}").bitwiseXOR(F.col(f"y.m{i}"))) for i in range(MARKS // 2))
    pairs = (sought.join(indexed, ["centre", "added", "change"])
             .where((F.col("x.set") != F.col("y.set"))
                    & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
                    & (differing * both <= (F.col("x.size") + F.col("y.size")) * apart))
             .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct())
    marks = sets.select("set", F.struct((F.octet_length("shingles") / 8).alias("size"), "marks").alias("of"))
    likely = (pairs.join(marks.select(F.col("set").alias("a"), F.col("of").alias("x")), "a")
              .join(marks.select(F.col("set").alias("b"), F.col("of").alias("y")), "b")
              .where(_may_be_similar(percent)).select("a", "b"))
    return near.unionByName(_similar(likely, sets, percent))


def set_links(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets, directly or through others.

    ``meetings`` is (key, set, size, low): the sets that share an index key, and the smallest of them.
    """
    counted = meetings.join(meetings.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "key")
    few = counted.where(F.col("n") <= CROWD)
    pairs = _best_partner(few.where("set != low").select("set", F.col("low").alias("partner")))
    links = cut_lineage(_similar(pairs, sets, percent)
                        .unionByName(_crowd_links(counted.where(F.col("n") > CROWD), sets, percent)))
    grouped = _regrouped(few.select("key", "set", "size", F.col("set").alias("group")), links)
    marked = grouped.join(sets.select("set", "marks"), "set")
    rest = (marked.alias("x").join(marked.alias("y"), F.col("x.key") == F.col("y.key"))
            .where("x.group < y.group").where(_may_be_similar(percent))
            .select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct())
    return links.unionByName(_similar(rest, sets, percent))


def shingle_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest id reachable through links (its own if there is
    none). Words are compared with A-Z lower-cased. A text with fewer than
    ``shingle_words`` words is one shingle; null, empty and white-space texts have
    none and are linked with nothing. Rows that repeat an id are one document. A
    row without an id is linked with nothing, and its ``component_id`` is null.
    An empty table gives an empty result.
    """
    texts = with_python(docs).select(column(id_column).alias("id"), column(text_column).alias("text"))
    described = cut_lineage(texts.select("id", _described(F.col("text"), shingle_words).alias("s")).select("id", "s.*"))
    # The smallest id with a set stands for all its copies.
    distinct = cut_lineage(described.where("size > 0 and id is not null").groupBy("digest", "size")
                           .agg(F.min("id").alias("set")))
    population = distinct.groupBy((F.length(F.bin("size")) - 1).alias("band")).agg(F.count(F.lit(1)).alias("sets"))
    held = {row["band"]: row["sets"] for row in population.collect()}
    plan = {band: allocate(band, sets + held.get(band + 1, 0), percent) for band, sets in held.items()}

    chosen = broadcast_if_small(distinct.select(F.col("set").alias("id"), "size"))
    entries = (texts.join(chosen, "id")
               .select(F.col("id").alias("set"), "size",
                       F.explode(_entries(F.col("text"), shingle_words, plan, percent)).alias("key")))
    of_key = Window.partitionBy("key")
    meetings = cut_lineage(entries.withColumn("low", F.min("set").over(of_key)).withColumn("high", F.max("set").over(of_key))
                           .where("low != high").select("key", "set", "size", "low"))
    met = broadcast_if_small(meetings.select(F.col("set").alias("id")).distinct())
    sets = cut_lineage(texts.join(met, "id", "left_semi")
                       .select(F.col("id").alias("set"), _stored_set(F.col("text"), shingle_words).alias("s"))
                       .select("set", "s.*"))
    roots = connected_components(set_links(meetings, sets, percent))
    grouped = (distinct.join(roots.select(F.col("node").alias("set"), "root"), "set", "left")
               .select("digest", F.coalesce("root", "set").alias("component_id")))
    return (described.join(grouped, "digest", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
