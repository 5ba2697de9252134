"""Group words that differ by one letter, with Bloom filters in place of an all-pairs comparison.

Every word generates its single edits. Most of them are no words at all, so they
are first probed against Bloom filters of the vocabulary, one set per word length,
which are broadcast; only edits that the filters let through are shuffled to an
exact join with the vocabulary, which removes false positives.

Being near is mutual, so one direction is enough: a word generates its deletions
(an insertion is the other word's deletion) and the replacements by a later letter.

A filter is an array of 64-bit blocks. A word sets ``BITS`` bits of one block, so a
probe reads one number. At most ``FILTER_WORDS`` words are broadcast at a time:
a larger vocabulary is worked through in several rounds, by word length and, where one
length alone is larger, by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.llm.common import column, cut_lineage, with_python

# Letters that words consist of, once A-Z is lower-cased.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint64)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FILTER_WORDS = 4_000_000
WORDS_PER_BLOCK = 4
BITS = 5
# Cells of one array while edits are generated.
CELLS = 1 << 20

# The hash of a word is the sum of code point times BASE to the power of its position, modulo 2**64,
# so that the hash of an edited word follows from that of the word.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                min_length: int = 1) -> DataFrame:
    """(id, run): every maximal run of at least ``min_length`` letters, with A-Z lower-cased."""
    runs = F.regexp_extract_all(column(text_column), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return (docs.select(column(id_column).alias("id"), F.explode(runs).alias("run"))
            .select("id", ascii_lower(F.col("run")).alias("run")))


def vocabulary(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of the words long and common enough; ``words`` has a column ``word``."""
    return (words.where(F.length("word") >= min_length).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _powers(length: int) -> np.ndarray:
    return np.array([pow(BASE, i, 1 << 64) for i in range(length)], dtype=np.uint64)


def _codes(words: list[str], length: int) -> np.ndarray:
    """Code points of words of equal length, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(-1, length).astype(np.uint64)


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of word hashes, whose low bits depend on few letters."""
    h = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _place(mixed: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block number and bit mask of each mixed hash."""
    mask = np.zeros_like(mixed)
    for i in range(BITS):
        mask |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return (mixed >> np.uint64(6 * BITS)) % np.uint64(blocks), mask


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which part of its length's vocabulary a word belongs to."""
    return _spread(hashes + np.uint64(1)) % np.uint64(parts)


def filter_rounds(sizes: dict[int, int], limit: int = FILTER_WORDS) -> list[list[tuple[int, int, int, int]]]:
    """Cut the vocabulary into rounds of at most about ``limit`` words.

    ``sizes`` gives the number of words of each length. A round lists filters as
    (length, part, parts, blocks); a length with more words than ``limit`` has several parts.
    """
    rounds: list[list[tuple[int, int, int, int]]] = [[]]
    filled = 0
    for length, words in sorted(sizes.items()):
        parts = math.ceil(words / limit)
        share = math.ceil(words / parts)
        for part in range(parts):
            if filled and filled + share > limit:
                rounds.append([])
                filled = 0
            rounds[-1].append((length, part, parts, share // WORDS_PER_BLOCK + 1))
            filled += share
    return rounds


def build_filters(words: DataFrame, shards: list[tuple[int, int, int, int]]) -> dict[tuple[int, int, int], np.ndarray]:
    """The Bloom filters of one round. Blocks are filled by aggregation; the driver gets whole blocks only."""
    by_length: dict[int, list[tuple[int, int, int]]] = {}
    for length, part, parts, blocks in shards:
        by_length.setdefault(length, []).append((part, parts, blocks))

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len())["word"]:
                hashes = (_codes(list(group), length) * _powers(length)).sum(axis=1, dtype=np.uint64)
                for part, parts, blocks in by_length[length]:
                    block, mask = _place(_spread(hashes[_part(hashes, parts) == part]), blocks)
                    yield pd.DataFrame({"length": length, "part": part, "block": block.astype(np.int64),
                                        "mask": mask.view(np.int64)})

    filled = (words.where(F.length("word").isin(list(by_length))).select("word")
              .mapInPandas(bits, "length int, part int, block long, mask long")
              .groupBy("length", "part", "block").agg(F.bit_or("mask").alias("mask")).toPandas())
    filters = {}
    for length, part, parts, blocks in shards:
        rows = filled[(filled["length"] == length) & (filled["part"] == part)]
        table = np.zeros(blocks, dtype=np.uint64)
        table[rows["block"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
        filters[length, part, parts] = table
    return filters


def _maybe_words(hashes: np.ndarray, length: int, filters: dict[tuple[int, int, int], np.ndarray]) -> np.ndarray:
    """Whether the filters let each hash of a word of ``length`` letters through."""
    found = np.zeros(hashes.shape, dtype=bool)
    for (of_length, part, parts), table in filters.items():
        if of_length == length:
            block, mask = _place(_spread(hashes), len(table))
            hit = (table[block.astype(np.int64)] & mask) == mask
            found |= hit if parts == 1 else hit & (_part(hashes, parts) == part)
    return found


def _text(codes: np.ndarray) -> list[str]:
    """Words from rows of code points."""
    return np.ascontiguousarray(codes.astype("<u4")).view(f"<U{codes.shape[1]}").ravel().tolist()


def likely_neighbours(words: list[str], length: int,
                      filters: dict[tuple[int, int, int], np.ndarray]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Edits of words of ``length`` letters that the filters let through: (word numbers, edited words)."""
    codes, powers = _codes(words, length), _powers(length)
    terms = codes * powers
    total = terms.sum(axis=1, dtype=np.uint64)[:, None]
    lengths = {key[0] for key in filters}
    if length in lengths:
        # (word, position, letter): only letters after the present one, since the other word has the rest.
        change = (LETTERS[None, None, :] - codes[:, :, None]) * powers[None, :, None]
        later = LETTERS[None, None, :] > codes[:, :, None]
        word, position, letter = np.nonzero(later & _maybe_words(total[:, :, None] + change, length, filters))
        edited = codes[word]
        edited[np.arange(len(word)), position] = LETTERS[letter]
        if len(word):
            yield word, _text(edited)
    if length - 1 in lengths and length > 1:
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        shorter = before + (total - before - terms) * np.uint64(BASE_INVERSE)
        # Deleting any letter of a run of equal ones gives the same word; the first stands for all.
        first = np.ones(codes.shape, dtype=bool)
        first[:, 1:] = codes[:, 1:] != codes[:, :-1]
        word, position = np.nonzero(first & _maybe_words(shorter, length - 1, filters))
        kept = np.arange(length)[None, :] != position[:, None]
        if len(word):
            yield word, _text(codes[word][kept].reshape(len(word), length - 1))


def near_words(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """(word, other): all ordered pairs of distinct words one inserted, deleted or replaced letter apart.

    ``words`` has a column ``word`` with distinct, non-null words of ``LETTERS``.
    """
    sizes = {row["length"]: row["words"] for row in
             words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("words")).collect()
             if row["length"]}
    spark = with_python(words).sparkSession
    pairs = spark.createDataFrame([], "word string, other string")
    for shards in filter_rounds(sizes, filter_words):
        shared = spark.sparkContext.broadcast(build_filters(words, shards))

        def probe(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for length, group in batch.groupby(batch["word"].str.len())["word"]:
                    step = max(1, CELLS // (length * len(LETTERS)))
                    for start in range(0, len(group), step):
                        part = group.iloc[start:start + step].to_numpy()
                        for word, edited in likely_neighbours(list(part), length, shared.value):
                            yield pd.DataFrame({"word": part[word], "other": edited})

        reach = sorted({length + more for length, *_ in shards for more in (0, 1)})
        probing = words.where(F.length("word").isin(reach)).select("word")
        pairs = pairs.unionByName(probing.mapInPandas(probe, "word string, other string"))
    exact = cut_lineage(pairs.join(words.select(F.col("word").alias("other")), "other", "left_semi"))
    return exact.select("word", "other").unionByName(
        exact.select(F.col("other").alias("word"), F.col("word").alias("other")))


def group_spellings(words: DataFrame, dominance: int = 5, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Give every word the much more common spelling next to it.

    ``words`` is (word, n). ``form`` is the near word of largest ``n`` (the first in
    code-point order among equals) if it is at least ``dominance`` times as common,
    else null; ``root`` follows the forms to the last one. ``n_near`` counts near
    words and ``form_n`` is the form's count. An empty vocabulary gives no rows.
    """
    words = cut_lineage(words.select("word", "n"))
    counts = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    # A word has few near words however common it is, so these groups stay small.
    best = (near_words(words, filter_words).join(counts, "other").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best")))
    dominant = -F.col("best.minus_n") >= dominance * F.col("n")
    formed = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, F.col("best.other")).alias("form"), F.when(dominant, -F.col("best.minus_n")).alias("form_n")))
    roots = formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        # Each turn doubles how far a word has followed the forms; counts grow fivefold a step, so chains are short.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(onward, "root", "left")
                            .select("word", F.coalesce("further", "root").alias("root"),
                                    F.col("further").isNotNull().alias("moved")))
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
        if not moved:
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
