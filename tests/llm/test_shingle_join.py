"""Shingle groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from learnlake.llm import shingle_join
from learnlake.llm.common import cut_lineage
from learnlake.llm.shingle_join import allocate, band_of, index_entries, parities, shingle_groups


def words_of(text: str | None) -> list[str]:
    return "".join(c.lower() if c.isascii() else c for c in text or "").split()


def plain_set(text: str | None, size: int = 5) -> frozenset:
    words = words_of(text)
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def smallest_reachable(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: plain_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    out = list(words)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at:at + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"]
    return out


def test_groups_match_all_pairs(spark):
    """Texts of 1 to 400 words, with copies edited more and less than the limit allows."""
    rng = random.Random(11)
    texts: dict[int, str | None] = {}
    for _ in range(60):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 2, 4, 5, 6, 9, 14, 20, 33, 80, 400]))]
        for _ in range(rng.randrange(1, 6)):
            texts[len(texts)] = " ".join(edited(rng, base, rng.randrange(0, 1 + len(base) // 25)))
    found = shingle_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    expected = smallest_reachable(texts)
    assert len(set(expected.values())) < len(texts) - 20
    assert {tuple(row) for row in found} == {(i, len(plain_set(t)), expected[i]) for i, t in texts.items()}


def crowd(copies: int, edits: int) -> dict[int, str]:
    """Made-up copies of one text with words replaced; some of them keep the changes of an earlier copy."""
    rng = random.Random(3)
    made = [[f"w{i}" for i in range(150)]]
    for i in range(1, copies):
        words = list(made[rng.randrange(i)] if i % 3 == 0 else made[0])
        for at in rng.sample(range(150), rng.randrange(1, edits)):
            words[at] = f"new{rng.randrange(10**6)}"
        made.append(words)
    rng.shuffle(made)
    return {i: " ".join(words) for i, words in enumerate(made)}


def test_crowd_of_near_copies(spark):
    """Copies that are similar to the common text, to each other only, or to none."""
    texts = crowd(240, 12)
    found = shingle_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    expected = smallest_reachable(texts)
    assert 20 < len(set(expected.values())) < 200
    assert {(row["doc_id"], row["component_id"]) for row in found} == set(expected.items())


def test_large_crowd_takes_no_more_rounds(spark, monkeypatch):
    """The sets of one key are compared in as many stored steps, however many there are."""
    steps = []
    monkeypatch.setattr(shingle_join, "cut_lineage", lambda frame: steps.append(frame.columns) or cut_lineage(frame))
    rng = np.random.default_rng(4)
    taken = []
    for copies in (20, 900):
        rows = []
        for i in range(copies):
            shingles = np.arange(1, 101, dtype=np.uint64)
            changed = rng.choice(100, rng.integers(1, 20), replace=False)
            shingles[changed] = rng.integers(101, 2**63, len(changed), dtype=np.uint64)
            shingles.sort()
            rows.append((i, shingles.tobytes(), parities(shingles).tolist()))
        sets = spark.createDataFrame(rows, "set long, shingles binary, marks array<long>").cache()
        steps.clear()
        shingle_join.set_links(sets.selectExpr("1L as key", "set", "100L as size", "0L as low"), sets, 80).count()
        taken.append(len(steps))
    assert taken[0] == taken[1]


@pytest.mark.parametrize("population", [10, 10**5, 10**9])
def test_similar_sets_share_an_entry(population):
    """At the limit of the similarity, whatever the plan: sizes differ, and so do single shingles."""
    rng = np.random.default_rng(5)
    for size in [1, 3, 4, 5, 7, 8, 9, 10, 15, 16, 31, 33, 64, 100, 127, 128, 700]:
        for extra in range(0, size // 4 + 1, max(1, size // 16)):
            shared = max(1, -(-(size + extra) * 8 // 10))
            pool = rng.integers(0, 2**64, size=size + extra, dtype=np.uint64)
            only = size + extra - shared
            first = np.sort(pool[:shared + only // 2])
            second = np.sort(np.concatenate([pool[:shared], pool[shared + only // 2:]]))
            plan = {b: allocate(b, population) for b in {band_of(len(first)), band_of(len(second))}}
            entries = [set(index_entries(s, plan, 80).tolist()) for s in (first, second)]
            assert entries[0] & entries[1], (size, extra, plan)


def test_odd_rows(spark):
    """Texts without words link with nothing, case counts for other letters only, rows of one id go together."""
    text = "one two three four five six"
    rows = [(9, text, "a"), (4, text.upper(), "b"), (4, text.upper(), "b"), (None, text, "c"), (1, None, "d"), (2, "", "e"),
            (3, " \n", "f"), (7, "É b", "g"), (8, "é b", "h"), (6, "É  B", "i"), (5, "w " * 40000, "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted(map(tuple, shingle_groups(docs).collect()), key=str)
    assert found == sorted([(9, 2, 4), (4, 2, 4), (4, 2, 4), (None, 2, None), (1, 0, 1), (2, 0, 2), (3, 0, 3), (7, 1, 6),
                            (8, 1, 8), (6, 1, 6), (5, 1, 5)], key=str)
    assert shingle_groups(docs.limit(0)).collect() == []
