"""Spelling groups against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from learnlake.llm.spelling import filter_rounds, group_spellings, letter_runs, near_words, vocabulary

LETTERS = "abcéÿ"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def random_words(count: int, seed: int) -> dict[str, int]:
    rng = random.Random(seed)
    return {"".join(rng.choice(LETTERS) for _ in range(rng.randrange(1, 7))): rng.choice([5, 5, 6, 30, 150, 900])
            for _ in range(count)}


def expected_groups(counts: dict[str, int], dominance: int = 5) -> set[tuple]:
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best is not None and counts[best] >= dominance * counts[word] else None

    def last(word):
        while form[word] is not None:
            word = form[word]
        return word

    return {(w, form[w], last(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("filter_words", [4_000_000, 60])
def test_groups_match_all_pairs(spark, filter_words):
    """With room for 60 words only, the filters are split by length and by hash."""
    counts = random_words(500, seed=3)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = group_spellings(words, filter_words=filter_words).collect()
    assert len(found) == len(counts)
    assert {tuple(row) for row in found} == expected_groups(counts)


def test_rounds_hold_every_length_once():
    rounds = filter_rounds({3: 10, 4: 250, 5: 90}, limit=100)
    shards = [shard for group in rounds for shard in group]
    assert sorted(shard[:3] for shard in shards) == [(3, 0, 1), (4, 0, 3), (4, 1, 3), (4, 2, 3), (5, 0, 1)]
    assert len(rounds) > 3


def test_words_of_odd_texts(spark):
    """Null and empty texts have no words; accents stay in capitals; repeated rows count twice."""
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (None, "Éclair eclair-ECLAIR", "x"), (3, "Éclair ÷ab 12cd", "x"), (3, "Éclair ÷ab 12cd", "x")],
        "doc_id long, text string, word string")
    runs = letter_runs(docs, min_length=2)
    counts = dict(vocabulary(runs.withColumnRenamed("run", "word"), min_length=1, min_count=2).collect())
    assert counts == {"Éclair": 3, "eclair": 2, "÷ab": 2, "cd": 2}


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert group_spellings(empty).collect() == []
    assert near_words(spark.createDataFrame([("abc",)], "word string")).collect() == []
