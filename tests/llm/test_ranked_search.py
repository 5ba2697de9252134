"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from learnlake.llm.ranked_search import Search, build_tree, query_blocks, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def scored_by_hand(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    bags = [(i, Counter(plain_terms(t))) for i, t in docs]
    count = sum(bool(b) for _, b in bags)
    total = sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for query, text in queries:
        scores = []
        for doc, bag in bags:
            m = 25 + 75 * bag.total() * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in plain_terms(text) if bag[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return out


def test_ranks_match_full_scoring(spark):
    """Documents on several topics, some repeated, with cases and signs that terms ignore."""
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice([f"w{i % 5}x{rng.randrange(30)}", f"É{rng.randrange(9)}", "The", "the-end"])
                         for _ in range(rng.randrange(1, 60)))) for i in range(700)]
    docs += [(1000 + i, docs[i][1]) for i in range(50)] + [(2000, None), (2001, ""), (2002, "?!")]
    queries = [(i, " ".join(rng.choice([f"w{i % 5}x{rng.randrange(30)}", "the", "É3", "unknown"]) for _ in range(8)))
               for i in range(20)] + [(90, None), (91, "..."), (92, "nowhere")]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(queries, "item_id int, text string"), top=7)
    assert sorted(map(tuple, found.collect())) == sorted(scored_by_hand(docs, queries, 7))


def test_tree_holds_its_points_and_saves_work():
    """Every ball holds its points, and far groups of documents are left out of the search."""
    rng = np.random.default_rng(1)
    weights = np.zeros((2000, 40), dtype=np.int64)
    for row in range(2000):
        topic = row % 8
        weights[row, topic * 5:topic * 5 + 5] = rng.integers(300_000, 320_000, 5)
    tree = build_tree(weights.astype(float))
    for node in range(len(tree.first)):
        rows = weights[tree.order[tree.first[node]:tree.last[node]]]
        assert np.sqrt(((rows - tree.centres[node]) ** 2).sum(axis=1)).max() <= tree.radii[node] * (1 + 1e-9) + 1e-6
    search = Search([Counter({0: 1, 1: 2, 3: 1})], np.full(40, 5000), top=10)
    search.add(np.arange(2000), weights)
    exact = sorted(((int(s), -i) for i, s in enumerate((weights[:, [0, 1, 3]] * [5000, 10000, 5000]).sum(axis=1))), reverse=True)
    assert sorted(search.best[0], reverse=True) == exact[:10]
    assert search.scored < 600


def test_blocks_of_queries():
    blocks = list(query_blocks(iter([(i, f"a{i} b{i} b{i}") for i in range(10)]), max_queries=4, max_terms=6))
    assert [b.ids for b in blocks] == [[0, 1, 2], [3, 4, 5], [6, 7, 8], [9]]


def test_odd_rows(spark):
    """Ties go by id, a row without one comes last, repeated rows are ranked each, extra columns don't matter."""
    docs = spark.createDataFrame([(5, "apple pie", 1), (None, "apple pie", 1), (3, "apple pie", 1), (3, "apple pie", 1),
                                  (7, "x " * 50000, 1), (8, None, None)], "doc_id long, text string, score long")
    queries = spark.createDataFrame([("q", "APPLE"), ("q", "APPLE"), (None, "pie")], "item_id string, text string")
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in rank_documents(docs, queries).collect()]
    ranks = [(1, 3), (2, 3), (3, 5), (4, None)]
    assert sorted(found, key=str) == sorted([(q, *r) for q in ("q", "q", None) for r in ranks], key=str)
    assert rank_documents(docs.limit(0), queries).collect() == []
    assert rank_documents(docs, queries.limit(0)).collect() == []
