"""Exact ranked search: the best documents for each query by inner product, through ball trees.

A document is a vector with one weight per term, a query a vector with the terms'
rarities, and a score their inner product in whole numbers. Queries are worked through
in blocks; only the dimensions that occur in a block's queries are kept, which changes
no score. Within a task, documents are put into ball trees: each node knows the centre
of its documents and the radius that holds them, so no document below it can score
more than

    query . centre + length of query * radius

Nodes are visited in order of this bound. The search of a tree ends when the bound falls
below the lowest of the best scores so far, which are carried from tree to tree. Bounds are
computed in floating point and rounded up by more than their error; scores are exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.llm.common import column, cut_lineage, with_python

# A block of queries ends at this many queries or distinct terms.
BLOCK_QUERIES = 1000
BLOCK_TERMS = 4096
# Numbers in the matrix of one tree, and documents in a leaf.
CELLS = 1 << 22
LEAF = 32
# Ids are ranked in ascending order; a row without an id comes last.
NO_ID = 2**63 - 1

# Terms consist of ASCII letters and digits and all characters beyond ASCII. Other bytes become blanks, A-Z small letters.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


@dataclass
class QueryBlock:
    """Queries as counts of numbered terms."""
    ids: list
    counts: list[Counter]
    numbers: dict[bytes, int]


def query_blocks(queries: Iterator[tuple], max_queries: int = BLOCK_QUERIES, max_terms: int = BLOCK_TERMS) -> Iterator[QueryBlock]:
    """Collect (id, text) rows into blocks."""
    block = QueryBlock([], [], {})
    for query_id, text in queries:
        block.ids.append(query_id)
        block.counts.append(Counter(block.numbers.setdefault(t, len(block.numbers)) for t in terms(text)))
        if len(block.ids) >= max_queries or len(block.numbers) >= max_terms:
            yield block
            block = QueryBlock([], [], {})
    if block.ids:
        yield block


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, times): length of each document in terms, and how often it holds the numbered ones."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                of = terms(text)
                lengths.append(len(of))
                found.append(Counter(numbers[t] for t in of if t in numbers))
            yield pd.DataFrame({"id": batch["id"], "n": lengths, "terms": [list(c) for c in found],
                                "times": [list(c.values()) for c in found]})
    return docs.mapInPandas(count, "id long, n long, terms array<int>, times array<int>")


# ----- ball trees ---------------------------------------------------------------------------

@dataclass
class BallTree:
    """Nodes over rows kept in tree order. Node ``i`` holds rows ``first[i]`` to ``last[i]``; a leaf has child 0."""
    order: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    first: list[int]
    last: list[int]
    child: list[int]


def build_tree(points: np.ndarray, leaf: int = LEAF) -> BallTree:
    """Part the points again and again along the line between two that lie far apart."""
    order = np.arange(len(points))
    first, last, child, centres, radii = [0], [len(points)], [0], [], []
    node = 0
    while node < len(first):
        low, high = first[node], last[node]
        mine = points[order[low:high]]
        centre = mine.mean(axis=0)
        away = np.sqrt(((mine - centre) ** 2).sum(axis=1))
        centres.append(centre)
        radii.append(away.max())
        if high - low > leaf and radii[-1] > 0:
            one = mine[away.argmax()]
            other = mine[((mine - one) ** 2).sum(axis=1).argmax()]
            along = mine @ (other - one)
            order[low:high] = order[low:high][np.argsort(along, kind="stable")]
            # Each side gets the points nearer to its end, but an eighth of all at least, so that trees stay shallow.
            nearer = np.count_nonzero(along < (one + other) @ (other - one) / 2)
            middle = low + min(max(nearer, (high - low) // 8), high - low - (high - low) // 8)
            child[node] = len(first)
            first += [low, middle]
            last += [middle, high]
            child += [0, 0]
        node += 1
    return BallTree(order, np.array(centres), np.array(radii), first, last, child)


class Search:
    """The best documents of each query, over all documents that are added."""

    def __init__(self, queries: list[Counter], rarity: np.ndarray, top: int):
        self.rarity, self.top = rarity, top
        self.terms = [np.fromiter(q, dtype=np.int64, count=len(q)) for q in queries]
        self.weights = [np.fromiter(q.values(), dtype=np.int64, count=len(q)) * rarity[t] for q, t in zip(queries, self.terms)]
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.scored = 0

    def add(self, ids: np.ndarray, weights: np.ndarray) -> None:
        """Search a block of documents: one row of whole term weights each."""
        # Any scale of the axes leaves the inner product alone. This one keeps the radii small where queries are long.
        scale = np.sqrt(np.maximum(self.rarity, 1) / (weights.std(axis=0) + 1))
        tree = build_tree(weights * scale)
        weights, ids = weights[tree.order], ids[tree.order]
        vectors = np.zeros((len(self.terms), weights.shape[1]))
        for row, (of, values) in enumerate(zip(self.terms, self.weights)):
            vectors[row, of] = values / scale[of]
        reach = np.sqrt((vectors ** 2).sum(axis=1))
        bounds = (vectors @ tree.centres.T + np.outer(reach, tree.radii)) * (1 + 1e-9) + 1
        for query in range(len(self.terms)):
            if len(self.terms[query]):
                self._visit(query, tree, bounds[query].tolist(), ids, weights)

    def _visit(self, query: int, tree: BallTree, bounds: list[float], ids: np.ndarray, weights: np.ndarray) -> None:
        best, of, values = self.best[query], self.terms[query], self.weights[query]
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(best) == self.top and -bound < best[0][0]:
                break
            if tree.child[node]:
                for below in (tree.child[node], tree.child[node] + 1):
                    heapq.heappush(waiting, (max(bound, -bounds[below]), below))
                continue
            low, high = tree.first[node], tree.last[node]
            self.scored += high - low
            scores = weights[low:high, of] @ values
            enough = max(1, best[0][0]) if len(best) == self.top else 1
            for at in np.flatnonzero(scores >= enough).tolist():
                entry = (int(scores[at]), -int(ids[low + at]))
                if len(best) < self.top:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _best_of_tasks(counts: DataFrame, block: QueryBlock, number: int, id_type: str, top: int) -> DataFrame | None:
    """The best documents of each query within each task."""
    totals = counts.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    docs, all_terms = totals["docs"], totals["terms"]
    if not docs:
        return None
    rarity = np.full(len(block.numbers), math.floor(1000 * math.log(2 * docs + 2)), dtype=np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        rarity[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1)))
    rows = max(LEAF, CELLS // len(block.numbers)) if block.numbers else LEAF

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Search(block.counts, rarity, top)
        weights, ids = np.zeros((rows, len(rarity)), dtype=np.int64), np.zeros(rows, dtype=np.int64)
        filled = 0
        for batch in batches:
            for doc, n, of, times in zip(batch["id"], batch["n"], batch["terms"], batch["times"]):
                length = 25 + 75 * int(n) * docs // all_terms
                weights[filled, of] = 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 8 * length)
                ids[filled] = doc
                filled += 1
                if filled == rows:
                    found.add(ids, weights)
                    weights[:], filled = 0, 0
        if filled:
            found.add(ids[:filled], weights[:filled])
        best = [(query, block.ids[query], -doc, score) for query, entries in enumerate(found.best) for score, doc in entries]
        yield pd.DataFrame(best, columns=["query", "item_id", "doc_id", "score"])

    return (counts.where(F.size("terms") > 0).select(F.coalesce("id", F.lit(NO_ID)).alias("id"), "n", "terms", "times")
            .mapInPandas(search, f"query int, item_id {id_type}, doc_id long, score long").withColumn("block", F.lit(number)))


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query row.

    Returns (item_id, rank, doc_id, score), named by the id columns; rank starts at 1 and equal
    scores go by ascending id, which is a whole number. A repeated query row is ranked
    again, and repeated document rows each take a rank; a row without an id comes last among
    equals. Null and empty texts have no terms: such documents are never found and such
    queries find nothing. Empty tables give an empty result.
    """
    id_type = queries.schema[query_id_column].dataType.simpleString()
    texts = with_python(docs).select(column(id_column).cast("long").alias("id"), column(text_column).alias("text"))
    asked = queries.select(column(query_id_column), column(query_text_column)).toLocalIterator()
    parts = []
    for number, block in enumerate(query_blocks(asked)):
        best = _best_of_tasks(cut_lineage(term_counts(texts, block.numbers)), block, number, id_type, top)
        if best is not None:
            parts.append(best)
    if not parts:
        return docs.sparkSession.createDataFrame([], f"`{query_id_column}` {id_type}, rank int, `{id_column}` long, score long")
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("item_id").alias(query_id_column), "rank",
                    F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias(id_column), "score"))
