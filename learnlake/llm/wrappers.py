"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates. Pages are first grouped by layout. Then
the element trees of all pages of a layout are aligned, one after another, with the
layout's template by simple tree matching, which finds the largest set of elements
that correspond in kind and order; elements without a counterpart get a new place in
the template. Places with the same text on different articles are template; what
varies is content. Names, roles and classes of elements help where this leaves doubt.

Pages are compared in groups of about ``GROUP`` pages of one host, so a host with any
number of pages is spread over many tasks and each group fits in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.common import column, with_python
from learnlake.llm.dom import BLOCKS, Node, finish, main_blocks, parse
from learnlake.operators.joins import broadcast_if_small

GROUP = 48
# Pages that share this much of their text are copies of one article.
COPIED = 0.8


class Slot:
    """A place in a template, with the contents that pages have there."""

    __slots__ = ("tag", "slots", "first", "articles", "below", "texts")

    def __init__(self, tag: str):
        self.tag = tag
        self.slots: list[Slot] = []
        self.first: dict[object, Node] = {}  # one node of each content
        self.articles: dict[object, set[int]] = {}  # the articles that have it
        self.below: set[object] = set()  # contents of all places right below
        self.texts = False  # whether one of these is for text


def plain(node: Node) -> bool:
    """Whether a node is an element with a single piece of text."""
    return node.size == 2 and len(node.parts) == 1 and not node.parts[0].tag


def match(slot: Slot, node: Node, found: dict[tuple[int, int], list[tuple[int, int]]]) -> int:
    """Simple tree matching: the score of a node at a place of the same kind.

    Known content scores twice its size, other corresponding nodes 1 and what their
    children score; children correspond in order. ``found`` gets the numbers of
    corresponding children for every pair compared.
    """
    if node.key in slot.first:
        return 2 * node.size
    a, b = slot.slots, node.parts
    if not a or not b:
        return 1
    known = {y.key for y in b if y.key in slot.below}

    def belong(x: Slot, y: Node) -> int:
        """The score of children at either end if no other partner can be better, else 0."""
        if y.key in known:
            return 2 * y.size if y.key in x.first else 0
        return 2 if x.tag == y.tag and plain(y) and len(x.slots) == 1 and x.texts and known.isdisjoint(x.first) else 0

    score, head, tail, least = 1, 0, 0, min(len(a), len(b))
    while head < least and (gain := belong(a[head], b[head])):
        score, head = score + gain, head + 1
    while tail < least - head and (gain := belong(a[-1 - tail], b[-1 - tail])):
        score, tail = score + gain, tail + 1
    pairs = [(i, i) for i in range(head)] + [(len(a) - i, len(b) - i) for i in range(tail, 0, -1)]
    rest = [(y, y.tag, y.key not in known and plain(y)) for y in b[head:len(b) - tail]]
    best = [[0] * (len(rest) + 1)]
    for x in a[head:len(a) - tail]:
        row, above, kind, simple, left = [0], best[-1], x.tag, 1 + x.texts, 0
        for j, (y, tag, is_plain) in enumerate(rest):
            if above[j + 1] > left:
                left = above[j + 1]
            if kind == tag:
                gain = above[j] + (simple if is_plain else match(x, y, found) if tag else 2 if y.key in x.first else 1)
                if gain > left:
                    left = gain
            row.append(left)
        best.append(row)
    i, j = len(best) - 1, len(best[0]) - 1
    score += best[i][j]
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((head + i, head + j))
    found[id(slot), id(node)] = pairs
    return score


def place(slot: Slot, node: Node, article: int, found: dict[tuple[int, int], list[tuple[int, int]]]) -> None:
    """Put a matched node and all below it at their places; new places are made for the rest."""
    node.slot = slot
    slot.articles.setdefault(node.key, set()).add(article)
    twin = slot.first.setdefault(node.key, node)
    if twin is not node:
        for child, other in zip(node.parts, twin.parts):
            place(other.slot, child, article, found)
        return
    places = {j: slot.slots[i] for i, j in found.get((id(slot), id(node)), ())}
    if plain(node) and slot.texts:
        places = {0: next(s for s in slot.slots if not s.tag)}
    at = 0
    for j, child in enumerate(node.parts):
        if j in places:
            at = slot.slots.index(places[j], at) + 1
        else:
            places[j] = Slot(child.tag)
            slot.slots.insert(at, places[j])
            at += 1
        slot.below.add(child.key)
        slot.texts |= not child.tag
        place(places[j], child, article, found)


def layout(node: Node, path: tuple = ()) -> set[tuple]:
    """Paths of the block elements of a page: its tree with like siblings merged."""
    paths = {path}
    for child in node.parts:
        if child.tag in BLOCKS:
            paths |= layout(child, (*path, child.tag))
    return paths


def by_layout(trees: list[Node]) -> list[list[int]]:
    """Numbers of the pages of each layout: more than half of their merged trees corresponds."""
    clusters: list[tuple[set, list[int]]] = []
    for i, tree in enumerate(trees):
        paths = layout(tree)
        likeness, best = max(((len(paths & other) / len(paths | other), -k) for k, (other, _) in enumerate(clusters)), default=(0, 0))
        if likeness > 0.5:
            clusters[-best][1].append(i)
        else:
            clusters.append((paths, [i]))
    return [pages for _, pages in clusters]


def article_numbers(trees: list[Node]) -> list[int]:
    """A number for each page that copies of an article share: they say nothing about the template."""
    def texts(node: Node) -> Iterator[str]:
        for child in node.parts:
            if not child.tag:
                yield child.key
            elif not child.side and not child.hint:
                yield from texts(child)

    found: list[dict[str, int]] = []
    numbers = []
    for tree in trees:
        own = {text: len(text) for text in texts(tree)}
        size = sum(own.values())
        for number, other in enumerate(found):
            if sum(n for text, n in own.items() if text in other) >= COPIED * max(size, sum(other.values())):
                break
        else:
            number = len(found)
            found.append(own)
        numbers.append(number)
    return numbers


def main_texts(pages: list[str | None]) -> list[str]:
    """Main texts of pages of one host."""
    trees = []
    for html in pages:
        trees.append(parse(html or ""))
        finish(trees[-1])
    out = [""] * len(pages)
    for members in by_layout(trees):
        numbers = article_numbers([trees[i] for i in members])
        template, articles = Slot("html"), len(set(numbers))
        for i, number in zip(members, numbers):
            found: dict = {}
            match(template, trees[i], found)
            place(template, trees[i], number, found)

        def constant(text: Node, strict: bool) -> bool | None:
            """Within a named article, a shared passage needs more proof than beside one."""
            if articles < 2:
                return None
            least, share = (4, 0.8) if strict else (max(2, 0.1 * articles), 0.5)
            contents = text.slot.articles
            same = len(contents[text.key])
            if same < least:
                return False
            # Beside the article, a place can hold one of a few notices.
            if strict:
                return same >= share * articles
            return sum(len(c) for c in contents.values() if len(c) >= least) >= share * len(set().union(*contents.values()))

        for i in members:
            out[i] = "\n\n".join(main_blocks(trees[i], constant))
    return out


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """Return id, url and ``text`` of every page; blocks are separated by an empty line.

    A null or empty page gives an empty text. Pages without a host are treated as one
    host; repeated rows give repeated results. An empty table gives an empty result.
    """
    url = column(url_column)
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][^:/?#]*://([^/?#]+)", 1), F.lit("")))
    large = (pages.select(host.alias("large_host")).groupBy("large_host").agg(F.count(F.lit(1)).alias("pages"))
             .where(F.col("pages") > GROUP).select("large_host", F.ceil(F.col("pages") / GROUP).alias("parts")))
    rows = (with_python(pages).select(column(id_column).alias("id"), url.alias("url"), column(html_column).alias("html"), host.alias("host"))
            .join(broadcast_if_small(large), F.col("host") == F.col("large_host"), "left")
            .withColumn("part", F.pmod(F.xxhash64("id", "html"), F.coalesce("parts", F.lit(1))))
            .select("id", "url", "html", "host", "part"))
    grouped = rows.repartition("host", "part").sortWithinPartitions("host", "part", "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, schema = None, [], None

        def flush() -> pa.RecordBatch:
            texts = main_texts([html for _, _, html in waiting])
            columns = [[row[0] for row in waiting], [row[1] for row in waiting], texts]
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema)], ["id", "url", "text"])

        for batch in batches:
            schema = [batch.schema.field("id").type, pa.string(), pa.string()]
            for page, address, html, *group in zip(*(c.to_pylist() for c in batch.columns)):
                if group != key and waiting:
                    yield flush()
                key = group
                waiting.append((page, address, html))
        if waiting:
            yield flush()

    kind = pages.schema[id_column].dataType.simpleString()
    found = grouped.mapInArrow(extract, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text")
