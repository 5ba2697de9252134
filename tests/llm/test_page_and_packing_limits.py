"""Awkward pages and length mixes that once lost text, time or room."""

from __future__ import annotations

import os
import random
import time
from bisect import bisect_left, insort

import numpy as np
import pytest
from tokenizers import Tokenizer

from learnlake.llm.packing import packing_plan
from learnlake.llm.tokens import WordEncoder
from learnlake.llm.wrappers import main_texts

MENU = "".join(f'<li><a href="/{i}">Department number {i}</a></li>' for i in range(40))


def test_article_beside_a_long_menu():
    """The frame around both is mostly links; only the menu goes."""
    page = "<body><div><ul>{menu}</ul><div><h1>Title {i}</h1><p>Short text {i}.</p></div></div></body>"
    pages = [page.format(menu=MENU, i=i) for i in range(5)]
    assert main_texts(pages) == [f"Title {i}\n\nShort text {i}." for i in range(5)]
    assert main_texts(pages[:1]) == ["Title 0\n\nShort text 0."]


@pytest.mark.parametrize("tag", ["font", "div", "p", "h1", "li", "table"])
def test_deeply_nested_pages(tag):
    """Ten thousand open elements, text between them in order, and a footer at the end that still goes."""
    start = time.monotonic()
    body = "".join(f"<{tag}>" + (f"word{i} " if i % 1000 == 0 else "") for i in range(10_000))
    text, = main_texts([f"<body>{body}<footer><div>imprint</div></footer>"])
    assert text.split() == [f"word{i}" for i in range(0, 10_000, 1000)]
    closed, = main_texts(["<body>" + "<div>a " * 2000 + "</div>b " * 2000])
    assert closed.split() == ["a"] * 2000 + ["b"] * 2000
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("end", ["<a " + 'title="x" ' * 400, "<a " + "b='c' d=\" " * 400, "<" + "a" * 50_000, "<p class='it"])
def test_page_cut_off_within_a_tag(end):
    start = time.monotonic()
    assert main_texts([f"<body><p>All of it.</p>{end}"]) == ["All of it."]
    assert time.monotonic() - start < 2


def test_quotes_outside_attribute_values():
    assert main_texts(["""<p title=it's lang="a>b">One</p><p wide">Two</p>"""]) == ["One\n\nTwo"]


def test_adverts_without_an_article_element():
    """Their text varies as the article does; the class name settles it."""
    page = '<div class="page"><h1>Title {i}</h1><p>Text {i} goes on.</p><div class="ad">Buy {i} now!</div><p>End {i}.</p></div>'
    assert main_texts([page.format(i=i) for i in range(6)]) == [f"Title {i}\n\nText {i} goes on.\n\nEnd {i}." for i in range(6)]


def test_headings_that_all_articles_share():
    page = ("<article><h1>Title {i}</h1><h2>Summary</h2><p>In short {i}.</p><h2>References</h2><p>Book {i}.</p>"
            "<h2>Newsletter</h2><p>Write to us.</p></article>")
    found = main_texts([page.format(i=i) for i in range(12)])
    assert found == [f"Title {i}\n\nSummary\n\nIn short {i}.\n\nReferences\n\nBook {i}." for i in range(12)]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    count = 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        if at == len(rooms):
            count += 1
            insort(rooms, capacity - length)
        else:
            insort(rooms, rooms.pop(at) - length)
    return count


@pytest.mark.parametrize("mix", ["1500-2599", "1-4096", "600-1399", "log-normal"])
def test_no_more_sequences_than_best_fit(mix):
    rng = np.random.default_rng(1)
    if mix == "log-normal":
        lengths = np.clip(rng.lognormal(6, 1, 8000), 1, 4096).astype(int)
    else:
        low, high = map(int, mix.split("-"))
        lengths = rng.integers(low, high + 1, 8000)
    plan = packing_plan(dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True)))), 4096)
    assert sum(ranks for _, _, ranks, _, _ in plan) == 8000
    assert max(first + ranks for _, _, ranks, first, _ in plan) <= best_fit_decreasing(lengths.tolist(), 4096)


def test_ids_of_dotted_capitals():
    """Made-up Turkish-like words; ids equal the tokenizer's for the whole text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    encoder, tokenizer, rng = WordEncoder(definition), Tokenizer.from_str(definition), random.Random(1)
    for _ in range(300):
        text = " ".join("".join(rng.choice("İIiıABΣς.,") for _ in range(rng.randrange(1, 7))) for _ in range(8))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
