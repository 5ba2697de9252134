"""A small element tree of a web page and the parts of it that are never main text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
# Elements that end an open one of the same kind, up to the nearest container.
ENDED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
CONTAINERS = frozenset("ul ol dl table article section main body div blockquote td th".split())

SIDE_TAGS = frozenset("head nav footer aside form button select menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
# Names like these only suggest a side part: articles have sections on search or social matters too.
SIDE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead banner ad ads advert adverts "
    "advertisement advertising sponsor sponsored promo cookie cookies consent gdpr notice alert popup modal overlay "
    "newsletter subscribe signup login comment comments disqus respond replies share sharing social related recommended "
    "widget toolbar pagination pager search skip".split())
# Elements nested deeper than this are laid side by side, as browsers do; pages reach it only through elements left open.
MAX_DEPTH = 150
BODY_NAME = re.compile(r"\b(?:article|post|entry|story)[-_]?(?:body|content|text)\b|\barticle\b", re.I)

# Quotes count after an equals sign only. Nothing is tried twice, so that a page cut off within a tag costs no more than others.
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)>")
_ATTRIBUTE = re.compile(r"(class|id|role|itemprop|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


class Node:
    """An element, or a piece of text if ``tag`` is empty.

    ``parts`` are the children that aren't white space. ``side`` marks elements that are
    never main text, ``hint`` those whose names suggest it, ``named`` those that the page
    names as its article.
    """

    __slots__ = ("tag", "attributes", "children", "parts", "text", "key", "size", "side", "hint", "named", "slot")

    def __init__(self, tag: str, attributes: str = "", text: str = ""):
        self.tag, self.attributes, self.text = tag, attributes, text
        self.children: list[Node] = []
        self.parts: list[Node] = []
        self.key: object = text
        self.size = 1
        self.side = self.hint = self.named = False
        self.slot: object = None


def _judge_names(node: Node, in_article: bool) -> None:
    """Set ``side`` and ``hint`` by an element's kind, role and classes."""
    node.side = node.tag in SIDE_TAGS
    node.hint = node.tag == "header" and not in_article
    if node.side or not node.attributes or node.tag in ("html", "body", "main"):
        return
    found = {m[0].lower(): next(filter(None, m[1:]), "") for m in _ATTRIBUTE.findall(node.attributes)}
    node.side = ("hidden" in found or found.get("aria-hidden") == "true" or found.get("role", "").lower() in SIDE_ROLES
                 or bool(re.search(r"display\s*:\s*none", found.get("style", ""))))
    if node.tag != "article" and node.tag not in HEADINGS:
        names = re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{found.get('class', '')} {found.get('id', '')}").lower()
        words = set(re.findall(r"[a-z]+", names))
        node.hint |= bool(words & (SIDE_WORDS - {"header"} if in_article else SIDE_WORDS))


class _OpenElements:
    """The elements that are open while a page is read, the innermost last.

    Up to ``MAX_DEPTH`` they nest. Deeper ones become children of the element at that depth, in
    page order: where text goes on after one of them, its parent goes on as a new element. Elements
    within a deep side part are left out, as that part is.
    """

    def __init__(self, root: Node):
        self.nodes = [root]
        self.count: Counter[str] = Counter()

    def add(self, node: Node) -> None:
        """Attach a child to the innermost element."""
        if len(self.nodes) <= MAX_DEPTH or not node.tag:
            self.nodes[-1].children.append(node)
        elif self.nodes[-1].side:
            node.side = True
        else:
            self.nodes[MAX_DEPTH - 1].children.append(node)

    def open(self, node: Node) -> None:
        if len(self.nodes) >= MAX_DEPTH and not node.side:
            _judge_names(node, False)
        self.nodes.append(node)
        self.count[node.tag] += 1

    def close(self, at: int) -> None:
        """End the element at a position and all within it."""
        self.count.subtract(node.tag for node in self.nodes[at:])
        deep = at > MAX_DEPTH
        del self.nodes[at:]
        if deep and not self.nodes[-1].side:
            self.nodes[-1] = Node(self.nodes[-1].tag, self.nodes[-1].attributes)
            self.nodes[MAX_DEPTH - 1].children.append(self.nodes[-1])

    def has(self, tags: set[str]) -> bool:
        return any(self.count[tag] for tag in tags)


def parse(html: str) -> Node:
    """The element tree of a page, as forgiving of unclosed elements as browsers are."""
    root = Node("html")
    opened, at, end = _OpenElements(root), 0, len(html)
    stack = opened.nodes
    while at < end:
        start = html.find("<", at)
        if start < 0:
            start = end
        if start > at:
            opened.add(Node("", text=unescape(html[at:start])))
        if start == end:
            break
        if html.startswith("<!--", start):
            close = html.find("-->", start + 4)
            at = close + 3 if close >= 0 else end
            continue
        if html.startswith(("<!", "<?"), start):
            close = html.find(">", start)
            at = close + 1 if close >= 0 else end
            continue
        tag = _TAG.match(html, start)
        if not tag:
            if re.match(r"</?[a-zA-Z]", html[start:start + 3]):  # cut off within a tag
                break
            opened.add(Node("", text="<"))
            at = start + 1
            continue
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        at = tag.end()
        if closing:
            for i in range(len(stack) - 1, 0, -1) if opened.has({name}) else ():
                if stack[i].tag == name:
                    opened.close(i)
                    break
                if stack[i].tag in CONTAINERS and name not in CONTAINERS and name not in BLOCKS:
                    break
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = close.end() if close else end
            continue
        ended = {"p"} if name in BLOCKS else set(ENDED_BY.get(name, "").split())
        if name in ENDED_BY:
            ended |= set(ENDED_BY[name].split())
        for i in range(len(stack) - 1, 0, -1) if opened.has(ended) else ():
            if stack[i].tag in ended:
                opened.close(i)
                break
            if stack[i].tag in CONTAINERS and not (name == "tr" and stack[i].tag in ("td", "th")):
                break
        node = Node(name, attributes)
        opened.add(node)
        if name not in VOID and not attributes.endswith("/"):
            opened.open(node)
    return root


def finish(node: Node, in_article: bool = False) -> None:
    """Judge elements by their names and give each a key that equal subtrees share, and its size."""
    in_article = in_article or node.tag == "article"
    for child in node.children:
        if child.tag:
            _judge_names(child, in_article)
            finish(child, in_article)
        else:
            child.key = " ".join(child.text.split())
        if child.key != "":
            node.parts.append(child)
            node.size += child.size
    node.key = hash((node.tag, *[child.key for child in node.parts]))


def text_size(node: Node, links_only: bool = False) -> int:
    """Characters of text within an element, side parts below it left out."""
    if not node.tag:
        return 0 if links_only else len(node.key)
    return sum(text_size(child, links_only and node.tag != "a") for child in node.parts if not child.side)


def mostly_links(node: Node) -> bool:
    return 2 * text_size(node, True) > text_size(node) or not text_size(node)


def link_list(node: Node) -> bool:
    """Whether an element is mostly links and no block within it has text of its own."""
    return mostly_links(node) and all(mostly_links(e) for e in elements(node) if e.tag in BLOCKS and not e.side)


def elements(node: Node) -> Iterator[Node]:
    """All elements below ``node`` in page order."""
    for child in node.parts:
        if child.tag:
            yield child
            yield from elements(child)


def find_named(root: Node) -> bool:
    """Mark the elements that the page names as its article; whether there are any.

    These are all its ``article`` elements, else ``main``, else those with a telling
    class. Ones within a side part, such as comments, count only if there are no others.
    A side part that holds the headline and most of the text is a frame around the page.
    """
    whole = text_size(root)
    headed = any(e.tag == "h1" for e in elements(root))
    found: dict[str, list[list[Node]]] = {"article": [[], []], "main": [[], []], "class": [[], []]}

    def walk(node: Node, around: list[Node]) -> None:
        for child in node.parts:
            if not child.tag:
                continue
            if child.side or child.hint:
                inner = text_size(child)
                outer = whole - (0 if child.side else inner)
                if inner > outer and (not headed or any(e.tag == "h1" for e in elements(child))):
                    child.side = child.hint = False
            kind = child.tag if child.tag in found else "class" if child.attributes and BODY_NAME.search(child.attributes) else ""
            beside = [*around, child] if child.side or child.hint else around
            if kind and text_size(child):
                found[kind][bool(beside)].append(child)
            walk(child, beside)

    walk(root, [])
    for place in (0, 1):
        for candidates in found.values():
            if candidates[place] and (not place or sum(map(text_size, candidates[1])) > whole / 2):
                for node in candidates[place]:
                    node.named = True
                return True
    return False


def main_blocks(root: Node, constant: Callable[[Node, bool], bool | None]) -> list[str]:
    """Texts of the main blocks in page order, white space folded.

    ``constant(text, strict)`` tells whether a piece of text is the template's, or None
    if no other page shows it; ``strict`` asks for more proof. A block goes if all its
    text is constant. What varies is kept, within the elements that the page names as
    its article and beside them; these elements settle what stays in doubt.
    """
    any_named = find_named(root)
    headed = any(e.tag == "h1" for n in elements(root) if n.named for e in elements(n))
    out: list[str] = []
    line: list[str] = []
    own = False  # whether the line has text of the page's own
    heading = ""  # a heading that articles share, kept if text of the page's own follows

    def flush(shared_heading: bool = False) -> None:
        nonlocal own, heading
        if text := " ".join("".join(line).split()):
            if own:
                out.extend([heading, text] if heading else [text])
            heading = text if shared_heading and not own else ""
        line.clear()
        own = False

    def walk(node: Node, named: bool, hint: bool, title: bool) -> None:
        nonlocal own, heading
        for child in node.children:
            if not child.tag:
                line.append(child.text)
                if child.key != "" and not own:
                    fixed = constant(child, named and not hint)
                    if named:
                        own = not fixed
                    elif not any_named:
                        own = not fixed and not hint
                    else:
                        own = fixed is False and not hint or title and not fixed
                continue
            block = child.tag in BLOCKS
            if block:
                flush()
            inside = named or child.named
            links = child.hint or not inside and child.tag in ("ul", "ol", "div", "p", "table")
            hinted = (hint or child.hint) and not child.named
            if not child.side and not (links and child.parts and link_list(child)):
                if child.tag in ("br", "td", "th", "img"):
                    line.append(" ")
                walk(child, inside, hinted, title or child.tag == "h1" and not headed)
            elif block:
                heading = ""
            if block:
                flush(child.tag in HEADINGS and not hinted and (inside or bool(out) and not any_named))

    walk(root, False, False, False)
    flush()
    return out
