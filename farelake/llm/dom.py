"""A lenient HTML parser that extracts a page's block structure and text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can repeat any number of times, so siblings with the same tag and names share a node.
PROSE_TAGS = HEADING_TAGS | frozenset("p li dt dd pre blockquote".split())
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside caption center details dialog div dl fieldset figcaption figure footer "
    "form header hgroup legend main menu nav ol section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements implicitly closed by each start tag. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_FEATURE_FLAG = re.compile(r"\b(?:has|with|without|no)[-_]\S+")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between block boundaries, with its position in document order."""

    order: int
    text: str
    link_chars: int


@dataclass(eq=False)
class Node:
    """A block-level element. ``names`` holds the words in its class, id and role attributes.

    ``is_furniture`` is set if the markup identifies it as boilerplate, such as a menu, ad, form or
    comment. ``is_title`` is set on the heading that matches the page title.
    """

    tag: str
    names: tuple[str, ...] = ()
    children: list[Node] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    is_furniture: bool = False
    is_title: bool = False

    @property
    def texts(self) -> set[str]:
        """The distinct texts of the node's own blocks."""
        return {block.text for block in self.blocks}

    def walk(self, furniture: bool = True) -> Iterator[Node]:
        """Traverse the subtree in preorder, skipping boilerplate descendants if not ``furniture``."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            if node.children:
                stack += [
                    child
                    for child in node.children[::-1]
                    if furniture or not child.is_furniture
                ]

    def totals(
        self, metric: Callable[[Node], float], furniture: bool = True
    ) -> dict[Node, float]:
        """Return the sum of ``metric`` over the subtree of each node yielded by :meth:`walk`."""
        sums: dict[Node, float] = {}
        for node in reversed(list(self.walk(furniture))):
            sums[node] = metric(node)
            for child in node.children:
                sums[node] += sums.get(child, 0)
        return sums


def parse(html: str) -> Node:
    """Parse HTML into a block tree, dropping scripts, styles, and hidden or empty elements."""
    parser = _BlockTreeParser()
    parser.feed(
        _OVERSIZED_CHAR_REF.sub("&#0;", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    parser.end_block()
    _prune_empty_nodes(parser.root)
    _mark_title(parser.root, " ".join(parser.title.split()))
    _mark_boilerplate(parser.root)
    return parser.root


def _mark_title(root: Node, title: str) -> None:
    """Flag the heading that best matches the page title.

    Titles often include the site name or are truncated, so the longest overlap is used.
    """

    def overlap_length(node: Node) -> int:
        text = node.blocks[0].text
        return (
            min(len(text), len(title)) if text in title or text.startswith(title) else 0
        )

    headings = [
        node for node in root.walk() if node.tag in HEADING_TAGS and node.blocks
    ]
    if headings and overlap_length(best := max(headings, key=overlap_length)):
        best.is_title = True


def _mark_boilerplate(root: Node) -> None:
    n_chars = root.totals(
        lambda node: sum(len(b.text) - b.link_chars for b in node.blocks)
    )
    n_headlines = root.totals(lambda node: node.is_title or node.tag == "h1")
    n_main_tags = root.totals(lambda node: node.tag == "main")
    stack = [(node, False) for node in root.children]
    while stack:
        node, in_article = stack.pop()
        is_header = (node.tag == "header" or "header" in node.names) and not in_article
        if node.tag in _BOILERPLATE_TAGS or (node.tag == "article" and in_article):
            node.is_furniture = True
        elif (
            is_header
            or node.tag == "form"
            or not _BOILERPLATE_WORDS.isdisjoint(node.names)
        ):
            # Some sites wrap the whole page in a form, or in a class such as "sidebar-layout".
            is_content = n_headlines[node] and (
                node.tag == "article" or 3 * n_chars[node] > n_chars[root]
            )
            node.is_furniture = not (is_content or n_main_tags[node])
        if not node.is_furniture:
            stack += [
                (child, in_article or node.tag == "article") for child in node.children
            ]


def _prune_empty_nodes(root: Node) -> None:
    for node in reversed(list(root.walk())):
        node.children = [
            child for child in node.children if child.children or child.blocks
        ]


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    is_unseen: bool


class _BlockTreeParser(HTMLParser):
    """Tracks block, hidden and skipped elements. Other inline markup is reduced to its text."""

    def __init__(self) -> None:
        super().__init__()
        self.root, self.title = Node("body"), ""
        self._stack = [_OpenElement("", self.root, False)]
        self._open_tags: Counter[str] = Counter()
        self._prose: dict[tuple[Node, str, tuple[str, ...]], Node] = {}
        self._parts: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._blocks = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "hr" or (tag == "br" and self._after_break):
                self.end_block()
            elif tag == "br":
                self.handle_data(" ")
                self._after_break = True
            return
        if tag in _BLOCK_TAGS:
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_top()
        attributes = {name: value or "" for name, value in attrs}
        top = self._stack[-1]
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if top.is_unseen or tag in _SKIPPED_TAGS or is_hidden:
            self._open(tag, top.node, True)
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._open(tag, self._child(top.node, tag, attributes), False)
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_top() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "p" and not self._stack[-1].is_unseen:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()
        elif self._stack[-1].tag == "title":
            self.title = self.title or data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip marked sections as browsers do. The base method fails on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary to the innermost open element."""
        if text := " ".join("".join(self._parts).split()):
            block = Block(self._blocks, text, min(self._link_chars, len(text)))
            self._stack[-1].node.blocks.append(block)
            self._blocks += 1
            self._in_link = False
        self._parts, self._link_chars = [], 0

    def _open(self, tag: str, node: Node, is_skipped: bool) -> None:
        self._stack.append(_OpenElement(tag, node, is_skipped))
        self._open_tags[tag] += 1

    def _close_top(self) -> str:
        if not self._stack[-1].is_unseen:
            self.end_block()
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _child(self, parent: Node, tag: str, attributes: dict[str, str]) -> Node:
        if attributes.get("role") in ("main", "article"):
            tag = attributes["role"]
        raw_names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        words = _NAME_WORDS.findall(_FEATURE_FLAG.sub("", raw_names))
        node = Node(tag, tuple(sorted({word.lower() for word in words})))
        canonical = (
            self._prose.setdefault((parent, tag, node.names), node)
            if tag in PROSE_TAGS
            else node
        )
        if canonical is node:
            parent.children.append(node)
        return canonical
