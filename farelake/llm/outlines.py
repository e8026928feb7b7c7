"""Page outlines: DOM trees with text replaced by hashes, so they are small enough to shuffle."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from typing import NamedTuple

import xxhash

from farelake.llm.dom import HEADING_TAGS, Node

# Matches comment section headings in English, French, Spanish and German.
_COMMENTS_HEADING = re.compile(
    r"(?i)comment|repl(?:y|ies)|responses|comentario|kommentar"
)


class HashedBlock(NamedTuple):
    """A block with its ``text`` hashed, plus the features needed to classify it."""

    order: int
    text: int
    chars: int
    link_chars: int
    heads_comments: bool


def text_hash(text: str) -> int:
    """Return a signed 64-bit hash of the text."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass")) - 2**63


def content_hash(tree: Node) -> int:
    """Hash a page's text for deduplication, ignoring markup and boilerplate."""
    return text_hash(
        "\n".join(b.text for node in tree.walk(furniture=False) for b in node.blocks)
    )


def serialize_outline(tree: Node) -> str:
    """Serialize the outline of a parsed page as a flat JSON list of nodes."""
    entries = []
    for node in tree.walk():
        blocks = []
        for order, text, link_chars in node.blocks:
            is_comments_heading = node.tag in HEADING_TAGS and bool(
                _COMMENTS_HEADING.search(text)
            )
            blocks.append(
                (order, text_hash(text), len(text), link_chars, is_comments_heading)
            )
        flags = node.is_furniture, node.is_title
        entries.append((len(node.children), node.tag, node.names, blocks, *flags))
    return json.dumps(entries, separators=(",", ":"))


def read_outline(outline: str) -> Node:
    """Deserialize an outline into a tree with a :class:`HashedBlock` for each block."""
    return build_tree_from_preorder(
        (
            Node(
                tag, tuple(names), [], [HashedBlock(*block) for block in blocks], *flags
            ),
            n_children,
        )
        for n_children, tag, names, blocks, *flags in json.loads(outline)
    )


def build_tree_from_preorder[T](nodes: Iterable[tuple[T, int]]) -> T:
    """Build a tree from ``(node, n_children)`` pairs in preorder and return its root."""
    roots: list[T] = []
    slot_stack = [roots]
    for node, n_children in nodes:
        slot_stack.pop().append(node)
        slot_stack += [node.children] * n_children
    return roots[0]
