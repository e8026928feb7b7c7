"""Align page trees with a wrapper, a template whose slots represent positions in a site's layout.

Each node maps to its own slot. All traversals are iterative, so pages can have any width or depth.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict, deque
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from operator import itemgetter

from farelake.llm.dom import Node
from farelake.llm.outlines import build_tree_from_preorder, text_hash

# Above this many candidate sibling pairs, match by key lookup instead of comparing every pair.
_MAX_EXHAUSTIVE_PAIRS = 64 * 64
# A serialized wrapper only guides alignment, so it keeps each slot's most frequent texts and the
# slots seen on at least 1 in _ANCHOR_TEXT_RARITY pages. Rarer nodes are identified by their own path.
_MAX_ANCHOR_TEXTS = 64
_ANCHOR_TEXT_RARITY = 4096

Alignment = list[tuple[int, int, "Alignment"]]
_Match = tuple[int, Alignment]


@dataclass(eq=False)
class Slot:
    """A wrapper node. ``pages`` counts the pages containing it; ``texts`` counts pages per text."""

    tag: str
    names: tuple[str, ...] = ()
    children: list[Slot] = field(default_factory=list)
    texts: Counter = field(default_factory=Counter)
    pages: int = 0


def merge_into_wrapper(wrapper: Slot, tree: Node | Slot) -> None:
    """Merge a page or another wrapper into ``wrapper`` in place, adding slots for unmatched nodes."""
    stack = [(wrapper, tree, _align(wrapper, tree))]
    while stack:
        slot, node, alignment = stack.pop()
        slot.pages += node.pages if isinstance(node, Slot) else 1
        slot.texts.update(node.texts)
        matched = {
            node_idx: (slot_idx, subalignment)
            for slot_idx, node_idx, subalignment in alignment
        }
        insert_after, slot_idx = defaultdict(list), -1
        for node_idx, child in enumerate(node.children):
            if node_idx in matched:
                slot_idx, subalignment = matched[node_idx]
                stack.append((slot.children[slot_idx], child, subalignment))
            else:
                insert_after[slot_idx].append(Slot(child.tag, child.names))
                stack.append((insert_after[slot_idx][-1], child, []))
        if insert_after:
            rest = (
                s
                for i, child_slot in enumerate(slot.children)
                for s in (child_slot, *insert_after[i])
            )
            slot.children = [*insert_after[-1], *rest]


def hash_slot_paths(wrapper: Slot, tree: Node, site: int) -> list[int]:
    """Return a hash of ``site`` and the slot path for each node with text, in preorder.

    The wrapper is not modified, so every task computes the same hash for a given position.
    """
    paths = {}
    stack = [(site, wrapper, tree, _align(wrapper, tree))]
    while stack:
        path, slot, node, alignment = stack.pop()
        paths[node] = path
        matched = {
            node_idx: (slot_idx, subalignment)
            for slot_idx, node_idx, subalignment in alignment
        }
        unmatched = defaultdict(int)
        for node_idx, child in enumerate(node.children):
            if node_idx in matched:
                slot_idx, subalignment = matched[node_idx]
                stack.append(
                    (
                        text_hash(f"{path}/{slot_idx}"),
                        slot.children[slot_idx],
                        child,
                        subalignment,
                    )
                )
            else:
                selector = ".".join((child.tag, *child.names))
                unmatched[selector] += 1
                stack.append(
                    (
                        text_hash(f"{path}/{selector}[{unmatched[selector]}]"),
                        None,
                        child,
                        [],
                    )
                )
    return [paths[node] for node in tree.walk() if node.blocks]


def serialize_wrapper(wrapper: Slot) -> str:
    """Serialize the wrapper as a flat JSON list of slots, pruned to bound its size on large sites."""
    entries, stack = [], [wrapper]
    while stack:
        slot = stack.pop()
        children = [
            child
            for child in slot.children
            if child.pages * _ANCHOR_TEXT_RARITY >= wrapper.pages
        ]
        texts = sorted(slot.texts.items(), key=lambda item: (-item[1], item[0]))[
            :_MAX_ANCHOR_TEXTS
        ]
        entries.append((len(children), slot.tag, slot.names, texts, slot.pages))
        stack += children[::-1]
    return json.dumps(entries, separators=(",", ":"))


def read_wrapper(written: str) -> Slot:
    """Deserialize a wrapper produced by :func:`serialize_wrapper`."""
    return build_tree_from_preorder(
        (Slot(tag, tuple(names), [], Counter(dict(texts)), pages), n_children)
        for n_children, tag, names, texts, pages in json.loads(written)
    )


def _align(wrapper: Slot, tree: Node | Slot) -> Alignment:
    """Run :func:`_match_subtrees` on an explicit stack, sending back each yielded pair's result."""
    stack = [_match_subtrees(wrapper, tree)]
    result = None
    while stack:
        try:
            stack.append(_match_subtrees(*stack[-1].send(result)))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result[1]


def _match_subtrees(
    slot: Slot, node: Node | Slot
) -> Generator[tuple[Slot, Node | Slot], _Match, _Match]:
    """Align the descendants of two nodes using Simple Tree Matching.

    The algorithm finds the maximum-weight mapping that preserves parents and sibling order.
    Each alignment entry pairs the indices of two matched children.
    """
    if len(slot.children) * len(node.children) > _MAX_EXHAUSTIVE_PAIRS:
        score, alignment = 0, []
        for slot_idx, node_idx in _match_siblings_by_key(slot, node):
            child_slot = slot.children[slot_idx]
            child = node.children[node_idx]
            subscore, subalignment = yield child_slot, child
            score += _node_similarity(child_slot, child) + subscore
            alignment.append((slot_idx, node_idx, subalignment))
        return score, alignment
    prev_row: list[_Match] = [(0, [])] * (len(node.children) + 1)
    for slot_idx, child_slot in enumerate(slot.children):
        row = prev_row[:1]
        for node_idx, child in enumerate(node.children):
            best = max(row[node_idx], prev_row[node_idx + 1], key=itemgetter(0))
            if weight := _node_similarity(child_slot, child):
                subscore, subalignment = (
                    (yield child_slot, child)
                    if child_slot.children and child.children
                    else (0, [])
                )
                if (score := prev_row[node_idx][0] + weight + subscore) > best[0]:
                    best = score, [
                        *prev_row[node_idx][1],
                        (slot_idx, node_idx, subalignment),
                    ]
            row.append(best)
        prev_row = row
    return prev_row[-1]


def _node_similarity(slot: Slot, node: Node | Slot) -> int:
    """Return a match score, which is zero unless the tags match and the names match or overlap.

    Identical names and text already seen in the slot add weight to disambiguate similar siblings.
    """
    if slot.tag != node.tag or not (
        slot.names == node.names or {*slot.names} & {*node.names}
    ):
        return 0
    return (
        1
        + (slot.names == node.names)
        + 2 * any(text in slot.texts for text in node.texts)
    )


def _match_siblings_by_key(slot: Slot, node: Node | Slot) -> Iterator[tuple[int, int]]:
    """Match long sibling lists in linear time, most specific key first, breaking ties by order."""
    unmatched_slots = dict(enumerate(slot.children))
    unmatched_nodes = dict(enumerate(node.children))
    for get_keys in (_leading_text_keys, _structure_keys, _name_keys):
        slots_by_key = defaultdict(deque)
        for slot_idx, child_slot in unmatched_slots.items():
            for key in get_keys(child_slot):
                slots_by_key[child_slot.tag, key].append(slot_idx)
        for node_idx, child in list(unmatched_nodes.items()):
            for key in get_keys(child):
                candidates = slots_by_key[child.tag, key]
                while candidates and candidates[0] not in unmatched_slots:
                    candidates.popleft()
                if candidates and _node_similarity(
                    unmatched_slots[candidates[0]], child
                ):
                    del unmatched_slots[candidates[0]], unmatched_nodes[node_idx]
                    yield candidates[0], node_idx
                    break


def _leading_text_keys(node: Node | Slot) -> list:
    while node.children and not node.texts:
        node = node.children[0]
    return sorted(node.texts)


def _structure_keys(node: Node | Slot) -> list[tuple]:
    return [(node.names, frozenset(child.tag for child in node.children))]


def _name_keys(node: Node | Slot) -> list:
    return [node.names, *node.names]
