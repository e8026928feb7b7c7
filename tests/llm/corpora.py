"""Synthetic test corpora: randomly generated text and edge-case rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

_SYLLABLES = "ba ke li mo nu pra sel tor vin wex zé ñu dar fi go hul".split()


def prose(seed: int, n_words: int) -> str:
    """Generate random words of one to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Create a near-duplicate by randomly replacing, inserting or deleting words."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{i}"][: rng.randint(0, 3)]
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "x"),
    (9005, "İSTANBUL Straße ΣΟΦΟΣ 漢字 かな é 🙂\x00\x1c\x85  it's 12½ <|endoftext|>"),
    (9006, prose(9006, 40_000)),
    (9007, "a" * 5000),
    (9008, prose(9008, 80)),
    (9008, prose(9008, 80)),
    (9008, prose(9009, 60)),
    (None, prose(9010, 70)),
]


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(n_nodes)]
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            for node in merged:
                components[node] = merged
    return components
