"""Extract the main text of web pages using per-site wrapper induction.

The DOM trees of a host's pages are aligned by simple tree matching (Yang, 1991) and merged into one
wrapper, whose slots track the texts they contain. Text that is constant across pages, or rotates
through a few values, is template. The main content is the varying text around the headline.

Reader comments and personalised adverts vary as much as an article does, and a single-page host has
no other pages to compare against, so nodes that the markup marks as boilerplate are also excluded.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby, takewhile
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.llm.alignment import (
    Slot,
    merge_into_wrapper,
    read_wrapper,
    hash_slot_paths,
    serialize_wrapper,
)
from farelake.llm.batches import SLAB_BYTES, Batches, chunk_batches
from farelake.llm.dom import HEADING_TAGS, PROSE_TAGS, Node, parse
from farelake.llm.frames import materialize, materialize_with_cleanup, text_or_empty
from farelake.llm.outlines import read_outline, content_hash, serialize_outline
from farelake.operators.skew import lookup_join, salted_join

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_SLOT_CONTENTS_SCHEMA = "array<struct<slot long, link_chars long, texts array<struct<text long, chars long>>>>"
_WRAPPERS_PER_MERGE = 32
# Approximate size of a record, excluding its one large column.
_RECORD_BYTES = 256

_CONSTANT_TEXT_THRESHOLD = 0.8
_LINK_DENSITY_THRESHOLD = 0.7
_MAX_BYLINE_CHARS = 100
# Inside an <article>, a text is template only if it appears on at least this many pages.
_MIN_PAGES_TO_OVERRIDE = 4
# A text seen once per this many pages still counts as varying, as large sites repeat some content.
_PAGES_PER_REPEAT = 64


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 64, cohort_chars: int = 32 * 2**20
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with blank lines between blocks.

    Each host's pages are deduplicated and bucketed into cohorts of about ``cohort_pages``, which
    are split further at ``cohort_chars`` of markup to bound task memory. The cohort wrappers are
    merged into one per host. Every page is aligned with its host's wrapper, and template text is
    identified from counts over all distinct pages of the host.

    These steps run on page outlines. The text comes from a second scan of ``pages``, which must
    return the same rows; a page that was missing from the first scan raises an error.

    Null, empty or textless ``html`` yields an empty string. A page with no host in its ``url`` is
    processed on its own. Duplicate pages count once towards the template but are all returned.
    Other columns are ignored, and empty input returns no rows.
    """
    url = F.col("url").cast("string")
    host = F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))
    df = pages.select(F.col("page_id").cast("long"), url, text_or_empty("html"), host)
    df = df.toDF("page_id", "url", "html", "host")
    site_key = F.xxhash64(F.isnull("host"), F.coalesce("host", "html"))
    page_key = F.unhex(
        F.substring(F.sha2(F.concat_ws(" ", site_key, "html"), 256), 1, 32)
    )
    df = df.withColumns({"site": site_key, "page": page_key})
    content_blocks = materialize_with_cleanup(
        pages.sparkSession,
        lambda: _select_content_blocks(df, cohort_pages, cohort_chars),
    )

    def extract_texts(records: Iterable[dict]) -> Iterator[dict]:
        for record in records:
            if record["kept"] is None:
                raise ValueError(
                    "the pages changed between two readings; store them first"
                )
            yield record | {
                "text": _join_block_texts(parse(record.pop("html")), record["kept"])
            }

    df = df.select("page", "page_id", "url", "html")
    df = salted_join(df, content_blocks.hint("shuffle_hash"), ["page"], "left")
    return _map_records(
        df, "html", extract_texts, "page_id long, url string, text string"
    )


def extract_site_texts(pages: Sequence[str]) -> list[str]:
    """Induce a wrapper from one site's HTML pages and use it to extract each page's main text."""
    trees = [parse(html) for html in pages]
    outlines = [read_outline(serialize_outline(tree)) for tree in trees]
    outlines_by_hash: dict[int, Node] = {}
    wrapper = Slot("body")
    for tree, outline in zip(trees, outlines):
        if outlines_by_hash.setdefault(content_hash(tree), outline) is outline:
            merge_into_wrapper(wrapper, outline)
    wrapper = read_wrapper(serialize_wrapper(wrapper))
    paths = {outline: hash_slot_paths(wrapper, outline, 0) for outline in outlines}
    slot_stats = _compute_slot_stats(
        entry
        for outline in outlines_by_hash.values()
        for entry in _iter_slot_contents(outline, paths[outline])
    )
    return [
        _join_block_texts(
            tree, _ContentSelector(outline, paths[outline], slot_stats).content()
        )
        for tree, outline in zip(trees, outlines)
    ]


def _select_content_blocks(
    pages: DataFrame, cohort_pages: int, cohort_chars: int
) -> DataFrame:
    """Return each distinct ``page`` with the indices of its main text blocks in ``kept``."""

    def build_outlines(records: Iterable[dict]) -> Iterator[dict]:
        for record in records:
            tree = parse(html := record.pop("html"))
            text_hash = content_hash(tree)
            yield record | {
                "wording": text_hash,
                "chars": len(html),
                "tree": serialize_outline(tree),
            }

    def select_blocks(records: Iterable[dict]) -> Iterator[dict]:
        for record in records:
            stats_by_slot = {}
            for stats in record["tallies"] or ():
                slot = stats.pop("slot")
                constants = dict(stats.pop("constants"))
                stats_by_slot[slot] = _SlotStats(constants=constants, **stats)
            block_indices = _ContentSelector(
                read_outline(record["tree"]), record["slots"], stats_by_slot
            ).content()
            yield {"page": record["page"], "kept": sorted(block_indices)}

    ddl = "site long, page binary, wording long, chars long, tree string"
    outlines = _map_records(
        pages.select("site", "page", "html"), "html", build_outlines, ddl
    )
    outlines = materialize(outlines.dropDuplicates(["page"]))
    unique_pages = outlines.groupBy("site", "wording").agg(F.min("page").alias("page"))
    unique_pages = materialize(
        _assign_cohorts(unique_pages.drop("wording"), cohort_pages)
    )
    aligned = materialize(
        _align_pages_to_wrappers(
            outlines,
            _induce_site_wrappers(outlines, unique_pages, cohort_chars),
            cohort_pages,
        )
    )
    slot_stats = _compute_slot_stats_df(
        aligned.join(unique_pages, "page", "left_semi").select(F.inline("fills"))
    )
    page_slots = aligned.select("page", F.explode("fills.slot").alias("slot"))
    stats_list = F.collect_list(F.struct(*slot_stats.columns)).alias("tallies")
    stats_by_page = (
        lookup_join(page_slots, slot_stats, ["slot"]).groupBy("page").agg(stats_list)
    )
    aligned = aligned.select("page", "tree", F.col("fills.slot").alias("slots"))
    pages_with_stats = aligned.join(stats_by_page, "page", "left")
    return _map_records(
        pages_with_stats, "tree", select_blocks, "page binary, kept array<int>"
    )


def _assign_cohorts(pages: DataFrame, cohort_pages: int) -> DataFrame:
    """Add a ``cohort`` column that hashes a site's pages into buckets of about ``cohort_pages``."""
    cohort_counts = pages.groupBy("site").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    pages = lookup_join(pages, cohort_counts.where("cohorts > 1"), ["site"], "left")
    cohort = F.pmod(F.xxhash64("page"), F.coalesce("cohorts", F.lit(1)))
    return pages.withColumn("cohort", cohort).drop("cohorts")


def _induce_site_wrappers(
    outlines: DataFrame, unique_pages: DataFrame, cohort_chars: int
) -> DataFrame:
    """Build one wrapper per ``site``, merging hierarchically so no task holds a whole large host."""

    def merge_level(
        trees: DataFrame, deserialize: Callable[[str], Node | Slot]
    ) -> DataFrame:
        def merge_cohorts(records: Iterable[dict]) -> Iterator[dict]:
            for (site, cohort), group in groupby(records, itemgetter("site", "cohort")):
                parent_key = {"site": site, "cohort": cohort // _WRAPPERS_PER_MERGE}
                wrapper, chars = Slot("body"), 0
                for record in group:
                    if chars > cohort_chars:
                        yield parent_key | {"tree": serialize_wrapper(wrapper)}
                        wrapper, chars = Slot("body"), 0
                    merge_into_wrapper(wrapper, deserialize(record["tree"]))
                    chars += record.get("chars", 0)
                yield parent_key | {"tree": serialize_wrapper(wrapper)}

        sorted_df = trees.repartition("site", "cohort").sortWithinPartitions(
            "site", "cohort", "tree"
        )
        return _map_records(
            sorted_df, "tree", merge_cohorts, "site long, cohort long, tree string"
        )

    trees = unique_pages.join(outlines.select("page", "chars", "tree"), "page")
    wrappers = merge_level(merge_level(trees, read_outline), read_wrapper)
    max_cohort = (
        unique_pages.agg(F.max("cohort")).first()[0] or 0
    ) // _WRAPPERS_PER_MERGE
    while max_cohort:
        wrappers = merge_level(wrappers, read_wrapper)
        max_cohort = max_cohort // _WRAPPERS_PER_MERGE
    return materialize(wrappers.select("site", "tree"))


def _align_pages_to_wrappers(
    outlines: DataFrame, wrappers: DataFrame, cohort_pages: int
) -> DataFrame:
    """Align each ``page`` to its site's wrapper; return its ``tree`` and slot contents (``fills``)."""

    def align_cohorts(records: Iterable[dict]) -> Iterator[dict]:
        for (site, _), group in groupby(records, itemgetter("site", "cohort")):
            # The wrapper row has a null page, so it sorts first in its cohort.
            wrapper = read_wrapper(next(group)["tree"])
            for record in group:
                tree = read_outline(record["tree"])
                yield record | {
                    "fills": list(
                        _iter_slot_contents(tree, hash_slot_paths(wrapper, tree, site))
                    )
                }

    bucketed_pages = _assign_cohorts(
        outlines.select("site", "page", "tree"), cohort_pages
    )
    cohort_wrappers = lookup_join(
        bucketed_pages.select("site", "cohort").distinct(), wrappers, ["site"]
    )
    combined = bucketed_pages.unionByName(cohort_wrappers, allowMissingColumns=True)
    sorted_df = combined.repartition("site", "cohort").sortWithinPartitions(
        "site", "cohort", "page"
    )
    return _map_records(
        sorted_df,
        "tree",
        align_cohorts,
        f"page binary, fills {_SLOT_CONTENTS_SCHEMA}, tree string",
    )


def _map_records(
    df: DataFrame,
    large_col: str,
    transform: Callable[[Iterable[dict]], Iterator[dict]],
    ddl: str,
) -> DataFrame:
    """Stream rows through ``transform``, sizing batches by ``large_col`` and the last output column."""
    output_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(output_schema)
    last_col = output_schema.names[-1]

    def process_batches(batches: Batches) -> Batches:
        buffer, buffer_size = [], 0
        for record in transform(
            row
            for chunk in chunk_batches(batches, large_col)
            for row in chunk.to_pylist()
        ):
            buffer.append(record)
            buffer_size += len(record[last_col]) + _RECORD_BYTES
            if buffer_size >= SLAB_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def _join_block_texts(tree: Node, block_indices: Iterable[int]) -> str:
    texts = {block.order: block.text for node in tree.walk() for block in node.blocks}
    return "\n\n".join(texts[index] for index in sorted(block_indices))


def _iter_slot_contents(outline: Node, paths: Sequence[int]) -> Iterator[dict]:
    """Yield the distinct texts and link character count for each slot that a page populates."""
    for node, slot in zip((node for node in outline.walk() if node.blocks), paths):
        texts = list({(block.text, block.chars) for block in node.blocks})
        yield {
            "slot": slot,
            "link_chars": sum(b.link_chars for b in node.blocks),
            "texts": texts,
        }


@dataclass
class _SlotStats:
    """Text statistics for a slot, aggregated over the distinct ``pages`` that populate it.

    ``varying_chars`` counts the characters of texts that are unique or rare across pages.
    ``constants`` maps each text that appears on nearly all pages to its page count.
    """

    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    varying_chars: int = 0
    constant_chars: int = 0
    constants: dict[int, int] = field(default_factory=dict)

    def is_menu(self, tag: str) -> bool:
        """Return whether this is a non-prose slot with high link density."""
        is_prose = tag == "p" or tag in HEADING_TAGS
        return not is_prose and self.link_chars > _LINK_DENSITY_THRESHOLD * self.chars

    def is_template(self, tag: str, text_hash: int, min_pages: float) -> bool:
        """Return whether the text is on nearly all pages, or nearly all of the slot's texts repeat."""
        return self.constants.get(text_hash, 0) >= min_pages or self._rotates(tag)

    def content_per_page(self, tag: str) -> float:
        """Return the slot's mean characters per page, excluding template and link text."""
        content_chars = 0 if self._rotates(tag) else self.chars - self.constant_chars
        return max(content_chars - self.link_chars, 0) / max(self.pages, 1)

    def _rotates(self, tag: str) -> bool:
        is_rotating = self.varying_chars < (1 - _CONSTANT_TEXT_THRESHOLD) * self.chars
        return (
            is_rotating
            and self.pages >= 2 * _MIN_PAGES_TO_OVERRIDE
            and tag not in PROSE_TAGS
        )


def _compute_slot_stats(slot_contents: Iterable[dict]) -> dict[int, _SlotStats]:
    """Compute per-slot statistics in memory."""
    slot_stats = defaultdict(_SlotStats)
    text_counts = Counter()
    for entry in slot_contents:
        slot_stats[entry["slot"]].pages += 1
        slot_stats[entry["slot"]].link_chars += entry["link_chars"]
        text_counts.update((entry["slot"], *text) for text in entry["texts"])
    for (slot, text_hash, chars), page_count in text_counts.items():
        stats = slot_stats[slot]
        stats.chars += chars * page_count
        if page_count <= math.ceil(stats.pages / _PAGES_PER_REPEAT):
            stats.varying_chars += chars
        elif page_count >= _CONSTANT_TEXT_THRESHOLD * stats.pages:
            stats.constant_chars += chars * page_count
            stats.constants[text_hash] = page_count
    return slot_stats


def _compute_slot_stats_df(slot_contents: DataFrame) -> DataFrame:
    """Distributed version of :func:`_compute_slot_stats`, returning one row per ``slot``."""
    slot_totals = slot_contents.groupBy("slot").agg(
        F.count("*").alias("pages"), F.sum("link_chars").alias("link_chars")
    )
    text_counts = materialize(
        slot_contents.select("slot", F.inline("texts"))
        .groupBy("slot", "text", "chars")
        .count()
    )
    page_count = F.col("count")
    chars = F.col("chars") * page_count
    is_varying = page_count <= F.ceil(F.col("pages") / _PAGES_PER_REPEAT)
    is_constant = (page_count > 1) & (
        page_count >= _CONSTANT_TEXT_THRESHOLD * F.col("pages")
    )
    constants = F.collect_list(F.when(is_constant, F.struct("text", page_count)))
    return (
        lookup_join(text_counts, slot_totals, ["slot"])
        .groupBy(*slot_totals.columns)
        .agg(
            F.sum(chars).alias("chars"),
            F.sum(F.when(is_varying, chars).otherwise(0)).alias("varying_chars"),
            F.sum(F.when(is_constant, chars).otherwise(0)).alias("constant_chars"),
            F.map_from_entries(constants).alias("constants"),
        )
    )


class _ContentSelector:
    """Selects the main content of a page outline from its slot paths and slot statistics."""

    def __init__(
        self, outline: Node, paths: Sequence[int], slot_stats: dict[int, _SlotStats]
    ) -> None:
        self._tree = outline
        self._slots = dict.fromkeys(outline.walk(), _SlotStats())
        text_nodes = [node for node in self._slots if node.blocks]
        self._slots |= {
            node: slot_stats[path]
            for node, path in zip(text_nodes, paths)
            if path in slot_stats
        }

    def content(self) -> set[int]:
        """Return the indices of the headline and of the content region's non-template blocks."""
        tree = self._tree
        path = self._path_to_headline(tree)
        if path and (body_start := self._first_text_after(path[-1], tree)):
            self._mark_comments(tree, body_start)
        region = self._region_around(path) if path else self._region_within(tree)
        nodes = list(_iter_non_boilerplate_nodes(region))
        slots = [self._slots[node] for node in nodes]
        min_pages = 2
        if region.tag == "article":
            # Articles that share most of their text are near-duplicates, not a template.
            are_duplicates = 2 * sum(s.varying_chars for s in slots) < sum(
                s.chars for s in slots
            )
            min_pages = math.inf if are_duplicates else _MIN_PAGES_TO_OVERRIDE
        selected = path[-1].blocks[:1] if path else []
        for node, slot in zip(nodes, slots):
            if not slot.is_menu(tag := node.tag):
                selected += [
                    b
                    for b in node.blocks
                    if not slot.is_template(tag, b.text, min_pages)
                ]
        return {block.order for block in selected}

    def _path_to_headline(self, tree: Node) -> list[Node]:
        """Return the path to the non-template heading matching the title, or else the first h1."""
        content_nodes = list(_iter_non_boilerplate_nodes(tree))
        candidates = [
            *(node for node in content_nodes if node.is_title),
            *(node for node in content_nodes if node.tag == "h1" and node.blocks),
            *(node for node in tree.walk() if node.is_title),
        ]
        headline = next(filter(self._opens_varying, candidates), None)
        parents = {child: node for node in tree.walk() for child in node.children}
        path = [headline] if headline else []
        while path and path[-1] is not tree:
            path.append(parents[path[-1]])
        return path[::-1]

    def _mark_comments(self, tree: Node, body_start: int) -> None:
        """Mark comment sections after ``body_start`` as boilerplate.

        These are lists of containers under a template heading. Inside an ``<article>`` they are
        treated as article sections instead.
        """
        stack = list(tree.children)
        while stack:
            node = stack.pop()
            if node.children and node.tag != "article":
                heading, *rest = node.children
                if (
                    heading.tag in HEADING_TAGS
                    and heading.blocks
                    and heading.blocks[0].order > body_start
                ):
                    if heading.blocks[0].heads_comments:
                        node.is_furniture |= all(child.tag != "p" for child in rest)
                    elif not self._opens_varying(heading):
                        node.is_furniture |= all(
                            child.tag in ("div", "article") for child in rest
                        )
                stack += node.children

    def _first_text_after(self, headline: Node, tree: Node) -> int | None:
        """Return the index of the first non-template body block after the headline, if any."""
        block_indices = (
            block.order
            for node in _iter_non_boilerplate_nodes(tree)
            for block in node.blocks
            if block.order > headline.blocks[0].order
            and (node.tag == "p" or block.chars > _MAX_BYLINE_CHARS)
            and not self._slots[node].is_template(node.tag, block.text, 2)
        )
        return min(block_indices, default=None)

    def _region_around(self, path: list[Node]) -> Node:
        """Walk up from the headline to the ancestor that contains its body text."""
        path = list(takewhile(lambda node: not node.is_furniture, path[:-1]))
        if article := next((node for node in path if node.tag == "article"), None):
            return article
        weights = self._weights(path[0])
        body_weights = self._weights(path[0], without=HEADING_TAGS)
        total = weights[path[0]]
        while len(path) > 1:
            *_, parent, node = path
            siblings = [
                child
                for child in parent.children
                if child is not node and not child.is_furniture
            ]
            body_weight = body_weights[node]
            if body_weight >= total / 5 and all(
                self._own_prose(sibling, weights) <= body_weight for sibling in siblings
            ):
                break
            path.pop()
        inner = self._region_within(path[-1])
        return inner if inner.tag == "article" else path[-1]

    def _region_within(self, node: Node) -> Node:
        """Descend while a single child contains the article or most of the varying text."""
        subtree_weights = self._weights(node)
        article_counts = node.totals(
            lambda descendant: descendant.tag in ("article", "main")
        )
        while node.tag != "article":
            weights = {
                child: subtree_weights[child]
                for child in node.children
                if not child.is_furniture
            }
            total = self._slots[node].content_per_page(node.tag) + sum(weights.values())
            containers = [child for child in weights if _is_container(child)]
            article_containers = [
                c for c in containers if article_counts[c] and weights[c] >= total / 10
            ]
            dominant = [child for child in containers if weights[child] > total / 2]
            best = max(article_containers or dominant, key=weights.get, default=None)
            if best is None:
                break
            siblings = [
                child for child in weights if child is not best and weights[child]
            ]
            if not article_containers and any(
                _is_continuation(best, sibling) for sibling in siblings
            ):
                break
            node = best
        return node

    def _opens_varying(self, node: Node) -> bool:
        return not self._slots[node].is_template(node.tag, node.blocks[0].text, 2)

    def _weights(
        self, root: Node, without: frozenset[str] = frozenset()
    ) -> dict[Node, float]:
        def node_weight(node: Node) -> float:
            return (
                0
                if node.tag in without
                else self._slots[node].content_per_page(node.tag)
            )

        return root.totals(node_weight, furniture=False)

    def _own_prose(self, node: Node, weights: dict[Node, float]) -> float:
        paragraph_weights = (
            weights[child] if child in weights else self._weights(child)[child]
            for child in node.children
            if child.tag == "p"
        )
        return self._slots[node].content_per_page(node.tag) + sum(paragraph_weights)


def _is_container(node: Node) -> bool:
    return node.tag in ("article", "main") or (
        bool(node.children) and node.tag not in PROSE_TAGS
    )


def _is_continuation(node: Node, sibling: Node) -> bool:
    """Return whether ``sibling`` likely continues the text, as prose or a section of the same kind."""
    is_named = bool(node.names) or node.tag == "section"
    is_same_kind = is_named and (node.tag, node.names) == (sibling.tag, sibling.names)
    return is_same_kind or sibling.tag in PROSE_TAGS


def _iter_non_boilerplate_nodes(node: Node) -> Iterator[Node]:
    return node.walk(furniture=False)
