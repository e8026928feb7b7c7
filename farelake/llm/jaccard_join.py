"""Exact near-duplicate clustering by Jaccard similarity of word n-grams.

Uses prefix filtering with length, positional and suffix filters (Xiao et al., 2008). Two similar
sets must share some of their rarest tokens, so only those prefixes are joined. Prefixes are
extended by two tokens so that a candidate pair must share three, which rarely happens by chance
(Wang et al., 2012).

Duplicate groups are never expanded into all their pairs:

1. Identical sets are deduplicated.
2. Each set is verified against one hub, which connects most near-duplicates at linear cost.
3. Sets with the same hub form a cluster (the ``crowd`` column). Members that do not match the hub
   are compared with the rest of the cluster within tasks, which emit only component-merging links.
4. The prefix join pairs sets that share neither a component nor a cluster.

No pair is verified twice. :func:`find_similar_pairs` skips steps 2 and 3 to list every link.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    chunk_batches,
)
from farelake.llm.frames import (
    skew_aware_join,
    restore_passthrough_columns,
    pack_passthrough_columns,
    materialize,
)
from farelake.llm.shingles import build_ordered_token_sets, compute_frequency_classes
from farelake.operators.graph import connected_components
from farelake.operators.skew import HotKeys, salted_join

_PAIR = ["source", "target"]
_LINKS = "source long, target long"

_SHARED_TOKENS = 3
_SUFFIX_FILTER_DEPTH = 3
# Approximate maximum postings per side of a tile when self-joining a token's postings.
_TILE_POSTINGS = 1024
# The equivalent token limit for cluster tiles. A fixed weight per set also bounds the set count.
_TILE_TOKENS = 2**19
_SET_WEIGHT = 1024


def find_near_duplicate_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, counter_bits: int = 22
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct n-grams of ``words`` words, or a single shingle of all its words if it is shorter. Two
    documents are linked if their Jaccard similarity is at least ``threshold``; shingles are
    compared by hash. Shingle frequencies are estimated with ``2 ** counter_bits`` counters. More
    counters reduce the number of candidates on a very large corpus without changing the result.

    Null and blank texts have no links. Duplicate rows count as exact copies and are all returned.
    Null ids sort first. Other columns are ignored, and empty input produces empty output.
    """
    return _select_representatives(
        pack_passthrough_columns(docs), words, threshold, counter_bits
    ).select(
        "row_key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, counter_bits: int = 22
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved, and null text is replaced with the empty string.
    """
    rows = pack_passthrough_columns(docs)
    representatives = _select_representatives(
        rows, words, threshold, counter_bits
    ).filter("row_key = keeper")
    deduplicated = rows.join(representatives, "row_key", "left_semi").dropDuplicates(
        ["row_key"]
    )
    return restore_passthrough_columns(deduplicated, docs.columns, text=F.col("text"))


@dataclass(frozen=True)
class SimilarPairs:
    """All links in a corpus. Documents with identical sets form a class, keyed by its smallest id.

    ``members`` has each row's ``doc_id``, ``class_id`` and ``n_links``, the number of other rows it
    is linked to. ``pairs`` has one row per pair of linked classes: ``class_id``, the larger
    ``other_id``, the shared shingle count ``n_shared`` and their ``jaccard`` similarity.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, counter_bits: int = 22
) -> SimilarPairs:
    """Return all links, with shingling and edge cases as in :func:`find_near_duplicate_groups`.

    Exact duplicates add one row each, but n distinct, mutually similar texts produce
    n * (n - 1) / 2 pairs. Use this to audit a threshold or explain why texts were grouped; use the
    groups to deduplicate.
    """
    rows = pack_passthrough_columns(docs).select("row_key", "text")
    jaccard_join = _configure_join(rows, words, threshold, counter_bits)
    members, sets = _deduplicate_shingle_sets(rows, jaccard_join)
    postings = _shared_postings(sets).selectExpr(
        "*", "node AS component", "node AS crowd"
    )
    candidates = materialize(_find_cross_cluster_candidates(postings, jaccard_join))
    links = _verify_candidate_pairs(
        candidates,
        _build_candidate_shingle_sets(candidates, rows, sets, jaccard_join),
        jaccard_join,
    )
    classes = sets.select(
        "node", F.struct("row_key.doc_id", "digest", "size", "copies")
    )
    links = materialize(_join_endpoint_values(links, classes, "class"))

    endpoints = "source_class", "target_class"
    left = F.least(*endpoints)
    right = F.greatest(*endpoints)
    overlap = jaccard_join.overlap_needed(left["size"], right["size"]) + F.col(
        "surplus"
    )
    pairs = links.select(
        left["doc_id"].alias("class_id"),
        right["doc_id"].alias("other_id"),
        overlap.alias("n_shared"),
        (overlap / (left["size"] + right["size"] - overlap)).alias("jaccard"),
    )
    link_counts = (
        sets.selectExpr("digest", "copies - 1 AS n_links")
        .union(links.select(left["digest"], right["copies"]))
        .union(links.select(right["digest"], left["copies"]))
    )
    degrees = link_counts.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    degrees = degrees.join(sets.selectExpr("digest", "row_key AS first"), "digest")
    joined = salted_join(
        members.select("row_key", "digest"), degrees, ["digest"], "left"
    )
    class_id = "coalesce(first, row_key).doc_id AS class_id"
    members = joined.selectExpr(
        "row_key.doc_id", class_id, "coalesce(n_links, 0) AS n_links"
    )
    return SimilarPairs(members, pairs)


@dataclass(frozen=True)
class _JaccardJoin:
    """Settings, filters and Arrow functions for a Jaccard join with threshold ``part/whole``."""

    words: int
    part: int
    whole: int
    classes: Broadcast

    def sizes_allow(self, one: Column, other: Column) -> Column:
        """Return whether two set sizes pass the length filter."""
        return self.whole * F.least(one, other) >= self.part * F.greatest(one, other)

    def overlap_needed(self, one: Column, other: Column) -> Column:
        """Return the minimum overlap for two sets of these sizes to meet the threshold."""
        divisor = self.part + self.whole
        return F.call_function(
            "div", self.part * (one + other) + (divisor - 1), F.lit(divisor)
        )

    def prefixes(self, batches: Batches) -> Batches:
        """Yield the size, digest and prefix (rarest tokens) of each text's shingle set."""
        for chunk in chunk_batches(batches, "text"):
            tokens, offsets = build_ordered_token_sets(
                chunk["text"], self.words, self.classes.value
            )
            sizes = np.diff(offsets)
            max_unshared = sizes * (self.whole - self.part) // self.whole
            lengths = np.minimum(sizes, max_unshared + _SHARED_TOKENS)
            prefix_tokens = tokens[concat_ranges(offsets[:-1], lengths)]
            prefix = pa.ListArray.from_arrays(sizes_to_offsets(lengths), prefix_tokens)
            digests = [
                xxhash.xxh3_128_digest(token_set)
                for token_set in np.split(tokens, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"],
                    "size": sizes,
                    "digest": digests,
                    "prefix": prefix,
                }
            )

    def whole_sets(self, batches: Batches) -> Batches:
        """Yield the full shingle set of each text."""
        for chunk in chunk_batches(batches, "text"):
            tokens = to_binary_array(
                *build_ordered_token_sets(chunk["text"], self.words, self.classes.value)
            )
            yield pa.record_batch({"node": chunk["node"], "tokens": tokens})

    def links(self, batches: Batches) -> Batches:
        """Yield pairs whose suffixes supply the remaining required overlap, with the surplus."""
        columns = (
            "source_tokens",
            "source_seen",
            "target_tokens",
            "target_seen",
            "lacking",
        )
        for chunk in chunk_batches(batches, "source_tokens"):
            surplus_iter = map(
                _suffix_surplus, *(chunk[name].to_pylist() for name in columns)
            )
            surplus = np.fromiter(surplus_iter, np.int64)
            yield chunk.select(_PAIR).append_column("surplus", surplus).filter(
                surplus >= 0
            )

    def links_in_tile(self, tile: pa.Table) -> pa.Table:
        """Compare each unmatched probe set with the probed sets it is not yet connected to."""
        nodes, is_unmatched, is_probe, is_probed = (
            tile[name].to_numpy()
            for name in ("node", "is_stray", "probes", "is_probed")
        )
        data, byte_offsets = flatten_bytes(tile["tokens"].combine_chunks())
        _, _, tokens, token_counts = np.unique_all(data.view(np.int64))
        starts = byte_offsets[:-1] // 8
        sizes = np.diff(byte_offsets) // 8
        max_overlap = np.add.reduceat(token_counts[tokens] > 1, starts)
        labels = np.where(is_unmatched, np.arange(len(tile)), -1)
        links = []
        for probe in np.flatnonzero(is_probe):
            min_overlap = -(
                -self.part * (sizes + sizes[probe]) // (self.part + self.whole)
            )
            is_eligible = (
                is_probed
                & (labels != labels[probe])
                & (~is_unmatched | (nodes > nodes[probe]))
            )
            candidates = np.flatnonzero(
                is_eligible
                & (np.minimum(max_overlap, max_overlap[probe]) >= min_overlap)
            )
            in_probe_set = np.zeros(len(token_counts), bool)
            in_probe_set[tokens[starts[probe] : starts[probe] + sizes[probe]]] = True
            hits = in_probe_set[
                tokens[concat_ranges(starts[candidates], sizes[candidates])]
            ]
            linked = candidates[
                np.add.reduceat(hits, sizes_to_offsets(sizes[candidates])[:-1])
                >= min_overlap[candidates]
            ]
            linked_labels, first_indices = np.unique(labels[linked], return_index=True)
            labels[np.isin(labels, linked_labels)] = labels[probe]
            links += [(probe, target) for target in linked[first_indices]]
        return pa.table(
            list(nodes[np.array(links, int).reshape(-1, 2).T]), ["source", "target"]
        )


def _configure_join(
    rows: DataFrame, words: int, threshold: float, counter_bits: int
) -> _JaccardJoin:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles have a word or more, and the threshold lies above 0 and up to 1"
        )
    frequency_classes = rows.sparkSession.sparkContext.broadcast(
        compute_frequency_classes(rows, words, counter_bits)
    )
    ratio = Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    return _JaccardJoin(words, *ratio, frequency_classes)


def _deduplicate_shingle_sets(
    rows: DataFrame, jaccard_join: _JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their set's ``digest``, and one ``node`` per distinct non-empty set."""
    schema = f"row_key {dict(rows.dtypes)['row_key']}, size long, digest binary, prefix array<long>"
    members = materialize(rows.mapInArrow(jaccard_join.prefixes, schema))
    sets = members.filter("size > 0").groupBy("digest", "size")
    sets = sets.agg(
        F.min("row_key").alias("row_key"),
        F.count("*").alias("copies"),
        F.first("prefix").alias("prefix"),
    )
    return members, materialize(
        sets.withColumn("node", F.monotonically_increasing_id())
    )


def _select_representatives(
    rows: DataFrame, words: int, threshold: float, counter_bits: int
) -> DataFrame:
    """Return each row's ``row_key``, set ``size`` and ``keeper``, its group's smallest row key."""
    rows = rows.select("row_key", "text")
    jaccard_join = _configure_join(rows, words, threshold, counter_bits)
    members, sets = _deduplicate_shingle_sets(rows, jaccard_join)
    groups = _with_component_labels(
        sets.drop("prefix"), _find_components(rows, sets, jaccard_join)
    )
    groups = materialize(groups.select("digest", "row_key", "component"))
    min_keys = groups.groupBy("component").agg(F.min("row_key").alias("keeper"))
    representatives = salted_join(groups, min_keys, ["component"]).select(
        "digest", "keeper"
    )
    joined = salted_join(members.drop("prefix"), representatives, ["digest"], "left")
    return joined.select(
        "row_key", "size", F.coalesce("keeper", "row_key").alias("keeper")
    )


def _find_components(
    rows: DataFrame, sets: DataFrame, jaccard_join: _JaccardJoin
) -> DataFrame:
    postings = _shared_postings(sets)
    members = materialize(_assign_hub_clusters(postings, jaccard_join))
    hub_pairs = members.selectExpr(
        *_PAIR, "0 AS source_seen", "0 AS target_seen", "lacking"
    )
    tokens = _build_candidate_shingle_sets(hub_pairs, rows, sets, jaccard_join)
    links = _verify_candidate_pairs(hub_pairs.distinct(), tokens, jaccard_join).select(
        _PAIR
    )
    components = connected_components(
        links.union(_link_unmatched_members(members, links, tokens, jaccard_join))
    )

    labeled_postings = _with_component_labels(postings, components).join(
        members.select("node", "crowd"), "node", "left"
    )
    labeled_postings = materialize(
        labeled_postings.withColumn("crowd", F.coalesce("crowd", "node"))
    )
    pairs = materialize(_find_cross_cluster_candidates(labeled_postings, jaccard_join))
    if pairs.isEmpty():
        return components
    links = _verify_candidate_pairs(
        pairs,
        _build_candidate_shingle_sets(pairs, rows, sets, jaccard_join),
        jaccard_join,
    )
    if links.isEmpty():
        return components
    return connected_components(
        links.select(_PAIR).union(components.filter("node <> component"))
    )


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _shared_postings(sets: DataFrame) -> DataFrame:
    """Return postings for prefix tokens shared by multiple sets, along with each token's hub.

    The hub is the set most likely to be the original: the one with the most copies, with ties
    broken by the token's earliest relative position.
    """
    postings = sets.selectExpr(
        "node", "size", "copies", "posexplode(prefix) AS (position, token)"
    )
    tie_break = F.pmod(F.xxhash64("node"), F.lit(2**20)) / 2**20
    hub_rank = (F.col("position") + tie_break) / F.col("size") - F.col("copies")
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("n_rows"),
        F.min_by("node", hub_rank).alias("hub"),
        F.min_by("size", hub_rank).alias("hub_size"),
    )
    shared = skew_aware_join(
        postings.drop("copies"), materialize(token_stats.filter("n_rows > 1")), "token"
    )
    return materialize(shared.drop("n_rows"))


def _assign_hub_clusters(postings: DataFrame, jaccard_join: _JaccardJoin) -> DataFrame:
    """Assign each set to its most frequent hub (``crowd``) and emit the two as a candidate pair."""
    sizes = F.col("size"), F.col("hub_size")
    candidates = postings.filter(
        (F.col("node") != F.col("hub")) & jaccard_join.sizes_allow(*sizes)
    )
    min_overlap = jaccard_join.overlap_needed(*sizes).alias("lacking")
    candidates = candidates.groupBy("node", "size", "hub", min_overlap).count()
    candidates = candidates.filter(
        f"count >= least(lacking, {_SHARED_TOKENS})"
    ).groupBy("node", "size")
    return candidates.agg(
        F.max(F.struct("count", "hub", "lacking")).alias("best")
    ).select(
        "node",
        "size",
        F.col("best.hub").alias("crowd"),
        F.least("node", "best.hub").alias("source"),
        F.greatest("node", "best.hub").alias("target"),
        "best.lacking",
    )


def _link_unmatched_members(
    members: DataFrame,
    hub_links: DataFrame,
    tokens: DataFrame,
    jaccard_join: _JaccardJoin,
) -> DataFrame:
    """Find links between sets that did not match their hub and the rest of their cluster.

    Each tile pairs a hash bucket of unmatched members (row) with a bucket of all members (column).
    """
    members = members.join(
        hub_links.withColumn("is_stray", F.lit(False)), _PAIR, "left"
    )
    members = members.fillna(True, "is_stray")
    weight = (F.col("size") + _SET_WEIGHT) / _TILE_TOKENS
    cluster_stats = members.groupBy("crowd").agg(
        F.count("*").alias("n_rows"),
        F.ceil(F.sum(F.when(F.col("is_stray"), weight))).alias("height"),
        F.ceil(F.sum(weight)).alias("width"),
    )
    joined = skew_aware_join(
        members, materialize(cluster_stats.filter("height > 0 AND n_rows > 1")), "crowd"
    )
    tiles = joined.join(tokens, "node").selectExpr(
        "*",
        "pmod(xxhash64(node), height) AS row",
        "pmod(xxhash64(node), width) AS column",
        "sequence(column, height * width - 1, width) AS down",
        "sequence(row * width, row * width + width - 1) AS across",
    )
    tile_ids = F.expr("IF(is_stray, array_union(down, across), down)")
    tiles = tiles.withColumn("tile", F.explode(tile_ids)).selectExpr(
        *("crowd", "tile", "node", "tokens", "is_stray"),
        "is_stray AND tile DIV width = row AS probes",
        "tile % width = column AS is_probed",
    )
    by_tile = tiles.groupBy("crowd", "tile")
    return by_tile.applyInArrow(lambda tile: jaccard_join.links_in_tile(tile), _LINKS)


def _find_cross_cluster_candidates(
    postings: DataFrame, jaccard_join: _JaccardJoin
) -> DataFrame:
    """Return unresolved pairs that pass the prefix, length and positional filters.

    For each token, only sets outside its largest component or cluster probe for matches. Cluster
    ids are encoded as negative numbers to distinguish them from component ids.
    """
    groups = F.array("component", -1 - F.col("crowd"))
    group_counts = (
        postings.withColumn("group", F.explode(groups))
        .groupBy("token", "group")
        .count()
    )
    token_stats = group_counts.groupBy("token").agg(
        F.expr("sum(count) DIV 2 AS n_rows"),
        F.expr("sum(count) DIV 2 - max(count) AS n_outside"),
        F.max_by("group", "count").alias("largest"),
    )
    unresolved = skew_aware_join(
        postings, materialize(token_stats.filter("n_outside > 0")), "token"
    )
    is_outside = ~F.array_contains(groups, F.col("largest"))
    posting = F.struct(
        "node", "size", "position", "component", "crowd", is_outside.alias("outside")
    )

    def assign_tiles(
        df: DataFrame, name: str, count_col: str, other_count_col: str
    ) -> DataFrame:
        n_buckets, n_other_buckets = (
            F.ceil(F.col(column) / _TILE_POSTINGS)
            for column in (count_col, other_count_col)
        )
        return df.select(
            "token",
            posting.alias(name),
            F.pmod(F.xxhash64("node"), n_buckets).alias(f"tile_{count_col}"),
            F.explode(F.sequence(F.lit(0), n_other_buckets - 1)).alias(
                f"tile_{other_count_col}"
            ),
        )

    matches = assign_tiles(
        unresolved.filter(is_outside), "one", "n_outside", "n_rows"
    ).join(
        assign_tiles(unresolved, "other", "n_rows", "n_outside"),
        ["token", "tile_n_outside", "tile_n_rows"],
    )
    left, right = F.col("one"), F.col("other")
    min_overlap = jaccard_join.overlap_needed(left["size"], right["size"])
    remaining = F.least(
        left["size"] - left["position"], right["size"] - right["position"]
    )
    matches = matches.filter(
        (left["component"] != right["component"])
        & ~left["crowd"].isin(right["crowd"], right["node"])
        & (left["node"] != right["crowd"])
        & (~right["outside"] | (left["node"] < right["node"]))
        & jaccard_join.sizes_allow(left["size"], right["size"])
        & (remaining + (_SHARED_TOKENS - 1) >= min_overlap)
    )
    source = F.least(left, right)
    target = F.greatest(left, right)
    pairs = matches.groupBy(
        source["node"].alias("source"),
        target["node"].alias("target"),
        min_overlap.alias("needed"),
    ).agg(
        F.count("*").alias("shared"),
        (F.max(source["position"]) + 1).alias("source_seen"),
        (F.max(target["position"]) + 1).alias("target_seen"),
    )
    pairs = pairs.filter(f"shared >= least(needed, {_SHARED_TOKENS})")
    return pairs.withColumn("lacking", F.col("needed") - F.col("shared")).drop(
        "needed", "shared"
    )


def _build_candidate_shingle_sets(
    pairs: DataFrame, rows: DataFrame, sets: DataFrame, jaccard_join: _JaccardJoin
) -> DataFrame:
    """Rebuild full shingle sets only for texts that appear in a candidate pair, once per text."""
    candidate_nodes = pairs.select(F.explode(F.array(*_PAIR)).alias("node")).distinct()
    candidate_keys = sets.join(candidate_nodes, "node", "left_semi").select(
        "node", "row_key"
    )
    candidate_texts = (
        rows.join(candidate_keys, "row_key")
        .dropDuplicates(["row_key"])
        .select("node", "text")
    )
    return materialize(
        candidate_texts.mapInArrow(jaccard_join.whole_sets, "node long, tokens binary")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, tokens: DataFrame, jaccard_join: _JaccardJoin
) -> DataFrame:
    pairs_with_tokens = _join_endpoint_values(pairs, tokens, "tokens")
    return materialize(
        pairs_with_tokens.mapInArrow(jaccard_join.links, f"{_LINKS}, surplus long")
    )


def _join_endpoint_values(
    pairs: DataFrame, node_values: DataFrame, name: str
) -> DataFrame:
    """Join ``node_values`` to both endpoints as ``source_<name>`` and ``target_<name>``."""
    hot_keys = {endpoint: HotKeys.find(pairs, [endpoint]) for endpoint in _PAIR}
    for endpoint in _PAIR:
        pairs = salted_join(
            pairs,
            node_values.toDF(endpoint, f"{endpoint}_{name}"),
            [endpoint],
            hot=hot_keys[endpoint],
        )
    return pairs


def _suffix_surplus(
    one: bytes, one_seen: int, other: bytes, other_seen: int, lacking: int
) -> int:
    """Return the suffix overlap in excess of ``lacking``, or a negative value if it falls short."""
    left = np.frombuffer(one, np.int64)[one_seen:]
    right = np.frombuffer(other, np.int64)[other_seen:]
    if (
        _hamming_lower_bound(left, right, _SUFFIX_FILTER_DEPTH)
        > len(left) + len(right) - 2 * lacking
    ):
        return -1
    return len(np.intersect1d(left, right, assume_unique=True)) - lacking


def _hamming_lower_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance, for use in the suffix filter.

    Both arrays are split at a pivot token; corresponding parts differ by at least their size
    difference.
    """
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    middle = len(left) // 2
    split_idx = int(right.searchsorted(left[middle]))
    found = int(split_idx < len(right) and right[split_idx] == left[middle])
    below = _hamming_lower_bound(left[:middle], right[:split_idx], depth - 1)
    above = _hamming_lower_bound(
        left[middle + 1 :], right[split_idx + found :], depth - 1
    )
    return below + (1 - found) + above
