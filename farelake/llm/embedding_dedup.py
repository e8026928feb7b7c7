"""Exact near-duplicate clustering of embeddings using a pigeonhole join over subspaces.

Unit vectors with cosine similarity of at least t lie within a squared distance of 2 - 2t. A random
rotation spreads differences across all coordinates, which are then split into blocks. Each block
gets a share of the distance budget proportional to its width. A matching pair cannot exceed its
share in every block, so one low-dimensional range join per block is guaranteed to find it.

Each range join is grid-partitioned: a vector is assigned to a home cell and replicated to the
higher-numbered cells within the search radius. Tasks verify candidates locally in double precision
and count a pair only in the first block that finds it. They emit a link count and one spanning edge
per vector instead of all pairs. Identical vectors are deduplicated first, and skewed cells are
split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import Batches, to_binary_array, flatten_bytes
from farelake.llm.frames import materialize
from farelake.operators.graph import connected_components
from farelake.operators.skew import lookup_join, salted_join

# Rotated coordinates are quantized to integer multiples of 1 / _QUANTIZATION_SCALE. Float32
# arithmetic is exact on these codes, so all tasks agree on which block finds a pair first.
_QUANTIZATION_SCALE = 2000
_CELLS_PER_SHARD = 4
_ROWS_PER_STEP = 512
_CELL_KEY = ["dimensions", "block", "cell"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_width: int = 8,
    cell_values: int = 2**19,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two rows are linked if their ``embedding`` cosine similarity is at least ``threshold``. Each
    component is identified by its smallest ``vec_id``, and that row is marked as kept. A grid cell
    holds about ``cell_values`` vector elements; this and ``block_width`` only affect partitioning.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors
    of different lengths are never linked. Duplicate rows are linked to each other and are all
    returned. A row with a null id is never marked as kept. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold lies between 0 and 1")
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    valid_digest = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), digest
    )
    rows = embeddings.select(F.col("vec_id").cast("long"), vector, valid_digest)
    rows = rows.toDF("vec_id", "vector", "digest")

    distinct = rows.filter("digest IS NOT NULL").groupBy("digest", "vector")
    distinct = distinct.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))
    total_values = distinct.agg(F.sum(F.size("vector"))).first()[0] or 1
    grid_bits = max(math.ceil(math.log2(total_values / cell_values)), 0)
    join = _PigeonholeJoin(threshold, block_width, grid_bits)
    tile_links = materialize(
        _find_links_by_tile(distinct, join, _CELLS_PER_SHARD * cell_values)
    )

    edges = tile_links.filter("node <> root").selectExpr(
        "node AS source", "root AS target"
    )
    degrees = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(edges.distinct())
    groups = distinct.join(degrees, "node", "left").join(components, "node", "left")
    groups = materialize(
        groups.selectExpr(
            "digest",
            "first_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    min_ids = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = salted_join(groups, min_ids, ["component"])
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(rows.drop("vector"), groups, ["digest"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _find_links_by_tile(
    vectors: DataFrame, join: _PigeonholeJoin, values_per_shard: int
) -> DataFrame:
    """Return the ``links`` count and local ``root`` of each linked ``node`` in each tile."""
    assignments = vectors.select("node", "copies", "vector").mapInArrow(
        join.visits,
        f"node long, copies long, vector {dict(vectors.dtypes)['vector']}, codes binary, "
        "dimensions long, block long, cell long, is_home boolean",
    )
    shard_count = F.ceil(F.sum("dimensions") / values_per_shard).alias("shards")
    skewed_cells = assignments.groupBy(_CELL_KEY).agg(shard_count).filter("shards > 1")
    assignments = lookup_join(assignments, skewed_cells, _CELL_KEY, "left").fillna(
        1, "shards"
    )
    assignments = assignments.withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))
    assignments = assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    tile_id = F.expr("least(shard, partner) * shards + greatest(shard, partner)")
    tiles = (
        assignments.withColumn("tile", tile_id)
        .drop("shards")
        .groupBy(*_CELL_KEY, "tile")
    )
    return tiles.applyInArrow(
        lambda tile: join.link(tile), "node long, links long, root long"
    )


@dataclass(frozen=True)
class _CoordinateBlock:
    """A slice of the rotated coordinates and the candidate search radius in that subspace."""

    columns: slice
    radius: float

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the ``left`` and ``right`` codes that are within the radius."""
        left = left[:, self.columns]
        right = right[:, self.columns]
        # Append a coordinate so the matrix product also subtracts half the right squared norms.
        augmented_left = np.column_stack([left, np.full(len(left), -0.5, np.float32)])
        augmented_right = np.column_stack([right, np.square(right).sum(axis=1)])
        min_product = (np.square(left).sum(axis=1) - math.ceil(self.radius**2)) / 2
        return augmented_left @ augmented_right.T >= min_product[:, None]


@dataclass(frozen=True)
class _PigeonholeJoin:
    """A cosine similarity join that partitions each block into ``2 ** grid_bits`` grid cells."""

    threshold: float
    block_width: int
    grid_bits: int

    def _blocks(self, dimensions: int) -> list[_CoordinateBlock]:
        """Build the blocks, padding radii for a quantization error of up to 1 per coordinate."""
        parts = np.array_split(
            np.arange(dimensions), math.ceil(dimensions / self.block_width)
        )
        axis_radius = (
            _QUANTIZATION_SCALE * math.sqrt((2 - 2 * self.threshold) / dimensions)
            + 1.001
        )
        return [
            _CoordinateBlock(slice(p[0], p[-1] + 1), axis_radius * math.sqrt(len(p)))
            for p in parts
        ]

    def visits(self, batches: Batches) -> Batches:
        """Emit each vector with its rotated, quantized ``codes`` once per assigned grid cell."""
        rotations: dict[int, np.ndarray] = {}
        for dimensions, batch in _group_by_vector_length(batches):
            if dimensions not in rotations:
                random_matrix = np.random.default_rng(0).standard_normal(
                    (dimensions, dimensions)
                )
                rotations[dimensions] = np.linalg.qr(random_matrix)[0]
            rotated = _normalize_vectors(batch["vector"]) @ rotations[dimensions]
            codes = np.rint(_QUANTIZATION_SCALE * rotated).astype(np.int16)
            packed = to_binary_array(
                codes.ravel(), dimensions * np.arange(len(batch) + 1)
            )
            batch = batch.append_column("codes", packed)
            for block_idx, block in enumerate(self._blocks(dimensions)):
                row_indices, cells, is_home = self._cells(codes, block)
                cell_columns = (
                    np.full_like(cells, dimensions),
                    np.full_like(cells, block_idx),
                    cells,
                    is_home,
                )
                columns = [*batch.take(row_indices).columns, *cell_columns]
                yield pa.record_batch(
                    columns, [*batch.schema.names, *_CELL_KEY, "is_home"]
                )

    def _cells(
        self, codes: np.ndarray, block: _CoordinateBlock
    ) -> tuple[np.ndarray, ...]:
        """Assign each vector to its home cell and the higher-numbered cells within the radius."""
        distribution = NormalDist(0, _QUANTIZATION_SCALE / math.sqrt(codes.shape[1]))
        axes = codes[:, block.columns].T
        row_indices = np.arange(len(codes))
        home_cells = 0 * row_indices
        cells = 0 * row_indices
        sq_dist = np.zeros(len(codes))
        for axis_idx, axis in enumerate(axes):
            bins = 2 ** len(range(axis_idx, self.grid_bits, len(axes)))
            bin_edges = np.array(
                [
                    -np.inf,
                    *(distribution.inv_cdf(n / bins) for n in range(1, bins)),
                    np.inf,
                ]
            )
            home_cells = home_cells * bins + bin_edges.searchsorted(axis, "right") - 1
            coords = axis[row_indices, None]
            bin_sq_dist = (
                sq_dist[:, None]
                + np.maximum(bin_edges[:-1] - coords, coords - bin_edges[1:]).clip(0)
                ** 2
            )
            in_range, bin_indices = np.nonzero(
                bin_sq_dist <= math.ceil(block.radius**2) + 1
            )
            row_indices = row_indices[in_range]
            cells = cells[in_range] * bins + bin_indices
            sq_dist = bin_sq_dist[in_range, bin_indices]
        is_assigned = cells >= home_cells[row_indices]
        return (
            row_indices[is_assigned],
            cells[is_assigned],
            (cells == home_cells[row_indices])[is_assigned],
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Join a tile's home-cell vectors with all vectors in the partner shard."""
        nodes, copies, is_home, shard, partner = (
            tile[name].to_numpy()
            for name in ("node", "copies", "is_home", "shard", "partner")
        )
        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
        codes = flatten_bytes(tile["codes"].combine_chunks())[0].view(np.int16)
        codes = codes.reshape(unit_vectors.shape).astype(np.float32)
        *previous_blocks, block = self._blocks(unit_vectors.shape[1])[
            : tile["block"][0].as_py() + 1
        ]

        link_counts = np.zeros(len(tile), np.int64)
        parents = np.arange(len(tile))
        for shard_id, partner_id in set(zip(shard.tolist(), partner.tolist())):
            home_indices = np.flatnonzero(is_home & (shard == shard_id))
            partner_indices = np.flatnonzero(shard == partner_id)
            for left, right, linked in _range_join(
                codes, home_indices, partner_indices, block
            ):
                linked &= ~is_home[right] | (left[:, None] < right)
                linked &= unit_vectors[left] @ unit_vectors[right].T >= self.threshold
                left, right, linked = _drop_empty_rows_and_columns(left, right, linked)
                for previous_block in previous_blocks:
                    if linked.any():
                        linked &= ~previous_block.near(codes[left], codes[right])
                link_counts[left] += linked @ copies[right]
                link_counts[right] += copies[left] @ linked
                roots_differ = _find_roots(parents, left)[:, None] != _find_roots(
                    parents, right
                )
                left_pos, right_pos = np.nonzero(linked & roots_differ)
                _union_components(parents, left[left_pos], right[right_pos])
        linked_indices = np.flatnonzero(link_counts)
        roots = nodes[_find_roots(parents, linked_indices)]
        return pa.table(
            {
                "node": nodes[linked_indices],
                "links": link_counts[linked_indices],
                "root": roots,
            }
        )


def _group_by_vector_length(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths).tolist():
            rows = batch.filter(lengths == length)
            for start in range(0, len(rows), _ROWS_PER_STEP):
                yield length, rows.slice(start, _ROWS_PER_STEP)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _range_join(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, block: _CoordinateBlock
) -> Iterator[tuple[np.ndarray, ...]]:
    """Sweep along the block's last coordinate and yield candidate pairs as small boolean masks."""
    sort_keys = codes[:, block.columns.stop - 1]
    left = left[np.argsort(sort_keys[left])]
    right = right[np.argsort(sort_keys[right])]
    right_codes = codes[right]
    right_keys = sort_keys[right]
    radius = np.float32(block.radius + 1)
    for left_start in range(0, len(left), _ROWS_PER_STEP):
        left_chunk = left[left_start : left_start + _ROWS_PER_STEP]
        left_codes = codes[left_chunk]
        lower, upper = right_keys.searchsorted(
            [sort_keys[left_chunk[0]] - radius, sort_keys[left_chunk[-1]] + radius]
        )
        for right_start in range(lower, upper, _ROWS_PER_STEP):
            window = slice(right_start, min(right_start + _ROWS_PER_STEP, upper))
            yield _drop_empty_rows_and_columns(
                left_chunk, right[window], block.near(left_codes, right_codes[window])
            )


def _drop_empty_rows_and_columns(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    rows, columns = mask.any(axis=1), mask.any(axis=0)
    return left[rows], right[columns], mask[rows][:, columns]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
