"""Test embedding deduplication (pigeonhole join) against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from farelake.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpora import to_multiset, connected_components


@pytest.mark.parametrize("dimensions, cell_values", [(64, 2**19), (20, 150)])
def test_matches_brute_force(table, dimensions, cell_values):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((40, dimensions))[
        np.minimum(rng.integers(0, 60, 500), 39)
    ]
    noise = rng.uniform(0.1, 0.3, (500, 1)) * rng.standard_normal(centroids.shape)
    vectors = (centroids + noise).astype("f4")
    vectors[450:] = vectors[:50]
    unit_vectors = vectors / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = connected_components(500, zip(*np.nonzero(adjacency)))
    expected = [
        (n, adjacency[n].sum() - 1, min(components[n]), n == min(components[n]))
        for n in range(500)
    ]

    df = table(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    assert to_multiset(
        find_near_duplicate_vectors(df, cell_values=cell_values)
    ) == to_multiset(expected)


def test_handles_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (None, [1e-300, -0.0]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), *enumerate(invalid_vectors)]
    expected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [(n, 0, n, True) for n in (22, 23, *range(len(invalid_vectors)))]
    result_df = find_near_duplicate_vectors(
        table(rows, "vec_id long, embedding array<double>")
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_handles_empty_input(table):
    assert (
        find_near_duplicate_vectors(
            table([], "vec_id long, embedding array<float>")
        ).collect()
        == []
    )
