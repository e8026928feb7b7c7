"""Test graph algorithms and the network queries that have no SQL equivalent."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from farelake.operators import graph
from farelake.queries import trips
from farelake.session import create_local_dataframe
from tests import brute_force
from tests.compare import collect_sorted_rows, sql_rows


def test_connected_components_handle_long_chains_and_large_stars(spark, as_if_large):
    chain = random.Random(1).sample(range(300), 300)
    star = range(1000, 1300)
    edges = [*pairwise(chain), *((leaf, star[0]) for leaf in star[1:])]
    edges += [(-1, -1), (-2, -3), (-3, -2)]
    nodes_by_component = defaultdict(list)
    edges_df = create_local_dataframe(spark, edges, "source int, target int")
    for node, component in collect_sorted_rows(graph.connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-3, -2],
        [-1],
        sorted(chain),
        list(star),
    ]


def test_shortest_paths_prefer_fewer_edges_and_handle_zero_cost_cycles(spark):
    rng = random.Random(2)
    costs = {tuple(rng.sample(range(25), 2)): rng.randrange(4) for _ in range(60)}
    costs |= dict.fromkeys(pairwise(range(24, 60)), 1)
    edges = [(*endpoints, cost) for endpoints, cost in costs.items()]
    paths = graph.shortest_paths(
        create_local_dataframe(spark, edges, "source int, target int, cost int")
    )
    assert collect_sorted_rows(paths) == brute_force.shortest_paths(edges)


def test_page_rank_converges_with_sinks_cycles_and_disconnected_components(spark):
    rng = random.Random(3)
    edges = [
        (rng.randrange(20), rng.randrange(25), rng.randint(1, 900)) for _ in range(60)
    ]
    edges += [
        (source, target, 1) for source, target in pairwise([0, 30, 31, 32, 33, 34, 30])
    ]
    edges += [(40, 41, 1), (41, 40, 5), (42, 41, 1)]
    scores = graph.page_rank(
        create_local_dataframe(spark, edges, "source int, target int, weight int")
    )
    assert dict(collect_sorted_rows(scores)) == pytest.approx(
        brute_force.page_rank(edges), abs=1e-9
    )


def test_flow_rank_matches_exact_solution(spark, sample_dir):
    flows = sql_rows(trips.SHELTER_FLOWS_SQL, sample_dir)
    ranked = collect_sorted_rows(trips.shelter_flow_rank(spark, sample_dir))
    assert {row[0]: row[3] for row in ranked} == pytest.approx(
        brute_force.page_rank(flows), 1e-7
    )
    for shelter, trips_out, trips_in, _ in ranked:
        assert trips_out == sum(
            count for origin, _, count in flows if origin == shelter
        )
        assert trips_in == sum(
            count for _, destination, count in flows if destination == shelter
        )


def test_fastest_paths_match_dijkstra(spark, sample_dir):
    edges = sql_rows(trips.SHELTER_LINKS_SQL, sample_dir)
    paths = collect_sorted_rows(trips.shelter_fastest_paths(spark, sample_dir))
    assert paths == brute_force.shortest_paths(edges)
