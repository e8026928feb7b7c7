"""Graph algorithms over a DataFrame of edges from ``source`` to ``target``.

Edges and node values stay distributed throughout. Every loop materializes its state, so losing an
executor costs at most one pass of recomputation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.columns import union_all
from farelake.operators.skew import HotKeys, lookup_join, min_hot_rows, salted_join
from farelake.session import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    materialize_measured,
)

# A path's cost and edge count are packed into one integer, so that ``min`` orders by both.
_EDGE_COUNT_RANGE = 2**20

_STEPS_PER_PASS = 10


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(F.inline(F.array(forward, backward)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one of that component's nodes.

    Each pass contracts every node into the node with the lowest hash within two hops, and drops
    the resulting self-loops. The graph shrinks by a constant factor, so even a long chain takes
    only a logarithmic number of passes (based on Bögeholz et al., 2020).
    """
    mappings: list[DataFrame] = []
    edges = materialize(symmetrize_edges(edges))
    while (edge_count := edges.count()) or not mappings:
        is_large = edge_count > min_hot_rows(edges.sparkSession)
        hot_keys = HotKeys.find(edges, ["target"]) if is_large else HotKeys()
        mappings.append(
            checkpoint(_min_hash_within_two_hops(edges, hot_keys, seed=len(mappings)))
        )
        for endpoint in ("source", "target"):
            edges = _relabel(edges, endpoint, mappings[-1], hot_keys)
        # A checkpoint would inherit Spark's size estimates, which grow without bound over joins.
        edges = materialize(edges.filter("source <> target").distinct())

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _min_hash_within_two_hops(
    edges: DataFrame, hot_keys: HotKeys, seed: int
) -> DataFrame:
    def find_min_neighbour(neighbours: DataFrame) -> DataFrame:
        candidates = neighbours.select(
            F.col("source").alias("node"),
            F.explode(F.array("source", "target")).alias("option"),
        )
        representative = F.min_by("option", F.xxhash64(F.lit(seed), "option"))
        return candidates.groupBy("node").agg(representative.alias("component"))

    return find_min_neighbour(
        _relabel(edges, "target", find_min_neighbour(edges), hot_keys)
    )


def _relabel(
    df: DataFrame, column: str, components: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = salted_join(df, labels, [column], "left", hot_keys)
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` for each reachable node pair, breaking ties by fewest ``edges``.

    Expects one edge per pair with a non-negative integer ``cost``. Each pass extends the best paths
    of exactly n edges by all best paths of up to n, so n doubles and few passes are needed.
    """
    packed_length = F.col("cost").cast("long") * _EDGE_COUNT_RANGE + 1
    edge_count = F.col("length") % _EDGE_COUNT_RANGE
    paths = edges.select("source", "target", packed_length.alias("length"))
    max_hops = 1
    while True:
        paths, metrics = checkpoint_with_metrics(
            paths, longest=F.count_if(edge_count == max_hops)
        )
        if not metrics["longest"]:
            break
        heads = paths.filter(edge_count == max_hops).toDF("source", "via", "head")
        # Partition by source so partial aggregation keeps only the best paths before the shuffle.
        heads = heads.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "source"
        )
        tails = paths.toDF("via", "target", "tail")
        extended = lookup_join(heads, tails, ["via"]).filter("source <> target")
        candidates = paths.union(extended.selectExpr("source", "target", "head + tail"))
        paths = candidates.groupBy("source", "target").agg(
            F.min("length").alias("length")
        )
        max_hops *= 2
    cost = F.expr(f"length DIV {_EDGE_COUNT_RANGE}").alias("cost")
    return paths.select("source", "target", cost, edge_count.cast("int").alias("edges"))


def fewest_hop_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum-hop ``path`` (an array of edge rows) for each reachable node pair.

    Expects one edge per pair. Ties are broken at each hop by the smallest next node. The hops are
    then chained by pointer doubling, so long paths take few passes.
    """
    distances = shortest_paths(edges.withColumn("cost", F.lit(1)))
    distances = distances.selectExpr("source AS via", "target", "edges AS remaining")
    first_hops = edges.selectExpr("source", "target AS via", "array(struct(*)) AS path")
    indirect = first_hops.join(distances, "via").filter("source <> target")
    routes = union_all(
        [indirect, first_hops.selectExpr("*", "via AS target", "0 AS remaining")]
    )
    best = F.min(F.struct("remaining", "via", "path")).alias("best")
    paths = (
        routes.groupBy("source", "target")
        .agg(best)
        .select("source", "target", "best.*")
    )
    paths, metrics = materialize_measured(paths, longest=F.max("remaining"))
    for _ in range((metrics["longest"] or 0).bit_length()):
        tails = paths.selectExpr(
            "source AS via", "target", "via AS reached", "path AS tail"
        )
        extended = paths.join(tails, ["via", "target"], "left").selectExpr(
            "source",
            "target",
            "coalesce(reached, via) AS via",
            "coalesce(concat(path, tail), path) AS path",
        )
        paths = materialize(extended)
    return paths.select("source", "target", "path")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over edges with a positive ``weight``.

    The scores are the normalized visit counts v that solve ``v = 1 + damping * inflow(v)``.
    Normalizing at the end accounts for all teleportation, including from dangling nodes. The
    iterates are extrapolated towards their limit every few steps, which saves about 75% of the
    steps. Iteration stops once the L1 error of the scores is within ``tolerance``.
    """
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    share = (damping * F.col("weight") / F.col("outflow")).alias("share")
    flows = edges.join(outflow, "source").select("source", "target", share)
    self_loops = (
        symmetrize_edges(edges)
        .select("source")
        .distinct()
        .withColumn("target", F.col("source"))
    )
    transitions = checkpoint(union_all([flows, self_loops]))

    latest = F.element_at("iterates", -1)
    delta = F.abs(latest - F.element_at("iterates", -2))
    visits = transitions.filter("share IS NULL")
    initial = F.lit(1.0)
    error_bound = None
    while True:
        visits = visits.select("source", F.array(initial).alias("iterates"))
        for _ in range(_STEPS_PER_PASS):
            visits = _iterate_visits(transitions, visits)
        visits, metrics = checkpoint_with_metrics(
            visits, total=F.sum(latest), change=F.sum(delta)
        )
        total = metrics["total"] or 1
        error = (metrics["change"] or 0) / (1 - damping)
        if error <= tolerance * total:
            return visits.select("source", latest / total).toDF("node", "score")
        # Plain iteration converges at a known rate; fall back to it if extrapolation is slower.
        error_bound = error_bound * damping**_STEPS_PER_PASS if error_bound else error
        initial = _extrapolate_visits(visits) if error <= error_bound else latest


def _iterate_visits(transitions: DataFrame, visits: DataFrame) -> DataFrame:
    """Append the next iterate. Each node's self-loop (null share) carries its earlier iterates."""
    history = "first(IF(share IS NULL, iterates, NULL), true)"
    inflow = "coalesce(sum(share * element_at(iterates, -1)), 0)"
    contributions = transitions.join(visits.hint("shuffle_hash"), "source")
    by_target = contributions.groupBy(F.col("target").alias("source"))
    return by_target.agg(F.expr(f"array_append({history}, 1 + {inflow}) AS iterates"))


def _extrapolate_visits(visits: DataFrame) -> Column:
    """Combine the iterates with weights that minimize the residual (reduced rank extrapolation).

    Only the inner products of the deltas are collected to the driver, one per pair of steps.
    """
    steps = _STEPS_PER_PASS
    i = F.expr(f"int(cell DIV {steps})")
    j = F.col("cell") % steps

    def get_delta(step: Column) -> Column:
        return F.get("iterates", step + 1) - F.get("iterates", step)

    cells = visits.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(steps**2 - 1)))
    )
    products = sorted(
        cells.groupBy("cell").agg(F.sum(get_delta(i) * get_delta(j))).collect()
    )
    matrix = np.reshape([value for _, value in products], (steps, steps))
    weights = np.linalg.solve(
        matrix / matrix.trace() + 1e-15 * np.eye(steps), np.ones(steps)
    )
    weights /= weights.sum()
    return sum(
        float(weight) * F.get("iterates", step)
        for step, weight in enumerate(weights, 1)
    )
