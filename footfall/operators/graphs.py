"""Iterative graph algorithms on edge lists with ``src`` and ``dst`` columns.

Each iteration is a join and an aggregation. Intermediate results are written to the shared
checkpoint directory, which truncates lineage, so losing an executor recomputes a few iterations
rather than the whole run. Only the aggregates needed to check convergence are collected.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.operators.network import Network
from footfall.sources.scratch import checkpoint, materialize, new_scratch_path

_STEPS_PER_CHECKPOINT = 6


def compute_page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return each ``node``'s in-degree ``n_in``, out-degree ``n_out`` and PageRank ``score``.

    Scores sum to 1, and each has a relative error of at most twice ``tolerance``. Dangling nodes
    distribute their score uniformly over all nodes. That only rescales the solution of
    ``weight = 1 + damping * inflow``, so iterations need no global sum and the weights are
    normalised once at the end.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    with Network(nodes, edges) as network:
        weights, total_weight = _solve_rank_weights(network, damping, tolerance)
    scores = weights.select(
        "node", (F.col("weight") / F.lit(total_weight)).alias("score")
    )
    ranks = network.nodes.select("node", "n_in", "n_out").join(scores, "node")
    return materialize(ranks, into=nodes.sparkSession)


def compute_hop_counts(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with ``depth``, its minimum hop count from ``starts``.

    This is a multi-source breadth-first search that joins only the frontier with the edges. Every
    few levels, the visited nodes are written out and their incoming edges are pruned, so the graph
    shrinks as the search proceeds.
    """
    spark = edges.sparkSession
    scratch_dir = new_scratch_path(edges.sparkSession, "depths")
    reached = starts.select("node", F.lit(0).alias("depth")).distinct()
    reader = spark.read.schema(reached.schema).option("recursiveFileLookup", True)
    for level in count(0, _STEPS_PER_CHECKPOINT):
        reached.write.parquet(f"{scratch_dir}/{level}")
        visited = reader.parquet(f"{scratch_dir}/{level}")
        frontier = visited.filter(F.col("depth") == level)
        if frontier.isEmpty():
            return reader.parquet(scratch_dir)
        visited_dsts = visited.select(F.col("node").alias("dst"))
        edges = materialize(lookup_join(edges, visited_dsts, "dst", "left_anti"))
        reached = advance(frontier, edges, _STEPS_PER_CHECKPOINT)


def advance(frontier: DataFrame, edges: DataFrame, n_steps: int) -> DataFrame:
    """Expand ``frontier`` by ``n_steps`` hops and return each reached node's minimum ``depth``."""
    reached = frontier.limit(0)
    for _ in range(n_steps):
        out_edges = lookup_join(edges, frontier.toDF("src", "depth"), "src", "inner")
        frontier = out_edges.selectExpr("dst AS node", "depth + 1 AS depth").distinct()
        reached = reached.union(frontier)
    return reached.groupBy("node").agg(F.min("depth").alias("depth"))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``src``, which must have at most one outgoing edge, to its terminal node.

    Returns ``src``, the ``end`` of its chain and the number of ``hops``; the last two are null if
    the chain enters a cycle. Pointer jumping doubles the distance covered in each iteration. A
    terminating chain has a suffix of every shorter length, so once an iteration resolves no new
    chains, all remaining ones lead to cycles.
    """
    chains = materialize(edges.selectExpr("src", "dst", "1L AS hops", "false AS ended"))
    n_unresolved = None
    while True:
        successors = chains.select("src", F.struct("dst", "hops", "ended")).toDF(
            "dst", "on"
        )
        extended = lookup_join(chains.filter("NOT ended"), successors, "dst").select(
            "src",
            F.coalesce("on.dst", "dst").alias("dst"),
            (F.col("hops") + F.coalesce("on.hops", F.lit(0))).alias("hops"),
            F.coalesce("on.ended", F.lit(True)).alias("ended"),
        )
        chains = materialize(chains.filter("ended").union(extended))
        prev_unresolved = n_unresolved
        n_unresolved = chains.filter("NOT ended").count()
        if n_unresolved in (0, prev_unresolved):
            return chains.select(
                "src",
                F.when(F.col("ended"), F.col("dst")).alias("end"),
                F.when(F.col("ended"), F.col("hops")).alias("hops"),
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an arbitrary ``component`` label for every ``node`` with an edge to another node.

    Uses randomised contraction: each iteration relabels every node with whichever of itself and
    its neighbours has the smallest hash. This shrinks the graph by a constant factor regardless of
    topology, so long chains take a logarithmic number of iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    label_mappings = []
    edges = materialize(_to_undirected(edges))
    for seed in count():
        if edges.isEmpty():
            break
        label_mapping = _select_representatives(edges, seed)
        label_mappings.append(label_mapping)
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges, label_mapping.toDF(endpoint, "_leader"), endpoint, "inner"
            )
            edges = edges.withColumn(endpoint, F.col("_leader")).drop("_leader")
        edges = materialize(_to_undirected(edges))
    return reduce(
        _propagate_component_labels,
        reversed(label_mappings),
        edges.toDF("node", "component"),
    )


def _solve_rank_weights(
    network: Network, damping: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Solve ``weight = 1 + damping * inflow`` iteratively and return the weights and their sum."""
    weight, is_self = F.col("weight"), F.col("own")
    new_weight = 1 + damping * F.sum(
        F.when(is_self, 0.0).otherwise(weight / F.col("n_out"))
    )
    update_exprs = [
        new_weight.alias("weight"),
        (new_weight - F.max(F.when(is_self, weight))).alias("change"),
    ]
    convergence_metrics = [
        F.max(F.abs("change")),
        F.sum(F.abs("change")),
        F.avg("change"),
        F.sum(weight),
    ]

    weights = network.nodes.withColumn("weight", F.lit(1.0))
    should_rescale, prev_residual = True, math.inf
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            weights = network.send(weights, *update_exprs)
        weights = checkpoint(weights)
        max_change, residual, mean_change, total_weight = weights.agg(
            *convergence_metrics
        ).first()
        # If no weight changed by more than e, the relative error is at most e. Without rescaling,
        # the L1 residual strictly decreases until only floating-point error remains.
        if (max_change or 0) <= tolerance or (
            not should_rescale and residual >= prev_residual
        ):
            return weights, total_weight
        # Rescale to cancel drift in the total weight, for as long as that speeds up convergence.
        should_rescale = should_rescale and residual <= damping * prev_residual
        prev_residual = residual
        if should_rescale:
            weights = weights.withColumn("weight", 1 + (weight - 1) / (1 - mean_change))


def _to_undirected(edges: DataFrame) -> DataFrame:
    ordered = edges.select(F.least("src", "dst"), F.greatest("src", "dst")).toDF(
        "src", "dst"
    )
    return ordered.filter("src <> dst").distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(
        hash_node("src") <= hash_node("dst"), F.col("src")
    ).otherwise(F.col("dst"))
    candidates = edges.select(
        min_hash_node.alias("leader"), F.explode(F.array("src", "dst")).alias("node")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )


def _propagate_component_labels(later: DataFrame, renaming: DataFrame) -> DataFrame:
    labelled = lookup_join(renaming, later.toDF("leader", "component"), "leader")
    return labelled.select("node", F.coalesce("component", "leader").alias("component"))
