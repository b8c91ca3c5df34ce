"""Connected components, labelled by their smallest node, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import join_lookup
from footfall.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two endpoint columns, in either order; edges with a null endpoint are ignored.
    Large-star and small-star steps alternate until the graph is a star forest (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014). Clusters of duplicates and aliases are
    nearly stars already and converge in one or two iterations; a chain takes a logarithmic number.
    No adjacency list is collected in a single task, and each iteration is materialised in the
    shared folder.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b").filter("a <> b")
    return endpoints.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    with_min_neighbour = join_lookup(edges, F.col("root"), _min_neighbours(edges))
    return with_min_neighbour.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_neighbour = join_lookup(edges, F.col("node"), _min_neighbours(edges))
    return _canonicalize_edges(with_min_neighbour.select(source_node, "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    violates_star = F.bool_or("is_larger") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("crowded"))
        .filter("crowded")
        .isEmpty()
    )
