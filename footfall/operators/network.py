"""Iterative message passing over the edges of a graph."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.sources.scratch import cached, materialize
from footfall.tuning import ROWS_PER_SLICE


class Network:
    """A graph of distinct ``src``, ``dst`` edges without self-loops, partitioned for iteration.

    Inside the ``with`` block the edges are cached and partitioned by source. Each iteration then
    shuffles only the messages, pre-aggregated per destination, and never the edges. The edges of a
    high-degree node are split across several shards to avoid skew.

    All iterations reuse one partitioning, which adaptive query execution would undo. The graph
    therefore uses a separate session, leaving the caller's configuration unchanged. ``nodes``
    belongs to that session and holds each ``node`` with its in-degree ``n_in``, its out-degree
    ``n_out`` and its number of ``shards``.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        degrees = materialize(_compute_degrees(nodes, edges))
        max_shards, n_links = degrees.agg(
            F.max("shards"), F.expr("sum(n_out + 1)")
        ).first()
        self._has_hubs = (max_shards or 1) > 1
        self._by = ["node", "shard"] if self._has_hubs else ["node"]
        session = _create_non_adaptive_session(
            edges.sparkSession, (n_links or 0) // ROWS_PER_SLICE.of(edges) + 2
        )
        self.nodes = materialize(degrees, into=session)
        self._links = materialize(_links(degrees, edges), into=session).repartition(
            *self._by
        )
        self._exits = ExitStack()

    def __enter__(self) -> "Network":
        self._exits.enter_context(cached(self._links))
        return self

    def __exit__(self, *_exc_info) -> None:
        self._exits.close()

    def send(self, states: DataFrame, *aggregates: Column) -> DataFrame:
        """Send each node's row of ``states`` along its edges and aggregate by destination.

        ``states`` must derive from ``nodes`` or from the previous iteration. Each node also
        receives its own row, flagged by ``own``. The ``aggregates`` can reference that flag, the
        sender's columns and the sender's ``n_out``.
        """
        states = states.drop("n_in", "n_out")
        if self._has_hubs:
            states = states.withColumn(
                "shard", F.explode(F.expr("sequence(0, shards - 1)"))
            )
        messages = self._links.join(states.hint("shuffle_hash"), self._by)
        messages_by_dst = messages.groupBy(F.col("dst").alias("node"))
        return messages_by_dst.agg(F.max("dst_shards").alias("shards"), *aggregates)


def _create_non_adaptive_session(
    spark: SparkSession, n_partitions: int
) -> SparkSession:
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.optimizer.runtime.bloomFilter.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", min(n_partitions, max_partitions))
    return session


def _compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    def select_degree_increments(
        df: DataFrame, node_col: str, n_in: int, n_out: int
    ) -> DataFrame:
        return df.select(node_col, F.lit(n_in), F.lit(n_out)).toDF(
            "node", "n_in", "n_out"
        )

    return (
        select_degree_increments(nodes, "node", 0, 0)
        .union(select_degree_increments(edges, "dst", 1, 0))
        .union(select_degree_increments(edges, "src", 0, 1))
        .groupBy("node")
        .agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"))
        .withColumn(
            "shards", (1 + F.col("n_out") / ROWS_PER_SLICE.of(edges)).cast("int")
        )
    )


def _links(degrees: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges plus one self-loop per node, enriched with degree and shard columns."""
    links = edges.select(F.col("src").alias("node"), "dst").union(
        degrees.select("node", "node")
    )
    hubs = (
        degrees.filter("shards > 1").select("node", "shards").toDF("dst", "dst_shards")
    )
    return lookup_join(
        lookup_join(links, degrees, "node", "inner"), hubs, "dst"
    ).select(
        "node",
        F.pmod(F.hash("dst"), F.col("shards")).alias("shard"),
        "n_out",
        "dst",
        F.coalesce("dst_shards", F.lit(1)).alias("dst_shards"),
        (F.col("node") == F.col("dst")).alias("own"),
    )
