"""Set operations on page handler audiences, using persisted Theta sketches.

A Theta sketch retains the smallest hashes of its client IDs, so unlike HyperLogLog it supports
intersection and difference. With sketches of ``k`` hashes, a result of ``x`` clients drawn from
audiences with a union of size ``u`` has a standard error of at most ``sqrt(x * u / k)``.
Results are exact for audiences of up to ``k`` clients.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.keys import assign_ids
from footfall.operators.routing import with_handler
from footfall.reports.estimates import task_group
from footfall.sources import VersionedTable
from footfall.sources.scratch import materialize

AUDIENCE_SKETCHES_TABLE = "audience_sketches"

# Each sketch holds 16,384 hashes (128 KB).
_LG_NOM_ENTRIES = 14


def upsert_audience_sketches(
    requests: DataFrame, routes: DataFrame, output_dir: str
) -> DataFrame:
    """Merge ``requests`` into the per-handler ``audience_sketches`` table and return the table.

    Only sketches are shuffled. Adding a client to a sketch is idempotent, so batches may overlap.
    """
    sketches = (
        with_handler(requests.dropna(subset="client_id"), routes)
        .groupBy("handler", task_group())
        .agg(F.theta_sketch_agg("client_id", _LG_NOM_ENTRIES).alias("sketch"))
        .select("handler", "sketch")
    )
    table = VersionedTable(
        requests.sparkSession, f"{output_dir}/{AUDIENCE_SKETCHES_TABLE}"
    )
    if table.exists:
        sketches = sketches.union(table.read())
    table.replace(
        sketches.groupBy("handler").agg(
            _union_sketches(F.col("sketch")).alias("sketch")
        )
    )
    return table.read()


def audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate shared and exclusive clients for each pair with ``handler_a < handler_b``."""
    indexed = materialize(
        assign_ids(sketches, ["handler"]).select("id", "handler", "sketch")
    )
    right_sketches = indexed.toDF("place", "handler_b", "b").filter("place > 1")
    preceding_ids = F.explode(F.sequence(F.lit(1), F.col("place") - 1))
    set_ops = {
        "approx_both": F.theta_intersection("a", "b"),
        "approx_only_a": F.theta_difference("a", "b"),
        "approx_only_b": F.theta_difference("b", "a"),
    }
    estimates = [
        F.theta_sketch_estimate(sketch).alias(name) for name, sketch in set_ops.items()
    ]
    return (
        right_sketches.withColumn("place", preceding_ids)
        .join(indexed.toDF("place", "handler_a", "a"), "place")
        .select("handler_a", "handler_b", *estimates)
    )


def estimate_audience_size(
    sketches: DataFrame, all_of: Collection[str], none_of: Collection[str] = ()
) -> int:
    """Estimate how many clients use every handler in ``all_of`` and none in ``none_of``."""
    if not all_of:
        raise ValueError("all_of must name a handler")
    included, excluded = (
        sketches.filter(F.col("handler").isin(list(x))) for x in (all_of, none_of)
    )
    if included.count() < len(set(all_of)):
        return 0
    intersection = included.agg(F.theta_intersection_agg("sketch").alias("common"))
    difference = F.theta_difference(
        "common", excluded.agg(_union_sketches(F.col("sketch"))).scalar()
    )
    return intersection.select(F.theta_sketch_estimate(difference)).first()[0]


def _union_sketches(sketch: Column) -> Column:
    return F.theta_union_agg(sketch, _LG_NOM_ENTRIES)
