"""Aggregate expressions shared by reports and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_max_by(order_col: str, *fields: str) -> Column:
    """Return a struct of ``fields`` from the row with the largest ``order_col``.

    Unlike ``max_by``, ties are broken deterministically, by the smallest ``fields``.
    """
    return F.min(F.struct((-F.col(order_col)).alias("_rank"), *fields))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows where ``condition`` is true; null counts as false."""
    return F.count_if(condition) / F.count("*")


def total_bytes() -> Column:
    """Sum ``bytes_sent`` as ``total_bytes``, treating null as 0."""
    return F.sum(F.coalesce("bytes_sent", F.lit(0))).alias("total_bytes")
