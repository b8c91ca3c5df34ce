"""Exact distinct counts of integer ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_distinct_ids(
    df: DataFrame, by: Sequence[str], **ids: str | Column
) -> DataFrame:
    """Count the distinct non-null values of each id column per group.

    Ids are packed into 64-bit bitmaps before the shuffle. Servers assign request ids sequentially,
    so many of a group's ids share a bitmap and far fewer rows are shuffled than with
    ``count_distinct``. A group's bitmaps are spread across all tasks. Groups with only null ids
    are omitted.
    """
    columns = [
        F.col(column) if isinstance(column, str) else column for column in ids.values()
    ]
    exploded_ids = F.posexplode(F.array(*[column.cast("long") for column in columns]))
    bit = F.expr("shiftleft(1L, int(_id & 63))")
    counts = [
        F.sum(
            F.when(F.col("_which") == index, F.bit_count("_bits")).otherwise(0)
        ).alias(name)
        for index, name in enumerate(ids)
    ]
    return (
        df.select(*by, exploded_ids.alias("_which", "_id"))
        .filter("_id IS NOT NULL")
        .groupBy(*by, "_which", F.shiftright("_id", 6))
        .agg(F.bit_or(bit).alias("_bits"))
        .groupBy(*by)
        .agg(*counts)
    )
