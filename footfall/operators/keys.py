"""Dense 64-bit surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordering import RangePartitionedOrder


def assign_ids(df: DataFrame, order_by: Sequence[str], start: int = 1) -> DataFrame:
    """Add a consecutive ``id`` starting at ``start``, ordered by ``order_by`` with nulls last.

    ``order_by`` must uniquely identify each row. Rows are numbered in parallel within range
    partitions, then offset by the row count of the preceding partitions. Partitions stay balanced
    even when the first column is skewed or mostly null.
    """
    null_flags = {f"_no_{name}": F.col(name).isNull() for name in order_by}
    sort_cols = [column for pair in zip(null_flags, order_by) for column in pair]
    flagged = df.withColumns(null_flags)
    numbered = RangePartitionedOrder(flagged, [], sort_cols).running_sums(
        flagged, id=F.lit(1)
    )
    return numbered.withColumn("id", F.col("id") + (start - 1)).drop(*null_flags)
