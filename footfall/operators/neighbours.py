"""Generate row pairs using the sorted neighbourhood method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordering import RangePartitionedOrder


def sorted_neighbourhood_pairs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, span: int
) -> DataFrame:
    """Pair each row's ``value`` with each of the ``span`` preceding values for the same key.

    Returns ``keys``, ``value`` and the preceding value as ``other``. A key with ``n`` rows yields
    at most ``n * span`` pairs and is spread across multiple tasks.
    """
    lag_cols = [f"_back_{offset}" for offset in range(1, span + 1)]
    lagged = RangePartitionedOrder(df, keys, order_by).previous(
        df, lag_cols, F.col(value)
    )
    other_value = F.explode(F.array_compact(F.array(*lag_cols))).alias("other")
    return lagged.select(*keys, value, other_value)
