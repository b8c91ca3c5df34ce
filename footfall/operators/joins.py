"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a lookup ``table`` that is unique on the join key.

    Adaptive query execution splits skewed partitions only if both sides come directly from a
    shuffle. If ``table`` was grouped by the join key, Spark reuses its partitioning and the hot
    key stays in one task. Null-safe equality hashes differently, which forces the shuffle, and
    costs nothing when ``table`` is small enough to broadcast. As a side effect, a null key
    matches a null key in ``table``.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
