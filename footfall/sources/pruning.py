"""Key-range filters for data skipping on sorted tables."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_MAX_RANGES = 64
_ROUNDING_SHIFTS = list(range(0, 64, 4))


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter matching every value of the integer ``key`` in ``df``, and few others.

    The filter consists of a few dozen ranges. Parquet can check them against its min/max
    statistics, so in files sorted by the key it skips the row groups and pages outside them.
    """

    def key_prefix(shift: Column) -> Column:
        return F.call_function("shiftright", F.col(key).cast("long"), shift)

    by_shift = df.select(
        key, F.explode(F.lit(_ROUNDING_SHIFTS)).alias("_bits")
    ).groupBy("_bits")
    range_counts = by_shift.agg(
        F.approx_count_distinct(key_prefix(F.col("_bits")), 0.15)
    ).collect()
    shift = min(
        (bits for bits, n_ranges in range_counts if n_ranges <= _MAX_RANGES), default=0
    )
    bounds_df = df.groupBy(key_prefix(F.lit(shift))).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    ranges = bounds_df.collect()
    non_null_ranges = sorted(
        (r for r in ranges if r.low is not None), key=lambda r: r.low
    )
    in_range = F.expr(_build_range_predicate(f"`{key}`", non_null_ranges))
    return in_range | F.isnull(key) if len(non_null_ranges) < len(ranges) else in_range


def _build_range_predicate(key: str, ranges: list[Row]) -> str:
    """Build a SQL predicate nested as a binary search tree, so each row needs few comparisons."""
    if not ranges:
        return "false"
    in_bounds = f"{key} >= {ranges[0].low} AND {key} <= {ranges[-1].high}"
    mid = len(ranges) // 2
    if not mid:
        return in_bounds
    return f"{in_bounds} AND ({_build_range_predicate(key, ranges[:mid])} OR {_build_range_predicate(key, ranges[mid:])})"
