"""Window functions for skewed keys that are too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which stalls a job when a
shared gateway or an attacked account makes up a third of the log. A :class:`RangePartitionedOrder`
splits the sort order into similarly sized range partitions ("slices") and evaluates the window
within each one. Only the last key of a slice can continue into the next, so the carry-over state
is one row per slice.

The range boundaries are sampled once and embedded in the plan as a literal. A row's slice
therefore depends only on its values and stays the same across task retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.operators.pinning import with_pinned
from footfall.tuning import ROWS_PER_SLICE

# Limits the size of the boundary literal in the plan and of the broadcast carry-over table.
MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16

# Each task applies the full limit to its part of the sample, so this bounds the final merge.
_DOWNSAMPLING_TASKS = 16

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class RangePartitionedOrder:
    """A range-partitioned ordering of each key's rows by ``order_by``, ascending, nulls first.

    The constructor runs a job that samples ``reference_df``. Prefer the raw source table, since it
    only needs a similar distribution: the boundaries affect load balance, never results. Rows that
    tie on ``order_by`` stay in one slice and are sorted by ``then_by``, which suits columns that
    are too wide to include in a boundary. Without ``keys``, the ordering is global.

    An input that already has this ordering's ``_slice`` column keeps it, so several windows can
    share a shuffle.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        then_by: Sequence[str] = (),
    ):
        self._order_by = [*order_by, *then_by]
        self._key = F.struct(*keys) if keys else F.lit(0)
        sort_key = F.struct(self._key.alias("key"), F.struct(*order_by).alias("order"))
        self._type = reference_df.select(sort_key).schema.toNullable()[0].dataType
        self._position = sort_key.cast(self._type)
        self._cuts = self._sample_cuts(reference_df.select(*keys, *order_by))
        self.n_slices = len(self._cuts) + 1
        self._window = Window.partitionBy("_slice", *keys).orderBy(*self._order_by)

    def running_sums(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add per-key cumulative sums of non-null ``values``, including the current row."""

        def sum_by_slice(rows: DataFrame) -> DataFrame:
            sums = [F.sum(f"_value.{name}").alias(name) for name in values]
            return rows.groupBy("_slice").agg(F.struct(*sums).alias("_end"))

        def accumulate_sums(slices: WindowSpec) -> Column:
            return F.struct(
                *[
                    F.sum(f"_end.{n}").over(_cumulative_window(slices)).alias(n)
                    for n in values
                ]
            )

        value = F.struct(*[column.alias(name) for name, column in values.items()])
        sums = {
            name: F.sum(column).over(_cumulative_window(self._window))
            + F.zeroifnull(f"_carry.{name}")
            for name, column in values.items()
        }
        return _tidy(
            self._with_carry(df, value, sum_by_slice, accumulate_sums).withColumns(
                sums
            ),
            df,
        )

    def latest(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Forward-fill: add the key's last non-null ``value`` at or before the current row."""

        def get_last_value(rows: DataFrame) -> DataFrame:
            last = F.max_by("_value", F.struct(*self._order_by))
            return (
                rows.filter("_value IS NOT NULL")
                .groupBy("_slice")
                .agg(last.alias("_end"))
            )

        carry_df = self._with_carry(df, value, get_last_value, _last_non_null_end)
        last_in_slice = F.last("_value", ignorenulls=True).over(
            _cumulative_window(self._window)
        )
        return _tidy(carry_df.withColumn(name, F.coalesce(last_in_slice, "_carry")), df)

    def previous(self, df: DataFrame, names: Sequence[str], value: Column) -> DataFrame:
        """Add ``value`` lagged by 1, 2, ... rows within each key, as the columns in ``names``."""
        max_lag = len(names)

        def get_last_values(rows: DataFrame) -> DataFrame:
            desc_window = Window.partitionBy("_slice").orderBy(
                *map(F.desc, self._order_by)
            )
            newest_first = F.sort_array(F.collect_list(F.struct("_back", "_value")))[
                "_value"
            ]
            slice_tails = (
                rows.withColumn("_back", F.row_number().over(desc_window))
                .filter(F.col("_back") <= max_lag)
                .groupBy(self._key.alias("_key"), "_slice")
                .agg(newest_first.alias("_end"))
            )
            # If a slice has too few rows for the key, take the rest from the preceding slices.
            lookback = (
                Window.partitionBy("_key")
                .orderBy(F.desc("_slice"))
                .rowsBetween(0, max_lag - 1)
            )
            merged_tail = F.slice(
                F.flatten(F.collect_list("_end").over(lookback)), 1, max_lag
            )
            return slice_tails.select("_slice", merged_tail.alias("_end"))

        row_number = F.row_number().over(self._window)
        lag_columns = {
            name: F.when(
                row_number > offset, F.lag("_value", offset).over(self._window)
            ).otherwise(F.get("_carry", offset - row_number))
            for offset, name in enumerate(names, start=1)
        }
        return _tidy(
            self._with_carry(
                df, value, get_last_values, _last_non_null_end
            ).withColumns(lag_columns),
            df,
        )

    def size_if_uncut(self) -> Column:
        """Return the key's row count, or null if a boundary falls in the key. Needs ``_slice``."""
        boundary_keys = self._constant(self._cuts)["key"]
        first_key = F.get(boundary_keys, F.col("_slice") - 1)
        last_key = F.get(boundary_keys, F.col("_slice"))
        is_boundary_key = self._key.eqNullSafe(first_key) | self._key.eqNullSafe(
            last_key
        )
        full_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.when(~is_boundary_key, F.count("*").over(full_window))

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice index ``_slice``: the number of boundaries at or before the row.

        This is an unrolled binary search that Spark can compile. Each step determines one bit of
        the index and embeds only the boundaries reachable at that step.
        """
        df = df.withColumns({"_position": self._position, "_bits": F.lit(0)})
        for bit in reversed(range(self.n_slices.bit_length())):
            candidates = self._constant(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            is_bit_set = (
                F.get(candidates, F.col("_bits")) <= F.col("_position")
            ).eqNullSafe(True)
            df = df.withColumn("_bits", 2 * F.col("_bits") + is_bit_set.cast("int"))
        # Without pinning, the optimiser would inline the steps, doubling the expression each time.
        return with_pinned(df, _slice=F.col("_bits")).drop("_position", "_bits")

    def _with_carry(
        self,
        df: DataFrame,
        value: Column,
        summarise: Callable[[DataFrame], DataFrame],
        combine: Callable[[WindowSpec], Column],
    ) -> DataFrame:
        """Add ``_value``, ``_slice`` and ``_carry``, the state from the key's preceding slices.

        ``summarise`` reduces the rows of each slice's last key to a single ``_end`` value.
        ``combine`` merges those values across the slices of a key.
        """
        sliced_df = df.withColumn("_value", value)
        if "_slice" not in df.columns:
            sliced_df = self.with_slice(sliced_df)
        if self.n_slices == 1:
            null_carry = F.lit(None).cast(summarise(sliced_df).schema["_end"].dataType)
            return sliced_df.withColumn("_carry", null_carry)

        boundary_keys = self._constant(self._cuts)["key"]
        summaries = summarise(
            sliced_df.filter(self._key == F.get(boundary_keys, F.col("_slice")))
        )
        carry_df = (
            df.sparkSession.range(0, 1, numPartitions=1)
            .select(F.posexplode(boundary_keys).alias("_slice", "_key"))
            .unionByName(summaries, allowMissingColumns=True)
            .groupBy((F.col("_slice") + 1).alias("_into"))
            .agg(
                *[
                    F.first(name, ignorenulls=True).alias(name)
                    for name in ("_key", "_end")
                ]
            )
            .withColumn("_carry", combine(Window.partitionBy("_key").orderBy("_into")))
            .drop("_end")
        )
        # Joining on the slice index alone keeps the broadcast hash table much smaller in each task.
        return (
            sliced_df.join(
                F.broadcast(carry_df), F.col("_slice") == F.col("_into"), "left"
            )
            .withColumn("_carry", F.when(self._key == F.col("_key"), F.col("_carry")))
            .drop("_into", "_key")
        )

    def _sample_cuts(self, df: DataFrame) -> list[str]:
        """Sample fewer than ``MAX_SLICES`` slice lower bounds, returned in sort order as JSON."""
        step = min(_SAMPLES_PER_SLICE, ROWS_PER_SLICE.of(df))
        row_hash = F.xxhash64(*df.columns)
        sample = (
            df.filter(row_hash <= step * (2**64 - 1) // ROWS_PER_SLICE.of(df) - 2**63)
            .distinct()
            .coalesce(_DOWNSAMPLING_TASKS)
            .orderBy(row_hash)
            .limit(MAX_SLICES * step)
        )
        # Sort the boundaries after a JSON round trip, in case serialisation alters a value.
        round_tripped = F.from_json(
            F.to_json(self._position, _MICROSECOND_TIMESTAMP_OPTIONS),
            self._type,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        sorted_sample = F.sort_array(F.collect_list(round_tripped))
        boundaries = F.filter(sorted_sample, lambda _, i: (i > 0) & (i % step == 0))
        return sample.agg(
            F.transform(
                boundaries,
                lambda boundary: F.to_json(boundary, _MICROSECOND_TIMESTAMP_OPTIONS),
            )
        ).first()[0]

    def _constant(self, boundaries: list[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(self._type),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )


def _last_non_null_end(slices: WindowSpec) -> Column:
    return F.last("_end", ignorenulls=True).over(_cumulative_window(slices))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _tidy(df: DataFrame, input_df: DataFrame) -> DataFrame:
    df = df.drop("_value", "_carry")
    return df if "_slice" in input_df.columns else df.drop("_slice")
