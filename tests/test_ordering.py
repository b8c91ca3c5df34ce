"""Compare range-partitioned window operations with Spark's native window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators.ordering import MAX_SLICES, RangePartitionedOrder
from footfall.session import session_settings
from footfall.tuning import ROWS_PER_SLICE
from tests.support import at, make_df, rows


@pytest.fixture(scope="module")
def events(spark):
    rng = Random(3)
    keys = ["hot"] * 6 + [None, None, "", 'q"\\', "ậ"]
    times = [None, at(), at(), at(microseconds=1), at(days=-30_000)]
    values = [None] * 12 + [1, -2, 5]
    records = [
        (rng.choice(keys), rng.choice(times), n, rng.choice(values)) for n in range(400)
    ]
    return make_df(spark, "key string, ts timestamp_ntz, n bigint, value int", records)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("rows_per_slice", "subset"), [(1, "n < 100"), (25, "true"), (10**6, "true")]
)
def test_matches_native_window_for_any_slice_bounds(
    spark, events, keys, rows_per_slice, subset
):
    with session_settings(spark, {ROWS_PER_SLICE.name: rows_per_slice}):
        order = RangePartitionedOrder(events, keys, ["ts", "n"])
    df, value = events.filter(subset), F.col("value")
    window = Window.partitionBy(*keys).orderBy("ts", "n")

    sums = df.select("*", F.row_number().over(window), F.sum("n").over(window))
    assert rows(order.running_sums(df, place=F.lit(1), total=F.col("n"))) == rows(sums)
    latest = df.select("*", F.last(value, ignorenulls=True).over(window))
    assert rows(order.latest(df, "latest", value)) == rows(latest)
    lags = df.select("*", *[F.lag("n", offset).over(window) for offset in (1, 2, 3)])
    assert rows(order.previous(df, ["a", "b", "c"], F.col("n"))) == rows(lags)


def test_skewed_key_with_tied_timestamps_is_split_across_slices(spark):
    df = spark.range(90_000).selectExpr("if(id < 30000, 0, id) AS key", "0 AS ts", "id")
    with session_settings(spark, {ROWS_PER_SLICE.name: 1_000}):
        order = RangePartitionedOrder(df, ["key"], ["ts", "id"])
    sizes = [
        size for _, size in order.with_slice(df).groupBy("_slice").count().collect()
    ]
    assert max(sizes) < 2_500


def test_query_planning_succeeds_at_max_slices(spark):
    df = spark.range(2 * MAX_SLICES)
    with session_settings(spark, {ROWS_PER_SLICE.name: 1}):
        order = RangePartitionedOrder(df, [], ["id"])
    assert order.n_slices == MAX_SLICES
    assert (
        order.running_sums(df, place=F.lit(1)).filter("place = id + 1").count()
        == 2 * MAX_SLICES
    )
