"""Frequent subsequence mining over sequences of strings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.sources.scratch import materialize
from footfall.tuning import ROWS_PER_SLICE

# Sequences up to this length aren't worth compressing.
_SHORT = 48
_MAX_PIECES = 4_096


def compress_sequence(items: Column, max_length: int) -> Column:
    """Drop redundant ``items``, preserving the set of subsequences of up to ``max_length`` items.

    A subsequence can always be matched greedily by jumping to the next occurrence of each item, so
    only positions reachable within ``max_length`` jumps are needed. Their count is bounded in terms
    of the number of distinct items (Fleischer and Kufleitner, "Testing Simon's congruence", 2018).
    """

    def update_state(state: Column, item: Column) -> Column:
        # The map holds the minimum number of jumps to the next occurrence of each item seen so far.
        jumps = F.coalesce(F.try_element_at(state["jumps"], item), F.lit(1))
        other_jumps = F.map_filter(state["jumps"], lambda other, _: other != item)
        updated_jumps = F.transform_values(
            other_jumps, lambda _, n: F.least(n, jumps + 1)
        )
        next_state = F.struct(
            F.array_append(state["kept"], item).alias("kept"),
            F.map_concat(updated_jumps, F.create_map(item, jumps + 1)).alias("jumps"),
        )
        return F.when(jumps > max_length, state).otherwise(next_state)

    empty_state = F.struct(F.array(), F.create_map())
    initial_state = empty_state.cast(
        "struct<kept: array<string>, jumps: map<string, int>>"
    )
    return F.when(
        F.size(items) > _SHORT, F.aggregate(items, initial_state, update_state)["kept"]
    ).otherwise(items)


def collect_sequences(
    steps: DataFrame, keys: Sequence[str], partition_col: str, max_length: int
) -> DataFrame:
    """Collect ``item`` values per ``keys``, ordered by ``step``, into a compressed ``items`` array.

    ``step`` is a non-negative integer. Chunks of steps are compressed independently with
    :func:`compress_sequence` and merged in a tree aggregation with bounded fan-in, so sequences of
    any length are handled without truncation.

    The first chunks are built within each value of ``partition_col``, so input partitioned by that
    column isn't shuffled. ``max_step`` is an upper bound on ``step`` for a sequence contained in
    one partition, and null otherwise. If it shows that a sequence fits in a single chunk, that
    sequence isn't shuffled at all.
    """
    fan_in = max(2, min(ROWS_PER_SLICE.of(steps), _MAX_PIECES))
    merged_items = F.flatten(
        F.sort_array(F.collect_list(F.struct("step", "items")))["items"]
    )

    def merge_chunks(chunks: DataFrame, width: int, *group_cols: str) -> DataFrame:
        return (
            chunks.groupBy(*group_cols, *keys, F.expr(f"step div {width}"))
            .agg(F.min("step").alias("step"), merged_items.alias("items"))
            .select(
                *group_cols,
                *keys,
                "step",
                compress_sequence(F.col("items"), max_length).alias("items"),
            )
        )

    is_single_chunk = (F.col("max_step") < fan_in).eqNullSafe(True)
    singletons = steps.withColumns(
        {"items": F.array("item"), "_whole": is_single_chunk}
    )
    initial_chunks = materialize(
        merge_chunks(singletons, fan_in, partition_col, "_whole")
    )
    last_step = initial_chunks.agg(F.max("step")).first()[0] or 0
    width = fan_in**2
    chunks = merge_chunks(initial_chunks.filter("NOT _whole"), width)
    while width <= last_step:
        width *= fan_in
        chunks = merge_chunks(chunks, width)
    return (
        initial_chunks.filter("_whole")
        .select(*keys, "items")
        .union(chunks.drop("step"))
    )


def mine_frequent_subsequences(
    sequences: DataFrame, min_support: int, max_length: int
) -> DataFrame:
    """Return each ``pattern`` of up to ``max_length`` items with ``support >= min_support``.

    ``sequences`` has ``items`` and a ``weight``. The weight counts once towards each pattern that
    occurs in the items in order, contiguously or not. This is PrefixSpan (Pei et al., 2001), run
    level by level: a frequent pattern is extended by the items that follow its first occurrence.

    A sequence has one such suffix for every frequent pattern it contains, so the projected database
    is much larger than the input. Each level therefore recomputes the suffixes, keyed by pattern
    id, in the tasks that read the sequences. As long as the materialised patterns are small enough
    for Spark to broadcast, only counts are shuffled.
    """
    if max_length < 1:
        raise ValueError("a pattern has at least one item")
    extended_pattern = F.array_append("pattern", F.col("item"))
    suffix = F.slice(
        "items", F.array_position("items", F.col("item")) + 1, F.size("items")
    )
    empty_pattern_sql = (
        "SELECT 0L AS prefix_id, CAST(array() AS array<string>) AS pattern"
    )
    prefixes = sequences.sparkSession.sql(empty_pattern_sql)
    projected = materialize(sequences.selectExpr("0L AS prefix_id", "items", "weight"))
    patterns_by_length = []
    while True:
        counts = (
            projected.withColumn("item", F.explode(F.array_distinct("items")))
            .groupBy("prefix_id", "item")
            .agg(F.sum("weight").alias("support"))
            .filter(F.col("support") >= min_support)
        )
        frequent = materialize(
            lookup_join(counts, prefixes, "prefix_id", "inner")
            .withColumn("pattern", extended_pattern)
            .withColumn("id", F.monotonically_increasing_id())
        )
        patterns_by_length.append(frequent.select("pattern", "support"))
        if len(patterns_by_length) == max_length:
            return reduce(DataFrame.union, patterns_by_length)
        prefixes = frequent.select(F.col("id").alias("prefix_id"), "pattern")
        projected = (
            projected.join(frequent.select("prefix_id", "item", "id"), "prefix_id")
            .filter(F.array_contains("items", F.col("item")))
            .select(F.col("id").alias("prefix_id"), suffix.alias("items"), "weight")
        )
