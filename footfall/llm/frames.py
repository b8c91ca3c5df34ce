"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast threshold for tables with a few numeric columns (tens of megabytes at this size).
MAX_BROADCAST_ROWS = 1_000_000


def quoted_col(name: str) -> Column:
    """Return the column ``name``, backtick-quoted to allow special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [quoted_col(name) for name in df.columns if name.lower() not in excluded]


def join_lookup(df: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Left join ``table`` by matching ``key`` to its first column, which must be unique.

    The remaining lookup columns overwrite columns of the same name and are null for unmatched rows.
    The join is null-safe and structured so that adaptive query execution can split skewed keys.
    """
    temp_key = "_" * max(map(len, [*df.columns, *table.columns])) + "key"
    value_cols = table.columns[1:]
    left = df.select(*columns_except(df, value_cols), key.alias(temp_key))
    right = table.toDF(f"{temp_key}2", *value_cols)
    condition = F.col(temp_key).eqNullSafe(F.col(f"{temp_key}2"))
    return left.join(right, condition, "left").drop(temp_key, f"{temp_key}2")


def broadcast_if_small(table: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``MAX_BROADCAST_ROWS`` rows.

    This avoids shuffling the texts on the other side of the join. For a table with array columns,
    pass the total number of elements as ``n_rows``.
    """
    n_rows = table.count() if n_rows is None else n_rows
    return F.broadcast(table) if n_rows <= MAX_BROADCAST_ROWS else table


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def hash_uniform(*values: Column, seed: int | Column = 0) -> Column:
    """Hash ``values`` and ``seed`` to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(2**53)


def bottom_k_sample(df: DataFrame, sample_key: Column, n_rows: int) -> DataFrame:
    """Return one row for each of the ``n_rows`` smallest distinct values of ``sample_key``.

    The sample is bounded and deterministic. The threshold is computed from the keys alone, so wide
    rows never pass through a single task.
    """
    smallest_keys = (
        df.select(sample_key.alias("draw")).distinct().orderBy("draw").limit(n_rows)
    )
    threshold = smallest_keys.agg(F.max("draw")).first()[0]
    sampled = df.filter(sample_key <= F.lit(threshold)).select(
        sample_key.alias("draw"), F.struct("*").alias("row")
    )
    return sampled.groupBy("draw").agg(F.min("row").alias("row")).select("row.*")
