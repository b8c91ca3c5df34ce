"""A blocked Bloom filter stored as a DataFrame, so it can be built and probed in parallel.

Each value sets a few bits in a single 64-bit block. Each row holds one block, using 12 bytes for
four values on average, which gives a false positive rate of about 1 in 250.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join

_WORDS_PER_BLOCK = 4
_BITS_PER_WORD = 6


def build_bloom_filter(
    df: DataFrame, col: str, max_blocks: int | None = None
) -> DataFrame:
    """Build a filter, as ``block`` and ``bits`` rows, from a column of distinct non-null values.

    Capping the size with ``max_blocks`` raises the false positive rate but never causes false
    negatives.
    """
    n_blocks = df.count() // _WORDS_PER_BLOCK + 1
    if max_blocks:
        n_blocks = min(n_blocks, max_blocks)
    value = F.col(col)
    bitmasks = df.select(
        _block(value, n_blocks).alias("block"), _bits(value).alias("bits")
    )
    # Always store the last block, even if empty, because probing derives the block count from it.
    last_block = df.sparkSession.range(n_blocks - 1, n_blocks, numPartitions=1)
    bitmasks = bitmasks.union(last_block.select(F.col("id").cast("int"), F.lit(0)))
    return bitmasks.groupBy("block").agg(F.bit_or("bits").alias("bits"))


def flag_maybe_listed(df: DataFrame, col: str, bloom: DataFrame) -> DataFrame:
    """Add ``maybe_listed``: true for filter members and false positives, null for null input."""
    (last_block,) = bloom.agg(F.max("block")).first()
    value = F.col(col)
    probes = df.withColumns(
        {"_block": _block(value, last_block + 1), "_wanted": _bits(value)}
    )
    probes = lookup_join(
        probes, bloom.select("block", "bits").toDF("_block", "_bits"), "_block"
    )
    all_bits_set = (
        F.col("_bits").bitwiseAND(F.col("_wanted")).eqNullSafe(F.col("_wanted"))
    )
    flagged = probes.withColumn("maybe_listed", F.when(value.isNotNull(), all_bits_set))
    return flagged.drop("_block", "_wanted", "_bits")


def _block(value: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), value), F.lit(n_blocks)).cast("int")


def _bits(value: Column) -> Column:
    digest = F.xxhash64(F.lit("bits"), value)
    offsets = [
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_WORD)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
