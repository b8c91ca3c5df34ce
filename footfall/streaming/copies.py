"""Skew-resistant deduplication of watermarked streams.

``dropDuplicates`` shuffles all duplicates of a row to a single task, so a collector that keeps
resending a row would stall the stream. Using an aggregation combines the duplicates within each
task before the shuffle. The watermark evicts its state in the same way.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_on_watermark(df: DataFrame) -> DataFrame:
    """Emit each distinct row once the watermark reaches it. Use with append mode."""
    return df.groupBy(*df.columns).count().drop("count")


def deduplicate_on_arrival(df: DataFrame, *key: str) -> DataFrame:
    """Emit one row per ``key``, in the first batch that contains it. Use with update mode."""
    # In a streaming query this is the batch timestamp, which is stable across replays.
    timestamped_df = df.withColumn("_batch", F.current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    value_aggs = [F.min(name).alias(name) for name in df.columns if name not in key]
    return (
        timestamped_df.groupBy(*key)
        .agg(is_new, *value_aggs)
        .filter("_is_new")
        .drop("_is_new")
    )
