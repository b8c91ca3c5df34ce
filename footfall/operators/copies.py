"""Remove the exact duplicates that at-least-once delivery leaves in a log.

Rows with the same id are identical, so a job only has to deduplicate on the columns it needs.
This keeps the shuffled rows small, and partial aggregation removes duplicates map-side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.bloom import build_bloom_filter, flag_maybe_listed
from footfall.operators.joins import lookup_join
from footfall.sources.scratch import cached, materialize

# Keeps the Bloom filter small enough to broadcast, regardless of the number of duplicate ids.
_MAX_FILTER_BLOCKS = 500_000


def deduplicate_requests(requests: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``request_id`` and ``columns``, with one row per request."""
    return requests.select("request_id", *columns).distinct()


def deduplicate_posts(posts: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``post_id`` and ``columns``, with one row per post."""
    return posts.select("post_id", *columns).distinct()


def count_deliveries(rows: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on all columns and add each row's occurrence count as ``n_deliveries``.

    Only rows whose id is null or matches a Bloom filter of the duplicate ids are grouped by all
    columns. The rest are unique and skip the shuffle, so false positives affect the cost but never
    the result. ``rows`` is scanned three times, so pass a materialised table.
    """
    ids = rows.select(F.col(id_col).alias("id")).dropna()
    with cached(ids.groupBy("id").count().filter("count > 1")) as duplicate_ids:
        bloom = materialize(build_bloom_filter(duplicate_ids, "id", _MAX_FILTER_BLOCKS))
    flagged = flag_maybe_listed(rows, id_col, F.broadcast(bloom))
    is_unique = F.col("maybe_listed").eqNullSafe(False)
    deduplicated = (
        flagged.filter(~is_unique)
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("n_deliveries"))
    )
    return deduplicated.union(flagged.filter(is_unique).select(*rows.columns, F.lit(1)))


def get_requests_for_posts(
    posts: DataFrame, requests: DataFrame, *columns: str
) -> DataFrame:
    """Return ``request_id`` and ``columns``, with one row per request referenced by ``posts``."""
    request_ids = posts.select("request_id").distinct()
    return deduplicate_requests(
        lookup_join(requests, request_ids, "request_id", "left_semi"), *columns
    )
