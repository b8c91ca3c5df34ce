"""Merge-on-read logic for the user table.

The table is bucketed by account ID. To avoid rewriting buckets on every micro-batch, the stream
appends a row for each edited account to ``PENDING_BUCKET``, and readers merge those rows in.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.versioned import VersionedTable

USERS_TABLE = "users"
PENDING_BUCKET = "-1"

# The columns that an edit updates.
EDITED_COLUMNS = ("username", "email", "is_staff", "is_active")

_EDIT_FIELDS = ("last_edited_at", "last_edit_id", "deleted", *EDITED_COLUMNS)


def read_users(table: VersionedTable) -> DataFrame:
    """Return one row per account, with pending edits applied."""
    df = table.read()
    if PENDING_BUCKET not in table.partitions:
        return df
    edited_ids = table.read([PENDING_BUCKET]).select("account_id").distinct()
    merged_df = with_bucket(
        merge_account_rows(df.join(edited_ids, "account_id", "left_semi")),
        table.notes["n_buckets"],
    )
    return df.join(edited_ids, "account_id", "left_anti").unionByName(merged_df)


def merge_account_rows(df: DataFrame) -> DataFrame:
    """Merge each account's rows into one. Row order and duplicates do not affect the result.

    The latest edit wins; nulls sort first inside a struct, so an edited row outranks an unedited
    one. An account created by the change feed gets the earliest ``date_joined`` of its rows.
    """
    exported_date = F.min(F.when(~F.col("from_feed"), F.col("date_joined")))
    agg_exprs = {name: F.max(name) for name in df.columns if name != "account_id"}
    agg_exprs |= {name: F.max(F.struct(*_EDIT_FIELDS))[name] for name in _EDIT_FIELDS}
    agg_exprs["from_feed"] = F.bool_and("from_feed")
    agg_exprs["date_joined"] = F.when(
        agg_exprs["from_feed"], F.min("date_joined")
    ).otherwise(exported_date)
    return df.groupBy("account_id").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def with_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Set the ``bucket`` column by hashing ``account_id`` into ``n_buckets`` buckets."""
    return df.withColumn(
        "bucket", F.pmod(F.xxhash64("account_id"), F.lit(n_buckets)).cast("int")
    )
