"""Maintain replicas of the site's tables with the data of deleted accounts erased.

The job first records the rows to erase, then applies that erasure record to every replica. Recorded
rows are filtered out before the write, so they never reach a file, even if a run is interrupted.
The record is append-only: an erased row stays excluded even if a later export lacks the login that
linked it to the account.

Exports may be full or incremental, since each is evaluated together with the replicas. However,
erased logins and posts are not retained, so a row linked to an account only through one of them
must arrive in the same export. Exports should overlap by the login lifetime.

If an account is deleted after an earlier run stored its rows, they are removed from the tables
immediately. The job never deletes files from earlier runs, so it lists those that still contain
erased rows in ``erasure_leftovers`` for the storage owner to delete.
"""

import logging
from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.defaults import LOGIN_LIFETIME
from footfall.operators.asof import attach_login, get_successful_logins
from footfall.operators.copies import deduplicate_requests
from footfall.operators.joins import lookup_join
from footfall.sources import VersionedTable
from footfall.sources.schemas import LINKED_TABLE_KEYS
from footfall.sources.scratch import materialize

ERASURE_RECORD_TABLE = "erasure_record"
LEFTOVERS_TABLE = "erasure_leftovers"

log = logging.getLogger(__name__)


def find_rows_to_erase(
    tables: Mapping[str, DataFrame],
    lifetime: timedelta = LOGIN_LIFETIME,
    stored_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return ``table_name`` and ``row_id`` for rows of accounts whose latest edit is a delete.

    This covers the account, its non-delete edits, its login attempts, their posts, the requests of
    those posts, and the requests made while it was logged in. ``account_id`` is the smallest
    account id linked to the row, and ``n_rows`` counts the row including its duplicates.

    ``stored_tables`` holds the rows retained from earlier exports, for any subset of the tables.
    They are evaluated too, and are not double-counted if they also appear in ``tables``.
    """
    tables = {
        name: _union_with_stored(df, (stored_tables or {}).get(name))
        for name, df in tables.items()
    }
    edits = tables["account_edits"]
    last_op = F.max_by("op", F.struct("edited_at", "edit_id")).alias("op")
    deleted_accounts = edits.groupBy("account_id").agg(last_op).filter("op = 'delete'")
    account_owners = materialize(
        deleted_accounts.selectExpr("account_id", "account_id AS owner")
    )

    logins = materialize(
        _match_rows_to_owners(tables["logins"], account_owners, "account_id")
    )
    posts = materialize(
        _match_rows_to_owners(tables["form_posts"], logins, "post_id").drop("body")
    )
    signed_in_requests = _find_signed_in_requests(
        tables["requests"], tables["logins"], logins, lifetime
    )
    request_owners = posts.select("request_id", "owner").union(
        signed_in_requests.select("request_id", "owner")
    )
    rows_to_erase = {
        "accounts": _match_rows_to_owners(
            tables["accounts"], account_owners, "account_id"
        ),
        "account_edits": _match_rows_to_owners(
            edits.filter("op <> 'delete'"), account_owners, "account_id"
        ),
        "logins": logins,
        "form_posts": posts,
        "requests": _match_rows_to_owners(
            tables["requests"], request_owners, "request_id"
        ),
    }
    n_rows = F.greatest(F.count_if("is_stored"), F.count_if(~F.col("is_stored")))
    row_counts = [
        df.select(F.lit(name), LINKED_TABLE_KEYS[name], "owner", "is_stored")
        .toDF("table_name", "row_id", "account_id", "is_stored")
        .groupBy("table_name", "row_id", "account_id")
        .agg(n_rows.alias("n_rows"))
        for name, df in rows_to_erase.items()
    ]
    return reduce(DataFrame.union, row_counts)


def erase_accounts(
    tables: Mapping[str, DataFrame],
    output_folder: str,
    lifetime: timedelta = LOGIN_LIFETIME,
) -> DataFrame:
    """Update the replicas of ``tables``, excluding erased rows, and return the erasure record.

    Every step is idempotent, so a rerun or a retry after a failure produces the same tables.
    """
    spark = tables["accounts"].sparkSession
    replicas = {
        name: VersionedTable(spark, f"{output_folder}/{name}")
        for name in LINKED_TABLE_KEYS
    }
    stored_tables = {
        name: replica.read() for name, replica in replicas.items() if replica.exists
    }
    erasure_record = VersionedTable(spark, f"{output_folder}/{ERASURE_RECORD_TABLE}")
    erasure_record.append_new(
        find_rows_to_erase(tables, lifetime, stored_tables), ["row_id", "table_name"]
    )

    leftover_files = []
    for name, id_col in LINKED_TABLE_KEYS.items():
        table_erasures = erasure_record.read().filter(F.col("table_name") == name)
        erased_ids = table_erasures.select(F.col("row_id").alias(id_col))
        replica = replicas[name]
        if (
            replica.exists
            and not lookup_join(
                replica.read(), erased_ids, id_col, "left_semi"
            ).isEmpty()
        ):
            replica.replace(
                lookup_join(replica.read(), erased_ids, id_col, "left_anti")
            )
        replica.append_new(
            lookup_join(tables[name], erased_ids, id_col, "left_anti"), [id_col]
        )
        leftover_files.append(
            _find_files_with_ids(replica, erased_ids).select(
                F.lit(name).alias("table_name"), "*"
            )
        )

    leftovers_table = VersionedTable(spark, f"{output_folder}/{LEFTOVERS_TABLE}")
    leftovers_table.replace(reduce(DataFrame.union, leftover_files))
    if n_files := leftovers_table.read().count():
        log.warning(
            "%d files of earlier runs hold erased rows; see %s",
            n_files,
            leftovers_table.path,
        )
    return erasure_record.read()


def _union_with_stored(df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
    df = df.withColumn("is_stored", F.lit(False))
    return (
        df
        if stored_df is None
        else df.unionByName(stored_df.withColumn("is_stored", F.lit(True)))
    )


def _match_rows_to_owners(df: DataFrame, owners: DataFrame, join_key: str) -> DataFrame:
    """Inner join ``df`` to ``owners`` on ``join_key``, adding the smallest ``owner`` per key."""
    min_owners = (
        owners.dropna(subset=join_key)
        .groupBy(join_key)
        .agg(F.min("owner").alias("owner"))
    )
    return lookup_join(df, min_owners, join_key, "inner")


def _find_signed_in_requests(
    requests: DataFrame,
    logins: DataFrame,
    erased_logins: DataFrame,
    lifetime: timedelta,
) -> DataFrame:
    """Return the requests made while an erased account was logged in.

    The as-of join only sorts the rows of clients on which an erased account logged in.
    """
    clients = get_successful_logins(erased_logins).select("client_id").distinct()
    client_requests, client_logins = (
        lookup_join(df, clients, "client_id", "left_semi")
        for df in (requests, get_successful_logins(logins))
    )
    client_requests = materialize(
        deduplicate_requests(client_requests, "client_id", "ts")
    )
    requests_with_login = attach_login(
        client_requests, materialize(client_logins), ttl=lifetime
    )
    return _match_rows_to_owners(requests_with_login, erased_logins, "login_id")


def _find_files_with_ids(table: VersionedTable, erased_ids: DataFrame) -> DataFrame:
    """Return each ``file`` containing an erased id, in any version of ``table``, published or not."""
    (id_col,) = erased_ids.columns
    reader = table.spark.read.schema(erased_ids.schema).option(
        "recursiveFileLookup", True
    )
    stored_ids = reader.parquet(table.path).selectExpr(
        id_col, "_metadata.file_path AS file"
    )
    matches = lookup_join(stored_ids, erased_ids, id_col, "left_semi")
    return matches.groupBy("file").agg(F.count("*").alias("n_rows"))
