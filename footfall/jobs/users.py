"""The persisted user table and the jobs that update it.

The table is bucketed by account. Batch jobs rewrite only the buckets that contain changed rows;
streaming jobs append their edits and compact them periodically. In addition to the ``accounts``
columns, the table stores metadata that makes the jobs idempotent:

- ``last_edit_id`` and ``last_edited_at``: the latest edit seen, used to ignore stale edits;
- ``deleted``: a tombstone flag, so that a late-arriving change can't restore a deleted account;
- ``from_feed``: whether the change feed created the account;
- ``post_id``: the form post that registered the account, if any.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.emails import normalize_email, is_valid_email
from footfall.operators import policy
from footfall.operators.forms import with_email_address, with_password
from footfall.operators.joins import lookup_join
from footfall.operators.keys import assign_ids
from footfall.sources import VersionedTable
from footfall.sources.scratch import cached
from footfall.sources.user_rows import (
    EDITED_COLUMNS,
    PENDING_BUCKET,
    USERS_TABLE,
    with_bucket,
    merge_account_rows,
    read_users,
)

_ACCOUNTS_PER_BUCKET = 2_000_000

# Compact pending edits once they exceed this fraction of the table's bytes, which amortises the
# cost of the rewrite over a proportional volume of edits.
_MAX_PENDING_SHARE = 0.2


class UserTable:
    """The ``users`` table in an output folder."""

    def __init__(self, spark: SparkSession, output_folder: str):
        self.table = VersionedTable(spark, f"{output_folder}/{USERS_TABLE}", "bucket")

    @classmethod
    def start_from(
        cls, accounts: DataFrame, output_folder: str, n_buckets: int | None = None
    ) -> "UserTable":
        """Return the user table, initialising it from the ``accounts`` export if it is missing."""
        users = cls(accounts.sparkSession, output_folder)
        if not users.table.exists:
            n_buckets = n_buckets or accounts.count() // _ACCOUNTS_PER_BUCKET + 1
            rows = _add_default_edit_columns(
                accounts.withColumn("post_id", F.lit(None).cast("long"))
            )
            users.table.replace(with_bucket(rows, n_buckets), {"n_buckets": n_buckets})
        return users

    def accounts(self) -> DataFrame:
        """Return non-deleted accounts with an ``origin``: ``kept``, ``updated`` or ``inserted``."""
        origin = (
            F.when(F.col("from_feed"), "inserted")
            .when(F.col("last_edit_id").isNotNull(), "updated")
            .otherwise("kept")
        )
        return read_users(self.table).filter("NOT deleted").withColumn("origin", origin)

    def merge_edits(self, edits: DataFrame) -> None:
        """Upsert a batch of the change feed. Batches may arrive out of order or be replayed.

        The latest edit per account, by ``edited_at`` and ``edit_id``, wins. For an account created
        by the feed, ``date_joined`` is the time of its earliest non-delete edit.
        """
        self.fold_pending()
        bucket_rows = self.table.read(self.table.partitions_of(self._bucketed(edits)))
        incoming = self._bucketed(self._as_rows(edits))
        existing = bucket_rows.join(incoming, "account_id", "left_semi")
        changed = merge_account_rows(existing.unionByName(incoming)).subtract(existing)
        self.table.upsert(changed, ["account_id"])

    def append_edits(self, edits: DataFrame) -> None:
        """Like :meth:`merge_edits`, but the cost usually scales with the batch, not the table."""
        self.table.append(
            self._as_rows(edits).withColumn("bucket", F.lit(int(PENDING_BUCKET)))
        )
        if self.table.size([PENDING_BUCKET]) > _MAX_PENDING_SHARE * self.table.size(
            self.table.partitions
        ):
            self.fold_pending()

    def fold_pending(self) -> None:
        """Compact any pending edits by rewriting the table with them merged in."""
        if PENDING_BUCKET in self.table.partitions:
            self.table.replace(read_users(self.table))

    def update_last_login(self, logins: DataFrame) -> DataFrame:
        """Advance each account's ``last_login`` to its latest successful login, never decreasing it.

        Returns ``account_id``, ``last_login`` and ``changed`` for every account.
        """
        self.fold_pending()
        latest_logins = (
            logins.filter("succeeded")
            .groupBy("account_id")
            .agg(F.max("ts").alias("latest"))
        )
        last_login = F.greatest("last_login", "latest")
        is_changed = ~last_login.eqNullSafe(F.col("last_login"))
        updated = (
            self.accounts()
            .join(latest_logins, "account_id", "left")
            .withColumns({"last_login": last_login, "changed": is_changed})
        )
        changed_rows = updated.filter("changed").drop("origin", "latest", "changed")
        self.table.upsert(changed_rows, ["account_id"])
        return updated.select("account_id", "last_login", "changed")

    def register(self, form_posts: DataFrame, common_values: DataFrame) -> None:
        """Insert an account per row of :func:`find_sign_ups`, with ids above the current maximum."""
        existing = read_users(self.table)
        (max_id,) = existing.agg(F.max("account_id")).first()
        with cached(find_sign_ups(form_posts, existing, common_values)) as sign_ups:
            with_ids = assign_ids(
                sign_ups, ["date_joined", "post_id"], start=(max_id or 0) + 1
            )
            accounts = with_ids.select(
                F.col("id").alias("account_id"),
                F.col("address").alias("username"),
                F.lit("").alias("first_name"),
                F.lit("").alias("last_name"),
                F.col("address").alias("email"),
                F.lit(False).alias("is_staff"),
                F.lit(True).alias("is_active"),
                "date_joined",
                F.lit(None).cast("timestamp_ntz").alias("last_login"),
                "post_id",
            )
            self.table.append(self._bucketed(_add_default_edit_columns(accounts)))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        if not self.table.exists:
            raise FileNotFoundError(f"there is no user table at {self.table.path}")
        return with_bucket(df, self.table.notes["n_buckets"])

    def _as_rows(self, edits: DataFrame) -> DataFrame:
        """Convert edits to one user row per account, as if the edits had created the account."""
        is_delete = F.col("op") == "delete"
        rows = edits.select(
            "account_id",
            F.col("edited_at").alias("last_edited_at"),
            F.col("edit_id").alias("last_edit_id"),
            is_delete.alias("deleted"),
            *[F.when(~is_delete, F.col(name)).alias(name) for name in EDITED_COLUMNS],
            F.when(~is_delete, F.col("edited_at")).alias("date_joined"),
            F.lit(True).alias("from_feed"),
        )
        return merge_account_rows(rows).unionByName(
            self.table.read([]), allowMissingColumns=True
        )


def find_sign_ups(
    form_posts: DataFrame, accounts: DataFrame, common_values: DataFrame
) -> DataFrame:
    """Return ``address``, ``date_joined`` and ``post_id`` of each new address's first valid post.

    A post is valid if it has a timestamp, a valid address and a password that passes the policy.
    """
    existing_addresses = (
        accounts.select(normalize_email(F.col("email")).alias("address"))
        .dropna()
        .distinct()
    )
    posts = with_email_address(form_posts.filter("ts IS NOT NULL"))
    is_weak_password = F.expr("too_short OR all_digits OR is_common OR too_similar")
    is_valid = is_valid_email(F.col("address")) & ~is_weak_password
    first_valid_post = F.min(
        F.when(is_valid, F.struct(F.col("ts").alias("date_joined"), "post_id"))
    )
    return (
        lookup_join(posts, existing_addresses, "address", "left_anti")
        .transform(with_password)
        .transform(policy.flag_too_short, "password")
        .transform(policy.flag_all_digits, "password")
        .transform(policy.flag_common, "password", common_values)
        .transform(policy.flag_similar, "password", ["address"])
        .groupBy("address")
        .agg(first_valid_post.alias("first"))
        .dropna(subset="first")
        .select("address", "first.*")
    )


def _add_default_edit_columns(accounts: DataFrame) -> DataFrame:
    return accounts.withColumns(
        {
            "last_edit_id": F.lit(None).cast("long"),
            "last_edited_at": F.lit(None).cast("timestamp_ntz"),
            "deleted": F.lit(False),
            "from_feed": F.lit(False),
        }
    )
