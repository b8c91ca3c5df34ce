"""Reports on account activity, duplicate accounts and identity resolution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.defaults import LOGIN_LIFETIME
from footfall.functions.emails import normalize_email
from footfall.functions.times import day_of, epoch_micros
from footfall.operators.asof import attach_login, get_successful_logins
from footfall.operators.copies import deduplicate_requests
from footfall.operators.graphs import connected_components
from footfall.operators.joins import lookup_join
from footfall.operators.sessions import filter_trackable_requests
from footfall.sources.scratch import checkpoint


def summarize_account_activity(
    requests: DataFrame,
    logins: DataFrame,
    accounts: DataFrame,
    login_ttl: timedelta = LOGIN_LIFETIME,
) -> DataFrame:
    """Summarize authenticated requests per account, including accounts with no activity."""
    deduplicated = deduplicate_requests(
        filter_trackable_requests(requests), "client_id", "ts"
    )
    activity = (
        attach_login(deduplicated, get_successful_logins(logins), ttl=login_ttl)
        .dropna(subset="account_id")
        .groupBy("account_id", "client_id", day_of(F.col("ts")).alias("day"))
        .agg(F.count("*").alias("n_requests"), F.max("ts").alias("last_seen"))
        .groupBy("account_id")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.count_distinct("client_id").alias("n_clients"),
            F.count_distinct("day").alias("n_days"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return accounts.select("account_id").join(activity, "account_id", "left").fillna(0)


def find_duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts that share a normalized email, each with the ID of the account to keep.

    Survivorship prefers active accounts, then the most recent login, then the lowest account ID.
    """
    normalized = accounts.withColumn("address", normalize_email(F.col("email"))).dropna(
        subset="address"
    )
    survivor_sort_key = F.struct(
        (~F.col("is_active")).alias("inactive"),
        F.col("last_login").isNull().alias("never_signed_in"),
        (-epoch_micros(F.col("last_login"))).alias("time_away"),
        "account_id",
    )
    duplicates = (
        normalized.groupBy("address")
        .agg(
            F.count("*").alias("n_accounts"),
            F.min(survivor_sort_key)["account_id"].alias("keeper_id"),
        )
        .filter("n_accounts > 1")
    )
    return lookup_join(
        normalized.select("account_id", "address"), duplicates, "address", "inner"
    )


def identity_groups(logins: DataFrame) -> DataFrame:
    """Group accounts into connected components, linked transitively by shared clients.

    The group ID is the lowest account ID in the group. Each client's accounts are connected to its
    lowest account ID in a star rather than pairwise, so a client with n accounts adds n edges.
    """
    valid_logins = logins.filter(
        "succeeded AND client_id IS NOT NULL AND account_id IS NOT NULL"
    )
    client_accounts = checkpoint(
        valid_logins.select("client_id", "account_id").distinct()
    )
    anchors = client_accounts.groupBy("client_id").agg(
        F.min("account_id").alias("anchor")
    )
    edges = lookup_join(client_accounts, anchors, "client_id", "inner").select(
        "account_id", "anchor"
    )
    components = connected_components(edges.toDF("src", "dst")).toDF(
        "account_id", "component"
    )

    members = checkpoint(
        edges.groupBy("account_id")
        .agg(F.count_if(F.col("account_id") == F.col("anchor")).alias("n_anchored"))
        .join(components, "account_id", "left")
        .withColumn("component", F.coalesce("component", "account_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        F.count("*").alias("n_accounts"),
        F.sum("n_anchored").alias("n_clients"),
    )
    members = members.select("account_id", "component")
    return lookup_join(members, groups, "component", "inner").drop("component")
