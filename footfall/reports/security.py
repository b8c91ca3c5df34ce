"""Security reports: unauthorised admin access, credential attacks and leaks, and request floods."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.defaults import ADMIN_URL, LOGIN_LIFETIME
from footfall.functions.aggregates import stable_max_by
from footfall.functions.emails import normalize_email
from footfall.functions.text import null_if_empty
from footfall.functions.times import (
    MICROSECOND,
    MINUTE,
    day_of,
    epoch_micros,
    from_epoch_micros,
    interval_literal,
    timestamp_literal,
)
from footfall.functions.urlencoded import field_value
from footfall.operators.asof import asof_join, attach_login, get_successful_logins
from footfall.operators.copies import (
    deduplicate_posts,
    deduplicate_requests,
    get_requests_for_posts,
)
from footfall.operators.forms import with_email_address, with_password
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import RangePartitionedOrder
from footfall.operators.pinning import with_pinned
from footfall.sources.scratch import checkpoint, materialize

_WINDOWS_PER_BUCKET = 5


def admin_access_audit(
    requests: DataFrame,
    logins: DataFrame,
    accounts: DataFrame,
    account_edits: DataFrame,
    login_ttl: timedelta = LOGIN_LIFETIME,
) -> DataFrame:
    """Audit each served admin page against the logged-in account's state as of the request time.

    ``verdict`` is ``anonymous``, ``no_account``, ``inactive``, ``not_staff`` or ``allowed``.
    """
    admin_requests = requests.filter(
        (F.col("status") == 200) & F.col("path").startswith(ADMIN_URL)
    )
    admin_requests = deduplicate_requests(admin_requests, "client_id", "ts")
    with_account = attach_login(
        admin_requests, get_successful_logins(logins), ttl=login_ttl
    )
    with_account = checkpoint(with_account.select("request_id", "account_id", "ts"))

    permission_cols = ["is_active", "is_staff"]
    changes = account_edits.select(
        "account_id",
        F.col("edited_at").alias("ts"),
        "edit_id",
        (F.col("op") != "delete").alias("present"),
        *permission_cols,
    )
    min_ts = timestamp_literal(datetime.min).alias("ts")
    snapshot = accounts.select(
        "account_id", min_ts, F.lit(True).alias("present"), *permission_cols
    )
    account_history = changes.distinct().unionByName(snapshot, allowMissingColumns=True)
    verdict = (
        F.when(F.col("account_id").isNull(), "anonymous")
        .when(F.expr("present IS NOT TRUE"), "no_account")
        .when(F.expr("is_active IS NOT TRUE"), "inactive")
        .when(F.expr("is_staff IS NOT TRUE"), "not_staff")
        .otherwise("allowed")
    )
    audited = asof_join(
        with_account, account_history, "account_id", "ts", tiebreak="edit_id"
    )
    return audited.select("request_id", "account_id", verdict.alias("verdict"))


def failed_login_bursts(
    logins: DataFrame, min_failures: int = 5, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find bursts of consecutive failed logins per account, and whether each ended in a success.

    A burst ends with a successful login or when the next attempt is more than ``max_gap`` later.
    """
    attempts = logins.filter("account_id IS NOT NULL AND ts IS NOT NULL")
    order = RangePartitionedOrder(attempts, ["account_id"], ["ts", "login_id"])
    is_failure = ~F.col("succeeded")
    failed_at = F.when(is_failure, F.col("ts"))
    attempts = checkpoint(order.previous(attempts, ["previous_failure"], failed_at))
    # A successful login belongs to the burst it ends; the next attempt starts a new burst.
    continues_burst = F.coalesce(
        F.col("ts") <= F.col("previous_failure") + interval_literal(max_gap),
        F.lit(False),
    )
    return (
        order.latest(
            attempts, "first_login_id", F.when(~continues_burst, F.col("login_id"))
        )
        .groupBy("account_id", "first_login_id")
        .agg(
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("ended_at"),
            F.count_if(is_failure).alias("n_failures"),
            F.count_distinct(F.when(is_failure, F.col("client_id"))).alias("n_clients"),
            F.bool_or("succeeded").alias("then_succeeded"),
        )
        .filter(F.col("n_failures") >= min_failures)
    )


def credential_stuffing(
    form_posts: DataFrame,
    requests: DataFrame,
    logins: DataFrame,
    min_addresses: int = 10,
) -> DataFrame:
    """Find IPs that tried many email addresses in one day, and count their successful posts."""
    valid_posts = form_posts.filter("ts IS NOT NULL AND request_id IS NOT NULL")
    posts = deduplicate_posts(
        with_password(with_email_address(valid_posts)),
        "request_id",
        day_of(F.col("ts")).alias("day"),
        "address",
        null_if_empty(F.col("password")).alias("password"),
    )
    request_ips = get_requests_for_posts(
        valid_posts, requests.filter("ip IS NOT NULL"), "ip"
    )
    successful_posts = (
        logins.filter("succeeded").select("post_id", "succeeded").distinct()
    )
    return (
        lookup_join(posts, request_ips, "request_id", "inner")
        .join(successful_posts, "post_id", "left")
        .groupBy("day", "ip")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("address").alias("n_addresses"),
            F.count_distinct("password").alias("n_passwords"),
            F.count("succeeded").alias("n_succeeded"),
        )
        .filter(F.col("n_addresses") >= min_addresses)
    )


def leaked_passwords(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find email addresses that appeared in a URL with a password, and the accounts to reset.

    Returns one row per matching ``account_id``, or one with null account columns if none matches.
    URLs end up in logs, browser histories and referrers. The output never includes the password.
    """
    query = F.col("query_string")
    address = normalize_email(F.col("email")).alias("address")
    leaks = (
        requests.filter(query.contains("password="))
        .filter(field_value(query, "password") != "")
        .transform(with_pinned, email=field_value(query, "email"))
        .groupBy(address)
        .agg(
            F.count_distinct("request_id").alias("n_requests"),
            F.max("ts").alias("last_leaked"),
        )
    )
    leaks = materialize(leaks.dropna(subset="address"))
    account_emails = accounts.select(address, "account_id", "is_staff")
    # Use an anti join plus an inner join: Spark can't split skew on the inner side of an outer join.
    unmatched = leaks.join(
        account_emails.select("address").distinct(), "address", "left_anti"
    )
    matched = lookup_join(account_emails, leaks, "address", "inner")
    return unmatched.unionByName(matched, allowMissingColumns=True)


def request_rate_peaks(
    requests: DataFrame, limit: int = 20, window: timedelta = MINUTE
) -> DataFrame:
    """Compute each IP's peak rate over a sliding ``window`` and count requests above ``limit``.

    Each request adds 1 at its timestamp and subtracts 1 one window later, so the rate is a running
    sum. Time is partitioned into buckets of a few windows that are summed independently; requests
    in the last window of a bucket are replicated to the next bucket.
    """
    window_micros = window // MICROSECOND
    event_micros, n_requests = F.col("at"), F.col("n")
    valid_requests = requests.filter("ip IS NOT NULL AND ts IS NOT NULL")
    arrivals = valid_requests.groupBy("ip", epoch_micros(F.col("ts")).alias("at")).agg(
        F.count_distinct("request_id").alias("n")
    )

    def floor_to_bucket(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(window_micros * _WINDOWS_PER_BUCKET))

    is_primary_bucket = F.col("stretch") == floor_to_bucket(event_micros)
    rate_deltas = F.array(
        F.struct(
            event_micros, n_requests.alias("change"), is_primary_bucket.alias("counts")
        ),
        F.struct(
            (event_micros + window_micros).alias("at"),
            (-n_requests).alias("change"),
            F.lit(False).alias("counts"),
        ),
    )
    # Decrements sort before increments, which excludes requests from exactly one window earlier.
    bucket_window = Window.partitionBy("ip", "stretch").orderBy("at", "change")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    buckets = F.array_distinct(
        F.array(
            floor_to_bucket(event_micros), floor_to_bucket(event_micros + window_micros)
        )
    )
    rates = (
        arrivals.withColumn("stretch", F.explode_outer(buckets))
        .repartition("ip", "stretch")
        .select("ip", "stretch", F.inline(rate_deltas))
        .withColumn("rate", F.sum("change").over(running_window))
        .filter("counts")
    )
    return rates.groupBy("ip").agg(
        F.sum("change").alias("n_requests"),
        F.max("rate").alias("peak_rate"),
        from_epoch_micros(stable_max_by("rate", "at")["at"]).alias("peak_ts"),
        F.sum(F.when(F.col("rate") > limit, F.col("change")).otherwise(0)).alias(
            "n_over"
        ),
    )
