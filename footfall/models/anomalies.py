"""Detection of logins that are anomalous for their account."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import null_if_empty
from footfall.functions.times import HOUR, MICROSECOND, interval_literal
from footfall.operators.copies import deduplicate_posts, get_requests_for_posts
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import RangePartitionedOrder
from footfall.sources.scratch import checkpoint

LOGIN_FEATURES = ("client", "ip", "zone", "hour")

_HOURS_PER_BUCKET = 4

# Weight of the global prior, expressed as a number of the account's own logins.
_PRIOR_LOGIN_COUNT = 4

# This many failures indicate an attack. More don't reveal whether the attacker or owner logged in.
_FAILURE_BURST_SIZE = 5


def score_login_anomalies(
    logins: DataFrame, form_posts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute an anomaly ``score`` for each successful login, in bits of surprisal.

    Client, IP address, time zone and time of day are each compared with the account's earlier
    logins, and ``unfamiliar`` lists the features with a new value. The probability of a new value
    is the account's historical novelty rate, so it scores low for an account that changes often
    and high for one that never does. The rate is smoothed towards the global rate, so even a second
    login can be flagged. Previously seen and null values score zero. An account's first value may
    or may not be typical, so it scores half the surprisal of the global rate.

    Most account takeovers follow password guessing. ``n_failures`` counts all failed attempts in
    the preceding hour. Each failure after the first adds the surprisal of a mistyped password to
    ``guess_bits``, up to ``_FAILURE_BURST_SIZE`` failures.
    """
    feature_cols = {
        "client": F.col("client_id"),
        "ip": F.col("ip"),
        "zone": null_if_empty(F.col("tz")),
        "hour": F.floor(F.hour("ts") / _HOURS_PER_BUCKET),
    }
    values = F.array(*[feature_cols[name].cast("string") for name in LOGIN_FEATURES])
    observations = checkpoint(
        _enrich_successful_logins(logins, form_posts, requests).select(
            "login_id",
            "account_id",
            "ts",
            "n_failures",
            F.explode(F.map_from_arrays(F.lit(list(LOGIN_FEATURES)), values)).alias(
                "facet", "value"
            ),
        )
    )

    order_cols = ["ts", "login_id"]
    has_value = F.col("value").isNotNull()
    by_value = RangePartitionedOrder(
        observations, ["account_id", "facet", "value"], order_cols
    )
    by_feature = RangePartitionedOrder(
        observations, ["account_id", "facet"], order_cols
    )
    running_counts = checkpoint(
        by_value.running_sums(observations, n_same=has_value.cast("int"))
    )
    is_new = F.col("n_same") == 1
    running_counts = by_feature.running_sums(
        running_counts, n_known=has_value.cast("int"), n_new=is_new.cast("int")
    )

    # Subtract 2 to exclude the current login and the account's first value, which is always new.
    feature = F.col("facet")
    n_trials = F.col("n_known") - 2
    n_novel = F.col("n_new") - 2
    global_rate = F.create_map(
        *map(F.lit, chain(*_compute_novelty_rates(observations).items()))
    )[feature]
    smoothed_rate = (n_novel + _PRIOR_LOGIN_COUNT * global_rate) / (
        n_trials + _PRIOR_LOGIN_COUNT
    )
    is_unfamiliar = is_new & (F.col("n_known") > 1)
    bits = (
        F.when(is_unfamiliar, -F.log2(smoothed_rate))
        .when(is_new, -F.log2(global_rate) / 2)
        .otherwise(0.0)
    )
    failure_rate = (F.count_if(F.col("n_failures") > 0) + 1) / (F.count("*") + 2)
    (bits_per_failure,) = observations.agg(-F.log2(failure_rate)).first()
    n_guesses = F.greatest(
        F.least("n_failures", F.lit(_FAILURE_BURST_SIZE)) - 1, F.lit(0)
    )
    return (
        running_counts.groupBy("login_id", "account_id", "ts", "n_failures")
        .agg(
            *[
                F.max(F.when(feature == name, bits)).alias(f"{name}_bits")
                for name in LOGIN_FEATURES
            ],
            F.sort_array(F.collect_list(F.when(is_unfamiliar, feature))).alias(
                "unfamiliar"
            ),
        )
        .withColumn("guess_bits", n_guesses * bits_per_failure)
        .withColumn(
            "score", sum(F.col(f"{name}_bits") for name in (*LOGIN_FEATURES, "guess"))
        )
    )


def _compute_novelty_rates(observations: DataFrame) -> dict[str, float]:
    """Return, per feature, how often a non-null value after an account's first is new to it."""
    value_counts = (
        observations.dropna(subset="value")
        .groupBy("facet", "account_id", "value")
        .count()
    )
    account_counts = value_counts.groupBy("facet", "account_id").agg(
        (F.count("*") - 1).alias("n_taken"), (F.sum("count") - 1).alias("n_chances")
    )
    rates = account_counts.groupBy("facet").agg(
        (F.sum("n_taken") + 1) / (F.sum("n_chances") + 2)
    )
    return dict.fromkeys(LOGIN_FEATURES, 0.5) | dict(rates.collect())


def _enrich_successful_logins(
    logins: DataFrame, form_posts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return successful logins with ``n_failures`` and their request's ``ip`` and ``tz``."""
    attempts = logins.filter("account_id IS NOT NULL AND ts IS NOT NULL")
    # Sliding window as a running sum: a failure adds 1, then -1 once it is over an hour old.
    expiry_cols = {
        "ts": F.col("ts") + interval_literal(HOUR + MICROSECOND),
        "change": F.lit(-1),
    }
    events = attempts.withColumn("change", (~F.col("succeeded")).cast("int"))
    events = events.union(events.filter("NOT succeeded").withColumns(expiry_cols))
    events = events.withColumn("is_attempt", F.col("change") >= 0)
    order = RangePartitionedOrder(
        events, ["account_id"], ["ts", "is_attempt", "login_id"]
    )

    successful_logins = order.running_sums(events, n_failures=F.col("change")).filter(
        "succeeded"
    )
    with_request_id = lookup_join(
        successful_logins, deduplicate_posts(form_posts, "request_id"), "post_id"
    )
    return lookup_join(
        with_request_id,
        get_requests_for_posts(form_posts, requests, "ip", "tz"),
        "request_id",
    )
