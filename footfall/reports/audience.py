"""Active client counts, cohort retention and client-level sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import day_of, week_start_date
from footfall.operators.copies import deduplicate_requests
from footfall.operators.sessions import filter_trackable_requests
from footfall.sources.scratch import checkpoint

_ACTIVE_USER_WINDOW_DAYS = {"n_day": 1, "n_7_days": 7, "n_28_days": 28}


def active_clients(requests: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active clients and new clients for every day in the log.

    For any given day, a client is counted only via its most recent active day. This avoids a
    distinct count per rolling window: client counts by active day and gap to the next active day
    are sufficient.
    """
    max_window_days = max(_ACTIVE_USER_WINDOW_DAYS.values())
    active_day = day_of(F.col("ts")).alias("seen")
    client_days = (
        filter_trackable_requests(requests).select("client_id", active_day).distinct()
    )
    client_window = Window.partitionBy("client_id").orderBy("seen")
    gap_days = F.least(
        F.datediff(F.lead("seen").over(client_window), "seen"), F.lit(max_window_days)
    )
    gap_counts = checkpoint(
        client_days.withColumns(
            {"away": gap_days, "is_new": F.lag("seen").over(client_window).isNull()}
        )
        .groupBy("seen", "away", "is_new")
        .count()
    )

    def count_clients(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("count"))).alias(name)

    days_since_active = F.col("age")
    daily_counts = (
        gap_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("away") - 1)))
        .groupBy(F.date_add("seen", days_since_active).alias("day"))
        .agg(
            *[
                count_clients(days_since_active < days, name)
                for name, days in _ACTIVE_USER_WINDOW_DAYS.items()
            ],
            count_clients(F.col("is_new") & (days_since_active == 0), "n_new"),
        )
    )
    date_spine = gap_counts.agg(F.sequence(F.min("seen"), F.max("seen")).alias("days"))
    return (
        date_spine.select(F.explode("days").alias("day"))
        .join(daily_counts, "day", "left")
        .fillna(0)
    )


def weekly_retention(requests: DataFrame) -> DataFrame:
    """Compute weekly retention for client cohorts, defined by the week they were first seen."""
    client_weeks = (
        filter_trackable_requests(requests)
        .select("client_id", week_start_date(F.col("ts")).alias("week"))
        .distinct()
    )
    # Every client is active in its first week, so a cohort's maximum count equals its size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    return (
        client_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("client_id"))
        )
        .withColumn("weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def sample_by_client(
    requests: DataFrame, share: float = 0.1, salt: str = "sample"
) -> DataFrame:
    """Sample a ``share`` of clients and return all their requests, keeping sessions intact.

    Sampling hashes only ``client_id`` and ``salt``, so it is deterministic across runs and later
    logs, and a larger sample is a superset of a smaller one.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    is_sampled = (
        F.xxhash64(F.lit(salt), "client_id") <= int(share * (2**64 - 1)) - 2**63 - 1
    )
    sampled = requests.filter(F.col("client_id").isNotNull() & is_sampled)
    return deduplicate_requests(sampled, "client_id", "ts", "path")
