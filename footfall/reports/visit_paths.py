"""Sequential pattern mining of frequent navigation paths."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.defaults import SESSION_GAP
from footfall.operators.sequences import mine_frequent_subsequences, collect_sequences
from footfall.reports.visits import build_page_order, page_views_with_lags
from footfall.sources.scratch import materialize


def frequent_visit_paths(
    requests: DataFrame,
    routes: DataFrame,
    min_sessions: int = 10,
    min_percent: int = 1,
    max_length: int = 5,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Mine frequent subsequences of two to ``max_length`` ``handlers`` from sessions.

    Subsequences need not be contiguous, and consecutive views of one handler are collapsed.
    Support must reach both ``min_sessions`` and ``min_percent`` of all sessions; ``share`` is the
    relative support. Sessions count in full, even unbounded ones such as a shared gateway's.
    """
    page_order = build_page_order(requests)
    transitions = page_views_with_lags(requests, routes, gap, page_order).filter(
        "one_back IS DISTINCT FROM handler"
    )
    numbered = page_order.running_sums(
        transitions, session=F.isnull("one_back").cast("int"), step=F.lit(1)
    )
    steps = numbered.withColumns(
        {"item": F.col("handler"), "max_step": page_order.size_if_uncut()}
    )
    sessions = collect_sequences(steps, ["client_id", "session"], "_slice", max_length)

    weighted_sequences = materialize(
        sessions.groupBy("items").agg(F.count("*").alias("weight"))
    )
    n_sessions = weighted_sequences.agg(F.sum("weight")).first()[0] or 1
    min_support = max(min_sessions, -(-n_sessions * min_percent // 100))
    return (
        mine_frequent_subsequences(weighted_sequences, min_support, max_length)
        .toDF("handlers", "n_sessions")
        .filter(F.size("handlers") > 1)
        .withColumn("share", F.col("n_sessions") / n_sessions)
    )
