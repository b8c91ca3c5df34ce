"""Streaming jobs for form posts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import MINUTE, interval_literal
from footfall.jobs.form_intake import ACCEPTED_TABLE, ingest_posts
from footfall.streaming.copies import deduplicate_on_watermark
from footfall.streaming.inbox import is_end_marker, start, with_event_time
from footfall.streaming.late_rows import LateRowSource, start_stream_with_late_rows

OUTCOMES_TABLE = "post_outcomes"
LATE_POSTS_TABLE = "late_posts"
LATE_ANSWERS_TABLE = "late_answers"


def start_form_validation(
    form_posts: DataFrame, output_dir: str, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Write each post once to ``accepted_posts`` or ``post_quarantine``, however late it arrives.

    The query is stateless, so no request body or password is ever persisted.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        ingest_posts(batch, output_dir)

    return start(
        form_posts.writeStream.foreachBatch(process_batch),
        output_dir,
        ACCEPTED_TABLE,
        trigger_interval,
    )


def start_post_outcomes(
    form_posts: DataFrame,
    logins: DataFrame,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    max_wait: timedelta = 5 * MINUTE,
    lateness: timedelta = MINUTE,
    n_shards: int = 8,
) -> StreamingQuery:
    """Join posts to their logins within ``max_wait`` and append the results to ``post_outcomes``.

    Each match has the outcome ``succeeded`` or ``failed``. An unmatched post is emitted as
    ``unanswered`` once both streams have advanced past its join window, or both inboxes are closed.
    Each stream may be up to ``lateness`` out of order, and either may run ahead of the other. Rows
    that arrive too late to be joined are appended to ``late_posts`` and ``late_answers``.

    The join is salted to handle skew from posts that many logins reference: each post is replicated
    to all ``n_shards`` shards and each login is hashed to one of them. ``n_shards`` must not change
    for a given output directory.
    """
    timestamped_posts = form_posts.filter("ts IS NOT NULL").select("post_id", "ts")
    posts = deduplicate_on_watermark(
        with_event_time(timestamped_posts, "posted_at", lateness).drop("ts")
    )
    posts = posts.withColumn("shard", F.explode(F.lit(list(range(n_shards)))))
    joinable_logins = logins.filter(
        F.expr("ts IS NOT NULL AND post_id IS NOT NULL") | is_end_marker()
    )
    sharded_logins = with_event_time(joinable_logins, "answered_at", lateness).select(
        "login_id",
        "succeeded",
        "answered_at",
        # With a null join key, Spark would drop the end marker before it advanced the watermark.
        F.coalesce("post_id", F.lit(0)).alias("answers_post"),
        F.pmod(F.hash("login_id"), F.lit(n_shards)).alias("answers_shard"),
    )

    posted_at = F.col("posted_at")
    answered_at = F.col("answered_at")
    join_conditions = [
        F.col("post_id") == F.col("answers_post"),
        F.col("shard") == F.col("answers_shard"),
        answered_at >= posted_at,
        answered_at <= posted_at + interval_literal(max_wait),
    ]
    outcome = (
        F.when(answered_at.isNull(), "unanswered")
        .when(F.col("succeeded"), "succeeded")
        .when(~F.col("succeeded"), "failed")
    )
    shard_outcomes = posts.join(sharded_logins, join_conditions, "left").select(
        "post_id",
        "login_id",
        outcome.alias("outcome"),
        (F.unix_micros(answered_at) - F.unix_micros(posted_at)).alias("wait_us"),
    )

    def merge_shards(outcomes: DataFrame) -> DataFrame:
        # All shards of a post time out in the same micro-batch.
        counts = outcomes.groupBy(*outcomes.columns).count()
        return counts.filter(
            F.isnotnull("wait_us") | (F.col("count") == n_shards)
        ).drop("count")

    ts = F.col("ts")
    late_sources = [
        LateRowSource(LATE_POSTS_TABLE, timestamped_posts, ts),
        LateRowSource(LATE_ANSWERS_TABLE, joinable_logins, ts),
    ]
    return start_stream_with_late_rows(
        shard_outcomes,
        late_sources,
        output_dir,
        OUTCOMES_TABLE,
        trigger_interval,
        merge_shards,
    )
