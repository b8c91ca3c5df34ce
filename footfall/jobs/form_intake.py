"""Validate login form posts and split them into accepted and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.defaults import REQUIRED_FIELDS
from footfall.functions.text import is_null_or_empty, strip_whitespace
from footfall.functions.times import day_of
from footfall.operators.copies import deduplicate_posts
from footfall.operators.forms import decode_forms, validate_email, validate_required
from footfall.sources import VersionedTable, load_tables
from footfall.sources.scratch import cached

ACCEPTED_TABLE = "accepted_posts"
QUARANTINE_TABLE = "post_quarantine"


def ingest_posts(form_posts: DataFrame, output_folder: str) -> None:
    """Append new posts to ``accepted_posts`` or ``post_quarantine``, partitioned by day."""
    spark = form_posts.sparkSession
    with cached(validate_posts(form_posts)) as validated:
        for name, condition in (
            (ACCEPTED_TABLE, "accepted"),
            (QUARANTINE_TABLE, "NOT accepted"),
        ):
            table = VersionedTable(spark, f"{output_folder}/{name}", "day")
            table.append_new(validated.filter(condition), ["post_id"])


def read_stored_posts(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the union of the accepted and quarantined posts."""
    accepted, quarantined = load_tables(
        spark, output_folder, ACCEPTED_TABLE, QUARANTINE_TABLE
    )
    return accepted.unionByName(quarantined)


def validate_posts(form_posts: DataFrame) -> DataFrame:
    """Decode posts, validate them against the form's rules and deduplicate them.

    ``reasons`` lists whichever of ``no_email``, ``no_password`` and ``bad_email`` apply.
    ``verdict`` is the first reason, or ``accepted`` if there is none. The password and body are
    dropped in the task that reads them, so they never reach shuffle files or outputs.
    """
    validated = validate_email(
        validate_required(decode_forms(form_posts), REQUIRED_FIELDS), "email"
    )
    is_bad_email = ~is_null_or_empty(F.col("email")) & F.expr("email_valid IS NOT TRUE")
    missing_reasons = F.transform("missing", lambda name: F.concat(F.lit("no_"), name))
    reasons = F.when(
        is_bad_email, F.array_append(missing_reasons, "bad_email")
    ).otherwise(missing_reasons)
    posts = deduplicate_posts(
        validated,
        "request_id",
        "ts",
        "client_id",
        strip_whitespace(F.col("email")).alias("email"),
        "remember",
        "missing",
        "email_valid",
        reasons.alias("reasons"),
    )
    return posts.withColumns(
        {
            "accepted": F.size("reasons") == 0,
            "verdict": F.coalesce(F.get("reasons", 0), F.lit("accepted")),
            "day": day_of(F.col("ts")),
        }
    )
