"""Data quality checks on form posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.defaults import LOGIN_URL
from footfall.functions.aggregates import stable_max_by
from footfall.functions.emails import normalize_email, domain_of
from footfall.operators.copies import deduplicate_posts
from footfall.operators.forms import with_email_address
from footfall.operators.joins import lookup_join
from footfall.sources.scratch import checkpoint


def post_reconciliation(requests: DataFrame, form_posts: DataFrame) -> DataFrame:
    """Reconcile logged login form submissions with captured POST bodies and return the mismatches.

    ``issue`` is ``no_post`` for a submission without a body, ``no_request`` for a body without a
    submission, and ``shared_request`` for each of several bodies that reference the same one.
    """
    login_requests = requests.filter(
        (F.col("http_method") == "POST") & (F.col("path") == LOGIN_URL)
    )
    submissions = login_requests.groupBy("request_id").agg(
        F.first("ts").alias("submitted_at"), F.lit(True).alias("submitted")
    )
    posts = deduplicate_posts(form_posts, "request_id", "ts")
    issue = (
        F.when(F.col("count").isNull(), "no_post")
        .when(F.col("submitted").isNull(), "no_request")
        .when(F.col("count") > 1, "shared_request")
    )
    mismatches = (
        submissions.join(posts.groupBy("request_id").count(), "request_id", "full")
        .select(issue.alias("issue"), "request_id", "submitted_at")
        .dropna(subset="issue")
    )
    post_issues = lookup_join(posts, mismatches, "request_id", "inner")
    request_issues = mismatches.filter("issue = 'no_post'")
    return post_issues.select("issue", "request_id", "post_id", "ts").union(
        request_issues.select("issue", "request_id", F.lit(None), "submitted_at")
    )


def email_domain_typos(form_posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find posted email domains that no account uses but are at edit distance 1 from a known one.

    The candidate with the most accounts is suggested, with ties broken by code point order. To
    avoid pairwise comparison, both sides are exploded into deletion variants and equi-joined:
    domains one edit apart share the prefix before the edit and the suffix after it.
    """
    known_domains = checkpoint(
        accounts.groupBy(domain_of(normalize_email(F.col("email"))).alias("suggestion"))
        .agg(F.count("*").alias("n_accounts"))
        .dropna()
    )
    unknown_domains = checkpoint(
        with_email_address(form_posts)
        .groupBy(domain_of(F.col("address")).alias("domain"))
        .agg(F.count_distinct("post_id").alias("n_posts"))
        .join(known_domains, F.col("domain") == F.col("suggestion"), "left_anti")
    )

    # Deleting a character on both sides matches a substitution; on one, an insertion or deletion.
    known_variants = _explode_deletion_variants(
        _filter_by_similar_length(
            known_domains, "suggestion", unknown_domains, "domain"
        ),
        "suggestion",
    )
    unknown_variants = _explode_deletion_variants(
        _filter_by_similar_length(
            unknown_domains, "domain", known_domains, "suggestion"
        ),
        "domain",
    )
    best_suggestion = stable_max_by("n_accounts", "suggestion", "n_accounts")
    best_per_variant = known_variants.groupBy("before", "after").agg(
        best_suggestion.alias("best")
    )
    return (
        lookup_join(unknown_variants, best_per_variant, ["before", "after"], "inner")
        .groupBy("domain", "n_posts")
        .agg(F.min("best").alias("best"))
        .select("domain", "best.suggestion", "n_posts", "best.n_accounts")
    )


def _filter_by_similar_length(
    df: DataFrame, col: str, other_df: DataFrame, other_col: str
) -> DataFrame:
    """Keep rows within 1 of a length in ``other_df``, to avoid exploding very long junk values."""
    length = F.length(other_col)
    candidate_lengths = other_df.select(
        F.explode(F.array(length - 1, length, length + 1)).alias("_length")
    )
    with_length = df.withColumn("_length", F.length(col))
    candidates = lookup_join(
        with_length, candidate_lengths.dropna().distinct(), "_length", "left_semi"
    )
    return candidates.drop("_length")


def _explode_deletion_variants(df: DataFrame, col: str) -> DataFrame:
    """Return one row per deletion of zero or one character, with the text before and after it."""

    def build_variant(n_deleted: int) -> Column:
        suffix = F.substr(col, F.col("_at") + 1 + n_deleted)
        return F.struct(F.left(col, "_at").alias("before"), suffix.alias("after"))

    positions = df.withColumn("_at", F.explode(F.sequence(F.lit(0), F.length(col))))
    return positions.select(
        *df.columns, F.inline(F.array(build_variant(0), build_variant(1)))
    )
