"""Audit submitted passwords and maintain the deny list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.emails import normalize_email
from footfall.functions.passwords import normalize_password
from footfall.operators import policy
from footfall.operators.bloom import build_bloom_filter, flag_maybe_listed
from footfall.operators.copies import deduplicate_posts
from footfall.operators.forms import decode_forms, with_email_address, with_password
from footfall.operators.pinning import with_pinned
from footfall.sources import VersionedTable, load_table

FLAGS_TABLE = "password_flags"
DENY_LIST_TABLE = "common_values"
DENY_LIST_FILTER_TABLE = "deny_list_filter"

_RULES = ("too_short", "all_digits", "is_common", "too_similar")
_USER_ATTRIBUTES = ("username", "first_name", "last_name")


def audit_passwords(
    form_posts: DataFrame,
    accounts: DataFrame,
    common_values: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Write the result of :func:`password_flags` to the ``password_flags`` table and return it."""
    table = VersionedTable(form_posts.sparkSession, f"{output_folder}/{FLAGS_TABLE}")
    table.replace(password_flags(form_posts, accounts, common_values))
    return table.read()


def password_flags(
    form_posts: DataFrame, accounts: DataFrame, common_values: DataFrame
) -> DataFrame:
    """Flag each post's violations of the four password rules, and whether it ``passes`` them all.

    Similarity is checked against the submitted email and the names on every account with that
    email. All five columns are null for a post without a password.
    """
    accounts_with_address = accounts.withColumn(
        "address", normalize_email(F.col("email"))
    )
    return (
        deduplicate_posts(decode_forms(form_posts), "email", "password")
        .transform(with_pinned, address=normalize_email(F.col("email")))
        .transform(policy.flag_too_short, "password")
        .transform(policy.flag_all_digits, "password")
        .transform(policy.flag_common, "password", common_values)
        .transform(policy.flag_similar, "password", ["email"])
        .transform(
            policy.flag_similar_to_owners,
            "password",
            "address",
            accounts_with_address,
            _USER_ATTRIBUTES,
        )
        .withColumn("too_similar", F.col("too_similar") | F.col("like_owner"))
        .select("post_id", *_RULES, (~F.greatest(*_RULES)).alias("passes"))
    )


def extend_deny_list(
    form_posts: DataFrame,
    common_values: DataFrame,
    output_folder: str,
    min_addresses: int = 3,
) -> DataFrame:
    """Write the deny list plus the result of :func:`find_deny_list_candidates` to ``common_values``.

    Return the added words. Existing entries have null counts in the table.
    """
    candidates = find_deny_list_candidates(form_posts, common_values, min_addresses)
    table = VersionedTable(
        form_posts.sparkSession, f"{output_folder}/{DENY_LIST_TABLE}"
    )
    table.replace(
        candidates.unionByName(
            policy.deny_list(common_values), allowMissingColumns=True
        )
    )
    return table.read().dropna(subset="n_posts")


def find_deny_list_candidates(
    form_posts: DataFrame, common_values: DataFrame, min_addresses: int = 3
) -> DataFrame:
    """Return unlisted passwords submitted with at least ``min_addresses`` distinct emails."""
    normalized_password = normalize_password(F.col("password")).alias("word")
    return (
        deduplicate_posts(
            with_password(with_email_address(form_posts)),
            "address",
            normalized_password,
        )
        .groupBy("word")
        .agg(
            F.count_distinct("address").alias("n_addresses"),
            F.count("address").alias("n_posts"),
        )
        .filter((F.col("n_addresses") >= min_addresses) & (F.col("word") != ""))
        .join(policy.deny_list(common_values), "word", "left_anti")
    )


def write_deny_list_filter(common_values: DataFrame, output_folder: str) -> None:
    """Write a Bloom filter of the deny list (about 3 bytes per word) to ``deny_list_filter``."""
    table = VersionedTable(
        common_values.sparkSession, f"{output_folder}/{DENY_LIST_FILTER_TABLE}"
    )
    table.replace(build_bloom_filter(policy.deny_list(common_values), "word"))


def screen_passwords(form_posts: DataFrame, filter_folder: str) -> DataFrame:
    """Flag posts as ``maybe_common`` using only the stored Bloom filter (no false negatives)."""
    bloom_filter = load_table(
        form_posts.sparkSession, filter_folder, DENY_LIST_FILTER_TABLE
    )
    normalized_password = normalize_password(F.col("password")).alias("word")
    passwords = deduplicate_posts(with_password(form_posts), normalized_password)
    screened = flag_maybe_listed(passwords, "word", bloom_filter)
    return screened.select("post_id", F.col("maybe_listed").alias("maybe_common"))
