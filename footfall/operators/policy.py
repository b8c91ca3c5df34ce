"""The four password policy rules. Each adds one flag column, which is null for null input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.defaults import MAX_SIMILARITY_PERCENT, MIN_PASSWORD_LENGTH
from footfall.functions.passwords import (
    character_profile,
    normalize_password,
    similarity_candidates,
    are_profiles_similar,
    is_similar,
)
from footfall.operators.joins import lookup_join
from footfall.operators.pinning import with_pinned
from footfall.operators.signatures import get_frequent_characters, with_signatures
from footfall.sources.scratch import materialize
from footfall.tuning import MAX_OWNERS_TO_SCAN


def flag_too_short(
    df: DataFrame, col: str, minimum: int = MIN_PASSWORD_LENGTH
) -> DataFrame:
    """Add ``too_short``: the value has fewer than ``minimum`` code points."""
    return df.withColumn("too_short", F.length(col) < minimum)


def flag_all_digits(df: DataFrame, col: str) -> DataFrame:
    """Add ``all_digits``: the value is non-empty and contains only the digits 0 to 9."""
    return df.withColumn("all_digits", F.col(col).rlike(r"\A[0-9]++\z"))


def flag_common(df: DataFrame, col: str, words: DataFrame) -> DataFrame:
    """Add ``is_common``: the value is a deny-listed ``word``, after trimming and ignoring case."""
    deny_list_df = deny_list(words).select(
        F.col("word").alias("_word"), F.lit(True).alias("_listed")
    )
    df = lookup_join(
        df.withColumn("_word", normalize_password(F.col(col))), deny_list_df, "_word"
    )
    is_common = F.when(F.col("_word").isNotNull(), F.col("_listed").isNotNull())
    return df.withColumn("is_common", is_common).drop("_word", "_listed")


def flag_similar(
    df: DataFrame,
    col: str,
    attributes: Sequence[str],
    percent: int = MAX_SIMILARITY_PERCENT,
) -> DataFrame:
    """Add ``too_similar``: the value is similar to one of its ``attributes`` or a token of one."""
    is_too_similar = F.exists(
        similarity_candidates(*map(F.col, attributes)),
        lambda candidate: is_similar(F.col("_lower"), candidate, percent),
    )
    return (
        df.withColumn("_lower", F.lower(col))
        .withColumn("too_similar", F.when(F.col("_lower").isNotNull(), is_too_similar))
        .drop("_lower")
    )


def flag_similar_to_owners(
    df: DataFrame,
    col: str,
    key: str,
    owners: DataFrame,
    attributes: Sequence[str],
    percent: int = MAX_SIMILARITY_PERCENT,
) -> DataFrame:
    """Add ``like_owner``: :func:`flag_similar` against every row of ``owners`` with the same key.

    A semi join compares each distinct value with its key's distinct candidate strings and stops at
    the first match, so no pairs are materialised. For skewed keys with many owners, a value is
    compared only with candidates that share a signature with it. This spreads the key across all
    tasks without missing any match.
    """
    owners = owners.dropna(subset=key)
    is_skewed = (F.count("*") > MAX_OWNERS_TO_SCAN.of(df)).alias("_crowded")
    skewed_keys = owners.groupBy(key).agg(is_skewed).filter("_crowded").select(key)

    candidates = similarity_candidates(*map(F.col, attributes))
    owner_texts = owners.select(key, F.explode(candidates).alias("_text")).distinct()
    df = with_pinned(df, _lower=F.lower(col))
    values = df.select(key, F.col("_lower").alias("_text")).distinct()

    def build_profiles(rows: DataFrame, how: str) -> DataFrame:
        filtered = lookup_join(rows, skewed_keys, key, how)
        return with_pinned(filtered, _profile=character_profile(F.col("_text")))

    def find_similar(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        right = right.select(F.struct(*join_keys, "_profile").alias("_other"))
        is_match = are_profiles_similar(
            F.col("_profile"), F.col("_other._profile"), percent
        )
        key_conditions = [F.col(name) == F.col("_other")[name] for name in join_keys]
        return left.join(right, [*key_conditions, is_match], "left_semi").select(
            key, "_text"
        )

    matches = find_similar(
        build_profiles(values, "left_anti"),
        build_profiles(owner_texts, "left_anti"),
        key,
    )
    if not skewed_keys.isEmpty():
        values, owner_texts = (
            materialize(build_profiles(rows, "left_semi"))
            for rows in (values, owner_texts)
        )
        frequent_tokens = get_frequent_characters(owner_texts, "_profile")
        values = with_signatures(
            values, "_profile", frequent_tokens, percent, probing=True
        )
        owner_texts = with_signatures(
            owner_texts, "_profile", frequent_tokens, percent, probing=False
        )
        matches = matches.union(
            find_similar(values, owner_texts.hint("merge"), key, "_signature")
        ).distinct()
    matches = matches.withColumnRenamed("_text", "_lower")
    df = lookup_join(df, matches.withColumn("_found", F.lit(True)), [key, "_lower"])
    like_owner = F.when(F.col("_lower").isNotNull(), F.col("_found").isNotNull())
    return df.withColumn("like_owner", like_owner).drop("_lower", "_found")


def deny_list(words: DataFrame) -> DataFrame:
    """Normalise and deduplicate the ``word`` column of a deny list, dropping nulls."""
    return (
        words.select(normalize_password(F.col("word")).alias("word"))
        .dropna()
        .distinct()
    )
