"""Normalization and similarity checks for the password policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulo 38, the code points of 0-9 and a-z all map to distinct bits.
_MASK_BITS = 38


def normalize_password(password: Column) -> Column:
    """Trim and lowercase a password or deny list entry for comparison."""
    return F.lower(F.trim(password))


def similarity_candidates(*attributes: Column) -> Column:
    """Return the distinct strings that a password must not be similar to.

    These are the lowercased attributes and their tokens, split on characters outside ``a-z0-9_``.
    """
    full_values = F.array_compact(
        F.array(*[F.lower(attribute) for attribute in attributes])
    )
    tokens = F.split(F.array_join(full_values, " "), "[^a-z0-9_]+")
    return F.array_remove(F.array_union(full_values, tokens), "")


def is_similar(a: Column, b: Column, percent: int) -> Column:
    """Check whether the Dice similarity of two strings' character multisets reaches ``percent``."""
    total_length = F.length(a).cast("long") + F.length(b)
    n_chars_found_in_a = F.length(b) - F.length(
        F.call_function("translate", b, a, F.lit(""))
    )
    # The first two checks are cheap upper bounds that reject most pairs before the exact count.
    return (
        _meets_similarity_threshold(
            F.least(F.length(a), F.length(b)), total_length, percent
        )
        & _meets_similarity_threshold(n_chars_found_in_a, total_length, percent)
        & _meets_similarity_threshold(
            F.size(
                F.array_intersect(
                    _char_occurrence_tokens(a), _char_occurrence_tokens(b)
                )
            ),
            total_length,
            percent,
        )
    )


def character_profile(text: Column) -> Column:
    """Precompute a profile for :func:`are_profiles_similar`, to speed up repeated comparisons."""
    one = F.lit(1).cast("long")
    mask = F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("long"),
        lambda acc, char: acc.bitwiseOR(
            F.call_function("shiftleft", one, F.ascii(char) % _MASK_BITS)
        ),
    )
    length = F.length(text).cast("long")
    return F.struct(
        length.alias("length"),
        mask.alias("mask"),
        _char_occurrence_tokens(text).alias("tokens"),
    )


def are_profiles_similar(a: Column, b: Column, percent: int) -> Column:
    """Apply the :func:`is_similar` check to two profiles, in a form Spark can compile into a join.

    Each bit set in only one mask represents a character of that string that is not shared. The
    resulting upper bound prunes nearly all pairs in a few instructions.
    """
    common_mask = a["mask"].bitwiseAND(b["mask"])
    max_shared = F.least(
        *[p["length"] - F.bit_count(p["mask"] - common_mask) for p in (a, b)]
    )
    n_shared = F.size(F.array_intersect(a["tokens"], b["tokens"]))
    total_length = a["length"] + b["length"]
    return _meets_similarity_threshold(
        max_shared, total_length, percent
    ) & _meets_similarity_threshold(n_shared, total_length, percent)


def _meets_similarity_threshold(
    n_shared: Column, total_length: Column, percent: int
) -> Column:
    return 200 * n_shared.cast("long") >= percent * total_length


def _char_occurrence_tokens(text: Column) -> Column:
    """Encode the character multiset as a set, with one integer per (character, occurrence) pair."""

    def encode_occurrences(char: Column) -> Column:
        offset = F.shiftleft(F.ascii(char).cast("long"), 32)
        return F.sequence(
            offset + 1, offset + F.length(text) - F.length(F.replace(text, char))
        )

    distinct_chars = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.flatten(F.transform(distinct_chars, encode_occurrences))
