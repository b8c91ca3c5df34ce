"""Prefix-filter signatures: join keys of which similar strings are guaranteed to share one.

Sort the characters of every string in one global order, rarest first. If two strings share ``m``
characters, the first ``k`` shared ones are among the first ``length - m + k`` of each. Each string
therefore emits every ``k``-combination of that prefix as a signature, and strings with no common
signature needn't be compared (Wang et al., "Local similarity search for unstructured text", 2016).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings are grouped into length bands. Maps each band's minimum length to its signature size in
# characters. Longer strings use shorter signatures to limit the number of combinations.
_LENGTH_BANDS = {1: 1, 4: 3, 7: 3, 9: 3, 11: 3, 14: 3, 18: 2, 28: 2, 48: 1}
_RANKED_CHARACTERS = 256


def get_frequent_characters(profiles: DataFrame, profile_col: str) -> list[int]:
    """Return the most frequent tokens in a character profile column, by ascending frequency."""
    counts = (
        profiles.select(F.explode(f"{profile_col}.tokens").alias("token"))
        .groupBy("token")
        .count()
    )
    top_tokens = counts.orderBy(F.desc("count"), "token").take(_RANKED_CHARACTERS)
    return [row.token for row in reversed(top_tokens)]


def with_signatures(
    df: DataFrame,
    profile_col: str,
    frequent_tokens: list[int],
    percent: int,
    probing: bool,
) -> DataFrame:
    """Explode each row into one row per ``_signature`` of the character profile ``profile_col``.

    Set ``probing`` on one side of the join. That side emits signatures for every length band that
    could contain a match, while the other side emits them only for each string's own band.
    ``frequent_tokens`` affects only performance.
    """
    length = F.col(f"{profile_col}.length")
    band = F.col("_band")
    min_match_length = F.ceil(length * percent / (200 - percent))
    if probing:
        match_length = F.greatest(min_match_length, band.start)
        is_candidate_band = (match_length < band.end) & (
            200 * length >= percent * (length + match_length)
        )
    else:
        match_length = min_match_length
        is_candidate_band = (length >= band.start) & (length < band.end)
    max_unmatched = (length - F.ceil(percent * (length + match_length) / 200)).cast(
        "int"
    )

    token_order = F.lit(frequent_tokens).cast("array<bigint>")
    ranked_tokens = F.transform(
        f"{profile_col}.tokens", lambda c: F.struct(F.array_position(token_order, c), c)
    )
    signatures = df.withColumn("_ordered", F.sort_array(ranked_tokens))
    signatures = signatures.withColumn(
        "_band", F.explode(_length_bands(percent))
    ).filter(is_candidate_band)
    signatures = signatures.withColumns({"_signature": band.start, "_place": F.lit(-1)})
    for step in range(max(_LENGTH_BANDS.values())):
        positions = F.when(
            step < band.size, F.sequence(F.col("_place") + 1, max_unmatched + step)
        )
        signatures = signatures.withColumn("_place", F.explode_outer(positions))
        signatures = signatures.withColumn(
            "_signature", F.xxhash64("_signature", F.get("_ordered", "_place"))
        )
    return signatures.drop("_ordered", "_band", "_place")


def _length_bands(percent: int) -> Column:
    ends = [*list(_LENGTH_BANDS)[1:], 2**31 - 1]
    bands = [
        (start, end, min(size, -(-start * percent // (200 - percent))))
        for (start, size), end in zip(_LENGTH_BANDS.items(), ends, strict=True)
    ]
    band_array = F.array(*[F.struct(*map(F.lit, band)) for band in bands])
    return band_array.cast("array<struct<start: int, end: int, size: int>>")
