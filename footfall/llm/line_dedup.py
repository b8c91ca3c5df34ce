"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

1. Collapse exact duplicates, so that a large duplicate cluster doesn't inflate line frequencies.
2. Count the texts containing each anchor (the hash of one line or a few short lines). Each text is
   paired only with the anchor's first text, so the number of pairs is linear in the number of lines.
3. Group matches that are close together in both texts into an overlap if at least one is rare.
4. Join only the line ranges around each overlap and align them with patience diff, which extends
   blocks across frequent and short lines. Remove the aligned blocks from the later text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import with_computed_columns
from footfall.llm.frames import join_lookup, broadcast_if_small, quoted_col
from footfall.llm.line_overlaps import (
    BLOCKS_SCHEMA,
    OUTLINE_SCHEMA,
    OVERLAPS_SCHEMA,
    OverlapRule,
)
from footfall.operators.joins import lookup_join
from footfall.operators.pinning import with_pinned
from footfall.sources.scratch import materialize


def remove_repeated_blocks(
    docs: DataFrame,
    min_block_words: int = 8,
    max_occurrences: int = 100,
    min_passage_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove blocks of whole lines that also appear in a document with a smaller id.

    A block is removed if it contains a rare span of at least ``min_block_words`` words, meaning one
    found in at most ``max_occurrences`` distinct texts. Common phrases are therefore kept unless
    they are part of such a block. Repeated passages of at least ``min_passage_words`` words are
    removed regardless of frequency. Lines are compared after normalizing whitespace, and blank
    lines are removed only within a block.

    All rows are preserved, with the text updated and ``n_removed_lines`` added or overwritten. An
    exact duplicate of an earlier document ends up empty. The first document to contain a line
    always keeps it. Null or empty texts and rows with a null id are unchanged. Rows that share an
    id are not compared with each other, and duplicate rows get identical results. Texts are
    compared in full at any length, other columns pass through, and empty input gives empty output.
    """
    if min_block_words < 1:
        raise ValueError("a block has at least one word")
    rule = OverlapRule(min_block_words, max_occurrences, min_passage_words)
    text = quoted_col(text_col)
    content_hash = F.struct(
        F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")
    )
    hashed_docs = docs.select(quoted_col(id_col), content_hash, text, F.struct("*"))
    hashed_docs = hashed_docs.toDF("id", "version", "text", "row")

    outlines = materialize(
        with_computed_columns(
            hashed_docs.filter("id IS NOT NULL"),
            F.col("text"),
            rule.outline,
            OUTLINE_SCHEMA,
        )
        .groupBy("version", "lines", "anchors")
        .agg(F.min("id").alias("id"), (F.min("id") < F.max("id")).alias("is_copied"))
    )
    removals = materialize(_cuts(_find_aligned_blocks(outlines, rule), outlines))
    n_blocks = removals.agg(F.sum(F.size("blocks") + 1)).first()[0] or 0
    joined = join_lookup(
        hashed_docs, F.col("version"), broadcast_if_small(removals, n_blocks)
    )

    is_duplicate = F.col("id") > F.col("first_id")
    has_id = F.col("id").isNotNull()
    blocks = F.when(is_duplicate, F.array("whole")).when(has_id, F.col("blocks"))
    removed_indices = F.flatten(
        F.transform(blocks, lambda block: F.sequence(block["first"], block["last"]))
    )
    lines = F.when(F.size(blocks) > 0, F.split("text", "\n"))
    retained_indices = F.array_except(F.transform("lines", lambda _, i: i), "removed")
    deduped_text = F.coalesce(
        F.array_join(F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"),
        "text",
    )
    output_cols = [name for name in docs.columns if name.lower() != "n_removed_lines"]
    return with_pinned(
        joined, lines=lines, removed=F.array_distinct(removed_indices)
    ).select(
        *[
            (deduped_text if name == text_col else F.col("row")[name]).alias(name)
            for name in output_cols
        ],
        F.coalesce(F.array_size("removed"), F.lit(0)).alias("n_removed_lines"),
    )


def _find_anchor_matches(outlines: DataFrame) -> DataFrame:
    """Collect each ``version``'s anchors found in an earlier text as ``matches``, by position."""
    anchors = outlines.select("id", "version", F.inline("anchors"))
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min(F.struct("id", "version", "place")).alias("first"),
        F.count_if("is_new").alias("n"),
    )
    match = F.struct(
        "place", "n_lines", "first.version.*", F.col("first.place").alias("at"), "n"
    )
    return (
        lookup_join(anchors, anchor_stats.filter("n > 1"), "anchor", "inner")
        .filter("first.id < id")
        .groupBy("version")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )


def _find_aligned_blocks(outlines: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return a row for each line range (``block``) a ``version`` shares with an earlier text."""
    doc_lines = outlines.select("version", "lines").hint("merge")
    overlaps = (
        _find_anchor_matches(outlines)
        .join(doc_lines, "version")
        .mapInArrow(rule.find_overlaps, OVERLAPS_SCHEMA)
    )
    line_hashes = F.slice("lines", F.col("start") + 1, F.col("end") - F.col("start"))[
        "hash"
    ]
    return (
        overlaps.join(doc_lines.withColumnRenamed("version", "earlier"), "earlier")
        .select("version", "later_lines", "seeds", line_hashes.alias("earlier_lines"))
        .mapInArrow(rule.align_overlaps, BLOCKS_SCHEMA)
    )


def _cuts(blocks: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the line ranges to remove from each ``version``.

    ``blocks`` holds the ranges shared with earlier texts. ``whole`` is the full range, removed from
    exact duplicates with an id greater than ``first_id``.
    """
    line_numbers = F.col("lines.number")
    full_range = F.struct(
        F.array_min(line_numbers).alias("first"),
        F.array_max(line_numbers).alias("last"),
    )
    duplicated = outlines.filter("is_copied AND size(anchors) > 0")
    return (
        duplicated.select("version", "id", full_range.alias("whole"))
        .unionByName(blocks, allowMissingColumns=True)
        .groupBy("version")
        .agg(
            F.collect_set("block").alias("blocks"),
            F.min("id").alias("first_id"),
            F.min("whole").alias("whole"),
        )
    )
