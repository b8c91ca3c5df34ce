"""Cluster near-duplicate documents using LSH banding over SetSketches.

1. Every text is sketched, and texts with identical shingle sets are deduplicated.
2. Texts that match in a band share a bucket. All buckets with the same minimum id (the pivot) form
   a neighbourhood. Its members are stored once with their shingle sets and registers, so raw text
   is never shuffled to a comparison task or sketched there.
3. Each task estimates and verifies the links within a tile. Most neighbourhoods fit in one tile.
   Dense texts, those with too many neighbours, are randomly partitioned into tiles, which is enough
   to connect their closest duplicates.
4. Links missed by that partitioning are recovered by prefix filtering: dense texts whose rarest
   shingles allow a link between their clusters form new, much smaller neighbourhoods, which are
   compared exhaustively. Those tiles are first screened with parity maps, and shingle sets are
   joined only for the remaining candidates.

Pairs are never materialized as rows: each tile returns a spanning forest, and the clusters are its
connected components.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import with_computed_columns
from footfall.llm.components import connected_components
from footfall.llm.frames import (
    join_lookup,
    broadcast_if_small,
    quoted_col,
    hash_uniform,
)
from footfall.llm.near_links import (
    SET_SUMMARY_SCHEMA,
    SHINGLE_SET_SCHEMA,
    SimilarityRule,
)
from footfall.llm.parity_filter import (
    BOTH,
    LEFT,
    RIGHT,
    CANDIDATE_COLUMNS,
    screen_tiles,
)
from footfall.llm.set_sketch import Banding
from footfall.operators.joins import lookup_join
from footfall.sources.scratch import checkpoint, materialize

# A text uses one slot in a block per this many shingles, with a minimum of one slot.
_SHINGLES_PER_PLACE = 1_000

# Approximate number of shingles in the texts sampled to estimate shingle frequencies, and the
# maximum number of counts that a task holds. Affects performance only.
_SAMPLED_SHINGLES = 500_000

# Join key for shingle sets. If texts share an id, a tile gets only those of the requested size.
_SET_KEY = ["doc_id", "n_shingles"]


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_size: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster texts by linking pairs whose shingle Jaccard similarity is at least ``percent``.

    Text is split on ASCII whitespace with A-Z lowercased. A text with fewer than ``shingle_words``
    words is a single shingle; one that is null or has no words is never linked. Every link is
    verified against the full sets of 64-bit shingle hashes. ``miss_rate`` is the false negative
    rate for pairs exactly at the threshold; more similar pairs are missed less often.
    ``block_size`` limits how many texts a task compares at once and never affects the result.

    Returns one row per input row: the integer ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the cluster) and ``kept`` (whether the two ids are equal). Rows that share an id
    share a cluster. Rows with a null id are never linked and always kept. Long texts are not
    truncated, extra columns are ignored, and empty input returns an empty result.
    """
    if not (
        0 < percent <= 100
        and shingle_words > 0
        and 0 < miss_rate < 1
        and block_size > 0
    ):
        raise ValueError(
            "percent, shingle_words, miss_rate or block_size is out of range"
        )
    rule = SimilarityRule(
        percent, shingle_words, Banding.tuned(percent / 100, miss_rate)
    )
    texts = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        quoted_col(text_col).alias("text"),
    )
    sketch_schema = "n_shingles long, digest binary, bands array<long>"
    sketched = with_computed_columns(
        texts, F.col("text"), rule.summarise, sketch_schema
    )
    sketches = materialize(sketched.drop("text"))

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_ids = valid_sketches.groupBy("digest").agg(F.min("doc_id").alias("first"))
    exact_links = join_lookup(valid_sketches, F.col("digest"), canonical_ids).select(
        "doc_id", "first"
    )
    n_slots = F.greatest(F.lit(1), F.col("n_shingles") / _SHINGLES_PER_PLACE)
    block_share = (n_slots / block_size).cast("decimal(24, 9)")
    members = _flag_dense_neighbourhoods(
        _build_lsh_neighbourhoods(valid_sketches).withColumn("share", block_share)
    )
    texts = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    sets = with_computed_columns(
        texts.distinct(), F.col("text"), rule.describe, SHINGLE_SET_SCHEMA
    ).drop("text")
    # Another row with a member's id may have no words. The merge hint stops Spark from broadcasting
    # the sets based on the checkpoint's unreliable size estimate.
    sets = checkpoint(sets.filter(F.size("shingles") > 0)).hint("merge")

    roots = connected_components(
        _links(_build_initial_tiles(members), sets, rule).union(exact_links)
    )
    dense_members = members.filter("is_crowded")
    if not dense_members.isEmpty():
        summaries = _build_set_summaries(dense_members, sets, roots, rule)
        candidates = _build_prefix_filter_neighbourhoods(summaries, percent).withColumn(
            "share", block_share
        )
        tiles = _screened(_build_exhaustive_tiles(candidates), percent)
        roots = connected_components(_links(tiles, sets, rule).union(roots))

    component_id = F.coalesce("root", "doc_id")
    return join_lookup(sketches, F.col("doc_id"), roots).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    uncut: DataFrame | None = None,
    **options,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates` with ``options``, with all columns.

    ``uncut`` optionally holds the documents from before an earlier step shortened them. A document
    that was shortened but is not empty is then matched on both its original and current text.
    """
    texts = docs.select(quoted_col(id_col), quoted_col(text_col)).toDF("doc_id", "text")
    if uncut is not None:
        originals = uncut.select(quoted_col(id_col), quoted_col(text_col)).toDF(
            "doc_id", "text"
        )
        texts = texts.union(
            originals.join(_find_shortened_ids(originals, texts), "doc_id", "left_semi")
        )
    clusters = find_near_duplicates(texts, **options)
    duplicate_ids = broadcast_if_small(
        materialize(clusters.filter("NOT kept").select("doc_id"))
    )
    rows = docs.select(quoted_col(id_col).alias("doc_id"), F.struct("*").alias("row"))
    return rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def _find_shortened_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    size = F.octet_length("text")
    old = before.select("doc_id", size.alias("old"))
    new = after.select("doc_id", size.alias("new"))
    sizes = old.unionByName(new, allowMissingColumns=True).groupBy("doc_id")
    shortened = sizes.agg(
        F.max("new").between(1, F.max("old") - 1).alias("is_shortened")
    )
    return broadcast_if_small(
        materialize(shortened.filter("is_shortened").select("doc_id"))
    )


def _build_lsh_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and each ``pivot`` for distinct sets that share a band."""
    sets = sketches.groupBy("digest", "n_shingles", "bands").agg(
        F.min("doc_id").alias("doc_id")
    )
    banded = sets.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    id_bounds = F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    buckets = banded.groupBy("band").agg(*id_bounds)
    pivots = broadcast_if_small(
        materialize(buckets.filter("pivot < last").drop("last"))
    )
    return materialize(banded.join(pivots, "band").drop("band").distinct())


def _build_set_summaries(
    dense_members: DataFrame, sets: DataFrame, roots: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return each dense text's ``SET_SUMMARY_SCHEMA`` columns and current cluster ``label``."""
    ids = dense_members.select("doc_id", "n_shingles").distinct()
    n_shingles = ids.agg(F.sum("n_shingles")).first()[0]
    dense_sets = sets.drop("registers").join(
        broadcast_if_small(ids), "doc_id", "left_semi"
    )
    sample = dense_sets.filter(
        hash_uniform("doc_id", "shingles") * n_shingles < _SAMPLED_SHINGLES
    )

    summarize = partial(rule.outline, frequencies=_count_frequent_shingles(sample))
    summaries = join_lookup(
        dense_sets.mapInArrow(summarize, SET_SUMMARY_SCHEMA), F.col("doc_id"), roots
    )
    return materialize(
        summaries.withColumn("label", F.coalesce("root", "doc_id")).drop("root")
    )


def _build_prefix_filter_neighbourhoods(
    summaries: DataFrame, percent: int
) -> DataFrame:
    """Build neighbourhoods, with ``label`` and ``parity``, that cover all remaining links.

    Under any fixed shingle order, the first shingle shared by two linked texts must be followed by
    enough shingles in both to reach the required overlap (the prefix and positional filters of Xiao
    et al., 2008). Ordering rare shingles first keeps texts that only share a template out of the
    same bucket.
    """
    prefixes = summaries.select(
        *_SET_KEY, "label", F.posexplode("rarest").alias("place", "shingle")
    )
    buckets = prefixes.groupBy("shingle").agg(
        F.min("doc_id").alias("pivot"),
        F.min("n_shingles").alias("smallest"),
        (F.min("label") < F.max("label")).alias("divided"),
    )
    size = F.col("n_shingles")
    can_link = (100 + percent) * (size - F.col("place")) >= percent * (
        size + F.col("smallest")
    )
    candidates = lookup_join(
        prefixes, buckets.filter("divided"), "shingle", "inner"
    ).filter(can_link)
    members = candidates.select("pivot", *_SET_KEY).distinct()
    return materialize(members.join(summaries.drop("rarest"), _SET_KEY))


def _count_frequent_shingles(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's most frequent shingles, sorted by hash, and their counts.

    The maximum hash is appended as a sentinel. Both arrays are bounded regardless of text length.
    """
    counts = (
        sample.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    )
    top_shingles = (
        counts.orderBy(F.desc("count"), "shingle").limit(_SAMPLED_SHINGLES).toArrow()
    )
    shingles = np.append(top_shingles["shingle"].to_numpy(), -1).view(np.uint64)
    order = np.argsort(shingles, kind="stable")
    return shingles[order], np.append(top_shingles["count"].to_numpy(), 0)[order]


def _flag_dense_neighbourhoods(members: DataFrame) -> DataFrame:
    """Add ``is_crowded``, which flags dense texts whose combined neighbourhoods exceed one block.

    Also adds ``home``, the pivot of the text's largest neighbourhood.
    """
    sizes = members.groupBy("pivot").agg(F.sum("share").alias("size"))
    density_flags = (
        lookup_join(members, sizes, "pivot")
        .groupBy("doc_id")
        .agg(
            (F.sum("size") > 1).alias("is_crowded"),
            F.max(F.struct("size", "pivot"))["pivot"].alias("home"),
        )
    )
    return materialize(members.join(density_flags, "doc_id"))


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood to compare its non-dense texts with all other members.

    Each dense text is also hashed into up to two tiles of its ``home`` neighbourhood, which
    connects those tiles.
    """
    sparse_pivots = members.filter("NOT is_crowded").select("pivot").distinct()
    side = F.when(F.col("is_crowded"), RIGHT).otherwise(BOTH)
    unsplit = lookup_join(members, sparse_pivots, "pivot", "left_semi")

    dense_members = members.filter("is_crowded AND pivot = home")
    sizes = dense_members.groupBy("pivot").agg(
        F.ceil(F.sum("share")).cast("long").alias("n_blocks")
    )
    blocks = F.array_distinct(
        F.array(*[_block(F.col("n_blocks"), seed) for seed in (0, 1)])
    )
    partitioned = lookup_join(dense_members, sizes, "pivot").withColumn(
        "block", F.explode(blocks)
    )
    return (
        unsplit.select(*_SET_KEY, F.xxhash64("pivot").alias("tile"), side.alias("side"))
        .union(partitioned.select(*_SET_KEY, F.xxhash64("pivot", "block"), F.lit(BOTH)))
        .withColumn("label", F.col("doc_id"))
    )


def _build_exhaustive_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a neighbourhood, except pairs within its largest cluster.

    Texts from the minority clusters fill the first blocks, and each of those blocks is paired with
    itself and with every later block.
    """
    clusters = members.groupBy("pivot", "label").agg(F.sum("share").alias("share"))
    layouts = clusters.groupBy("pivot").agg(
        F.max(F.struct("share", "label"))["label"].alias("main"),
        F.ceil(F.max("share")).cast("long").alias("n_main"),
        F.ceil(F.sum("share") - F.max("share")).cast("long").alias("n_stray"),
    )

    block = F.col("block")
    other = F.col("other")
    n_minority = F.col("n_stray")
    is_minority = F.col("label") != F.col("main")
    block_id = F.when(is_minority, _block(n_minority, 2)).otherwise(
        n_minority + _block(F.col("n_main"), 2)
    )
    last_block = (
        F.when(is_minority, n_minority + F.col("n_main")).otherwise(n_minority) - 1
    )
    return (
        lookup_join(members, layouts.filter(n_minority > 0), "pivot", "inner")
        .withColumns(
            {"block": block_id, "other": F.explode(F.sequence(F.lit(0), last_block))}
        )
        .select(
            *_SET_KEY,
            F.xxhash64("pivot", F.least(block, other), F.greatest(block, other)).alias(
                "tile"
            ),
            F.when(block < other, LEFT)
            .when(block > other, RIGHT)
            .otherwise(BOTH)
            .alias("side"),
            "label",
            "parity",
        )
    )


def _screened(tiles: DataFrame, percent: int) -> DataFrame:
    """Filter out texts whose parity maps rule out any new link within their tile."""
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    screen = partial(screen_tiles, percent=percent)
    return partitioned.mapInArrow(
        screen, tiles.select(CANDIDATE_COLUMNS).schema.toNullable()
    ).distinct()


def _block(n_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "pivot", "doc_id"), n_blocks)


def _links(tiles: DataFrame, sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    sets_with_size = sets.withColumn("n_shingles", F.size("shingles").cast("long"))
    rows = tiles.join(sets_with_size, _SET_KEY).drop(*_SET_KEY)
    partitioned = rows.repartition("tile").sortWithinPartitions("tile", "side")
    return partitioned.mapInArrow(rule.link_tiles, "label long, joined long")
