"""Infer the site's URL templates from request paths.

The distinct paths form a trie of segments, which is resolved top-down. Where a node has many
children, the infrequent ones are treated as path parameters, such as ids, and are collapsed into
``*``, merging their subtrees.

Each path is represented as a resolved prefix ``head``, which ends in a slash, and its remaining
segments ``rest``. Paths with the same prefix form a subtree. A large subtree is resolved with
aggregations up to its next branch point, at any depth. A small one is resolved in a single task.
"""

import sys
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.counting import count_distinct_ids
from footfall.operators.joins import lookup_join
from footfall.sources.scratch import materialize
from footfall.tuning import ROWS_PER_SLICE

# Pickle this module by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WILDCARD = "*"


@dataclass(frozen=True)
class _WildcardRule:
    max_distinct: int
    min_percent: int

    def applies(self, segment, n_requests, n_distinct, n_all):
        """Return whether a segment should become a wildcard. Accepts Python values or Columns."""
        is_rare = 100 * n_requests < self.min_percent * n_all
        return (n_distinct > self.max_distinct) & (segment != "") & is_rare


def infer_path_templates(
    requests: DataFrame, max_distinct: int = 20, min_percent: int = 1
) -> DataFrame:
    """Return each ``path`` with its ``template``, ``n_requests`` and the template's ``n_paths``.

    At each position, requests are grouped by their resolved prefix. If a group has more than
    ``max_distinct`` distinct next segments, the non-empty ones that account for less than
    ``min_percent`` of its requests are replaced with ``*``. Null paths are dropped.
    """
    folding = _WildcardRule(max_distinct, min_percent)
    n_segments = F.col("n_segments")
    path_counts = count_distinct_ids(
        requests.dropna(subset="path"), ["path"], n_requests="request_id"
    )
    paths = path_counts.withColumns({"head": F.lit(""), "rest": F.split("path", "/")})
    can_collapse = F.col("n_paths") > max_distinct
    fits_in_task = n_segments <= ROWS_PER_SLICE.of(requests)

    resolved_dfs = []
    while True:
        paths = materialize(paths)
        pending = paths.filter(F.size("rest") > 0)
        subtree_sizes = pending.groupBy("head").agg(
            F.count("*").alias("n_paths"), F.sum(F.size("rest")).alias("n_segments")
        )
        subtrees = materialize(
            subtree_sizes.filter(can_collapse).select(
                "head", fits_in_task.alias("fits")
            )
        )
        flagged = lookup_join(pending, subtrees, "head")
        resolved_dfs += [
            paths.filter(F.size("rest") == 0),
            flagged.filter("fits IS NULL").drop("fits"),
            _infer_templates_per_prefix(flagged.filter("fits").drop("fits"), folding),
        ]
        if subtrees.filter("NOT fits").isEmpty():
            break
        paths = _settle_until_branching(
            flagged.filter("NOT fits").drop("fits"), folding
        )

    template = F.regexp_replace(_append_segments(F.col("rest")), r"/\z", "").alias(
        "template"
    )
    resolved = materialize(
        reduce(DataFrame.union, resolved_dfs).select("path", template, "n_requests")
    )
    template_counts = resolved.groupBy("template").agg(F.count("*").alias("n_paths"))
    return lookup_join(resolved, template_counts, "template")


def _settle_until_branching(paths: DataFrame, folding: _WildcardRule) -> DataFrame:
    """Resolve each subtree's segments up to and including its first branch point.

    All positions are evaluated at once as if the subtree never branched, which holds up to there.
    """
    position_keys = ["head", "place"]
    segment_counts = materialize(
        paths.select(
            "head", F.posexplode("rest").alias("place", "segment"), "n_requests"
        )
        .groupBy(*position_keys, "segment")
        .agg(F.sum("n_requests").alias("n_requests"))
    )
    totals = segment_counts.groupBy(position_keys).agg(
        F.count("*").alias("n_distinct"), F.sum("n_requests").alias("n_all")
    )
    is_wildcard = folding.applies(
        *map(F.col, ["segment", "n_requests", "n_distinct", "n_all"])
    )
    sorted_outcomes = F.sort_array(F.collect_list(F.struct("place", "outcomes")))[
        "outcomes"
    ]
    last_position = F.coalesce(
        F.min(F.when(F.size("outcomes") > 1, F.col("place"))), F.max("place")
    )
    prefix_extensions = (
        lookup_join(segment_counts, totals, position_keys)
        .groupBy(position_keys)
        .agg(
            F.collect_set(
                F.when(is_wildcard, WILDCARD).otherwise(F.col("segment"))
            ).alias("outcomes")
        )
        .groupBy("head")
        .agg(F.slice(sorted_outcomes, 1, last_position + 1).alias("stretch"))
    )

    def resolve_segment(segment: Column, position: Column) -> Column:
        is_literal = F.array_contains(F.get("stretch", position), segment)
        return F.when(is_literal, segment).otherwise(WILDCARD)

    updated_cols = {
        "head": _append_segments(
            F.transform(F.slice("rest", 1, F.size("stretch")), resolve_segment)
        ),
        "rest": F.slice("rest", F.size("stretch") + 1, F.size("rest")),
    }
    return (
        lookup_join(paths, prefix_extensions, "head")
        .withColumns(updated_cols)
        .drop("stretch")
    )


def _infer_templates_per_prefix(paths: DataFrame, folding: _WildcardRule) -> DataFrame:
    def resolve_subtree(subtree: pa.Table) -> pa.Table:
        suffixes = subtree["rest"].to_pylist()
        _replace_wildcards_in_place(
            suffixes, subtree["n_requests"].to_pylist(), folding
        )
        return subtree.drop_columns("rest").append_column("rest", pa.array(suffixes))

    return paths.groupBy("head").applyInArrow(
        resolve_subtree, paths.schema.toNullable()
    )


def _replace_wildcards_in_place(
    paths: list[list[str]], weights: list[int], folding: _WildcardRule
) -> None:
    stack = [(0, list(zip(paths, weights, strict=True)))]
    while stack:
        depth, weighted_paths = stack.pop()
        counts, branches = Counter(), defaultdict(list)
        for path, weight in weighted_paths:
            counts[path[depth]] += weight
        n_all = counts.total()
        for path, weight in weighted_paths:
            if folding.applies(path[depth], counts[path[depth]], len(counts), n_all):
                path[depth] = WILDCARD
            if len(path) > depth + 1:
                branches[path[depth]].append((path, weight))
        stack += [
            (depth + 1, branch)
            for branch in branches.values()
            if len(branch) > folding.max_distinct
        ]


def _append_segments(segments: Column) -> Column:
    """Append ``segments`` to ``head``, each followed by a slash."""
    return F.concat("head", F.array_join(F.array_append(segments, ""), "/"))
