"""Matching texts with a table of literal patterns, of any size, without a nested loop.

A rule has a ``kind`` and a ``pattern``. An ``exact`` rule matches the text that equals its pattern,
a ``prefix`` rule every text that starts with it.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.operators.pinning import with_pinned
from footfall.sources.scratch import materialize
from footfall.tuning import MAX_BROADCAST_RULE_BYTES, MAX_INLINE_RULES

# So few rules, none of them longer than this, are prepared in place. That spares several jobs.
_MAX_SMALL_TABLE_RULES = 1_000
_MAX_SMALL_RULE_BYTES = 500
_RULE_BYTES_SQL = "octet_length(string(struct(pattern, outcome)))"

# Each prefix is also listed cut to the lengths at which a search for it must go on, and every entry
# has the least outcome among the rules that it starts with. A key begins with a mark of its kind.
_PREFIX_MARKERS_SQL = """
WITH prefixes AS (SELECT pattern, outcome FROM {rules} WHERE kind = 'prefix'),
posts AS (
    SELECT left(pattern, {lengths}[level - 1]) AS post, level
    FROM (SELECT pattern, int(array_position({lengths}, length(pattern))) AS own FROM prefixes)
    LATERAL VIEW explode(transform({strides}, stride -> own - own % stride)) AS level
    WHERE level > 0),
starts AS (
    SELECT post, left(post, n) AS pattern
    FROM posts LATERAL VIEW explode(slice({lengths}, 1, level)) AS n)
SELECT /*+ MERGE(prefixes) */ '^' || post AS _post, min(outcome) AS _outcome
FROM starts LEFT JOIN prefixes USING (pattern) GROUP BY post
UNION ALL
SELECT '=' || pattern, min(outcome) FROM {rules} WHERE kind = 'exact' GROUP BY pattern
"""


class PatternTable:
    """Rules with a ``kind``, a ``pattern`` and an ``outcome``, ready to be applied many times.

    A text finds its longest prefix by a binary search over the lengths that prefixes have, with one
    left join for each step (Waldvogel et al., "Scalable high speed IP routing lookups", 1997). Rows
    are never multiplied or aggregated, so the input is read once and may be a stream. The rules are
    broadcast if they are measured to be small, and a handful are simply tried in turn.
    """

    # Whether the rules are too large to broadcast, so that matching shuffles the texts.
    shuffles = False

    def __init__(self, rules: DataFrame):
        few = _collect_rules_if_small(rules)
        most_bytes = MAX_BROADCAST_RULE_BYTES.of(rules)
        self._inline = None
        if few and len(few) <= MAX_INLINE_RULES.of(rules) and few.nbytes <= most_bytes:
            self._inline = _build_inline_matcher(rules, few)
            return
        prepared = (
            _build_index_on_driver(rules, few)
            if few
            else _build_index_distributed(rules)
        )
        self._lengths, signposts, n_bytes = prepared
        self.shuffles = n_bytes > most_bytes
        self._signposts = signposts.hint("merge" if self.shuffles else "broadcast")

    def match(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        """Add as ``name`` the least outcome among the rules that match ``text``, or null."""
        own = [
            "`" + column.replace("`", "``") + "`"
            for column in df.columns
            if column != name
        ]
        if self._inline:
            rank, outcomes = self._inline
            ranked = with_pinned(
                df.select(*own, text.cast("string").alias("_text")), _rank=rank
            )
            return ranked.select(*own, F.get(outcomes, F.col("_rank")).alias(name))

        df = df.select(*own, F.concat(F.lit("^"), text).alias("_text"))
        df = df.join(self._signposts, F.expr("_post = '=' || substr(_text, 2)"), "left")
        level, best = "0", "_outcome"
        for stride in _binary_search_steps(self._lengths):
            df = df.selectExpr(*own, "_text", f"{level} AS _level", f"{best} AS _best")
            length = f"get({_int_array_sql(self._lengths)}, _level + {stride - 1}) + 1"
            key = f"if(length(_text) >= {length}, left(_text, {length}), NULL)"
            df = df.join(self._signposts, F.expr(f"_post = {key}"), "left")
            level = f"_level + if(_post IS NULL, 0, {stride})"
            best = "least(_best, _outcome)"
        return df.selectExpr(*own, f"{best} AS `{name}`")


def _build_index_distributed(rules: DataFrame) -> tuple[list[int], DataFrame, int]:
    """The lengths of the prefixes, the signposts, and a bound on their bytes."""
    # Patterns with k different lengths take up k * k / 2 characters, so this list stays short.
    ((lengths, n_bytes),) = rules.selectExpr(
        "sort_array(collect_set(length(pattern)) FILTER (WHERE kind = 'prefix'))",
        f"zeroifnull(sum({_RULE_BYTES_SQL}))",
    ).collect()
    strides = _binary_search_steps(lengths)
    arrays = {"lengths": _int_array_sql(lengths), "strides": _int_array_sql(strides)}
    signposts = rules.sparkSession.sql(
        _PREFIX_MARKERS_SQL.format(rules="{rules}", **arrays), rules=rules
    )
    return lengths, materialize(signposts), n_bytes * (len(strides) + 1)


def _collect_rules_if_small(rules: DataFrame) -> pa.Table | None:
    """``key``, ``outcome`` and its ``json`` of all rules, best first, if they are few and short."""
    key = "CASE kind WHEN 'exact' THEN '=' WHEN 'prefix' THEN '^' END || pattern"
    # Arrow takes a null struct only if its fields may be null too, as they may after this cast.
    outcome = f"CAST(outcome AS {rules.schema['outcome'].dataType.simpleString()})"
    is_short = f"{_RULE_BYTES_SQL} <= {_MAX_SMALL_RULE_BYTES}"
    ranked = rules.selectExpr(
        f"if({is_short}, {key}, NULL) AS key",
        f"if({is_short}, {outcome}, NULL) AS outcome",
    ).orderBy(F.asc_nulls_last("outcome"))
    few = (
        ranked.limit(_MAX_SMALL_TABLE_RULES + 1)
        .selectExpr("*", "to_json(struct(outcome)) AS json")
        .toArrow()
    )
    return (
        few
        if 0 < len(few) <= _MAX_SMALL_TABLE_RULES and not few["key"].null_count
        else None
    )


def _build_inline_matcher(rules: DataFrame, few: pa.Table) -> tuple[Column, Column]:
    """The rank of the best rule that matches ``_text``, and the outcomes in order of rank."""
    branches = []
    for rank, key in enumerate(few["key"].to_pylist()):
        # In hexadecimal, no character of a pattern can be mistaken for SQL.
        pattern = f"string(X'{key[1:].encode().hex()}')"
        matches = (
            f"startswith(_text, {pattern})" if key[0] == "^" else f"_text = {pattern}"
        )
        branches.append(f"WHEN {matches} THEN {rank}")
    listed = F.lit(f"[{','.join(few['json'].to_pylist())}]")
    outcomes = F.from_json(listed, ArrayType(rules.select("outcome").schema))["outcome"]
    return F.expr(f"CASE {' '.join(branches)} END"), outcomes


def _build_index_on_driver(
    rules: DataFrame, few: pa.Table
) -> tuple[list[int], DataFrame, int]:
    """The same as :func:`_prepare_many`, from the fetched rules."""
    keys, outcomes = few["key"], few["outcome"]
    ranks = {key: rank for rank, key in reversed(list(enumerate(keys.to_pylist())))}
    prefixes = [key for key in ranks if key.startswith("^")]
    lengths = sorted({len(key) - 1 for key in prefixes})
    posts = dict(ranks)
    for key in prefixes:
        starts = [key[: length + 1] for length in lengths if length < len(key)]
        for stride in _binary_search_steps(lengths):
            if passed := starts[: len(starts) - len(starts) % stride]:
                posts[passed[-1]] = min(
                    (ranks[s] for s in passed if s in ranks), default=None
                )
    signposts = pa.table(
        {"_post": list(posts), "_outcome": outcomes.take(list(posts.values()))}
    )
    return lengths, rules.sparkSession.createDataFrame(signposts), signposts.nbytes


def _binary_search_steps(lengths: list[int]) -> list[int]:
    return [2**step for step in reversed(range(len(lengths).bit_length()))]


def _int_array_sql(numbers: list[int]) -> str:
    return f"CAST(array({', '.join(map(str, numbers))}) AS array<int>)"
