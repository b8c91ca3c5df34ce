"""Build a prefix trie over conversation turns, using the burst trie algorithm.

Conversations with a common prefix can share its computation, both in training and in a prompt
cache. The trie identifies these prefixes and the number of tokens saved by sharing them.

All conversations start in one container. An oversized container bursts: its root becomes an access
trie node, and its suffixes are partitioned into new containers by their next turn id. Containers
within capacity are distributed across shards, where each is sorted and scanned to build its nodes
(Heinz, Zobel and Williams, "Burst tries", 2002). Access trie nodes then aggregate their subtrees.

With a common prompt, each burst would leave one container almost as large as before. Each pass
therefore bursts along the entire path of one conversation, the ``guide``, which is sampled by hash.
Like a random pivot in quicksort, this keeps the number of passes logarithmic at any trie depth.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.frames import broadcast_if_small, quoted_col
from footfall.llm.mixing import count_words
from footfall.llm.trie_sweep import NODE_SCHEMA, SWEEP_INPUT_COLUMNS, sweep_shard
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import RangePartitionedOrder
from footfall.sources.scratch import materialize

# The range join of guide path segments to their turns uses bins of 2 ** _BLOCK_BITS depths.
_BLOCK_BITS = 8


class PrefixTrie(NamedTuple):
    """A trie stored as two tables. Nodes are keyed by ``depth`` and ``conv_id`` (lowest member id).

    ``nodes`` also has ``parent_conv_id``, ``n_convs`` (member count), ``n_children``, ``n_words``
    (in the node's last turn), and the subtree totals ``n_leaves`` and ``saved_tokens`` (words saved
    by prefix sharing). ``ends`` maps each conversation, as ``member``, to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    container_turns: int = 1_024,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, with the root at depth 0. Ids must be integers.

    Ids found only in ``conversations`` are empty conversations, which end at the root. Turns are
    compared by a 128-bit digest of role and full text, so the text itself is never shuffled. No
    task holds more than ``container_turns`` turns; this setting does not affect the result.

    A null role or text is treated as empty, a null order sorts first, and rows with a null id are
    dropped. Ties in order are broken by digest, and duplicate rows count as separate turns. Other
    columns are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    if container_turns < 1:
        raise ValueError("a container must hold at least one turn")
    conv_id = quoted_col(id_col).cast("long").alias("conv_id")
    role, text = (
        F.coalesce(quoted_col(name), F.lit("")) for name in (role_col, text_col)
    )
    digests = turns.select(
        conv_id,
        quoted_col(order_col).alias("turn"),
        _hash_turn(role, text).alias("turn_id"),
        count_words(text).alias("n_words"),
    )
    digests = materialize(digests.dropna(subset="conv_id"))

    ordering = RangePartitionedOrder(digests, ["conv_id"], ["turn", "turn_id"])
    numbered = ordering.running_sums(
        digests, depth=F.lit(1), words_so_far=F.col("n_words")
    )
    ids = digests.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(conv_id).dropna())
    zero_cols = dict.fromkeys(["depth", "n_words", "words_so_far"], F.lit(0))
    roots = ids.distinct().withColumns({"turn_id": F.lit(b""), **zero_cols})
    root_container_cols = {"container": F.lit(b""), "under": F.lit(None).cast("long")}
    suffixes = numbered.drop("turn").unionByName(roots).withColumns(root_container_cols)

    nodes, ends = _build_subtrees(suffixes, container_turns)
    return PrefixTrie(nodes.drop("under"), ends)


def with_turns(
    nodes: DataFrame,
    turns: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``role`` and full ``text`` of each node's last turn; null at the root.

    ``nodes`` is any subset of the nodes that :func:`build_trie` built from ``turns``. Nulls, ties
    and duplicates are handled as in that function. The full trie stores each shared prefix once,
    and a conversation is recovered by walking from its terminal node to the root. Each node takes
    its turn from its lowest member id, so join keys are unique however many members it has.
    """
    role, text = (
        F.coalesce(quoted_col(name), F.lit("")) for name in (role_col, text_col)
    )
    turn_texts = turns.select(
        quoted_col(id_col).cast("long"),
        quoted_col(order_col),
        _hash_turn(role, text),
        role,
        text,
    ).toDF("conv_id", "turn", "turn_id", "role", "text")
    turn_texts = materialize(turn_texts.dropna(subset="conv_id"))
    ordering = RangePartitionedOrder(turn_texts, ["conv_id"], ["turn", "turn_id"])
    numbered = ordering.running_sums(turn_texts, depth=F.lit(1)).drop("turn", "turn_id")
    return nodes.drop("role", "text").join(numbered, ["conv_id", "depth"], "left")


def _hash_turn(role: Column, text: Column) -> Column:
    length_prefixed = F.concat(
        F.octet_length(role).cast("string"), F.lit(":"), role, text
    )
    return F.unhex(F.left(F.sha2(length_prefixed, 256), F.lit(32)))


def _build_subtrees(suffixes: DataFrame, capacity: int) -> PrefixTrie:
    """Build the subtree of each ``container``. Its root stores the parent guide in ``under``."""
    suffixes = materialize(suffixes)
    sizes = suffixes.groupBy("container").agg(
        F.count("*").alias("size"),
        F.min_by("conv_id", F.xxhash64("conv_id")).alias("guide"),
    )
    oversized = materialize(sizes.where(F.col("size") > capacity).drop("size"))
    n_oversized = oversized.count()
    if not n_oversized:
        return _build_local_tries(suffixes)

    with_guides = lookup_join(
        suffixes, broadcast_if_small(oversized, n_oversized), "container"
    )
    local_tries = _build_local_tries(with_guides.where("guide IS NULL"))
    bursting = with_guides.where("guide IS NOT NULL")
    paths = bursting.where("conv_id = guide").drop("conv_id")
    exits = materialize(_exits(bursting, paths))
    subtrees = _build_subtrees(_repartition_suffixes(suffixes, exits), capacity)

    branch_points = materialize(
        _find_branch_points(exits, subtrees.nodes.where("under IS NOT NULL"))
    )
    nodes = local_tries.nodes.unionByName(
        _build_guide_nodes(branch_points, paths)
    ).unionByName(_attach_subtrees(subtrees.nodes, branch_points))
    terminal_exits = exits.where("next_id IS NULL").selectExpr(
        "conv_id AS member", "guide", "fork"
    )
    ends = lookup_join(terminal_exits, branch_points, ["guide", "fork"]).select(
        "member", "conv_id", "fork"
    )
    return PrefixTrie(
        materialize(nodes), local_tries.ends.union(ends).union(subtrees.ends)
    )


def _build_local_tries(suffixes: DataFrame) -> PrefixTrie:
    shards = suffixes.select(*SWEEP_INPUT_COLUMNS).repartition("container")
    sorted_shards = shards.sortWithinPartitions("container", "conv_id", "depth")
    nodes = materialize(
        sorted_shards.mapInArrow(sweep_shard, from_arrow_schema(NODE_SCHEMA))
    )
    ends = nodes.select(F.explode("ends").alias("member"), "conv_id", "depth")
    return PrefixTrie(nodes.drop("ends"), ends)


def _exits(bursting: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each suffix's last depth on its guide's path (``fork``) and its ``next_id``."""
    guide_turns = paths.select("guide", "depth", F.col("turn_id").alias("guide_id"))
    divergence = F.struct(
        (F.col("depth") - 1).alias("fork"),
        (F.col("words_so_far") - F.col("n_words")).alias("shared_words"),
        F.col("turn_id").alias("next_id"),
    )
    first_divergence = F.min(
        F.when(~F.col("turn_id").eqNullSafe(F.col("guide_id")), divergence)
    )
    return (
        lookup_join(bursting, guide_turns, ["guide", "depth"])
        .groupBy("conv_id", "guide")
        .agg(
            F.coalesce(first_divergence["fork"], F.max("depth")).alias("fork"),
            F.coalesce(first_divergence["shared_words"], F.max("words_so_far")).alias(
                "shared_words"
            ),
            first_divergence["next_id"].alias("next_id"),
        )
    )


def _repartition_suffixes(suffixes: DataFrame, exits: DataFrame) -> DataFrame:
    """Assign the turns after each fork to a new container keyed by guide, fork and next turn id."""
    key_prefix = F.format_string("%d:%d:", "guide", "fork").cast("binary")
    return (
        lookup_join(suffixes, exits, "conv_id", "inner")
        .where("depth > fork")
        .withColumns(
            {"container": F.concat(key_prefix, "next_id"), "under": F.col("guide")}
        )
        .select(suffixes.columns)
    )


def _find_branch_points(exits: DataFrame, subtree_roots: DataFrame) -> DataFrame:
    """Return the guide path nodes where suffixes end or diverge, with totals to the path's end.

    A path with ``k`` forks needs about ``k * k / 2`` input turns, so window partitions stay small.
    """
    saved_words = F.when(F.col("conv_id") != F.col("guide"), F.col("shared_words"))
    exit_stats = exits.select(
        "guide", "fork", "conv_id", saved_words.alias("saved_tokens")
    )
    subtree_stats = subtree_roots.selectExpr(
        "under AS guide", "depth - 1 AS fork", "n_leaves", "saved_tokens"
    )
    bottom_up_window = Window.partitionBy("guide").orderBy(F.desc("fork"))
    has_path_child = (F.row_number().over(bottom_up_window) > 1).cast("long")
    branch_leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves"))
    return (
        exit_stats.unionByName(subtree_stats, allowMissingColumns=True)
        .groupBy("guide", "fork")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("conv_id").alias("n_convs"),
            F.count("n_leaves").alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"),
            F.zeroifnull(F.sum("saved_tokens")).alias("saved_tokens"),
        )
        .withColumn("n_children", F.col("n_children") + has_path_child)
        .select(
            "guide",
            "fork",
            "n_children",
            F.min("conv_id").over(bottom_up_window).alias("conv_id"),
            F.sum("n_convs").over(bottom_up_window).alias("n_convs"),
            F.sum(branch_leaves).over(bottom_up_window).alias("n_leaves"),
            F.sum("saved_tokens").over(bottom_up_window).alias("saved_from_root"),
        )
        .withColumn("above", F.lead(F.struct("fork", "conv_id")).over(bottom_up_window))
    )


def _build_guide_nodes(branch_points: DataFrame, paths: DataFrame) -> DataFrame:
    """Build one node per guide turn. Nodes between consecutive forks have the same members."""
    depth = F.col("depth")
    start_depth = F.coalesce(F.col("above.fork") + 1, F.lit(0))
    blocks = F.sequence(
        F.shiftright(start_depth, _BLOCK_BITS), F.shiftright("fork", _BLOCK_BITS)
    )
    segments = branch_points.withColumn("block", F.explode(blocks))
    is_subtree_root = depth == F.col("top")
    parent_id = F.when(depth == start_depth, F.col("above.conv_id")).when(
        ~is_subtree_root, F.col("conv_id")
    )
    saved_in_ancestors = (F.col("n_convs") - 1) * (
        F.col("words_so_far") - F.col("n_words")
    )
    return (
        lookup_join(
            paths, paths.groupBy("guide").agg(F.min("depth").alias("top")), "guide"
        )
        .withColumn("block", F.shiftright(depth, _BLOCK_BITS))
        .join(segments, ["guide", "block"])
        .where(depth.between(start_depth, F.col("fork")))
        .select(
            "conv_id",
            "depth",
            parent_id.alias("parent_conv_id"),
            "n_convs",
            F.when(depth < F.col("fork"), 1)
            .otherwise(F.col("n_children"))
            .alias("n_children"),
            "n_leaves",
            (F.col("saved_from_root") - saved_in_ancestors).alias("saved_tokens"),
            "n_words",
            F.when(is_subtree_root, F.col("under")).alias("under"),
        )
    )


def _attach_subtrees(nodes: DataFrame, branch_points: DataFrame) -> DataFrame:
    """Return ``nodes`` with each subtree root's parent set to its branch point."""
    parents = branch_points.selectExpr(
        "guide AS under", "fork + 1 AS depth", "conv_id AS parent_conv_id"
    )
    subtree_roots = nodes.where("under IS NOT NULL").drop("parent_conv_id")
    attached_roots = lookup_join(subtree_roots, parents, ["under", "depth"]).drop(
        "under"
    )
    return nodes.where("under IS NULL").unionByName(
        attached_roots, allowMissingColumns=True
    )
