"""Build a Merkle manifest for a dataset: a single root and an inclusion proof for each row.

Rows are ranked within their group, and the digits of a rank encode the path to its leaf. The leaves
of a block differ only in their low-order digits and are co-located with a single shuffle.
Aggregating over one digit column at a time then nests the block's tree in a single struct, and the
block roots become the leaves of the next tier. In the top-down pass, ``transform`` attaches sibling
digests to each level's children and ``inline`` explodes them, so proofs are built without a join.

Digests are lowercase hexadecimal SHA-256 strings and are hashed in that text form.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import join_lookup, quoted_col, columns_except
from footfall.operators.ordering import RangePartitionedOrder
from footfall.session import session_settings
from footfall.sources.scratch import materialize
from footfall.tuning import ROWS_PER_SLICE

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One step per level from the leaf up: the concatenated sibling digests left and right of the path.
PROOF_TYPE = "array<struct<before: string, after: string>>"
_INHERITED_COLUMNS = ("subroot", "root", "proof")
_MIN_SLICE_SIZE = 256
_DIGEST_SEQUENCE_PATTERN = r"\A(?:[0-9a-f]{64})*+\z"


class _Tier(NamedTuple):
    """Materialized ``tree``, ``rank``, ``node`` rows, with nodes nested ``n_levels`` deep."""

    blocks: DataFrame
    n_levels: int


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash ``fields`` in full, encoding each as ``<byte count>:<text>``, or ``-`` if null.

    This distinguishes null from the empty string and keeps field boundaries unambiguous.
    """
    texts = [quoted_col(name).cast("string") for name in fields]
    prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(F.concat(*[F.coalesce(field, F.lit("-")) for field in prefixed]), 256)


def build_manifest(
    leaves: DataFrame,
    group_col: str = "lang",
    id_col: str = "doc_id",
    leaf_col: str = "leaf",
    fan_out: int = 2,
    block_levels: int = 8,
) -> DataFrame:
    """Add each row's ``subroot``, the overall ``root`` and the row's inclusion ``proof``.

    Leaves are sorted by id within each group. Each run of ``fan_out`` nodes, including a shorter
    final run, is hashed into a parent until only the group's subroot remains. The subroots, sorted
    by group, are combined into the root in the same way. A block has ``fan_out ** block_levels``
    leaves regardless of the size or number of groups, and its size doesn't affect the result.

    Null groups and ids sort first, and a null leaf is treated as the empty string. Ties on id are
    broken by leaf, and each duplicate row is a separate leaf. Other columns are shuffled with the
    leaves, so drop text columns first. Existing columns with the output names are replaced. Empty
    input returns an empty result.
    """
    group_tiers, top_tiers = _build_all_tiers(
        leaves, group_col, id_col, leaf_col, fan_out, block_levels
    )
    empty_proof = F.array().cast(PROOF_TYPE).alias("proof")
    root = top_tiers[-1].blocks.select(
        "tree", "rank", F.col("node.digest").alias("root"), empty_proof
    )
    subroots = _propagate_proofs(top_tiers, root, fan_out).selectExpr(
        "node.row AS tree", "0L AS rank", "node.digest AS subroot", "root", "proof"
    )
    return _propagate_proofs(group_tiers, subroots, fan_out).select(
        "node.row.*", *_INHERITED_COLUMNS
    )


def compute_merkle_root(
    leaves: DataFrame,
    group_col: str = "lang",
    id_col: str = "doc_id",
    leaf_col: str = "leaf",
    fan_out: int = 2,
    block_levels: int = 8,
) -> str | None:
    """Return the :func:`build_manifest` root without computing proofs, or None for empty input."""
    _, top_tiers = _build_all_tiers(
        leaves, group_col, id_col, leaf_col, fan_out, block_levels
    )
    return top_tiers[-1].blocks.agg(F.max("node.digest")).first()[0]


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from ``leaf`` and its ``proof``. Returns null if either is null."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def audit_copy(
    original: DataFrame,
    copy: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    id_col: str = "doc_id",
) -> DataFrame:
    """Build the manifest of ``original`` and check that each of its rows is unchanged in ``copy``.

    Returns the id, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` (the root recomputed
    from the copy's row and the proof) and ``verified``. If several rows in ``copy`` share the id,
    including a null id, an unchanged row is preferred, then the smallest digest. If there is no
    such row, ``folded_root`` is null and ``verified`` is false. Texts of any length are hashed
    before any shuffle, and columns outside ``fields`` are ignored. See :func:`build_manifest` for
    the ordering of ties and duplicates.
    """
    row_id = quoted_col(id_col).alias("id")
    leaf = leaf_digest(fields).alias("leaf")
    copy_leaves = materialize(copy.select(row_id, leaf))
    join_key = F.struct("id", "leaf")
    exact_lookup = copy_leaves.distinct().select(
        join_key, F.col("leaf").alias("unchanged")
    )
    id_lookup = copy_leaves.groupBy("id").agg(F.min("leaf").alias("by_id"))

    leaves = original.select(row_id, leaf, quoted_col(group_col).alias("group"))
    leaves = join_lookup(
        join_lookup(leaves, join_key, exact_lookup), F.col("id"), id_lookup
    )
    leaves = leaves.select(
        "id", "group", "leaf", F.coalesce("unchanged", "by_id").alias("shown")
    )
    return (
        build_manifest(leaves, "group", "id")
        .withColumn(
            "folded_root", compute_root_from_proof(F.col("shown"), F.col("proof"))
        )
        .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
        .select(
            F.col("id").alias(id_col),
            "leaf",
            *_INHERITED_COLUMNS,
            "folded_root",
            "verified",
        )
    )


def verify_copy(
    copy: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Verify ``copy`` against a stored ``manifest``, trusting only the published ``root``.

    The original dataset isn't needed. Returns each id in either table with ``n_listed`` (manifest
    entries whose proofs verify against ``root``), ``n_found`` (rows in the copy), ``n_intact``
    (rows matched one-to-one with an entry) and a ``status``: ``intact``, ``missing``, ``unlisted``
    or, if the id has both a missing and an unlisted row, ``changed``. Forged entries are ignored,
    so their rows are reported as unlisted.

    A proof shows inclusion, so a shard can be verified with only its own entries. It can't detect a
    row deleted from both tables; compare the copy's :func:`compute_merkle_root` for that.

    Null is treated as a regular id. Duplicate entries count once, and a row that occurs more often
    than it was listed is unlisted. Only digests are shuffled, regardless of text length. Other
    columns are ignored, and two empty inputs return an empty result.
    """
    row_id = quoted_col(id_col).alias("id")
    proof = F.col("proof")
    # Siblings must be digests, or a document that quotes a digest could be used to forge its proof.
    is_well_formed = F.forall(
        F.concat(proof["before"], proof["after"]),
        lambda siblings: siblings.rlike(_DIGEST_SEQUENCE_PATTERN),
    )
    verified = manifest.filter(
        is_well_formed & (compute_root_from_proof(F.col("leaf"), proof) == root)
    )
    listed = verified.select(
        row_id, "leaf", F.sha2(F.to_json(proof), 256).alias("place")
    ).distinct()
    found = copy.select(
        row_id, leaf_digest(fields).alias("leaf"), F.lit(True).alias("is_row")
    )

    n_listed, n_found, n_intact = map(F.col, ("n_listed", "n_found", "n_intact"))
    has_missing = n_intact < n_listed
    has_extra = n_intact < n_found
    status = (
        F.when(has_missing & has_extra, "changed")
        .when(has_missing, "missing")
        .when(has_extra, "unlisted")
    )
    return (
        listed.unionByName(found, allowMissingColumns=True)
        .groupBy("id", "leaf")
        .agg(F.count("place").alias("n_listed"), F.count("is_row").alias("n_found"))
        .groupBy(F.col("id").alias(id_col))
        .agg(
            F.sum(n_listed).alias("n_listed"),
            F.sum(n_found).alias("n_found"),
            F.sum(F.least(n_listed, n_found)).alias("n_intact"),
        )
        .withColumn("status", status.otherwise("intact"))
    )


def _build_all_tiers(
    leaves: DataFrame,
    group_col: str,
    id_col: str,
    leaf_col: str,
    fan_out: int,
    block_levels: int,
) -> tuple[list[_Tier], list[_Tier]]:
    """Build the tiers from the leaves to the subroots, and from the subroots to the root."""
    if fan_out < 2 or block_levels < 1:
        raise ValueError("fan_out must be at least 2, and block_levels at least 1")
    entries = leaves.select(
        quoted_col(group_col).alias("tree"),
        quoted_col(id_col).alias("id"),
        F.coalesce(quoted_col(leaf_col), F.lit("")).alias("digest"),
        F.struct(*columns_except(leaves, _INHERITED_COLUMNS)).alias("row"),
    )
    group_tiers = _build_tiers(materialize(entries), fan_out, block_levels)
    subroots = group_tiers[-1].blocks.selectExpr(
        "0 AS tree", "tree AS id", "node.digest", "tree AS row"
    )
    return group_tiers, _build_tiers(subroots, fan_out, block_levels)


def _build_tiers(entries: DataFrame, fan_out: int, block_levels: int) -> list[_Tier]:
    """Build tiers over ``tree``, ``id``, ``digest``, ``row`` until each tree has a single block."""
    max_leaves, n_entries = (
        entries.groupBy("tree").count().agg(F.max("count"), F.sum("count")).first()
    )
    height = 1
    while fan_out**height < (max_leaves or 0):
        height += 1

    ranked = _rank_order(entries, n_entries or 0).running_sums(entries, n=F.lit(1))
    nodes = ranked.selectExpr("tree", "n - 1 AS rank", "struct(digest, row) AS node")
    tiers = []
    for level in range(0, height, block_levels):
        n_levels = min(block_levels, height - level)
        tiers.append(_Tier(materialize(_nest(nodes, fan_out, n_levels)), n_levels))
        nodes = tiers[-1].blocks.withColumn("node", F.struct("node.digest"))
    return tiers


def _rank_order(entries: DataFrame, n_entries: int) -> RangePartitionedOrder:
    """Build the ranking order. Groups are few, so even mid-sized tables get one slice per task."""
    spark = entries.sparkSession
    rows_per_task = n_entries // int(spark.conf.get("spark.sql.shuffle.partitions"))
    slice_size = min(max(rows_per_task, _MIN_SLICE_SIZE), ROWS_PER_SLICE.of(entries))
    with session_settings(spark, {ROWS_PER_SLICE.name: slice_size}):
        return RangePartitionedOrder(entries, ["tree"], ["id", "digest"])


def _nest(nodes: DataFrame, fan_out: int, n_levels: int) -> DataFrame:
    """Nest nodes by aggregating over the ``n_levels`` lowest digits of ``rank`` in one shuffle."""
    digits = {
        f"digit_{level}": F.expr(f"rank div {fan_out**level} % {fan_out}")
        for level in range(n_levels)
    }
    block_id = F.expr(f"rank div {fan_out**n_levels}")
    nodes = nodes.withColumns({**digits, "rank": block_id}).repartition("tree", "rank")

    children = F.col("children")
    group_keys = [*digits, "rank"]
    for digit in digits:
        group_keys.remove(digit)
        # The first run has a single node only if the level has no others, making that node the root.
        is_root = (F.size(children) == 1) & (sum(map(F.col, group_keys)) == 0)
        child_digests = F.array_join(children["digest"], "")
        digest = (
            F.when(is_root, child_digests)
            .otherwise(F.sha2(child_digests, 256))
            .alias("digest")
        )
        sorted_children = F.sort_array(F.collect_list(F.struct(digit, "node")))["node"]
        nodes = (
            nodes.groupBy("tree", *group_keys)
            .agg(sorted_children.alias("children"))
            .select("tree", *group_keys, F.struct(digest, children).alias("node"))
        )
    return nodes


def _propagate_proofs(
    tiers: list[_Tier], parents: DataFrame, fan_out: int
) -> DataFrame:
    """Propagate the columns of ``parents`` down to the leaves, extending proofs at each level."""
    for blocks, n_levels in reversed(tiers):
        combined = blocks.unionByName(
            materialize(parents.drop("node")), allowMissingColumns=True
        )
        aggs = [
            F.first(name, ignorenulls=True).alias(name) for name in combined.columns[2:]
        ]
        parents = combined.groupBy("tree", "rank").agg(*aggs)
        for _ in range(n_levels):
            parents = _unnest(parents, fan_out)
    return parents


def _unnest(nodes: DataFrame, fan_out: int) -> DataFrame:
    digests = F.col("node.children.digest")
    proof = F.col("proof")

    def extend_proof(child: Column, index: Column) -> Column:
        step = F.struct(
            F.array_join(F.slice(digests, 1, index), "").alias("before"),
            F.array_join(F.slice(digests, index + 2, fan_out), "").alias("after"),
        )
        is_root = child["digest"] == F.col("node.digest")
        return F.struct(
            (F.col("rank") * fan_out + index).alias("rank"),
            child.alias("node"),
            F.when(is_root, proof)
            .otherwise(F.concat(F.array(step), proof))
            .alias("proof"),
        )

    passthrough_cols = columns_except(nodes, ["rank", "node", "proof"])
    return nodes.select(
        *passthrough_cols, F.inline(F.transform("node.children", extend_proof))
    )
