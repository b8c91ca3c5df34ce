"""Sort-based exact deduplication, using only DataFrame operations.

The normalised bytes are range-partitioned on sampled boundaries, each task sorts its partition,
spilling to disk as needed, and every row is compared in full with the previous row. Hashes are
used only for partitioning, never to decide that two texts are equal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import ascii_lower, join_lookup, quoted_col, hash_uniform
from footfall.operators.pinning import with_pinned
from footfall.sources.scratch import materialize

# Range boundaries hold this many leading bytes plus the digest, so they stay small for any text.
_SPLITTER_BYTES = 16

# Hot keys are salted into runs of about half a task each, estimated from this many samples per run.
_RUNS_PER_TASK = 2
_DRAWS_PER_RUN = 16

_ID_ORDERS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts that are identical after lowercasing A-Z, treating null as empty.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the ``"smallest"`` or ``"largest"``
    id in its group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Exactly
    one row per group is ``kept``, even if that row is repeated. A null id is kept only if the
    group has no other id. Texts of any length are compared in full, other columns are ignored, and
    empty input gives empty output.
    """
    if keep not in _ID_ORDERS:
        raise ValueError(f"keep must be one of {list(_ID_ORDERS)}, not {keep!r}")
    id_order = _ID_ORDERS[keep]("doc_id")
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), quoted_col(text_col).alias("text")
    )

    with_run_counts = join_lookup(
        _with_content_digest(texts), F.col("digest"), F.broadcast(_find_hot_keys(texts))
    )
    salt = F.coalesce(F.pmod(F.xxhash64("doc_id"), "n_runs"), F.lit(0))
    is_salted_leader = F.col("leads") & F.col("n_runs").isNotNull()
    runs = materialize(
        _mark_run_leaders(with_run_counts.withColumn("salt", salt), id_order).select(
            "doc_id",
            "digest",
            "leads",
            "leader",
            F.when(is_salted_leader, F.col("content")).alias("content"),
        )
    )

    # Merge the salted runs with a second sort over their leaders, of which there are few.
    leaders = runs.filter("content IS NOT NULL").withColumn("salt", F.lit(0))
    merged_leaders = _mark_run_leaders(leaders, id_order).select(
        F.struct("digest", F.col("doc_id").alias("leader")),
        F.col("leader").alias("winner"),
    )
    resolved = join_lookup(runs, F.struct("digest", "leader"), merged_leaders).select(
        "doc_id", "digest", "leads", F.coalesce("winner", "leader").alias("keep_id")
    )
    group_key = F.struct("digest", "keep_id")
    group_sizes = resolved.groupBy(group_key).agg(F.count("*").alias("group_size"))
    return join_lookup(resolved, group_key, group_sizes).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the kept row of each :func:`find_exact_duplicates` group, with all its columns."""
    kept = find_exact_duplicates(docs, keep, id_col, text_col).filter("kept")
    digest = F.sha2(_normalize_content(quoted_col(text_col)), 256)
    join_key = F.struct(quoted_col(id_col).alias("doc_id"), digest.alias("text_sha256"))
    rows = docs.select(
        join_key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    kept_keys = kept.select(F.struct("doc_id", "text_sha256").alias("key"))
    return rows.join(kept_keys, "key", "left_semi").select("row.*")


def _normalize_content(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit(""))).cast("binary")


def _with_content_digest(texts: DataFrame) -> DataFrame:
    normalised = with_pinned(texts, content=_normalize_content(F.col("text"))).drop(
        "text"
    )
    return normalised.withColumn("digest", F.sha2("content", 256))


def _find_hot_keys(texts: DataFrame) -> DataFrame:
    """Return the ``digest`` and ``n_runs`` of texts with too many duplicates for one task to sort.

    The result is capped at about the number of runs in the sort. Sampling affects only load
    balancing, not correctness.
    """
    n_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = n_tasks * _RUNS_PER_TASK * _DRAWS_PER_RUN
    sample = texts.filter(
        hash_uniform(F.col("doc_id")) * texts.count() < sample_size
    ).distinct()
    n_runs = F.ceil(F.count("*") / _DRAWS_PER_RUN).alias("n_runs")
    hot_keys = (
        _with_content_digest(sample).groupBy("digest").agg(n_runs).filter("n_runs > 1")
    )
    return hot_keys.orderBy(F.desc("n_runs"), "digest").limit(n_tasks * _RUNS_PER_TASK)


def _mark_run_leaders(rows: DataFrame, id_order: Column) -> DataFrame:
    """Flag the first row of each equal-``content`` run as ``leads``; add its id as ``leader``."""
    partition_cols = ["first_bytes", "digest", "salt"]
    window = Window.partitionBy(*partition_cols).orderBy("content", id_order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leader = F.last(F.when(F.col("leads"), F.struct("doc_id")), ignorenulls=True).over(
        running_window
    )
    return (
        rows.withColumn("first_bytes", F.substring("content", 1, _SPLITTER_BYTES))
        .repartitionByRange(*partition_cols)
        .withColumn(
            "leads", ~F.col("content").eqNullSafe(F.lag("content").over(window))
        )
        .withColumn("leader", leader["doc_id"])
    )
