"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import join_lookup, quoted_col, columns_except, hash_uniform
from footfall.operators.keys import assign_ids
from footfall.sources.scratch import materialize

# Maximum number of large documents per source, which bounds the window and the map that hold them.
_MAX_BALANCED = 1_000


def count_words(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_source_sizes(
    docs: DataFrame, size: Column, source_col: str = "source"
) -> DataFrame:
    """Sum document ``size`` per ``source`` into ``source_size``.

    Null is a separate source, a null size counts as 0 and duplicate rows all count.
    """
    sizes = docs.select(quoted_col(source_col).alias("source"), size.alias("size"))
    total = F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    return materialize(sizes.groupBy("source").agg(total))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``cycle`` to sources in code point order, nulls last."""
    ranked = assign_ids(
        sizes.withColumn("is_null", F.isnull("source")), ["is_null", "source"]
    )
    cycle_index = ((F.col("id") - 1) % len(cycle)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in cycle]), cycle_index)
    return ranked.select("source", "source_size", weight.alias("weight"))


def compute_repetition_rates(
    sources: DataFrame, scale: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Allocate ``scale`` times the total size across ``source``, ``source_size``, ``weight`` rows.

    Returns ``source``, ``source_size``, ``target`` and ``rate`` (target divided by size). Each
    target is capped at ``max_rate`` times the source size. The excess is redistributed by weight,
    or left unallocated once all sources are capped. A source with size 0 or without a positive
    weight gets 0.
    """
    if scale < 0 or max_rate <= 0:
        raise ValueError("scale must not be negative, and max_rate must be positive")
    weight = F.col("weight")
    size = F.col("source_size")
    clamped_weight = F.greatest(weight.cast("double"), F.lit(0.0)).alias("weight")
    sources = materialize(sources.select("source", "source_size", clamped_weight))
    target = F.least(
        weight * _solve_size_per_weight(sources, scale, max_rate),
        size * float(max_rate),
    )
    rate = F.least(
        F.coalesce(F.try_divide(target, size), F.lit(0.0)), F.lit(float(max_rate))
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def balance_draws(
    docs: DataFrame,
    size: Column,
    rates: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add a ``draws`` map to ``rates`` for the ids that make up at least 0.1% of their source.

    With independent draws, a source with few or unevenly sized documents can miss its target by
    half. Large documents therefore use systematic sampling: they are sorted by size and, from a
    hashed start, each draw is offset from the previous one by the rate's fractional part. Every
    draw is still uniform, so the probability of an extra copy equals that fraction at any size, but
    the total error for these documents is smaller than the largest of them. Ties on size are broken
    by id. Rows that share an id count as one document, rows without an id or a size are excluded,
    and ``draws`` may be null.
    """
    sizes = docs.select(quoted_col(id_col), quoted_col(source_col), size).toDF(
        "doc_id", "source", "size"
    )
    totals = join_lookup(
        compute_source_sizes(sizes, F.col("size")),
        F.col("source"),
        rates["source", "rate"],
    )
    large_docs = (
        join_lookup(
            sizes.filter("doc_id IS NOT NULL AND size > 0"), F.col("source"), totals
        )
        .filter(F.col("size") * _MAX_BALANCED >= F.col("source_size"))
        .groupBy("source", "rate", "doc_id")
        .agg(F.sum("size").alias("size"))
    )
    size_rank = F.row_number().over(
        Window.partitionBy("source").orderBy(F.desc("size"), "doc_id")
    )
    draw = (hash_uniform(F.col("source"), seed=seed) + size_rank * F.col("rate")) % 1
    draws = F.map_from_entries(F.collect_list(F.struct("doc_id", "draw"))).alias(
        "draws"
    )
    draws_by_source = large_docs.withColumn("draw", draw).groupBy("source").agg(draws)
    return materialize(join_lookup(rates, F.col("source"), draws_by_source))


def count_copies(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Join ``rates`` by source and add ``n_copies``, the number of times a document is sampled.

    ``n_copies`` is the floor of the source's ``rate``, plus one with probability equal to its
    fractional part. The draw comes from :func:`balance_draws` if present in ``rates``, otherwise
    from a hash of the id and ``seed``. Results are therefore deterministic across reruns and task
    retries, and equal for a source's rows that share an id or have a null id. Sources missing from
    ``rates`` get no copies. New columns replace existing columns with the same names.
    """
    draw = hash_uniform(quoted_col(id_col), seed=seed)
    rate = F.coalesce("rate", F.lit(0.0))
    if "draws" in rates.columns:
        draw = F.coalesce(F.try_element_at("draws", quoted_col(id_col)), draw)
    rate_lookup = rates.select("source", *columns_except(rates, ["source"]))
    docs_with_rates = join_lookup(docs, quoted_col(source_col), rate_lookup)
    return docs_with_rates.withColumn(
        "n_copies", F.floor(rate) + (draw < rate % 1).cast("long")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row according to :func:`count_copies`, numbering copies from 1 in ``copy``.

    Texts pass through unchanged, whether null, empty or long, as do all other columns except an
    existing ``copy``. Each duplicate row is replicated separately, and empty input returns an empty
    result.
    """
    rows = docs.select(
        quoted_col(id_col),
        quoted_col(source_col),
        F.struct(*columns_except(docs, ["copy"])),
    )
    rate_cols = [name for name in ("source", "rate", "draws") if name in rates.columns]
    with_counts = count_copies(
        rows.toDF("doc_id", "source", "row"), rates.select(rate_cols), seed
    )
    copy_number = F.explode(F.sequence(F.lit(1), "n_copies")).alias("copy")
    return with_counts.filter("n_copies > 0").select("row.*", copy_number)


def _solve_size_per_weight(sources: DataFrame, scale: float, max_rate: float) -> float:
    """Return the target size per unit of weight after redistributing capped sources' excess.

    Each iteration reallocates the remaining budget, which can only add to the capped sources.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= size * max_rate)
        remaining_budget, uncapped_weight, n_capped = sources.agg(
            scale * F.sum(size)
            - max_rate * F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
