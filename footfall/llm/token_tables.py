"""Count the tokens in a corpus and sum per-token values for each text.

The vocabulary grows with the corpus, so it is kept as a distributed table. Only a bounded number of
the most frequent tokens are sent to every task, and the rest are resolved with a join. This also
removes the hot keys from the join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    build_list_array,
    iter_text_chunks,
    with_computed_columns,
)
from footfall.llm.token_index import build_token_index
from footfall.sources.scratch import materialize

# Maps a chunk of texts to one list of tokens per text.
Tokeniser = Callable[[pa.Array], pa.ListArray]

# A task merges its buffered counts above this many rows, and flushes if over half as many remain.
_MAX_PENDING_COUNTS = 800_000

# Longer tokens always go through the join, which also bounds the in-memory lookup's size in bytes.
_MAX_FREQUENT_TOKEN_BYTES = 64


@dataclass(frozen=True)
class TokenTable:
    """A tokenizer and its lookup table.

    ``rows`` has one row per ``token``, with its count ``n_all`` and the double columns named in
    ``values``.
    """

    tokenise: Tokeniser
    rows: DataFrame
    values: Sequence[str]


def count_tokens(texts: DataFrame, tokenise: Tokeniser, token_type: str) -> DataFrame:
    """Count the occurrences of each ``token`` in the ``text`` column.

    Returns ``n_all`` (over all rows) and ``n_training`` (over rows where ``training`` is true).
    Tasks pre-aggregate their counts in bounded memory before the shuffle.
    """

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(partial_counts).group_by("token", use_threads=False)
        totals = grouped.aggregate([("n_all", "sum"), ("n_training", "sum")])
        return totals.rename_columns(
            {"n_all_sum": "n_all", "n_training_sum": "n_training"}
        )

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for is_training in (False, True):
                split_texts = batch["text"].filter(
                    pc.equal(batch["training"], is_training)
                )
                for chunk in iter_text_chunks(split_texts):
                    tokens, counts = _value_counts(tokenise(chunk).flatten())
                    n_training = pc.multiply(counts, int(is_training))
                    yield pa.table(
                        {"token": tokens, "n_all": counts, "n_training": n_training}
                    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for chunk_counts in count_chunks(batches):
            pending.append(chunk_counts)
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                pending = [merge_counts(pending)]
                if 2 * len(pending[0]) > _MAX_PENDING_COUNTS:
                    yield from pending.pop().to_batches()
        if pending:
            yield from merge_counts(pending).to_batches()

    schema = f"token {token_type}, n_all long, n_training long"
    counts_df = texts.select("text", "training").mapInArrow(count_partition, schema)
    return counts_df.groupBy("token").agg(
        *[F.sum(name).alias(name) for name in ("n_all", "n_training")]
    )


def sum_token_values(
    texts: DataFrame, tables: Sequence[TokenTable], n_frequent: int
) -> DataFrame:
    """Replace ``text`` with each table's value columns, summed over the text's tokens.

    ``n_frequent`` is the maximum number of rows per table that each task holds in memory.
    """
    lookups = [_build_frequent_token_lookup(table, n_frequent) for table in tables]
    schema_parts = [
        f"{', '.join(f'{name} double' for name in table.values)}, "
        f"rare_{table_idx} array<{table.rows.schema['token'].dataType.simpleString()}>"
        for table_idx, table in enumerate(tables)
    ]
    partial_sums_df = with_computed_columns(
        texts,
        F.col("text"),
        lambda chunk: [result for lookup in lookups for result in lookup(chunk)],
        ", ".join(schema_parts),
    )
    # Materialize before use so that a task retry can't assign different row ids.
    sums_df = partial_sums_df = materialize(
        partial_sums_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    for table_idx, table in enumerate(tables):
        rare_tokens_df = partial_sums_df.select(
            "row", F.explode(f"rare_{table_idx}").alias("token")
        )
        # Decimal addition is order-independent, so identical texts get identical sums.
        decimal_sums = {
            name: F.sum(F.col(name).cast("decimal(18, 13)")) for name in table.values
        }
        rare_sums = F.struct(
            *[total.cast("double").alias(name) for name, total in decimal_sums.items()]
        )
        rare_sums_df = (
            rare_tokens_df.join(table.rows, "token")
            .groupBy("row")
            .agg(rare_sums.alias("rest"))
        )
        totals = {
            name: F.col(name) + F.zeroifnull(F.col("rest")[name])
            for name in table.values
        }
        sums_df = (
            sums_df.join(rare_sums_df, "row", "left")
            .withColumns(totals)
            .drop("rest", f"rare_{table_idx}")
        )
    return sums_df.drop("row")


def _build_frequent_token_lookup(
    table: TokenTable, n_frequent: int
) -> Callable[[pa.Array], list]:
    """Return a function that sums each text's frequent-token values and lists its other tokens."""
    tokenise = table.tokenise
    short_tokens_df = table.rows.filter(
        F.octet_length(F.col("token").cast("string")) <= _MAX_FREQUENT_TOKEN_BYTES
    )
    frequent_tokens = short_tokens_df.filter(
        F.col("n_all") > _find_frequency_threshold(table.rows, n_frequent)
    ).toArrow()
    frequent_tokens = frequent_tokens.sort_by([("n_all", "descending")])
    lookup_indices = build_token_index(frequent_tokens["token"].combine_chunks())
    n_known = len(frequent_tokens)
    value_arrays = [
        np.append(frequent_tokens[name].to_numpy(), 0.0) for name in table.values
    ]

    def sum_frequent_values(texts: pa.Array) -> list:
        token_lists = tokenise(texts)
        tokens = token_lists.flatten()
        text_ids = pc.list_parent_indices(token_lists).to_numpy()
        indices = lookup_indices(tokens)
        sums = [
            np.bincount(text_ids, values.take(indices), len(texts))
            for values in value_arrays
        ]
        rare_positions = np.flatnonzero(indices == n_known)
        return [
            *sums,
            build_list_array(
                tokens.take(rare_positions), text_ids[rare_positions], len(texts)
            ),
        ]

    return sum_frequent_values


def _value_counts(tokens: pa.Array) -> Sequence[pa.Array]:
    """Return the distinct tokens and their counts. For integers, sorting is faster than hashing."""
    if pa.types.is_integer(tokens.type):
        return [
            pa.array(array)
            for array in np.unique(tokens.to_numpy(), return_counts=True)
        ]
    return pc.value_counts(tokens).flatten()


def _find_frequency_threshold(counts_df: DataFrame, n_frequent: int) -> int:
    """Return a count threshold that at most ``n_frequent`` tokens exceed."""
    log_bucket = F.floor(8 * F.log2("n_all")).alias("level")
    cumulative_tokens = 0
    for _, max_count, n_tokens in sorted(
        counts_df.groupBy(log_bucket).agg(F.max("n_all"), F.count("*")).collect(),
        reverse=True,
    ):
        cumulative_tokens += n_tokens
        if cumulative_tokens > n_frequent:
            return max_count
    return 0
