"""Helpers for running vectorised code on Arrow batches, chunked to bound memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from footfall.llm.frames import columns_except

_CHUNK_BYTES = 1 << 20
_CHUNK_ROWS = 4_096

# Both the JVM and Python hold several off-heap copies of each batch.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * _CHUNK_BYTES


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit.

    This doesn't affect results, but without it tasks that read text need far more memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = _CHUNK_BYTES, max_rows: int = _CHUNK_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, with nulls replaced by empty strings.

    A text longer than ``max_bytes`` gets its own slice.
    """
    texts = texts.cast(pa.string())
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        n_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        size = min(max(n_within_limit, 1), max_rows)
        yield texts.slice(start, size).fill_null("")
        start += size


def with_computed_columns(
    df: DataFrame,
    text: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``compute`` to each chunk of ``text`` and add its results as ``schema_ddl`` columns.

    Existing columns with the same names are replaced. Only the text is sent to Python, and only
    once, regardless of how the new columns are used downstream. No shuffle is needed.
    """
    schema = StructType.fromDDL(schema_ddl)
    row_type = to_arrow_type(schema)

    def to_struct_array(values: Sequence) -> pa.Array:
        arrays = [
            pa.array(v, field.type) for v, field in zip(values, row_type, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(row_type))

    @F.arrow_udf(schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        results = [to_struct_array(compute(chunk)) for chunk in iter_text_chunks(texts)]
        return pa.concat_arrays(results or [pa.array([], row_type)])

    return df.select(
        *columns_except(df, schema.names), F.inline(F.array(compute_udf(text)))
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, step: int = 10_000
) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer ``key`` into tables, never splitting a key's rows.

    Excluding its first group, each table has fewer than ``step`` rows.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), step):
            chunk = batch.slice(start, step)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                pending and pending[-1][key][-1].as_py() != keys[0]
            ):
                yield pa.Table.from_batches(
                    [*pending, chunk.slice(0, last_group_start)]
                )
                pending = []
            pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Return the distinct values of a sorted array."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values.compress(is_first)


def build_list_array(
    values: pa.Array | np.ndarray, list_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group ``values`` into ``n_lists`` lists by ``list_indices``, which must be ascending."""
    offsets = np.searchsorted(list_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
