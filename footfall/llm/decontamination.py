"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each document window is looked
up in it and matches are verified word by word, so the corpus is read once and never shuffled.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import with_computed_columns
from footfall.llm.frames import quoted_col, columns_except
from footfall.llm.window_index import (
    SPAN_FIELDS,
    WindowIndex,
    build_window_index,
    scan_texts,
)
from footfall.operators.pinning import with_pinned
from footfall.sources.scratch import checkpoint

_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in SPAN_FIELDS)}>>"
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    text_col: str = "text",
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with the ``item_id``, ``text`` rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    window is ``window`` consecutive words of an item, or all words of a shorter item. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the number covered by a matching window;
    - ``item_ids``: the sorted, distinct, non-null ids of the items with a matching window;
    - ``spans``: the runs of matched words, as zero-based, half-open ranges of words
      (``first_word`` to ``end_word``) and characters (``start`` to ``end``);
    - ``contaminated``: at least one word matches, and at least ``min_percent`` of all words do.

    Null or empty texts have no words, in either input, and long texts are not truncated. Rows are
    evaluated independently, so duplicates are preserved, no id is required and empty input gives
    empty output. Existing columns with the same names are replaced. An empty benchmark matches
    nothing; one larger than ``bytes_per_pass`` is broadcast in shards of about that size, with one
    pass per shard.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    item_ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    df = docs.select(
        F.struct(*columns_except(docs, _RESULT_COLUMNS)).alias("row"),
        quoted_col(text_col).alias("text"),
        F.array().cast(_SPANS_TYPE).alias("pieces"),
        F.array().cast(item_ids_type).alias("items"),
    )
    for pass_number, index in enumerate(
        _build_window_indexes(benchmark, window, bytes_per_pass)
    ):
        df = _add_hits(checkpoint(df) if pass_number else df, index, item_ids_type)

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return with_pinned(df, spans=_merge_spans(F.col("pieces"))).select(
        "row.*",
        "n_words",
        n_hit.alias("n_hit"),
        F.sort_array(F.array_compact("items")).alias("item_ids"),
        "spans",
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options: int
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags when called with ``options``."""
    df = docs.select(F.struct("*").alias("doc"), quoted_col(text_col).alias("text"))
    return (
        find_contamination(df, benchmark, **options)
        .filter("NOT contaminated")
        .select("doc.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options: int
) -> DataFrame:
    """Remove the :func:`find_contamination` spans from each text, preserving all rows and nulls."""
    df = docs.select(F.struct("*").alias("doc"), quoted_col(text_col).alias("text"))
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length("text")))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substr("text", start + 1, end - start)
    )
    clean_text = F.when(F.col("text").isNotNull(), F.array_join(segments, ""))
    return find_contamination(df, benchmark, **options).select(
        [
            (clean_text if name == text_col else F.col("doc")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _build_window_indexes(
    benchmark: DataFrame, window: int, bytes_per_pass: int
) -> Iterator[WindowIndex]:
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_passes = math.ceil(n_bytes / bytes_per_pass)
    for pass_number in range(n_passes):
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_passes) == pass_number
        ).toArrow()
        texts = shard["text"].cast(pa.string()).combine_chunks()
        yield build_window_index(shard["item_id"].combine_chunks(), texts, window)


def _add_hits(df: DataFrame, index: WindowIndex, item_ids_type: str) -> DataFrame:
    broadcast_index = df.sparkSession.sparkContext.broadcast(tuple(index))
    scanned = with_computed_columns(
        df,
        F.col("text"),
        lambda texts: scan_texts(WindowIndex(*broadcast_index.value), texts),
        f"n_words bigint, new_pieces {_SPANS_TYPE}, new_items {item_ids_type}",
    )
    merged_columns = {
        "pieces": F.concat("pieces", "new_pieces"),
        "items": F.array_union("items", "new_items"),
    }
    return scanned.withColumns(merged_columns).drop("new_pieces", "new_items")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, there is a gap wherever a start is greater than
    the previous end.
    """

    def sort_endpoints(word_field: str, char_field: str) -> Column:
        return F.sort_array(
            F.arrays_zip(
                spans[word_field].alias(word_field), spans[char_field].alias(char_field)
            )
        )

    starts = sort_endpoints("first_word", "start")
    ends = sort_endpoints("end_word", "end")
    boundaries = F.arrays_zip(
        F.array_insert(ends, 1, F.lit(None)).alias("before"), starts.alias("after")
    )
    gaps = F.filter(
        boundaries,
        lambda b: ~(b.after.first_word <= b.before.end_word).eqNullSafe(True),
    )
    return F.zip_with(
        F.array_compact(gaps["after"]),
        F.array_compact(gaps["before"]),
        lambda lower, upper: F.struct(
            lower.first_word, upper.end_word, lower.start, upper.end
        ),
    ).cast(_SPANS_TYPE)
