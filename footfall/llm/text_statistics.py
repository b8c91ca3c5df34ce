"""Language-agnostic document statistics for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.batches import offsets_to_segment_ids, with_computed_columns
from footfall.llm.frames import quoted_col
from footfall.llm.words import split_words, get_bytes_and_offsets

# Each byte class gets a share column. Unlisted bytes, mostly control codes, fall under "other".
_BYTE_CLASSES = {
    "other": b"",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".,;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if code in members
        ),
        0,
    )
    for code in range(256)
)

STATISTIC_COLUMNS = (
    "n_bytes",
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "n_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_pair_share",
    "top_pair_share",
    "n_lines",
    "mean_line_length",
    "distinct_line_share",
    "top_line_share",
    "closed_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTIC_COLUMNS`` per text. Shares and means over no items are 0."""
    stats = {
        **_compute_byte_statistics(texts),
        **_compute_word_statistics(texts),
        **_compute_line_statistics(texts),
    }
    return np.stack([stats[name] for name in STATISTIC_COLUMNS], axis=1).astype(
        np.float32
    )


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the ``STATISTIC_COLUMNS`` as floats. Null text is treated as empty."""
    schema = ", ".join(f"{name} float" for name in STATISTIC_COLUMNS)
    return with_computed_columns(
        docs,
        quoted_col(text_col),
        lambda texts: compute_text_statistics(texts).T,
        schema,
    )


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    n_bytes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES)
    bin_ids = offsets_to_segment_ids(offsets) * n_classes + np.frombuffer(
        data.translate(_BYTE_CLASS_TABLE), np.uint8
    )
    counts = np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    shares = counts.T / np.maximum(n_bytes, 1)
    return {"n_bytes": n_bytes} | {
        f"{byte_class}_share": share
        for byte_class, share in zip(_BYTE_CLASSES, shares, strict=True)
    }


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, n_texts = split_words(texts), len(texts)
    text_ids = words.owners
    lengths = words.ends - words.starts
    word_codes = _codes(words.values)
    mean_length = _mean_per_text(text_ids, lengths, n_texts)
    variance = _mean_per_text(text_ids, lengths**2, n_texts) - mean_length**2
    distinct_word_share, top_word_share = _compute_distinct_and_mode_shares(
        text_ids, word_codes, n_texts
    )

    bigram_ends = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
    bigram_codes = _codes(
        pa.array(word_codes[bigram_ends - 1] << 32 | word_codes[bigram_ends])
    )
    distinct_bigram_share, top_bigram_share = _compute_distinct_and_mode_shares(
        text_ids[bigram_ends], bigram_codes, n_texts
    )
    return {
        "n_words": words.counts,
        "mean_word_length": mean_length,
        "word_length_spread": np.sqrt(variance.clip(min=0)),
        "short_word_share": _mean_per_text(
            text_ids, (lengths > 1) & (lengths < 4), n_texts
        ),
        "distinct_word_share": distinct_word_share,
        "top_word_share": top_word_share,
        "stutter_share": _mean_per_text(
            text_ids[bigram_ends],
            word_codes[bigram_ends] == word_codes[bigram_ends - 1],
            n_texts,
        ),
        "distinct_pair_share": distinct_bigram_share,
        "top_pair_share": top_bigram_share,
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    n_texts = len(texts)
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_empty = pc.not_equal(lines, "")
    lines = lines.filter(is_non_empty)
    text_ids = pc.list_parent_indices(line_lists).filter(is_non_empty).to_numpy()
    distinct_line_share, top_line_share = _compute_distinct_and_mode_shares(
        text_ids, _codes(lines), n_texts
    )
    ends_with_period = pc.ends_with(lines, ".").to_numpy(zero_copy_only=False)
    return {
        "n_lines": np.bincount(text_ids, minlength=n_texts),
        "mean_line_length": _mean_per_text(
            text_ids, pc.binary_length(lines).to_numpy(), n_texts
        ),
        "distinct_line_share": distinct_line_share,
        "top_line_share": top_line_share,
        "closed_line_share": _mean_per_text(text_ids, ends_with_period, n_texts),
    }


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _mean_per_text(
    text_ids: np.ndarray, values: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(text_ids, values, n_texts) / np.bincount(
        text_ids, None, n_texts
    ).clip(min=1)


def _compute_distinct_and_mode_shares(
    text_ids: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct items and the share of its most frequent item."""
    distinct_keys, counts = np.unique(text_ids << 32 | codes, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, distinct_keys >> 32, counts)
    n_items = np.bincount(text_ids, minlength=n_texts).clip(min=1)
    return (
        np.bincount(distinct_keys >> 32, minlength=n_texts) / n_items,
        max_counts / n_items,
    )
