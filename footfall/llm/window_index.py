"""Hash index of benchmark word n-grams (windows), and scanning of texts against it."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.batches import build_list_array, concat_ranges
from footfall.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    TokenizedTexts,
    split_words,
    get_bytes_and_offsets,
)

SPAN_FIELDS = ("first_word", "end_word", "start", "end")


class WindowIndex(NamedTuple):
    """Inverted index from distinct word windows to the benchmark items that contain them.

    ``codes`` holds the items' words as indices into ``vocabulary``. ``hashes`` is unique and sorted
    ascending. Window ``i`` has hash ``hashes[i]`` and spans ``lengths[i]`` codes from
    ``starts[i]``. Its posting list, ``holders[holder_offsets[i] : holder_offsets[i + 1]]``, holds
    indices into ``item_ids``.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    seed: int
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    holder_offsets: np.ndarray
    holders: np.ndarray


def build_window_index(
    item_ids: pa.Array, texts: pa.Array, window_size: int
) -> WindowIndex:
    """Index every run of ``window_size`` consecutive words. A shorter text forms one window."""
    words = split_words(texts, NON_ALPHANUMERIC_BYTES)
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_windows = np.maximum(words.counts - window_size + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.offsets[:-1], n_windows)
    lengths = np.repeat(np.minimum(words.counts, window_size), n_windows)

    # Try seeds until there are no hash collisions, so a lookup has at most one candidate.
    for seed in count():
        all_hashes = _hash_windows(codes, starts, lengths, seed)
        hashes, first_idx, inverse = np.unique(
            all_hashes, return_index=True, return_inverse=True
        )
        canonical_idx = first_idx[inverse]
        if np.array_equal(lengths, lengths[canonical_idx]):
            if _word_ranges_equal(
                codes, starts, codes, starts[canonical_idx], lengths
            ).all():
                break

    window_ids, postings = _distinct_pairs(inverse, words.owners[starts])
    posting_offsets = np.searchsorted(window_ids, np.arange(len(hashes) + 1))
    window_fields = (
        hashes,
        starts[first_idx],
        lengths[first_idx],
        posting_offsets,
        postings,
    )
    return WindowIndex(item_ids, encoded.dictionary, codes, seed, *window_fields)


def scan_texts(
    index: WindowIndex, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each text's word count, matched spans and matching benchmark item IDs."""
    words = split_words(texts, NON_ALPHANUMERIC_BYTES)
    text_ids = words.owners
    positions, window_ids = np.hstack(
        [np.empty((2, 0), np.int64), *_find_window_matches(index, words)]
    )
    spans = _merge_matched_spans(
        texts, words, positions, positions + index.lengths[window_ids]
    )

    hit_text_ids, window_ids = _distinct_pairs(text_ids[positions], window_ids)
    posting_starts = index.holder_offsets[window_ids]
    n_postings = index.holder_offsets[window_ids + 1] - posting_starts
    hit_text_ids, item_idx = _distinct_pairs(
        np.repeat(hit_text_ids, n_postings),
        index.holders[concat_ranges(posting_starts, n_postings)],
    )
    return (
        words.counts,
        spans,
        build_list_array(index.item_ids.take(item_idx), hit_text_ids, len(texts)),
    )


def _find_window_matches(
    index: WindowIndex, words: TokenizedTexts
) -> Iterator[np.ndarray]:
    """For each window length, yield a two-row array of matching word positions and window IDs."""
    codes = pc.index_in(words.values, index.vocabulary).fill_null(-1).to_numpy()
    positions = np.arange(len(codes))
    # A window cannot include an out-of-vocabulary word or cross a text boundary.
    stops = np.where(codes < 0, positions, np.repeat(words.offsets[1:], words.counts))
    max_lengths = np.minimum.accumulate(stops[::-1])[::-1] - positions

    for length in np.flatnonzero(np.bincount(index.lengths)):
        starts = np.flatnonzero(max_lengths >= length)
        hashes = _hash_windows(codes, starts, np.full(len(starts), length), index.seed)
        window_ids = np.searchsorted(index.hashes, hashes).clip(
            max=len(index.hashes) - 1
        )
        is_candidate = (index.hashes[window_ids] == hashes) & (
            index.lengths[window_ids] == length
        )
        starts = starts[is_candidate]
        window_ids = window_ids[is_candidate]
        is_match = _word_ranges_equal(
            codes,
            starts,
            index.codes,
            index.starts[window_ids],
            index.lengths[window_ids],
        )
        yield np.stack([starts[is_match], window_ids[is_match]])


def _merge_matched_spans(
    texts: pa.Array, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping word ranges and return their word and character offsets per text."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= running_max_end[:-1]
    starts = starts[is_span_start]
    ends = running_max_end[np.roll(is_span_start, -1)]
    text_ids = np.searchsorted(words.offsets, starts, "right") - 1

    data, text_offsets = get_bytes_and_offsets(texts)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [text_offsets[text_ids], words.starts[starts], words.ends[ends - 1]]
    )
    char_base, char_start, char_end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    word_base = words.offsets[text_ids]
    fields = [
        starts - word_base,
        ends - word_base,
        char_start - char_base,
        char_end - char_base,
    ]
    return build_list_array(
        pa.StructArray.from_arrays(fields, SPAN_FIELDS), text_ids, len(texts)
    )


def _hash_windows(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each window as a sum of its codes times random per-position multipliers, mod 2**64."""
    multipliers = np.random.PCG64(seed).random_raw(lengths.max(initial=0))
    hashes = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(multipliers):
        terms = (codes.take(starts + offset, mode="clip") + 1) * (offset < lengths)
        hashes += terms.astype(np.uint64) * multiplier
    return hashes


def _word_ranges_equal(
    codes: np.ndarray,
    starts: np.ndarray,
    other_codes: np.ndarray,
    other_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    is_equal = np.ones(len(starts), bool)
    for offset in range(lengths.max(initial=0)):
        clamped_offsets = np.minimum(offset, lengths - 1)
        is_equal &= (
            codes[starts + clamped_offsets]
            == other_codes[other_starts + clamped_offsets]
        )
    return is_equal


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(major.astype(np.int64) << 32 | minor), 1 << 32)
