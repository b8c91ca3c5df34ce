"""SetSketches of word shingles (Ertl, 2021).

Each register stores the minimum of an exponentially distributed hash over a set, quantized on a
logarithmic scale. The register-wise maximum of two sketches is the sketch of the union, and the
probability that a register matches between two sets approximates their Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm.batches import (
    deduplicate_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from footfall.llm.words import split_words

# The log base and exponential rate are chosen so that 16-bit registers cover sets of any size.
_LOG_BASE = 1.001
_EXPONENTIAL_RATE = 20.0
_MAX_REGISTER_VALUE = 2**16 - 1

# Small enough for a batch of hashes to stay in the CPU cache while all registers are computed.
_ELEMENT_BATCH_SIZE = 1 << 16


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_words``-word shingles.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    # Zero-pad each text so that a short text's only shingle doesn't include words from the next.
    padded_offsets = words.offsets + np.arange(len(words.offsets)) * shingle_words
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()

    window_sums = np.zeros(len(padded_hashes) - shingle_words + 1, np.uint64)
    for shift, multiplier in enumerate(_random_odd_integers(shingle_words, seed=1)):
        window_sums += padded_hashes[shift : shift + len(window_sums)] * multiplier
    hashes = _splitmix64_finalize(window_sums)
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    return [
        deduplicate_sorted(np.sort(hashes[start : start + n]))
        for start, n in zip(padded_offsets, shingle_counts)
    ]


def sketch_sets(sets: list[np.ndarray], n_registers: int) -> np.ndarray:
    """Return one row of registers per set of hashes. An empty set gives all zeros.

    Elements are processed in batches, and each set's partial sketches are merged.
    """
    elements = np.concatenate(sets).astype(np.uint32) | 1
    set_ids = offsets_to_segment_ids(
        lengths_to_offsets([len(hashes) for hashes in sets])
    )
    multipliers = _random_odd_integers(n_registers, seed=2).astype(np.uint32)
    registers = np.zeros((len(sets), n_registers), np.uint16)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        batch_set_ids = deduplicate_sorted(set_ids[batch])
        set_starts = np.searchsorted(set_ids[batch], batch_set_ids)
        min_hashes = [
            np.minimum.reduceat(elements[batch] * multiplier, set_starts)
            for multiplier in multipliers
        ]
        registers[batch_set_ids] = merge_sketches(
            registers[batch_set_ids], _quantize_min_hashes(np.transpose(min_hashes))
        )
    return registers


def merge_sketches(registers: np.ndarray, other_registers: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(registers, other_registers)


def estimate_similarity(
    registers: np.ndarray,
    other_registers: np.ndarray,
    size: int,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity between one set and each of several others.

    Maximizes the joint likelihood of the counts of greater, smaller and equal registers, given both
    set sizes. The estimate has a closed form because the log base is close to 1.
    """
    n_greater = _count_true(registers > other_registers)
    n_less = _count_true(registers < other_registers)
    n_registers = registers.shape[-1]
    size_ratio = size / other_sizes
    term_a = (n_registers - n_greater) * size_ratio
    term_b = (n_registers - n_less) / size_ratio
    return (
        term_a + term_b - np.sqrt((term_a - term_b) ** 2 + 4 * n_greater * n_less)
    ) / (2 * n_registers)


@dataclass(frozen=True)
class Banding:
    """LSH banding with ``n_bands`` bands of ``band_size`` registers each.

    Sets that match in at least one band become a candidate pair.
    """

    n_bands: int
    band_size: int

    @classmethod
    def tuned(cls, similarity: float, miss_rate: float) -> "Banding":
        """Return a banding whose false negative rate at ``similarity`` is at most ``miss_rate``.

        Uses the largest band size at which such a pair still matches a band with probability 0.3.
        """
        similarity = min(similarity, 0.95)
        band_size = max(1, math.floor(math.log(0.3) / math.log(similarity)))
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_size))),
            band_size,
        )

    @property
    def n_registers(self) -> int:
        """Number of registers per sketch required by this banding."""
        return self.n_bands * self.band_size

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per sketch and band. Different bands get different keys."""
        register_hashes = _splitmix64_finalize(
            (registers.astype(np.uint64) + 1)
            * _random_odd_integers(self.n_registers, seed=3)
        )
        return (
            register_hashes.reshape(-1, self.n_bands, self.band_size)
            .sum(axis=-1)
            .view(np.int64)
        )


def _count_true(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(mask, axis=-1)).sum(axis=-1, dtype=np.int64)


def _quantize_min_hashes(min_hashes: np.ndarray) -> np.ndarray:
    exponential = -np.log1p(min_hashes / -(2.0**32)) / _EXPONENTIAL_RATE
    return (
        np.floor(1 - np.log(exponential) / math.log(_LOG_BASE))
        .clip(0, _MAX_REGISTER_VALUE)
        .astype(np.uint16)
    )


def _random_odd_integers(count: int, seed: int) -> np.ndarray:
    return np.random.PCG64(seed).random_raw(count) | np.uint64(1)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
