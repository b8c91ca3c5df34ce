"""Near-duplicate detection within a tile, a bounded group of texts processed by one task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from footfall.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    rebatch_by_key,
)
from footfall.llm.parity_filter import BOTH, RIGHT, parity_map, compute_candidate_mask
from footfall.llm.set_sketch import (
    Banding,
    estimate_similarity,
    build_shingle_sets,
    sketch_sets,
)

SHINGLE_SET_SCHEMA = "shingles array<long>, registers binary"
SET_SUMMARY_SCHEMA = "doc_id long, n_shingles long, rarest array<long>, parity binary"

# Skip exact verification when the estimate is more than this many standard errors below threshold.
_DOUBT = 6

# Shingles found in more than 1/N of a tile's texts are cheaper to compare in a bitset.
_FREQUENT_SHINGLE_DIVISOR = 32

# Below this tile size, the parity filter costs more than it saves. It never affects the result.
_MIN_TEXTS_TO_SCREEN = 32


@dataclass(frozen=True)
class SimilarityRule:
    """Match two texts when the Jaccard similarity of their shingle sets is at least ``percent``."""

    percent: int
    shingle_words: int
    banding: Banding

    def summarise(
        self, texts: pa.Array
    ) -> tuple[list[int], list[bytes], list[np.ndarray]]:
        """Return the size, 128-bit digest and LSH band keys of each text's shingle set."""
        sets = build_shingle_sets(texts, self.shingle_words)
        keys = self.banding.keys(sketch_sets(sets, self.banding.n_registers))
        return (
            [len(s) for s in sets],
            [xxhash.xxh3_128_digest(s) for s in sets],
            list(keys),
        )

    def describe(self, texts: pa.Array) -> tuple[list[np.ndarray], list[bytes]]:
        """Return the ``SHINGLE_SET_SCHEMA`` columns: signed shingle hashes and sketch per text."""
        sets = build_shingle_sets(texts, self.shingle_words)
        registers = sketch_sets(sets, self.banding.n_registers)
        return [s.view(np.int64) for s in sets], [row.tobytes() for row in registers]

    def outline(
        self,
        batches: Iterator[pa.RecordBatch],
        frequencies: tuple[np.ndarray, np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each set's size, rarest shingles (for prefix filtering) and parity bitmap.

        Enough rare shingles are selected that any matching set must contain at least one.
        """
        vocabulary, counts = frequencies

        def select_rarest(shingles: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(vocabulary, shingles)
            order = np.argsort(
                counts[indices] * (vocabulary[indices] == shingles), kind="stable"
            )
            return shingles[
                order[: len(shingles) * (100 - self.percent) // 100 + 1]
            ].view(np.int64)

        for batch in filter(len, batches):
            sets = _to_shingle_arrays(batch["shingles"])
            column_funcs = {
                "n_shingles": len,
                "rarest": select_rarest,
                "parity": parity_map,
            }
            columns = {
                name: list(map(func, sets)) for name, func in column_funcs.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges between the ``label`` values of matching texts.

        Input must be sorted by ``tile`` and ``side``. Each tile emits at most one edge per row,
        which is enough to preserve its connected components.
        """
        for rows in rebatch_by_key(batches, "tile", step=64):
            sets, sketches = (
                _to_shingle_arrays(rows["shingles"].combine_chunks()),
                rows["registers"].to_pylist(),
            )
            registers = np.frombuffer(b"".join(sketches), np.uint16).reshape(
                len(sets), -1
            )
            tiles, sides, labels = (
                rows[name].to_numpy() for name in ("tile", "side", "label")
            )
            tile_offsets = [*np.unique(tiles, return_index=True)[1], len(tiles)]
            min_labels = np.concatenate(
                [
                    self._join(labels[a:b], sides[a:b], sets[a:b], registers[a:b])
                    for a, b in pairwise(tile_offsets)
                ]
            )
            yield pa.record_batch({"label": labels, "joined": min_labels}).filter(
                labels != min_labels
            )

    def _join(
        self,
        labels: np.ndarray,
        sides: np.ndarray,
        sets: list[np.ndarray],
        registers: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum label in each text's connected component within one tile.

        A pair must share an LSH band, pass the similarity estimate, then pass exact verification.
        Pairs that are already connected or rejected by the parity filter are skipped.
        """
        if labels.min() == labels.max():
            return labels
        labels = labels.copy()
        keys = self.banding.keys(registers)
        counter = _IntersectionCounter(sets)
        sizes = counter.sizes
        candidate_mask = np.ones((len(sets), len(sets)), bool)
        if len(sets) >= _MIN_TEXTS_TO_SCREEN:
            bitmaps = [parity_map(s) for s in sets]
            candidate_mask = compute_candidate_mask(
                bitmaps, sizes, sides, labels, self.percent
            )
        both_start, right_start = np.searchsorted(sides, [BOTH, RIGHT])
        for row in range(right_start):
            start = max(row + 1, both_start)
            candidates = start + np.flatnonzero(candidate_mask[row, start:])
            candidates = candidates[labels[candidates] != labels[row]]
            candidates = candidates[(keys[candidates] == keys[row]).any(axis=1)]
            if not len(candidates):
                continue
            estimates = estimate_similarity(
                registers[row], registers[candidates], sizes[row], sizes[candidates]
            )
            candidates = candidates[estimates >= self._least_estimate()]
            overlap = counter.between(row, candidates)
            matches = candidates[
                100 * overlap
                >= self.percent * (sizes[row] + sizes[candidates] - overlap)
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _least_estimate(self) -> float:
        similarity = min(self.percent / 100, 0.95)
        std_error = math.sqrt(similarity * (1 - similarity) / self.banding.n_registers)
        return similarity - _DOUBT * std_error


class _IntersectionCounter:
    """Compute exact set intersection sizes.

    Frequent elements, such as template boilerplate, are stored in bitsets and compared 64 at a
    time. The rest are stored in lists, and elements that occur in only one set are dropped.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        set_ids = offsets_to_segment_ids(lengths_to_offsets(self.sizes))
        codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
        doc_freqs = np.bincount(codes)
        is_frequent = doc_freqs > max(len(sets) // _FREQUENT_SHINGLE_DIVISOR, 1)

        bits = np.zeros((len(sets), -(-is_frequent.sum() // 64) * 64), bool)
        in_bitset = is_frequent[codes]
        bits[set_ids[in_bitset], (np.cumsum(is_frequent) - 1)[codes[in_bitset]]] = True
        self._words = np.packbits(bits, axis=1).view(np.uint64)

        in_list = ~in_bitset & (doc_freqs[codes] > 1)
        self._codes = codes[in_list]
        self._offsets = lengths_to_offsets(
            np.bincount(set_ids[in_list], minlength=len(sets))
        )
        self._held_by = np.full(len(doc_freqs), -1, np.int32)

    def between(self, row: int, candidates: np.ndarray) -> np.ndarray:
        common_bits = self._words[candidates] & self._words[row]
        bitset_overlap = np.bitwise_count(common_bits).sum(axis=1, dtype=np.int64)
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        if not len(row_codes):
            return bitset_overlap
        self._held_by[row_codes] = row
        lengths = self._offsets[candidates + 1] - self._offsets[candidates]
        is_shared = (
            self._held_by[
                self._codes[concat_ranges(self._offsets[candidates], lengths)]
            ]
            == row
        )
        return bitset_overlap + np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)]
        )


def _to_shingle_arrays(shingles: pa.ListArray) -> list[np.ndarray]:
    ends = np.cumsum(shingles.value_lengths().to_numpy())
    return np.split(shingles.flatten().to_numpy().view(np.uint64), ends[:-1])
