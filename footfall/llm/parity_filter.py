"""Prune candidate pairs using a few bits per element (the bitmap filter of Sandes et al., 2020).

Each element of a set flips one bit of its parity bitmap. Shared elements cancel out, so the Hamming
distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. Pages
built from one template agree in most sketch registers, but the template does not affect this bound.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from footfall.llm.batches import rebatch_by_key

# A text's side within a tile. LEFT and RIGHT texts are never compared within their own side.
LEFT, BOTH, RIGHT = range(3)

CANDIDATE_COLUMNS = ["doc_id", "n_shingles", "tile", "side", "label"]

_MIN_BITS_PER_ELEMENT = 2
_WORD_BITS = 64


def parity_map(hashes: np.ndarray) -> bytes:
    """Build the parity bitmap of a set of unsigned hashes, sized to a power of two for folding."""
    n_bits = max(_WORD_BITS, 1 << (_MIN_BITS_PER_ELEMENT * len(hashes)).bit_length())
    n_flips = np.bincount(
        (hashes & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(n_flips & 1).tobytes()


def screen_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose ``parity`` bitmap allows a match with a different label in the same tile.

    Input must be sorted by ``tile``. There are no false negatives: both rows of every such pair
    with a Jaccard similarity of at least ``percent`` are kept.
    """
    for rows in rebatch_by_key(batches, "tile", step=512):
        bitmaps = rows["parity"].to_numpy()
        sizes, tiles, sides, labels = (
            rows[name].to_numpy() for name in CANDIDATE_COLUMNS[1:]
        )
        tile_offsets = [*np.unique(tiles, return_index=True)[1], len(tiles)]
        is_candidate = np.zeros(len(tiles), bool)
        for a, b in pairwise(tile_offsets):
            candidate_mask = compute_candidate_mask(
                bitmaps[a:b], sizes[a:b], sides[a:b], labels[a:b], percent
            )
            is_candidate[a:b] = candidate_mask.any(axis=0) | candidate_mask.any(axis=1)
        yield from rows.select(CANDIDATE_COLUMNS).filter(is_candidate).to_batches()


def compute_candidate_mask(
    bitmaps: Sequence[bytes],
    sizes: np.ndarray,
    sides: np.ndarray,
    labels: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return a square boolean matrix marking the candidate pairs in one tile.

    A candidate pair has compatible sides, different labels and a Hamming distance within the bound.
    LEFT sets are marked only in their row, and RIGHT sets only in their column. Two bitmaps are
    compared at the width of the narrower one.
    """
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    candidate_mask = np.zeros((len(bitmaps), len(bitmaps)), bool)
    for width in np.unique(widths):
        has_width = widths == width
        passes_size_filter = percent * sizes <= 100 * sizes[has_width].max()
        eligible = np.flatnonzero((widths >= width) & passes_size_filter)
        folded = b"".join(_fold_bitmap(bitmaps[row], width) for row in eligible)
        words = np.frombuffer(folded, np.uint64).reshape(len(eligible), -1)
        is_left = sides[eligible] != RIGHT
        is_right = sides[eligible] != LEFT
        distances = _hamming_distances(words[is_left], words[is_right])

        left = eligible[is_left]
        right = eligible[is_right]
        max_distances = (
            (100 - percent) * (sizes[left, None] + sizes[right]) // (100 + percent)
        )
        rows, columns = np.nonzero(distances <= max_distances)
        left, right = left[rows], right[columns]
        is_candidate = (labels[left] != labels[right]) & (
            has_width[left] | has_width[right]
        )
        candidate_mask[left[is_candidate], right[is_candidate]] = True
    return candidate_mask


def _fold_bitmap(bitmap: bytes, width: int) -> bytes:
    """XOR-fold a bitmap to ``width`` bytes, giving the same set's bitmap at that width."""
    if len(bitmap) == width:
        return bitmap
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint8).reshape(-1, width)
    ).tobytes()


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = np.zeros((len(left), len(right)), np.int32)
    for left_words, right_words in zip(
        left.T, np.ascontiguousarray(right.T), strict=True
    ):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances
