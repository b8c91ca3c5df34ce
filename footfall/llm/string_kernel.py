"""Blended-spectrum presence kernel for text similarity.

The similarity of two texts is the cosine similarity of their sets of byte n-grams of length 1 to 4.
N-gram frequency is ignored, so a repeated word can't dominate the score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.batches import (
    deduplicate_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

_MAX_NGRAM_LENGTH = 4
_MAX_MATRIX_CELLS = 4_000_000
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTER_TO_SPACE_TABLE = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)


@dataclass(frozen=True)
class Spectra:
    """Distinct n-grams of ``n_texts`` texts, where text ``owners[i]`` contains ``grams[i]``.

    Each n-gram's bytes are packed into an integer. No byte is zero, so the value also determines
    the n-gram's length.
    """

    owners: np.ndarray
    grams: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Spectra":
        """Build spectra from the lowercased words of ``texts``, with one space around each word."""
        lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        padding = bytes(_MAX_NGRAM_LENGTH - 1)
        normalized = [
            b" ".join(
                [b"", *text.translate(_NON_LETTER_TO_SPACE_TABLE).split(), padding]
            )
            for text in lowercased
        ]
        offsets = lengths_to_offsets([len(text) for text in normalized])
        longest_ngrams = np.ndarray(
            offsets[-1], ">u4", b"".join([*normalized, padding]), strides=1
        )

        # Sorting the longest n-grams also sorts their prefixes, so one sort covers every length.
        keys = np.sort(offsets_to_segment_ids(offsets) << 32 | longest_ngrams)
        text_ids, ngram_arrays = [], []
        for length in range(_MAX_NGRAM_LENGTH, 0, -1):
            keys = deduplicate_sorted(keys)
            ngrams = keys & (256**length - 1)
            is_unpadded = (ngrams & 255 > 0) & (ngrams >= 256 ** (length - 1))
            text_ids.append(keys.compress(is_unpadded) >> 8 * length)
            ngram_arrays.append(ngrams.compress(is_unpadded))
            keys = keys >> 8
        return cls(np.concatenate(text_ids), np.concatenate(ngram_arrays), len(texts))

    def unit_rows(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the L2-normalized presence vectors, restricted to the ``vocabulary`` columns."""
        col_indices = pc.index_in(self.grams, pa.array(vocabulary)).fill_null(
            len(vocabulary)
        )
        inverse_norms = (
            np.bincount(self.owners, minlength=self.n_texts).astype(np.float32) ** -0.5
        )
        vectors = np.zeros((self.n_texts, len(vocabulary) + 1), np.float32)
        vectors[self.owners, col_indices.to_numpy()] = inverse_norms[self.owners]
        return vectors[:, :-1]

    def times(self, vocabulary: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Multiply the unit vectors by ``weights``, whose rows follow the sorted ``vocabulary``."""
        distinct_ngrams = pc.unique(self.grams).to_numpy()
        vocab_indices = np.searchsorted(vocabulary, distinct_ngrams).clip(
            max=len(vocabulary) - 1
        )
        vocab_indices = vocab_indices[vocabulary[vocab_indices] == distinct_ngrams]
        products = np.zeros((self.n_texts, weights.shape[1]))
        block_size = _MAX_MATRIX_CELLS // self.n_texts
        for start in range(0, len(vocab_indices), block_size):
            block = vocab_indices[start : start + block_size]
            products += self.unit_rows(vocabulary[block]) @ weights[block]
        return products

    def kernel(self, other: "Spectra", columns_at_once: int = 4_096) -> np.ndarray:
        """Return the pairwise similarity matrix between these texts and those in ``other``."""
        shared_ngrams = np.intersect1d(
            pc.unique(self.grams), pc.unique(other.grams), assume_unique=True
        )
        similarities = np.zeros((self.n_texts, other.n_texts))
        for start in range(0, len(shared_ngrams), columns_at_once):
            block = shared_ngrams[start : start + columns_at_once]
            similarities += self.unit_rows(block) @ other.unit_rows(block).T
        return similarities

    def weighted_sums(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary and a weighted sum of the unit vectors per column of ``weights``.

        Multiplying other texts' unit vectors by these sums is equivalent to multiplying their
        kernel matrix by ``weights``, but much cheaper.
        """
        vocabulary, vocab_indices = np.unique(self.grams, return_inverse=True)
        scaled_weights = (
            weights / np.sqrt(np.bincount(self.owners, minlength=self.n_texts))[:, None]
        )
        sums = [
            np.bincount(vocab_indices, text_weights[self.owners])
            for text_weights in scaled_weights.T
        ]
        return vocabulary, np.stack(sums, axis=1).astype(np.float32)
