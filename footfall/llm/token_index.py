"""Vectorized lookup of tokens in a fixed vocabulary."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing: multiply the key by 2 ** 64 / golden ratio and keep the high bits.
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_token_index(known: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that maps tokens to their indices in ``known``, or ``len(known)`` if absent.

    Tokens are strings or 64-bit integers. Lookups are fastest when ``known`` is sorted by
    descending frequency.
    """
    if pa.types.is_int64(known.type) and len(known):
        return _IntegerHashIndex(known.to_numpy()).places
    return partial(_lookup_token_indices, known)


class _IntegerHashIndex:
    """Hash table with one key per slot that falls back to binary search on a miss."""

    def __init__(self, known: np.ndarray):
        self._known = known
        self._n_bits = len(known).bit_length()
        self._order = np.argsort(known).astype(np.int32)
        self._sorted = known[self._order]
        occupied_slots, first_indices = np.unique(
            self._slots_of(known), return_index=True
        )
        self._table = np.zeros(1 << self._n_bits, np.int32)
        self._table[occupied_slots] = first_indices

    def places(self, tokens: pa.Array) -> np.ndarray:
        keys = tokens.to_numpy()
        indices = self._table.take(self._slots_of(keys)).astype(np.intp)
        misses = np.flatnonzero(self._known.take(indices) != keys)
        missed_keys, inverse = np.unique(keys[misses], return_inverse=True)
        candidates = self._order.take(
            np.searchsorted(self._sorted, missed_keys), mode="clip"
        )
        indices[misses] = np.where(
            self._known[candidates] == missed_keys, candidates, len(self._known)
        )[inverse]
        return indices

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER
        slots >>= 64 - self._n_bits
        return slots.view(np.int64)


def _lookup_token_indices(known: pa.Array, tokens: pa.Array) -> np.ndarray:
    """Return each token's index in ``known``, or ``len(known)`` if absent.

    Arrow rehashes the value set on every call, so the smaller side (the distinct input tokens) is
    used as the value set.
    """
    encoded = tokens.dictionary_encode()
    codes = pc.index_in(known, encoded.dictionary)
    indices = np.full(len(encoded.dictionary), len(known))
    indices[codes.drop_null().to_numpy()] = pc.indices_nonzero(
        codes.is_valid()
    ).to_numpy()
    return indices.take(encoded.indices.to_numpy())
