"""Vectorized tokenization of a batch of texts, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from footfall.llm.batches import lengths_to_offsets, offsets_to_segment_ids

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITESPACE_BYTES = string.whitespace.encode()
NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order and with ASCII letters lowercased.

    The words of text ``i`` are ``values[offsets[i] : offsets[i + 1]]``. ``starts`` and ``ends`` are
    each word's byte offsets in the concatenated texts.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.cast(pa.binary()).dictionary_encode()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and byte offsets of ``texts``, which must be non-null."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE_BYTES
) -> TokenizedTexts:
    """Split ``texts`` into words on the ASCII ``separators``, which must include the space."""
    data, text_offsets = get_bytes_and_offsets(texts)
    normalized = data.lower().translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")

    continues_word = np.zeros(len(normalized) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    values = pa.StringArray.from_buffers(
        len(starts),
        pa.py_buffer(lengths_to_offsets(ends - starts).astype(np.int32)),
        pa.py_buffer(normalized.translate(None, b" ")),
    )
    return TokenizedTexts(values, np.searchsorted(starts, text_offsets), starts, ends)
