"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), trained on a corpus.

Each byte is decomposed into eight binary decisions. Each decision has its own tree, which branches
on the preceding bytes, most recent first. A node mixes the Krichevsky-Trofimov (KT) estimate of its
counts with its child's prediction, weighted by the likelihood each assigns to the training bytes.

An *n-gram* packs a byte and its context into one integer: the most recent context byte is the most
significant, and the predicted byte the least significant. A *node* uses the same layout, but its
least significant byte holds the bits decided so far, prefixed with a 1 bit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import lengths_to_offsets, rebatch_by_key

# Sentinel byte that never occurs in UTF-8. It terminates each text and pads its initial context.
END = b"\xff"

# Subtrees rooted at this depth are weighted on executors; the 65,792 nodes above, on the driver.
SPLIT_DEPTH = 2
MAX_DEPTH = 4


def extract_byte_ngrams(texts: list[bytes], depth: int) -> pa.ListArray:
    """Return the packed n-grams of each text: one per byte, plus one for the terminator."""
    data = b"".join(END * depth + text + END for text in texts) + bytes(8)
    sizes = np.array([len(text) + 1 for text in texts])
    in_one_text = np.ones(len(data) - 8, bool)
    in_one_text[np.cumsum(sizes + depth)[:, None] - np.arange(1, depth + 1)] = False
    contexts = np.ndarray(len(in_one_text), "<u4", data, strides=1) & (256**depth - 1)
    ngrams = contexts[in_one_text].astype(np.int64)
    ngrams <<= 8
    ngrams |= np.frombuffer(data, np.uint8, len(in_one_text), depth)[in_one_text]
    return pa.ListArray.from_arrays(lengths_to_offsets(sizes).astype(np.int32), ngrams)


def compute_ngram_log_probs(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``token``, ``n_all`` and ``log10_p`` for each n-gram in ``counts``.

    ``counts`` has the columns ``token``, ``n_all`` and ``n_training``. ``log10_p`` is the log
    probability of the n-gram's byte in its context, given all training counts. Each task processes
    whole subtrees, whose size is bounded by the depth regardless of corpus size.
    """
    subtree = F.shiftright("token", 8 * (depth - SPLIT_DEPTH + 1))
    by_subtree = counts.withColumn("subtree", subtree).repartition("subtree")
    sorted_counts = by_subtree.sortWithinPartitions("token")
    top_levels = _compute_top_level_weights(sorted_counts, depth)

    def compute_bit_probs(table: pa.Table, bit_index: int) -> np.ndarray:
        leaves, bits = _binary_decisions(table, bit_index)
        probs = 0.0
        for level, indices in _compute_subtree_weights(table, bit_index, depth):
            probs = level.mix(indices, bits, probs)
        for height, level in enumerate(top_levels, start=depth - SPLIT_DEPTH + 1):
            probs = level.mix(
                np.searchsorted(level.nodes, _ancestor_nodes(leaves, height)),
                bits,
                probs,
            )
        return probs

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "subtree"):
            log10_p = sum(
                np.log10(compute_bit_probs(table, bit_index)) for bit_index in range(8)
            )
            predicted = table.select(["token", "n_all"]).append_column(
                "log10_p", [log10_p]
            )
            yield from predicted.to_batches()

    return sorted_counts.mapInArrow(predict, "token long, n_all long, log10_p double")


@dataclass(frozen=True)
class _Level:
    """The sorted ``nodes`` at one tree depth, with their bit counts.

    ``log_weighted`` is the log of a node's weighted probability of its training bits. ``doubt`` is
    the mixture weight: the share of that probability from deeper contexts, not its own KT estimate.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    doubt: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None,
    ) -> "_Level":
        log_kt = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
        log_kt -= _log_gamma(zeros + ones + 1) + math.log(math.pi)
        if log_children is None:
            return cls(nodes, zeros, ones, log_kt, np.zeros(len(nodes)))
        log_sum = np.logaddexp(log_kt, log_children)
        return cls(
            nodes, zeros, ones, log_sum - math.log(2), np.exp(log_children - log_sum)
        )

    def parents(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the :meth:`of` arguments for the parent level, and each node's parent index."""
        nodes, indices = np.unique(_ancestor_nodes(self.nodes, 1), return_inverse=True)
        sums = [
            np.bincount(indices, values)
            for values in (self.zeros, self.ones, self.log_weighted)
        ]
        return [nodes, *sums], indices

    def mix(
        self, indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return the mixture probability of ``bits`` at the nodes selected by ``indices``."""
        prob_one = ((self.ones + 0.5) / (self.zeros + self.ones + 1))[indices]
        kt_probs = np.where(bits, prob_one, 1 - prob_one)
        return kt_probs + self.doubt[indices] * (child_probs - kt_probs)


def _compute_subtree_weights(
    table: pa.Table, bit_index: int, depth: int
) -> Iterator[tuple[_Level, np.ndarray]]:
    """Yield one bit's levels from the leaves to ``SPLIT_DEPTH``, with each n-gram's node index."""
    nodes, bits = _binary_decisions(table, bit_index)
    counts = table["n_training"].to_numpy()
    leaves, indices = np.unique(nodes, return_inverse=True)
    zeros, ones = (np.bincount(indices, counts * (bits == bit)) for bit in (0, 1))
    level = _Level.of(leaves, zeros, ones, None)
    yield level, indices
    for _ in range(depth - SPLIT_DEPTH):
        sums, parent_indices = level.parents()
        level, indices = _Level.of(*sums), parent_indices[indices]
        yield level, indices


def _compute_top_level_weights(sorted_counts: DataFrame, depth: int) -> list[_Level]:
    """Return the levels at depths 1 and 0."""
    columns = ["node", "zeros", "ones", "log_below"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "subtree"):
            for bit_index in range(8):
                *_, (top_level, _) = _compute_subtree_weights(table, bit_index, depth)
                yield pa.record_batch(top_level.parents()[0], names=columns)

    partial_sums = sorted_counts.mapInArrow(
        summarise, "node long, zeros double, ones double, log_below double"
    )
    sums = partial_sums.groupBy("node").sum(*columns[1:]).toArrow().sort_by("node")
    level_one = _Level.of(*(values.to_numpy() for values in sums.columns))
    return [level_one, _Level.of(*level_one.parents()[0])]


def _binary_decisions(table: pa.Table, bit_index: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's leaf node and bit value for the decision at ``bit_index``."""
    ngrams = table["token"].to_numpy()
    bit_prefixes = ((ngrams & 255) | 256) >> (8 - bit_index)
    return (ngrams & ~255) | bit_prefixes, ((ngrams >> (7 - bit_index)) & 1).astype(
        bool
    )


def _ancestor_nodes(nodes: np.ndarray, n_levels: int) -> np.ndarray:
    """Return the ancestors ``n_levels`` up, by dropping that many of the oldest context bytes."""
    return (nodes >> (8 * n_levels + 8) << 8) | (nodes & 255)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5, using Stirling's series for large values."""
    lookup = np.array([math.lgamma(n / 2) for n in range(1, 128)])
    series = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(math.tau) / 2
        + (1 - 1 / (30 * x * x)) / (12 * x)
    )
    return np.where(
        x < 64, lookup.take((2 * x - 1).astype(np.int64), mode="clip"), series
    )
