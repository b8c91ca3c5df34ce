"""Build trie nodes from a burst trie container in a single pass over its sorted suffixes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

SWEEP_INPUT_COLUMNS = ("container", "conv_id", "depth", "turn_id", "n_words", "under")

_NODE_INT_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens n_words under"
NODE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _NODE_INT_COLUMNS.split()),
        ("ends", pa.list_(pa.int64())),
    ]
)
_NODE_BATCH_SIZE = 8_192


class ConversationSuffix(NamedTuple):
    """A conversation's turns from its container's root node onward. Sorts by ``turn_ids``."""

    turn_ids: tuple[bytes, ...]
    conv_id: int
    n_words: tuple[int, ...]


@dataclass(slots=True)
class Node:
    """A trie node whose counts are finalized once the sweep leaves its subtree."""

    conv_id: int
    depth: int
    n_words: int
    under: int | None
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)

    def close(self) -> list["Node"]:
        """Aggregate the finalized children, then detach and return them with their parent id set."""
        children, self.children = self.children, []
        self.conv_id = min([*self.ends, *(child.conv_id for child in children)])
        self.n_convs, self.n_children = len(self.ends), len(children)
        self.n_leaves = 0 if children else 1
        for child in children:
            child.parent_conv_id = self.conv_id
            self.n_convs += child.n_convs
            self.n_leaves += child.n_leaves
            self.saved_tokens += child.saved_tokens
        self.saved_tokens += (self.n_convs - 1) * self.n_words
        return children


def build_trie_nodes(
    suffixes: Iterable[ConversationSuffix], root_depth: int, under: int | None
) -> Iterator[Node]:
    """Yield the trie nodes for suffixes that share their first turn, located at ``root_depth``.

    In sorted order, no earlier suffix shares a longer prefix with a suffix than its predecessor. A
    stack therefore holds the current path, and nodes beyond the common prefix with the next suffix
    can be finalized. ``under`` is set only on the root node.
    """
    stack: list[Node] = []
    prev_turn_ids: tuple[bytes, ...] = ()
    for turn_ids, conv_id, n_words in sorted(suffixes):
        prefix_length = _common_prefix_length(prev_turn_ids, turn_ids)
        yield from _unwind_stack(stack, prefix_length)
        for offset in range(prefix_length, len(turn_ids)):
            stack.append(
                Node(
                    conv_id,
                    root_depth + offset,
                    n_words[offset],
                    None if offset else under,
                )
            )
        stack[-1].ends.append(conv_id)
        prev_turn_ids = turn_ids
    yield from _unwind_stack(stack, 1)
    yield from stack[0].close()
    yield stack[0]


def sweep_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of trie nodes for all containers in a shard.

    The input must have the ``SWEEP_INPUT_COLUMNS`` and be sorted by the first three of them.
    """
    for nodes in batched(_iter_shard_nodes(batches), _NODE_BATCH_SIZE):
        columns = [
            [getattr(node, name) for node in nodes] for name in NODE_SCHEMA.names
        ]
        yield pa.record_batch(columns, schema=NODE_SCHEMA)


def _iter_shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Node]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for _, container_rows in groupby(rows, itemgetter(0)):
        suffixes = []
        for conv_id, turns in groupby(container_rows, itemgetter(1)):
            _, _, depths, turn_ids, n_words, under = zip(*turns, strict=True)
            suffixes.append(ConversationSuffix(turn_ids, conv_id, n_words))
        yield from build_trie_nodes(suffixes, depths[0], under[0])


def _unwind_stack(stack: list[Node], target_length: int) -> Iterator[Node]:
    while len(stack) > target_length:
        node = stack.pop()
        yield from node.close()
        stack[-1].children.append(node)


def _common_prefix_length(first: tuple, second: tuple) -> int:
    mismatches = (
        i for i, (a, b) in enumerate(zip(first, second, strict=False)) if a != b
    )
    return next(mismatches, min(len(first), len(second)))
