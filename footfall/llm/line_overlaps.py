"""Find candidate overlaps from a text's matched lines and align them into common blocks.

Positions (the ``place`` field) index a text's non-blank lines; line numbers index all its lines.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
import xxhash

from footfall.llm.patience_diff import Match, find_common_blocks

_LINES_DDL = "array<struct<hash: bigint, number: int, n_words: int>>"
_VERSION_DDL = "struct<a: bigint, b: bigint>"
OUTLINE_SCHEMA = f"""
    lines {_LINES_DDL},
    anchors array<struct<anchor: bigint, place: int, n_lines: int, is_new: boolean>>"""
OVERLAPS_SCHEMA = f"""
    version {_VERSION_DDL}, later_lines {_LINES_DDL}, earlier {_VERSION_DDL}, start int, end int,
    seeds array<struct<earlier: int, later: int>>"""
BLOCKS_SCHEMA = f"version {_VERSION_DDL}, block struct<first: int, last: int>"

_VERSION_TYPE = pa.struct({"a": pa.int64(), "b": pa.int64()})
_SEEDS_TYPE = pa.list_(pa.struct({"earlier": pa.int32(), "later": pa.int32()}))
_BLOCK_TYPE = pa.struct({"first": pa.int32(), "last": pa.int32()})

# Merge matches into one overlap if at most this many lines separate them in each text.
_MAX_GAP = 4
_LINES_PER_BATCH = 20_000


@dataclass(slots=True)
class _Overlap:
    """Position ranges in the later text and the ``earlier`` text whose lines match in order.

    ``seeds`` holds the (earlier, later) start positions of contiguous matches. ``is_telling`` is
    true if the overlap contains a rare anchor or a match within a passage.
    """

    earlier: tuple[int, int]
    start: int
    end: int
    earlier_start: int
    earlier_end: int
    seeds: list[Match]
    is_telling: bool


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for detecting and aligning overlaps.

    ``min_words`` is the minimum word count of an anchor, ``max_occurrences`` the maximum number of
    texts a rare anchor may appear in, and ``min_passage_words`` the minimum word count of a passage.
    """

    min_words: int
    max_occurrences: int
    min_passage_words: int

    def outline(self, texts: pa.Array) -> tuple[list, list]:
        """Compute ``OUTLINE_SCHEMA`` columns. ``is_new`` marks an anchor's first use in a text."""
        lines = [_hash_lines(text) for text in texts.cast(pa.binary()).to_pylist()]
        return lines, [list(self._anchors(text_lines)) for text_lines in lines]

    def find_overlaps(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``OVERLAPS_SCHEMA`` batches from ``version``, ``matches`` and ``lines`` columns."""
        for batch in _split_batches(batches, "lines"):
            row_indices, later_lines, overlaps = [], [], []
            texts = zip(
                _to_tuple_lists(batch["lines"]),
                _to_tuple_lists(batch["matches"]),
                strict=True,
            )
            for row_idx, (lines, matches) in enumerate(texts):
                for overlap in self._overlaps(
                    [n_words for _, _, n_words in lines], matches
                ):
                    row_indices.append(row_idx)
                    later_lines.append(lines[overlap.start : overlap.end])
                    overlaps.append(overlap)
            seeds = [
                [(i - o.earlier_start, j - o.start) for i, j in o.seeds]
                for o in overlaps
            ]
            columns = {
                "version": batch["version"].take(pa.array(row_indices, pa.int32())),
                "later_lines": pa.array(later_lines, batch["lines"].type),
                "earlier": pa.array([o.earlier for o in overlaps], _VERSION_TYPE),
                "start": pa.array([o.earlier_start for o in overlaps], pa.int32()),
                "end": pa.array([o.earlier_end for o in overlaps], pa.int32()),
                "seeds": pa.array(seeds, _SEEDS_TYPE),
            }
            yield pa.record_batch(columns)

    def align_overlaps(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``BLOCKS_SCHEMA`` batches from overlaps and their ``earlier_lines`` hashes."""
        for batch in _split_batches(batches, "later_lines"):
            sides = batch["earlier_lines"].to_pylist(), _to_tuple_lists(
                batch["later_lines"]
            )
            aligned = list(
                map(self._common_numbers, *sides, _to_tuple_lists(batch["seeds"]))
            )
            row_indices = pa.array(
                [i for i, spans in enumerate(aligned) for _ in spans], pa.int32()
            )
            blocks = pa.array(
                [span for spans in aligned for span in spans], _BLOCK_TYPE
            )
            yield pa.record_batch(
                {"version": batch["version"].take(row_indices), "block": blocks}
            )

    def _anchors(self, lines: list[tuple]) -> Iterator[tuple[int, int, int, bool]]:
        """Yield anchors for the shortest ``min_words`` spans that start or end at each line."""
        hashes = [b"%d" % line_hash for line_hash, _, _ in lines]
        offsets = [0, *accumulate(n_words for _, _, n_words in lines)]
        min_words = self.min_words
        spans = {
            (pos, bisect_left(offsets, n + min_words)) for pos, n in enumerate(offsets)
        }
        spans |= {
            (bisect_right(offsets, n - min_words) - 1, pos)
            for pos, n in enumerate(offsets)
        }
        seen = set()
        for start, end in sorted(spans):
            if start >= 0 and end <= len(lines):
                anchor = _hash_int64(b" ".join(hashes[start:end]))
                yield anchor, start, end - start, anchor not in seen
                seen.add(anchor)

    def _overlaps(self, n_words: list[int], matches: list[tuple]) -> Iterator[_Overlap]:
        """Yield overlaps with a rare line or in a passage, extended over adjacent repeated lines."""
        is_repeated = [False] * len(n_words)
        for pos, n_lines, *_ in matches:
            is_repeated[pos : pos + n_lines] = [True] * n_lines
        runs: list[range] = []
        for _, run in groupby(is_repeated):
            run = range(len(runs), len(runs) + len(list(run)))
            # Every match within a passage is kept, so overlaps there need no extension.
            is_passage = sum(n_words[run.start : run.stop]) >= self.min_passage_words
            runs += [range(0) if is_passage else run] * len(run)

        for overlap in self._chained(matches, runs):
            if overlap.is_telling:
                n_before = overlap.start - min(
                    runs[overlap.start], default=overlap.start
                )
                n_after = (
                    max(runs[overlap.end - 1], default=overlap.end - 1)
                    + 1
                    - overlap.end
                )
                n_before = min(n_before, overlap.earlier_start)
                overlap.start -= n_before
                overlap.earlier_start -= n_before
                overlap.end += n_after
                overlap.earlier_end += n_after
                yield overlap

    def _chained(self, matches: list[tuple], runs: list[range]) -> Iterator[_Overlap]:
        open_overlaps: dict[tuple, _Overlap] = {}
        for pos, n_lines, *earlier, earlier_pos, n_texts in matches:
            is_significant = n_texts <= self.max_occurrences or not runs[pos]
            bounds = pos, pos + n_lines, earlier_pos, earlier_pos + n_lines
            match = _Overlap(
                tuple(earlier), *bounds, [(earlier_pos, pos)], is_significant
            )
            current = open_overlaps.setdefault(match.earlier, match)
            gaps = pos - current.end, earlier_pos - current.earlier_end
            is_contiguous = gaps[0] == gaps[1] <= 0
            if is_contiguous or all(0 <= gap <= _MAX_GAP for gap in gaps):
                current.end = max(current.end, match.end)
                current.earlier_end = max(current.earlier_end, match.earlier_end)
                current.seeds += [] if is_contiguous else match.seeds
                current.is_telling |= is_significant
            else:
                yield current
                open_overlaps[match.earlier] = match
        yield from open_overlaps.values()

    def _common_numbers(
        self, earlier: list[int], later: list[tuple], seeds: list[Match]
    ) -> list:
        """Return aligned blocks' line ranges, trimming blocks under ``min_words`` off both ends."""
        hashes, line_numbers, n_words = zip(*later, strict=True)
        blocks = find_common_blocks(earlier, hashes, seeds)
        word_counts = [sum(n_words[block.start : block.stop]) for block in blocks]
        long_indices = [
            i for i, count in enumerate(word_counts) if count >= self.min_words
        ]
        trimmed = blocks[long_indices[0] : long_indices[-1] + 1] if long_indices else []
        return [(line_numbers[block[0]], line_numbers[block[-1]]) for block in trimmed]


def _split_batches(
    batches: Iterable[pa.RecordBatch], list_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``_LINES_PER_BATCH`` elements in ``list_col``, or a single row."""
    for batch in batches:
        offsets = batch[list_col].offsets.to_pylist()
        start = 0
        while start < len(batch):
            end = max(
                start + 1, bisect_right(offsets, offsets[start] + _LINES_PER_BATCH) - 1
            )
            yield batch.slice(start, end - start)
            start = end


def _to_tuple_lists(lists: pa.ListArray) -> list[list[tuple]]:
    fields = [field.to_pylist() for field in lists.flatten().flatten()]
    records = zip(*fields, strict=True)
    return [
        [next(records) for _ in range(n)] for n in lists.value_lengths().to_pylist()
    ]


def _hash_lines(text: bytes) -> list[tuple[int, int, int]]:
    """Return the hash, line number and word count of each non-blank line."""
    lines = enumerate(map(bytes.split, text.split(b"\n")))
    return [
        (_hash_int64(b" ".join(words)), number, len(words))
        for number, words in lines
        if words
    ]


def _hash_int64(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63
