"""Patience diff: align two sequences of lines, anchoring on lines that are unique in both."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def align(
    old: Sequence[Hashable], new: Sequence[Hashable], seeds: Sequence[Match] = ()
) -> list[Match]:
    """Return index pairs of matching lines in ``old`` and ``new``, ascending in both.

    The longest common subsequence of lines unique to each side provides the anchors, and the gaps
    between anchors are aligned the same way. A gap's common prefix and suffix are matched first.
    ``seeds`` are matches known in advance, in ascending order.
    """
    matches = list(seeds)
    gaps = _gaps_between_matches([(-1, -1), *seeds, (len(old), len(new))])
    while gaps:
        i, old_end, j, new_end = gaps.pop()
        while i < old_end and j < new_end and old[i] == new[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < old_end and j < new_end and old[old_end - 1] == new[new_end - 1]:
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))
        if i == old_end or j == new_end:
            continue
        old_unique, new_unique = _unique_lines(old, i, old_end), _unique_lines(
            new, j, new_end
        )
        anchors = _longest_increasing_subsequence(
            [(old_unique[x], idx) for x, idx in new_unique.items() if x in old_unique]
        )
        if anchors:
            matches += anchors
            gaps += _gaps_between_matches(
                [(i - 1, j - 1), *anchors, (old_end, new_end)]
            )
    return sorted(matches)


def find_common_blocks(
    old: Sequence[Hashable], new: Sequence[Hashable], seeds: Sequence[Match] = ()
) -> list[range]:
    """Return the index ranges of ``new`` that :func:`align` matches to contiguous ``old`` lines."""
    runs = groupby(
        enumerate(align(old, new, seeds)), lambda x: (x[1][0] - x[0], x[1][1] - x[0])
    )
    positions = ([j for _, (_, j) in run] for _, run in runs)
    return [range(run[0], run[-1] + 1) for run in positions]


def _gaps_between_matches(matches: list[Match]) -> list[tuple[int, int, int, int]]:
    return [
        (left[0] + 1, right[0], left[1] + 1, right[1])
        for left, right in pairwise(matches)
    ]


def _unique_lines(
    lines: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(lines[start:end])
    return {lines[idx]: idx for idx in range(start, end) if counts[lines[idx]] == 1}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing first indices, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match)
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
