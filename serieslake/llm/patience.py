"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items, in ascending order on both sides.

    Common prefixes and suffixes are matched first. Among the items unique in both remainders, the
    longest common subsequence provides anchors, and the gaps between them are aligned the same way.
    """
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        while (
            left_range and right_range and left[left_range[0]] == right[right_range[0]]
        ):
            matches.append((left_range[0], right_range[0]))
            left_range = left_range[1:]
            right_range = right_range[1:]
        while (
            left_range
            and right_range
            and left[left_range[-1]] == right[right_range[-1]]
        ):
            matches.append((left_range[-1], right_range[-1]))
            left_range = left_range[:-1]
            right_range = right_range[:-1]
        if not (left_range and right_range):
            continue
        left_unique, right_unique = _index_unique_items(
            left, left_range
        ), _index_unique_items(right, right_range)
        anchors = _longest_increasing_subsequence(
            [
                (left_unique[item], right_unique[item])
                for item in left_unique
                if item in right_unique
            ]
        )
        if anchors:
            matches += anchors
            boundaries = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            for lower, upper in zip(boundaries, boundaries[1:]):
                gaps.append(
                    (range(lower[0] + 1, upper[0]), range(lower[1] + 1, upper[1]))
                )
    return sorted(matches)


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[range]:
    """Return the ranges of `left` that align with a contiguous range of `right`."""
    blocks, expected = [], None
    for left_idx, right_idx in align(left, right):
        start = blocks.pop().start if (left_idx, right_idx) == expected else left_idx
        blocks.append(range(start, left_idx + 1))
        expected = left_idx + 1, right_idx + 1
    return blocks


def find_moved_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable], aligned_blocks: Sequence[range]
) -> list[range]:
    """Return the ranges of `left` outside `aligned_blocks` that appear out of order in `right`."""
    first_indices = {item: idx for idx, item in reversed(list(enumerate(right)))}
    gap_starts = [0, *(block.stop for block in aligned_blocks)]
    gap_stops = [*(block.start for block in aligned_blocks), len(left)]
    blocks = []
    for left_idx, stop in zip(gap_starts, gap_stops):
        while left_idx < stop:
            start = left_idx
            right_idx = first_indices.get(left[left_idx], len(right))
            while (
                left_idx < stop
                and right_idx < len(right)
                and left[left_idx] == right[right_idx]
            ):
                left_idx, right_idx = left_idx + 1, right_idx + 1
            if left_idx > start:
                blocks.append(range(start, left_idx))
            left_idx = max(left_idx, start + 1)
    return blocks


def _index_unique_items(
    items: Sequence[Hashable], indices: range
) -> dict[Hashable, int]:
    index_by_item: dict[Hashable, int | None] = {}
    for idx in indices:
        index_by_item[items[idx]] = None if items[idx] in index_by_item else idx
    return {item: idx for item, idx in index_by_item.items() if idx is not None}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing right indices, using patience sorting."""
    pile_tops, pile_assignments = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        pile_assignments.append((pile, match))
    subsequence, target_pile = [], len(pile_tops) - 1
    for pile, match in reversed(pile_assignments):
        if pile == target_pile:
            subsequence.append(match)
            target_pile -= 1
    return subsequence[::-1]
