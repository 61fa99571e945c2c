"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import pairwise

Match = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs ``(i, j)`` with ``left[i] == right[j]``, increasing in both indices."""
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_gap, right_gap = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_gap and right_gap and left[left_gap[end]] == right[right_gap[end]]
            ):
                matches.append((left_gap[end], right_gap[end]))
                left_gap = left_gap[rest]
                right_gap = right_gap[rest]
        if (
            left_gap
            and right_gap
            and (
                anchors := _find_anchors(
                    _index_positions(left, left_gap), _index_positions(right, right_gap)
                )
            )
        ):
            matches += anchors
            bounds = [
                (left_gap.start - 1, right_gap.start - 1),
                *anchors,
                (left_gap.stop, right_gap.stop),
            ]
            gaps += [
                (range(a + 1, i), range(b + 1, j))
                for (a, b), (i, j) in pairwise(bounds)
            ]
    return sorted(matches)


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[range]:
    """Return the range in ``left`` of each aligned block that is contiguous in both sequences."""
    blocks, expected = [], None
    for i, j in align(left, right):
        blocks.append(range(blocks.pop().start if (i, j) == expected else i, i + 1))
        expected = i + 1, j + 1
    return blocks


def find_long_blocks(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    is_long: Callable[[range], bool],
    length_threshold: int,
) -> list[range]:
    """Return ranges in ``left`` that together cover every long block also found in ``right``.

    Alignment preserves the order of both sequences, so it misses moved or repeated blocks. Shared
    items that it leaves uncovered are therefore matched individually in a second pass.

    Args:
        is_long: Predicate on a range in ``left``. Must be monotonic: any block that contains a long
            block is also long.
        length_threshold: Number of items at which any block is guaranteed to be long.
    """
    blocks = [block for block in find_common_blocks(left, right) if is_long(block)]
    shared = set(left).intersection(right)
    uncovered = {i for i, item in enumerate(left) if item in shared}.difference(*blocks)
    if not uncovered:
        return blocks
    starts = [j for j, item in enumerate(right) if item in shared]
    ngram_index = {
        tuple(right[j : j + n + 1]): j
        for j in reversed(starts)
        for n in range(length_threshold)
    }
    for position in sorted(uncovered):
        for seed in _iter_covering_ranges(position, length_threshold, len(left)):
            if position not in uncovered:
                break
            right_start = ngram_index.get(tuple(left[seed.start : seed.stop]))
            if right_start is not None and is_long(seed):
                blocks.append(_extend_match(left, right, seed.start, right_start))
                uncovered.difference_update(blocks[-1])
    return blocks


def _iter_covering_ranges(position: int, max_length: int, end: int) -> Iterator[range]:
    for start in range(max(position - max_length + 1, 0), position + 1):
        for stop in range(position + 1, min(start + max_length, end) + 1):
            yield range(start, stop)


def _extend_match(
    left: Sequence[Hashable], right: Sequence[Hashable], i: int, j: int
) -> range:
    """Return the range in ``left`` of the longest contiguous match that aligns ``i`` with ``j``."""
    back = ahead = 0
    while back < min(i, j) and left[i - back - 1] == right[j - back - 1]:
        back += 1
    while (
        ahead < min(len(left) - i, len(right) - j)
        and left[i + ahead] == right[j + ahead]
    ):
        ahead += 1
    return range(i - back, i + ahead)


def _index_positions(
    items: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[items[position]].append(position)
    return positions


def _find_anchors(
    left: dict[Hashable, list[int]], right: dict[Hashable, list[int]]
) -> list[Match]:
    """Return the longest increasing subsequence of matches between unique items.

    If no shared item is unique on both sides, fall back to pairing each item's n-th occurrences.
    """
    shared = [
        (positions, right[item]) for item, positions in left.items() if item in right
    ]
    unique = [
        (left_idx, right_idx)
        for left_idx, right_idx in shared
        if len(left_idx) == len(right_idx) == 1
    ]
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for i, j in sorted(
        pair
        for left_idx, right_idx in unique or shared
        for pair in zip(left_idx, right_idx)
    ):
        pile = bisect_left(pile_tops, j)
        pile_tops[pile : pile + 1] = [j]
        chains[pile : pile + 1] = [((i, j), chains[pile - 1] if pile else None)]
    anchors = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        anchors.append(match)
    return anchors[::-1]
