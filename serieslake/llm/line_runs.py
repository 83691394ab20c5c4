"""Find the shortest runs of consecutive lines that meet the minimum block length.

Every line of a sufficiently long block belongs to such a run within that block. Documents that
share a block therefore share its runs, however common its individual lines are.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise

import xxhash


def find_shortest_runs(
    hashes: Sequence[int], lengths: Sequence[int], min_chars: int
) -> list[tuple[int, int, int]]:
    """Extend each line under `min_chars` forward and backward into minimal runs of that length.

    Each run is returned as a signed 64-bit hash with the first and last line it covers. A run
    anchored at a blank line covers only that line, since its other lines have their own runs.
    """
    offsets = [0, *accumulate(lengths)]
    nonblank_lines = [i for i, length in enumerate(lengths) if length]
    # Encode blank lines as gaps between non-blank lines so they add no hashing cost.
    encoded = array("q")
    for i, next_index in pairwise([*nonblank_lines, len(lengths)]):
        encoded.extend((hashes[i], next_index - i))

    def hash_run(first: int, last: int) -> int:
        start = bisect_left(nonblank_lines, first)
        stop = bisect_right(nonblank_lines, last)
        padding = array(
            "q", (nonblank_lines[start] - first, last - nonblank_lines[stop - 1])
        )
        return (
            xxhash.xxh3_64_intdigest(padding + encoded[2 * start : 2 * stop - 1])
            - 2**63
        )

    runs = set()
    for i, length in enumerate(lengths):
        if length >= min_chars:
            continue
        forward_end = bisect_left(offsets, offsets[i] + min_chars) - 1
        backward_start = bisect_right(offsets, offsets[i + 1] - min_chars) - 1
        for first, last in ((i, forward_end), (backward_start, i)):
            if first >= 0 and last < len(lengths):
                runs.add(
                    (hash_run(first, last), *((first, last) if length else (i, i)))
                )
    return sorted(runs)
