"""Merge two sorted arrays of token end offsets in independent, equally sized segments.

The merge is a path through the grid of A and B tokens. A binary search along a diagonal finds where
the path crosses it without merging up to that point (Odeh et al., "Merge Path", 2012), so the segments
between evenly spaced diagonals can be merged in parallel, regardless of skew in document or token length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

SEGMENT_STEPS = 128


class TokenLinks(NamedTuple):
    """The A index, B index and group id of each pair of overlapping tokens, in order."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_steps: int = SEGMENT_STEPS
) -> TokenLinks:
    """Return the overlapping token pairs of two tokenizations of the same bytes. Groups end at shared token boundaries."""
    total_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, total_steps, segment_steps)
    i = find_merge_splits(a_ends, b_ends, diagonals)
    j = diagonals - i
    # Pad so the last segment can run past the end. A's trailing 0 serves as the end offset before its first token.
    sentinel = int(a_ends[-1]) + 1 if total_steps else 1
    a_ends = np.concatenate([a_ends, np.full(segment_steps, sentinel), [0]])
    b_ends = np.append(b_ends, sentinel + 1)

    # A shared boundary takes two steps, A's first. The second emits no link, and a diagonal may fall between them.
    mid_tie = a_ends[i - 1] == b_ends[j]
    closed_groups = np.zeros(len(diagonals), np.int32)
    a_indices, local_group = np.empty((2, segment_steps, len(diagonals)), np.int32)
    is_link = np.empty(a_indices.shape, bool)
    for step in range(segment_steps):
        a_indices[step], local_group[step], is_link[step] = i, closed_groups, ~mid_tie
        a_end, b_end = a_ends[i], b_ends[j]
        mid_tie = a_end == b_end
        closed_groups += mid_tie
        i += a_end <= b_end
        j += a_end > b_end

    # Convert to global group ids: a segment's first group continues the one left open by earlier segments.
    groups = local_group + (np.cumsum(closed_groups) - closed_groups)
    link_steps = np.flatnonzero(is_link.T.ravel()[:total_steps])
    a = a_indices.T.ravel()[link_steps]
    return TokenLinks(a, link_steps - a, groups.T.ravel()[link_steps])


def find_merge_splits(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal `d`, return how many of the first `d` merged offsets come from A. A goes first on ties."""
    low = np.maximum(0, diagonals - len(b_ends))
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        a_precedes = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[a_precedes]], high[active[~a_precedes]] = (
            middle[a_precedes] + 1,
            middle[~a_precedes],
        )
    return low
