"""Suffix arrays, longest common prefixes (LCP) and longest previous factors for selected suffixes of a byte string."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class Matches(NamedTuple):
    """Parallel arrays of suffix positions (`starts`), earlier matching positions (`sources`) and match `lengths`."""

    starts: np.ndarray
    sources: np.ndarray
    lengths: np.ndarray


def suffix_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `starts` sorted lexicographically by `data[start:end]`, and each string's LCP with its predecessor."""
    lengths = ends - starts
    width = int(lengths.max())
    strings = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    strings *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    # Zero padding can make different strings compare equal, so break ties by length, shortest first.
    by_length = np.argsort(lengths, kind="stable")
    order = by_length[
        np.argsort(strings.view(f"S{width}").ravel()[by_length], kind="stable")
    ]
    strings, lengths = strings[order], lengths[order]
    mismatches = np.ones((len(order) - 1, width + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[:, :width])
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return starts[order], np.append(0, lcp)


def previous_factors(suffixes: np.ndarray, lcp: np.ndarray, min_length: int) -> Matches:
    """Find matches of at least `min_length` between each suffix and its nearest earlier neighbours in suffix order.

    Among suffixes that start earlier, the best match is at the previous or next smaller value in the suffix array,
    so the longer of those two matches is the longest previous factor (Crochemore and Ilie, "Computing Longest
    Previous Factor in Linear Time and Applications", 2008). Both are returned so that the first occurrence of every
    repeated string is the source of at least one match.
    """
    left_matches = _previous_smaller(suffixes, lcp, min_length)
    right_matches = _previous_smaller(
        suffixes[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    return Matches(
        *(
            np.concatenate(pair)
            for pair in zip(left_matches, right_matches, strict=True)
        )
    )


def _previous_smaller(
    suffixes: np.ndarray, lcp: np.ndarray, min_length: int
) -> Matches:
    """Match each suffix to its previous smaller value by vectorized pointer jumping, tracking the minimum LCP."""
    neighbour = np.arange(len(suffixes)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= min_length)
    while len(
        active := active[
            (lengths[active] >= min_length)
            & (suffixes[neighbour[active]] > suffixes[active])
        ]
    ):
        lengths[active] = np.minimum(lengths[active], lengths[neighbour[active]])
        neighbour[active] = neighbour[neighbour[active]]
    has_match = lengths >= min_length
    return Matches(
        suffixes[has_match], suffixes[neighbour[has_match]], lengths[has_match]
    )
