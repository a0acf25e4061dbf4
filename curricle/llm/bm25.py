"""An inverted index with BM25 weights, searched by block-max WAND.

The search follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with a fixed
threshold per item in place of a top k. Each step is vectorized across all queries in a batch.
"""

from typing import NamedTuple

import numpy as np

from curricle.llm.arrays import (
    KeyIndex,
    Ragged,
    concat_ranges,
    run_starts,
    count_by_key,
)

_K1, _B = 1.2, 0.75
# Weights are normalized by their item's threshold, so the cutoff is 1 minus a tolerance for rounding error.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-6
# Normalized weights are rounded up to multiples of this, so that their sum is exact in any posting list order.
_SHARE_QUANTIZATION_STEP = 2.0**-32


class Hits(NamedTuple):
    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray


class CollectionStats(NamedTuple):
    """Statistics across all indexes: item count, word count, and the document frequency (`holders`) of each term."""

    items: int
    words: int
    terms: np.ndarray
    holders: np.ndarray


def bm25_weights(
    items: Ragged, stats: CollectionStats | None = None
) -> tuple[Ragged, np.ndarray]:
    """Return each item's sorted distinct terms and their BM25 weights, which are positive even for common terms.

    `stats` must cover the items and all their terms. By default it is computed from `items` alone.
    """
    terms, term_freqs = items.counted()
    stats = stats or CollectionStats(
        len(items), len(items.values), *count_by_key(terms.values)
    )
    doc_freqs = stats.holders[KeyIndex(stats.terms).find(terms.values)]
    idf = np.log1p((stats.items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    relative_length = (items.sizes * stats.items / max(stats.words, 1))[terms.rows]
    return terms, idf * term_freqs * (_K1 + 1) / (
        term_freqs + _K1 * (1 - _B + _B * relative_length)
    )


class BlockMaxIndex:
    """Concatenated posting lists, each sorted by item and terminated by a sentinel past the last item.

    A posting's key is `term * stride + item`, so one binary search moves a cursor to any item in its list.
    """

    def __init__(
        self,
        terms: Ragged,
        weights: np.ndarray,
        thresholds: np.ndarray,
        block_size: int = 8,
    ):
        vocabulary, term_ids, sizes = np.unique(
            terms.values, return_inverse=True, return_counts=True
        )
        self._vocabulary = KeyIndex(vocabulary)
        self._thresholds = thresholds
        self._end = len(terms)
        self._stride = len(terms) + 1

        keys = np.append(
            term_ids * self._stride + terms.rows,
            np.arange(len(vocabulary)) * self._stride + self._end,
        )
        order = np.argsort(keys)
        self._keys, self._items = keys[order], keys[order] % self._stride
        impacts = (
            np.ceil(weights / thresholds[terms.rows] / _SHARE_QUANTIZATION_STEP)
            * _SHARE_QUANTIZATION_STEP
        )
        self._impacts = np.append(impacts, np.zeros(len(vocabulary)))[order]
        self._list_starts = run_starts(self._keys - self._items)
        self._list_max = np.repeat(
            np.maximum.reduceat(self._impacts, self._list_starts), sizes + 1
        )

        block_starts = np.flatnonzero(
            (concat_ranges(0, sizes + 1) % block_size == 0) | (self._items == self._end)
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last_keys = np.maximum.reduceat(self._keys, block_starts)

    def term_ids(self, words: np.ndarray) -> np.ndarray:
        """Return each word's term id, or -1 if it is out of vocabulary."""
        return self._vocabulary.find(words)

    def search(self, queries: Ragged) -> Hits:
        """For each query (a set of term ids), return every item whose score reaches that item's threshold."""
        query_ids = queries.rows
        cursors = self._list_starts[queries.values]
        hit_batches = [(query_ids[:0], query_ids[:0], np.zeros(0))]
        while len(cursors):
            cursors = cursors[
                np.argsort(
                    query_ids * self._stride + self._items[cursors], kind="stable"
                )
            ]
            query_ids, cursors, hits = self._step(query_ids, cursors)
            hit_batches.append(hits)
        return Hits(
            *(np.concatenate(column) for column in zip(*hit_batches, strict=True))
        )

    def _step(
        self, query_ids: np.ndarray, cursors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, Hits]:
        """Process one pivot per query and return the active query ids, their cursors and any hits.

        Each query's cursors must be sorted by item.
        """
        current_items = self._items[cursors]
        starts = run_starts(query_ids)
        sizes = np.diff(starts, append=len(query_ids))

        # The pivot is the first item at which the cumulative per-list upper bounds reach the threshold.
        cumulative_bounds = np.append(0.0, np.cumsum(self._list_max[cursors]))
        pivot_idx = (
            np.searchsorted(
                cumulative_bounds,
                cumulative_bounds[starts] + _THRESHOLD_TOLERANCE_FACTOR,
            )
            - 1
        )
        has_pivot = pivot_idx < starts + sizes
        is_active = np.repeat(has_pivot, sizes)
        starts, ends, pivot_idx = (
            starts[has_pivot],
            (starts + sizes)[has_pivot],
            pivot_idx[has_pivot],
        )
        pivot = current_items[pivot_idx]
        sort_keys = query_ids * self._stride + current_items
        prefix_ends = np.searchsorted(sort_keys, sort_keys[pivot_idx], "right")
        prefix_idx = concat_ranges(starts, prefix_ends - starts)
        group_idx = np.repeat(np.arange(len(starts)), prefix_ends - starts)
        base_keys = self._keys[cursors[prefix_idx]] - current_items[prefix_idx]

        # The blocks that could contain the pivot give a tighter upper bound on its score. If that is below the
        # threshold, skip past the earliest block end or to the next cursor's item, whichever comes first.
        block_idx = np.searchsorted(self._block_last_keys, base_keys + pivot[group_idx])
        is_candidate = (
            np.bincount(group_idx, self._block_max[block_idx], len(starts))
            >= _THRESHOLD_TOLERANCE_FACTOR
        )
        block_ends = np.minimum.reduceat(
            self._block_last_keys[block_idx] - base_keys + 1, run_starts(group_idx)
        )
        next_items = np.where(
            prefix_ends < ends,
            current_items[np.minimum(prefix_ends, len(current_items) - 1)],
            self._end,
        )
        target_items = np.where(is_candidate, pivot, np.minimum(block_ends, next_items))

        advanced_cursors = np.searchsorted(
            self._keys, base_keys + target_items[group_idx]
        )
        on_pivot = self._items[advanced_cursors] == pivot[group_idx]
        normalized_scores = np.bincount(
            group_idx, self._impacts[advanced_cursors] * on_pivot, len(starts)
        )
        cursors[prefix_idx] = advanced_cursors + on_pivot
        is_active &= self._items[cursors] < self._end
        is_hit = normalized_scores >= _THRESHOLD_TOLERANCE_FACTOR
        hits = Hits(
            query_ids[starts[is_hit]],
            pivot[is_hit],
            normalized_scores[is_hit] * self._thresholds[pivot[is_hit]],
        )
        return query_ids[is_active], cursors[is_active], hits
