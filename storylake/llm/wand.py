"""Threshold retrieval from an inverted index using block-max WAND, vectorized across queries.

Blocks are ranges of entry ids shared by all terms (Dimopoulos, Nepomnyachiy and Suel, 2013). A
query skips any block where the sum of its terms' maximum scores is below the threshold. In the
remaining blocks it uses WAND pivoting (Broder et al., 2003), with those maxima as upper bounds.
"""

from collections.abc import Iterator

import numpy as np

from storylake.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    runs,
)

BLOCK_ENTRIES = 16
CURSORS_AT_ONCE = 2**17
# Floating-point tolerance: upper bounds and scores are summed in different orders, and rounding
# must not push a bound below the score.
ROUNDING = 1e-9

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index from hashed ``terms`` to entry ids, with an impact score per posting."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        order = np.lexsort([entries, terms])
        terms = terms[order]
        self._entries = entries[order]
        self._impacts = impacts[order]
        self._block_count = int(entries.max()) // BLOCK_ENTRIES + 1
        # A segment holds one term's postings within one block.
        self._starts, sizes = runs(
            run_start_mask(terms) | run_start_mask(self._entries // BLOCK_ENTRIES)
        )
        self._stops = self._starts + sizes
        self._blocks = self._entries[self._starts] // BLOCK_ENTRIES
        self._maxima = np.maximum.reduceat(self._impacts, self._starts)
        self._first_segments, self._segment_counts = runs(
            run_start_mask(terms[self._starts])
        )
        self._terms = terms[self._starts[self._first_segments]]

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each hash, or -1 if the term has no postings."""
        indices = np.minimum(np.searchsorted(self._terms, hashes), len(self._terms) - 1)
        return np.where(self._terms[indices] == hashes, indices, -1)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield (query ids, entry ids, scores) for all matches scoring at least ``threshold``.

        ``threshold`` must be positive. Query ``queries[i]`` contains the term with id ``terms[i]``;
        duplicate pairs are counted once.
        """
        pairs = np.sort(queries * len(self._terms) + terms)
        queries, terms = np.divmod(pairs[run_start_mask(pairs)], len(self._terms))
        starts, lengths = runs(run_start_mask(queries))
        offsets = lengths_to_offsets(lengths)
        cursor_counts = np.diff(
            lengths_to_offsets(self._segment_counts[terms])[offsets]
        )
        for batch in slice_by_weight(
            cursor_counts + self._block_count, CURSORS_AT_ONCE
        ):
            batch_terms = terms[offsets[batch.start] : offsets[batch.stop]]
            lanes, segments = self._live_segments(
                batch_terms, lengths[batch], threshold
            )
            for lanes, entries, scores in self._pivot(lanes, segments, threshold):
                yield queries[
                    starts[batch][lanes // self._block_count]
                ], entries, scores

    def _live_segments(
        self, terms: np.ndarray, query_lengths: np.ndarray, threshold: float
    ):
        """Return lanes and their segments, pruning lanes whose upper bound is below ``threshold``.

        A lane is a (query, block) pair encoded as a single integer.
        """
        counts = self._segment_counts[terms]
        segments = concat_ranges(self._first_segments[terms], counts)
        lane_offsets = np.repeat(
            np.arange(len(query_lengths)) * self._block_count, query_lengths
        )
        lanes = np.repeat(lane_offsets, counts) + self._blocks.take(segments)
        is_candidate = (
            np.bincount(lanes, self._maxima.take(segments)) >= threshold - ROUNDING
        )
        candidates = np.flatnonzero(is_candidate.take(lanes))
        return lanes[candidates], segments[candidates]

    def _pivot(
        self, lanes: np.ndarray, segments: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        cursors = self._starts[segments]
        while len(lanes):
            order = np.argsort(
                lanes * BLOCK_ENTRIES + self._entries[cursors] % BLOCK_ENTRIES
            )
            lanes = lanes[order]
            segments = segments[order]
            cursors = cursors[order]
            starts, sizes = runs(run_start_mask(lanes))
            bounds = np.append(0, np.cumsum(self._maxima[segments]))
            pivots = np.searchsorted(bounds, bounds[starts] + threshold - ROUNDING) - 1
            has_pivot = pivots < starts + sizes
            pivot_ids = np.repeat(
                self._entries[cursors[pivots[has_pivot]]], sizes[has_pivot]
            )
            is_active = np.repeat(has_pivot, sizes)
            lanes = lanes[is_active]
            segments = segments[is_active]
            cursors = cursors[is_active]

            # Advance the cursors to the pivot entry, as no earlier entry can reach the threshold.
            last_pos = self._stops[segments] - 1
            lagging = np.arange(len(lanes))
            while len(lagging):
                pos = cursors[lagging]
                lagging = lagging[
                    (self._entries[pos] < pivot_ids[lagging])
                    & (pos < last_pos[lagging])
                ]
                cursors[lagging] += 1
            current_ids = self._entries[cursors]
            starts = lengths_to_offsets(sizes[has_pivot])[:-1]
            scores = np.add.reduceat(
                self._impacts[cursors] * (current_ids == pivot_ids), starts
            )
            is_hit = scores >= threshold
            yield lanes[starts[is_hit]], pivot_ids[starts[is_hit]], scores[is_hit]

            cursors += current_ids <= pivot_ids
            is_active = cursors <= last_pos
            lanes = lanes[is_active]
            segments = segments[is_active]
            cursors = cursors[is_active]
