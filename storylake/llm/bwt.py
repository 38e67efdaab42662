"""Build Burrows-Wheeler transforms (BWTs) of byte strings and merge them without the source text."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from storylake.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
)

SYMBOL_BITS = 9
SYMBOLS_PER_KEY = 7


class BurrowsWheelerTransform(NamedTuple):
    """Multi-string BWT: one row per suffix, in sorted order, holding the preceding byte.

    Every string ends in a unique terminator that sorts before all bytes. ``end_rows`` holds the
    row of each string's terminator. ``whole_rows`` holds the row of each full-length suffix, which
    has no preceding byte.
    """

    preceding: np.ndarray
    whole_rows: np.ndarray
    end_rows: np.ndarray


class MergedTransform(NamedTuple):
    """The result of merging several BWTs. Rows are numbered consecutively across shards.

    ``interleave`` lists the rows in merged order. ``common`` is the longest common prefix (LCP)
    array: the number of leading bytes each row shares with the previous one. ``longer`` is the
    LF mapping from a row to the row of the suffix starting one byte earlier, or -1 if none exists.
    """

    interleave: np.ndarray
    common: np.ndarray
    longer: np.ndarray
    end_rows: np.ndarray

    def positions(self, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix, given each string's end and length."""
        longest_first = np.argsort(-lengths)
        rows = self.end_rows[longest_first]
        ends = ends[longest_first]
        # Number of strings that have a suffix of each length.
        counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        rows_by_len = [rows]
        for count in counts[1:].tolist():
            rows_by_len.append(self.longer[rows_by_len[-1][:count]])
        positions = np.empty_like(self.longer)
        string_ids = concat_ranges(np.zeros_like(counts), counts)
        positions[np.concatenate(rows_by_len)] = ends[
            string_ids
        ] - lengths_to_parent_indices(counts)
        return positions


def transform(data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of the non-empty strings in ``data`` delimited by ``offsets``."""
    symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
    suffixes, ranks = _sort_suffixes(symbols)
    starts = offsets + np.arange(len(offsets))
    preceding = (symbols[suffixes - 1] - 1).astype(np.uint8)
    return BurrowsWheelerTransform(preceding, ranks[starts[:-1]], ranks[starts[1:] - 1])


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied rows."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(SYMBOLS_PER_KEY, np.int64))
    keys = np.zeros(size, np.int64)
    for shift in range(SYMBOLS_PER_KEY):
        keys <<= SYMBOL_BITS
        keys |= padded[shift : shift + size]

    suffixes = np.arange(size)
    ranks = np.full(size + 1, -1)
    rows = np.arange(size)
    tied = np.arange(size)
    depth = SYMBOLS_PER_KEY
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = first_rows = np.maximum.accumulate(rows * is_run_start)
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, tied = rows[unresolved], tied[unresolved]
        keys = (
            first_rows[unresolved] * (size + 1) + ranks[np.minimum(tied + depth, size)]
        )
        depth *= 2
    return suffixes, ranks


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedTransform:
    """Interleave the shards' rows by their first ``depth`` bytes, capping LCP values at ``depth``.

    Uses the iterative merge of Holt and McMillan (2014). After pass h, the interleave is sorted by
    the first h bytes and consists of blocks of rows that share that prefix. Bucketing the rows by
    preceding byte gives the order for h + 1 bytes, and each new block boundary has an LCP of h
    (Egidi and Manzini, 2017). A block can only split if the block of its shorter suffixes split in
    the previous pass, so each pass visits only those rows. Suffixes are never compared directly,
    and rows from the same shard keep their relative order.
    """
    bases = lengths_to_offsets([len(shard.preceding) for shard in shards])[:-1]
    preceding = np.concatenate([shard.preceding for shard in shards])
    end_rows = np.concatenate(
        [s.end_rows + base for s, base in zip(shards, bases, strict=True)]
    )
    lf_mapping = np.full(len(preceding), -1)
    first_symbols = np.zeros(len(preceding), np.uint16)
    for shard, base in zip(shards, bases, strict=True):
        inner_rows = np.delete(np.arange(len(shard.preceding)), shard.whole_rows)
        rows_by_byte = inner_rows[
            np.argsort(shard.preceding[inner_rows], kind="stable")
        ]
        targets = base + np.arange(len(shard.end_rows), len(shard.preceding))
        lf_mapping[base + rows_by_byte] = targets
        first_symbols[targets] = shard.preceding[rows_by_byte].astype(np.uint16) + 1

    # Represent the interleave as a row-to-block mapping. A block's id is its start position.
    indices = np.arange(len(preceding))
    rows = np.argsort(first_symbols, kind="stable")
    is_block_start = run_start_mask(first_symbols[rows])
    is_block_start[: len(end_rows)] = True
    lcp = np.where(is_block_start, 0, depth).astype(np.min_scalar_type(depth))
    blocks = np.maximum.accumulate(indices * is_block_start).astype(np.int32)
    block_by_row = np.empty_like(blocks)
    block_by_row[rows] = blocks

    for prefix_length in range(1, depth):
        order = np.argsort(preceding[rows], kind="stable")
        rows = lf_mapping[rows[order]]
        source_blocks = blocks[order]
        is_extended = rows >= 0
        rows = rows[is_extended]
        source_blocks = source_blocks[is_extended]
        blocks = block_by_row[rows]
        # Find the sub-blocks for a prefix one byte longer. Sub-blocks of one block are adjacent.
        starts, sizes = runs(run_start_mask(source_blocks) | run_start_mask(blocks))
        is_first = run_start_mask(blocks[starts])
        splits = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        if not len(splits):
            break
        starts = starts[splits]
        sizes = sizes[splits]
        is_first = is_first[splits]
        new_blocks = blocks[starts] + starts - np.maximum.accumulate(starts * is_first)
        lcp[new_blocks.compress(~is_first)] = prefix_length
        sub_blocks = lengths_to_parent_indices(sizes)
        rows = rows[
            (starts - lengths_to_offsets(sizes)[:-1])[sub_blocks]
            + indices[: len(sub_blocks)]
        ]
        block_by_row[rows] = blocks = new_blocks.astype(np.int32)[sub_blocks]
    # Within a block, order rows by shard and then by position in the shard.
    interleave = np.sort(block_by_row.astype(np.int64) << 32 | indices) & (2**32 - 1)
    return MergedTransform(interleave, lcp, lf_mapping, end_rows)
