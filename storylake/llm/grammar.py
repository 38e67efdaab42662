"""Re-Pair grammar compression: replace frequent pairs in a token id sequence with new symbols."""

from dataclasses import dataclass

import numpy as np
import zstandard

from storylake.llm.arrays import run_start_mask, lengths_to_offsets, runs
from storylake.llm.word_cache import TOKEN_ID

# Two symbols and a position are packed into one 64-bit sort key.
SYMBOL_BITS = 21
SYMBOL_MASK = 2**SYMBOL_BITS - 1
# A rule is stored as three integers, so it only saves space when used at least four times.
MIN_PAIR_FREQUENCY = 4
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence and its production rules.

    Symbol ``first_rule + i`` expands to ``lefts[i]`` followed by ``rights[i]`` and covers
    ``lengths[i]`` token ids.
    """

    first_rule: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only symbols that overlap them."""
        symbol_lengths = np.concatenate(
            [np.ones(self.first_rule, np.int64), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths[self.sequence])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], TOKEN_ID)
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            rules = symbols[nonterminals] - self.first_rule
            positions = positions[nonterminals]
            lefts = self.lefts[rules]
            symbols = np.concatenate([lefts, self.rights[rules]])
            positions = np.concatenate([positions, positions + symbol_lengths[lefts]])
        return ids[start - offsets[first] : stop - offsets[first]]

    def to_bytes(self) -> bytes:
        """Serialize to a Zstandard frame of 32-bit integers in four byte planes, low byte first.

        The integers are ``first_rule``, the rule count, and the four arrays in field order.
        """
        header = [self.first_rule, len(self.lefts)]
        values = np.concatenate(
            [header, self.lefts, self.rights, self.lengths, self.sequence]
        )
        planes = values.astype(TOKEN_ID).view(np.uint8).reshape(-1, TOKEN_ID.itemsize).T
        return zstandard.compress(planes.tobytes(), level=1)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialize a grammar written by ``to_bytes``."""
        planes = np.frombuffer(zstandard.decompress(data), np.uint8)
        interleaved = np.column_stack(planes.reshape(TOKEN_ID.itemsize, -1))
        values = interleaved.view(TOKEN_ID).ravel().astype(np.int64)
        first_rule, n_rules = values[:2]
        return cls(
            int(first_rule), *np.split(values[2:], [n_rules, 2 * n_rules, 3 * n_rules])
        )


def compress(ids: np.ndarray, min_gain: float = MIN_GAIN) -> Grammar:
    """Replace frequent pairs in rounds until a round shrinks the sequence by ``min_gain`` or less.

    Standard Re-Pair (Larsson and Moffat, 1999) replaces one pair at a time, most frequent first.
    Here each round replaces all frequent pairs at once, except where a more frequent pair overlaps.
    """
    first_rule = int(ids.max(initial=0)) + 1
    if max(len(ids), first_rule + len(ids) // MIN_PAIR_FREQUENCY) > SYMBOL_MASK:
        raise ValueError(
            f"Positions and symbols of a shard must fit {SYMBOL_BITS} bits"
        )
    sequence = ids.astype(np.int64)
    pairs = np.empty(0, np.int64)
    lengths = np.ones(first_rule, np.int64)
    while len(sequence) > MIN_PAIR_FREQUENCY:
        positions, rules, new_pairs = _choose_replacements(sequence)
        sequence[positions] = len(lengths) + rules
        sequence = np.delete(sequence, positions + 1)
        new_lengths = (
            lengths[new_pairs >> SYMBOL_BITS] + lengths[new_pairs & SYMBOL_MASK]
        )
        pairs = np.append(pairs, new_pairs)
        lengths = np.append(lengths, new_lengths)
        if len(positions) <= min_gain * len(sequence):
            break
    lefts = pairs >> SYMBOL_BITS
    rights = pairs & SYMBOL_MASK
    return Grammar(first_rule, lefts, rights, lengths[first_rule:], sequence)


def _choose_replacements(
    sequence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return non-overlapping pair positions, the rule index for each, and each rule's pair."""
    ranks, pair_by_rank = _rank_pairs(sequence)
    selected = ranks > 0
    selected[1:] &= ranks[1:] >= ranks[:-1]
    selected[:-1] &= ranks[:-1] >= ranks[1:]
    # Selected pairs can only overlap in a run of the same symbol, so drop every second one there.
    overlaps = np.flatnonzero(selected[1:] & selected[:-1]) + 1
    starts, lengths = runs(run_start_mask(overlaps - np.arange(len(overlaps))))
    selected[overlaps[(overlaps - np.repeat(overlaps[starts], lengths)) % 2 == 0]] = (
        False
    )

    positions = np.flatnonzero(selected)
    selected_ranks = ranks[positions]
    is_frequent = (
        np.bincount(selected_ranks, minlength=len(pair_by_rank)) >= MIN_PAIR_FREQUENCY
    )
    keep = np.flatnonzero(is_frequent[selected_ranks])
    return (
        positions[keep],
        (np.cumsum(is_frequent) - 1)[selected_ranks[keep]],
        pair_by_rank[is_frequent],
    )


def _rank_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequency rank of the pair at each position (0 if rare) and each rank's pair."""
    sort_keys = sequence[:-1] << SYMBOL_BITS
    sort_keys |= sequence[1:]
    sort_keys <<= SYMBOL_BITS
    sort_keys |= np.arange(len(sort_keys))
    sort_keys.sort()
    pairs = sort_keys >> SYMBOL_BITS
    starts, counts = runs(run_start_mask(pairs))
    frequent = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    frequent = np.sort(counts[frequent] << SYMBOL_BITS | frequent) & SYMBOL_MASK
    rank_by_pair = np.zeros(len(starts), np.int32)
    rank_by_pair[frequent] = np.arange(1, len(frequent) + 1)
    ranks = np.empty(len(sort_keys), np.int32)
    ranks[sort_keys & SYMBOL_MASK] = np.repeat(rank_by_pair, counts)
    return ranks, np.append(0, pairs[starts[frequent]])
