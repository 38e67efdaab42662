"""Batch tokenisation with a word-level cache, so that a worker encodes each word only once."""

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storylake.llm.arrays import binary_array, flatten_bytes

TOKEN_ID = np.dtype("<u4")
CACHE_BYTES = 48 * 2**20

# UTF-8 lead bytes of non-ASCII whitespace characters.
WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
PUNCTUATION = ".,;:!?"
# Special tokens must not contain these characters, or they could be split at a word boundary.
CUT_CHARACTERS = frozenset(" \n" + PUNCTUATION)

_BYTES = np.arange(256)
_OPENS_WORD = (_BYTES > ord(" ")) & ~np.isin(_BYTES, WIDE_SPACE_LEADS)
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(PUNCTUATION.encode()))


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of splits common to word-based tokenizers.

    Splits occur before the space preceding a word, between a letter and punctuation, and after a
    newline that follows punctuation and precedes a word.
    """
    positions = np.flatnonzero(data[1:-1] <= ord(max(CUT_CHARACTERS))) + 1
    prev = data[positions - 1]
    curr = data[positions]
    word_follows = _OPENS_WORD[data[positions + 1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    ends_word = _IS_LETTER[prev] & _IS_PUNCTUATION[curr]
    is_boundary[positions] = (curr == ord(" ")) & word_follows | ends_word
    is_boundary[
        positions[(curr == ord("\n")) & _IS_PUNCTUATION[prev] & word_follows] + 1
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Caches token ids per word for a tokenizer that splits at all ``find_word_boundaries``.

    ``encode_words`` receives the cache misses and returns the packed token ids of each. The cache
    is cleared when it exceeds ``CACHE_BYTES``, which does not affect results.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        boundaries = find_word_boundaries(data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        packed, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        text_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID.itemsize
        )
        return packed.view(TOKEN_ID), text_offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        # Build the hash table on the batch, which is the smaller side, and probe it with the cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_words = words.take(misses)
            decoded = [
                word.decode(errors="replace")
                for word in new_words.to_numpy(zero_copy_only=False)
            ]
            new_ids = self._encode_words(decoded)
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)
