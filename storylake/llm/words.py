"""Word tokenisation for batches of texts, and 64-bit hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from storylake.llm.arrays import combine_hashes, lengths_to_offsets


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[indices[offsets[i]:offsets[i + 1]]]``.

    Expensive per-word operations run once per vocabulary entry.
    """

    vocabulary: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in order."""
        return hash_strings(self.vocabulary)[self.indices]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D), dropping empty tokens."""
    parts = pc.ascii_split_whitespace(texts)
    tokens = parts.flatten()
    encoded = tokens.dictionary_encode()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(non_empty)[
        lengths_to_offsets(pc.list_value_length(parts).to_numpy())
    ]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[non_empty], offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of every n-gram of ``width`` words."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams]
    for offset in range(1, width):
        ngram_hashes = combine_hashes(
            ngram_hashes, word_hashes[offset : offset + num_ngrams]
        )
    return ngram_hashes
