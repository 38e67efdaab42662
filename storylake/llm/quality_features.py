"""Convert texts to sparse vectors of hashed word n-grams.

Features come from both lowercased words and word shapes. For example, "Hello," has the shape "Aa,",
and a word that repeats the previous word gets a distinct shape. Shape features let the model detect
all-caps text, navigation menus and keyword stuffing from few labels, in any language.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storylake.llm.arrays import (
    combine_hashes,
    run_start_mask,
    lengths_to_parent_indices,
    runs,
)
from storylake.llm.words import hash_strings, hash_ngrams, split_words

# (pattern, replacement) pairs that map a word to its shape.
SHAPE_RULES = (
    (r"[\p{Ll}\p{Lm}\p{Lo}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)


class SparseRows(NamedTuple):
    """A sparse matrix in COO format, sorted by row, with unique (row, feature) pairs."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def featurize(texts: pa.Array, feature_bits: int, max_ngram: int) -> SparseRows:
    """Compute the square roots of each text's relative n-gram frequencies.

    Words use the lower half of the feature space and shapes the upper; each has unit L2 norm.
    """
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, replacement in SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    row_indices = lengths_to_parent_indices(np.diff(words.offsets))
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.indices]
    is_repeat = ~(run_start_mask(words.indices) | run_start_mask(row_indices))
    shape_hashes = combine_hashes(hash_strings(shapes)[words.indices], is_repeat)

    bucket_bits, keys = feature_bits - 1, []
    for namespace, hashes in enumerate([word_hashes, shape_hashes]):
        for width in range(1, max_ngram + 1):
            buckets = (hash_ngrams(hashes, width) >> np.uint64(64 - bucket_bits)).view(
                np.int64
            )
            start_rows = row_indices[: len(buckets)]
            in_same_text = start_rows == row_indices[width - 1 :]
            keys.append(
                ((2 * start_rows + namespace) << bucket_bits | buckets)[in_same_text]
            )
    keys = np.sort(np.concatenate(keys))
    starts, counts = runs(run_start_mask(keys))
    keys = keys[starts]
    values = np.sqrt(
        counts / np.bincount(keys >> bucket_bits, counts)[keys >> bucket_bits]
    )
    return SparseRows(keys >> feature_bits, keys & (2**feature_bits - 1), values)
