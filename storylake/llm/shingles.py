"""Compute word shingles and filter them to those shared by multiple documents.

Most shingles in a corpus occur once and cannot contribute to an intersection. They are shuffled
only once, packed into one binary block per batch and bucket. This takes about nine bytes per
shingle, and approaches the cost of one row per shingle only with many thousands of buckets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storylake.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
)
from storylake.llm.runtime import map_batches, map_groups
from storylake.llm.words import hash_ngrams, split_words

BUCKET_SHINGLES = 2**18


def count_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ``doc_id`` and distinct shingle count (``size``)."""

    def count_batch(batch: pa.RecordBatch):
        doc_indices, _ = _build_shingle_sets(batch["text"], width)
        return batch["doc_id"], np.bincount(doc_indices, minlength=len(batch))

    return map_batches(texts, count_batch, "doc_id long, size long")


def find_shared_shingles(
    texts: DataFrame, width: int, total: int, bucket_shingles: int = BUCKET_SHINGLES
) -> DataFrame:
    """Return (``doc_id``, ``shingle``) pairs for shingles that occur in multiple documents.

    ``total`` is the shingle count across all documents and determines the number of buckets.
    """
    pack = partial(
        _pack_shingle_blocks, width=width, buckets=total // bucket_shingles + 1
    )
    # Packing depends on batch contents, so sort to keep batches deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    blocks = map_batches(
        sorted_texts, pack, "bucket long, shingles binary, id_steps binary"
    )
    filter_shared = partial(_filter_shared_shingles, limit=2 * bucket_shingles)
    return map_groups(blocks, ["bucket"], filter_shared, "doc_id long, shingle long")


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of document indices and 64-bit shingles, deduplicated per document."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Padding gives a short document a single shingle and keeps shingles from spanning documents.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = hash_ngrams(padded, width)[concat_ranges(starts, counts)]
    doc_indices = lengths_to_parent_indices(counts)
    for doc_shingles in np.split(shingles, np.cumsum(counts)):
        doc_shingles.sort()
    distinct_mask = run_start_mask(shingles) | run_start_mask(doc_indices)
    return doc_indices[distinct_mask], shingles[distinct_mask]


def _pack_shingle_blocks(batch: pa.RecordBatch, width: int, buckets: int):
    """Pack shingles and their delta-encoded document ids into one block per bucket."""
    doc_indices, shingles = _build_shingle_sets(batch["text"], width)
    bucket_ids = (shingles >> np.uint64(24)).astype(np.int64)
    # Salt shingles that are frequent in this batch to limit skew. Two occurrences stay in the hash
    # bucket to match those from other batches. The rest (at least two) go to one arbitrary bucket,
    # where they match each other and are still detected as shared.
    shingle_order = np.argsort(shingles)
    starts, counts = runs(run_start_mask(shingles[shingle_order]))
    salted_indices = shingle_order[
        concat_ranges(starts[counts >= 4] + 2, counts[counts >= 4] - 2)
    ]
    bucket_ids[salted_indices] += bucket_ids[:1]
    bucket_ids = (bucket_ids % buckets).astype(np.min_scalar_type(buckets))

    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    doc_ids = batch["doc_id"].to_numpy()[doc_indices[order]]
    block_starts, _ = runs(run_start_mask(bucket_ids))
    deltas = np.diff(doc_ids, prepend=0)
    deltas[block_starts] = doc_ids[block_starts]
    offsets = np.append(block_starts, len(doc_ids))
    return (
        bucket_ids[block_starts],
        binary_array(shingles[order], offsets),
        binary_array(deltas, offsets),
    )


def _unpack_shingle_blocks(blocks: pa.RecordBatch) -> np.ndarray:
    """Decode blocks into a two-row matrix of document ids and shingles."""
    deltas, byte_offsets = flatten_bytes(blocks["id_steps"])
    prefix_sums = np.append(0, np.cumsum(deltas.view(np.int64)))
    offsets = byte_offsets // prefix_sums.itemsize
    doc_ids = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return np.stack([doc_ids, flatten_bytes(blocks["shingles"])[0].view(np.int64)])


def _filter_shared_shingles(batches: Iterator[pa.RecordBatch], limit: int):
    """Stream a bucket and yield every occurrence of its shared shingles.

    Memory use scales with the number of distinct shingles, regardless of their frequency.
    """
    singletons = np.empty((2, 0), np.int64)
    known_shared = np.empty(0, np.int64)
    for chunks in _buffer_arrays(map(_unpack_shingle_blocks, batches), limit):
        postings = np.concatenate([singletons, *chunks], axis=1)
        postings = postings.take(np.argsort(postings[1]), axis=1)
        starts, counts = runs(run_start_mask(postings[1]))
        distinct = postings[1][starts]
        is_shared = (counts > 1) | np.isin(distinct, known_shared, assume_unique=True)
        mask = np.repeat(is_shared, counts)
        yield postings.compress(mask, axis=1)
        singletons = postings.compress(~mask, axis=1)
        known_shared = np.union1d(known_shared, distinct[is_shared])


def _buffer_arrays(
    arrays: Iterator[np.ndarray], limit: int
) -> Iterator[list[np.ndarray]]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += array.shape[1]
        if size >= limit:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer
