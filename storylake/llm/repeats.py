"""Exact substring deduplication using suffix arrays built from Burrows-Wheeler transforms (BWTs).

1. ``repeat_routing`` partitions the text so that identical windows share a bucket.
2. Each bucket is split into shards. A task sorts a shard's suffixes and keeps only its BWT, which
   takes one byte per suffix.
3. The BWTs are shuffled by bucket and merged, yielding the longest common prefix (LCP) of adjacent
   suffixes. In each interval of suffixes that share a full window, all but the earliest are
   duplicates.
4. The duplicate spans are joined back to their documents and removed.

The bucket count scales with the input size, so memory use per merge stays constant.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from storylake.llm import bwt, repeat_routing
from storylake.llm.arrays import run_start_mask, flatten_bytes, lengths_to_offsets, runs
from storylake.llm.documents import select_texts_with_unique_ids
from storylake.llm.runtime import map_batches, map_groups, working_tables
from storylake.sources.scratch import materialize

WINDOW_BYTES = 100
SHARD_BYTES = 2**16
SHARDS_PER_BUCKET = 4

TRANSFORM_SCHEMA = (
    "bucket long, preceding binary, whole_rows array<int>, end_rows array<int>, "
    "doc_ids array<long>, starts array<long>, lengths array<int>"
)


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    crowded_bytes: int = repeat_routing.SKEW_THRESHOLD_BYTES,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then byte offset, and may overlap. Substrings are
    matched on the original UTF-8 input and never span documents. Returns ``doc_id``, ``n_bytes``,
    the merged ``removed`` spans as ``start`` and ``end`` byte offsets, and the ``kept`` bytes,
    which may begin or end inside a multi-byte character.

    Nothing is removed from null or short texts, long texts are searched in full, and ids are
    deduplicated with ``deduplicate_by_id``. ``shard_bytes`` and ``crowded_bytes`` (the skew
    threshold) only affect performance. Other columns are ignored, and empty input returns no rows.
    """
    if window < repeat_routing.WORD_BYTES:
        raise ValueError(f"A window has at least {repeat_routing.WORD_BYTES} bytes")
    texts = select_texts_with_unique_ids(documents).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    with working_tables(documents.sparkSession) as store:
        passages, known_duplicates = repeat_routing.route(
            texts, window, store, crowded_bytes
        )
        duplicate_spans = map_groups(
            build_shard_transforms(passages, shard_bytes),
            ["bucket"],
            partial(_find_repeats_in_bucket, window=window),
            "doc_id long, start long, end long",
        )
        spans = sort_array(collect_list(array("start", "end"))).alias("spans")
        spans_by_doc = materialize(
            duplicate_spans.unionByName(known_duplicates).groupBy("doc_id").agg(spans)
        )
    return map_batches(
        texts.join(spans_by_doc, "doc_id", "left"),
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def build_shard_transforms(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """Return one row per shard of routed passages, with its BWT and their source locations."""
    total_bytes = passages.agg(F.sum(length("data"))).first()[0] or 0
    num_buckets = total_bytes // (shard_bytes * SHARDS_PER_BUCKET) + 1
    sharded = passages.withColumns(
        {
            "bucket": pmod(xxhash64("home"), lit(num_buckets)),
            "shard": pmod(xxhash64("doc_id", "start"), lit(SHARDS_PER_BUCKET)),
        }
    )
    return map_groups(sharded, ["bucket", "shard"], _transform_shard, TRANSFORM_SCHEMA)


def _transform_shard(batches: Iterator[pa.RecordBatch]):
    passages = pa.concat_batches(list(batches))
    data, offsets = flatten_bytes(passages["data"])
    preceding, whole_rows, end_rows = bwt.transform(data, offsets)
    source_locations = (
        passages["doc_id"].to_numpy(),
        passages["start"].to_numpy(),
        np.diff(offsets),
    )
    row = (
        passages["bucket"][0].as_py(),
        preceding.tobytes(),
        whole_rows,
        end_rows,
        *source_locations,
    )
    yield [[value] for value in row]


def _find_repeats_in_bucket(batches: Iterator[pa.RecordBatch], window: int):
    shards = pa.concat_batches(list(batches))
    serialized = zip(
        *(
            shards[field].to_numpy(zero_copy_only=False)
            for field in bwt.BurrowsWheelerTransform._fields
        )
    )
    transforms = [
        bwt.BurrowsWheelerTransform(np.frombuffer(data, np.uint8), *rows)
        for data, *rows in serialized
    ]
    merged = bwt.merge(transforms, window)

    # Lay out passages in corpus order so that a smaller position means an earlier occurrence.
    columns = "doc_ids", "starts", "lengths"
    doc_ids, starts, lengths = (shards[name].flatten().to_numpy() for name in columns)
    order = np.lexsort([starts, doc_ids])
    offsets = lengths_to_offsets(lengths[order])
    positions = merged.positions(offsets[1:][np.argsort(order)], lengths)[
        merged.interleave
    ]

    interval_starts, interval_sizes = runs(merged.common < window)
    earliest = np.repeat(
        np.minimum.reduceat(positions, interval_starts), interval_sizes
    )
    duplicates = np.sort(positions.compress(positions > earliest))
    run_starts, run_lengths = runs(
        run_start_mask(duplicates - np.arange(len(duplicates)))
    )
    passage_indices = np.searchsorted(offsets, duplicates[run_starts], "right") - 1
    span_starts = (
        starts[order[passage_indices]]
        + duplicates[run_starts]
        - offsets[passage_indices]
    )
    yield doc_ids[
        order[passage_indices]
    ], span_starts, span_starts + run_lengths + window - 1


def _remove_spans(batch: pa.RecordBatch):
    sizes, removed_spans, deduplicated = [], [], []
    for data, spans in zip(
        batch["data"].to_pylist(), batch["spans"].to_pylist(), strict=True
    ):
        merged_spans, parts, position = [], [], 0
        for start, end in spans or ():
            if not merged_spans or start > position:
                parts.append(data[position:start])
                merged_spans.append({"start": start})
            position = merged_spans[-1]["end"] = max(position, end)
        sizes.append(len(data))
        removed_spans.append(merged_spans)
        deduplicated.append(b"".join([*parts, data[position:]]))
    return batch["doc_id"], sizes, removed_spans, deduplicated
