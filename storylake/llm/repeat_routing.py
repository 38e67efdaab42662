"""Partition text so that identical byte windows are co-located, while limiting skew.

Each window has an anchor (its minimizer): the minimum hash of its shorter substrings. Identical
windows have the same anchor, so a window with a unique anchor cannot be a duplicate. The rest are
partitioned by their anchor's routing key (``home``), which identifies one of the text segments
(routing groups) containing that anchor. The anchors of a duplicated passage share a routing key, so
the passage is shuffled intact. Hashes are only used for routing; collisions just add a little work.

Anchors in boilerplate are hot keys. Their identical runs of windows are deduplicated, keeping the
earliest, and the remaining runs are routed again with full windows as anchors.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    length,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    when,
)

from storylake.llm.arrays import (
    combine_hashes,
    run_start_mask,
    flatten_bytes,
    concat_ranges,
    runs,
    split_batches,
)
from storylake.llm.runtime import map_partitions
from storylake.sources.scratch import Materializer

WORD_BYTES = 8
# Anchor length as a fraction of the window, for the first pass and for rerouting skewed runs.
ANCHOR_LENGTH_RATIOS = (0.36, 1.0)
WINDOWS_PER_CHUNK = 2**20
ROUTING_GROUP_WINDOWS = 2**11
SKEW_THRESHOLD_BYTES = 2**15
HASH_BATCH_SIZE = 2**15
MAX_CACHED_RUNS = 2**16

# Passage kinds: routed normally, skewed (hot anchor), or a known duplicate.
ROUTED, CROWDED, COPY = range(3)


class RoutedPassages(NamedTuple):
    """``passages`` (home, doc_id, start, data) to search, and ``copies`` (doc_id, start, end).

    Each repeated window is in exactly one of the two. Copies are duplicates of an earlier passage.
    """

    passages: DataFrame
    copies: DataFrame


def route(
    texts: DataFrame, window: int, store: Materializer, skew_threshold_bytes: int
) -> RoutedPassages:
    """Route all windows of ``texts``, which must have a unique ``doc_id`` and binary ``data``."""
    last_start = (length("data") - window).cast("long")
    chunks = (
        texts.filter(last_start >= 0)
        .withColumn(
            "start", explode(sequence(lit(0), last_start, lit(WINDOWS_PER_CHUNK)))
        )
        .withColumn(
            "data", substring("data", col("start") + 1, WINDOWS_PER_CHUNK + window - 1)
        )
    )
    passages, duplicates = [], []
    for ratio in ANCHOR_LENGTH_RATIOS:
        anchor_bytes = max(round(ratio * window), WORD_BYTES)
        candidates = store(
            _find_candidate_passages(
                chunks, window, anchor_bytes, skew_threshold_bytes, store
            )
        )
        # Each task has already deduplicated its runs, so these window partitions stay small.
        dedup_window = Window.partitionBy("data").orderBy("doc_id", "start")
        kind = when(row_number().over(dedup_window) == 1, CROWDED).otherwise(COPY)
        classified = store(
            _filter_by_kind(candidates, CROWDED).withColumn("kind", kind)
        )
        passages.append(_filter_by_kind(candidates, ROUTED))
        duplicates += [
            _filter_by_kind(candidates, COPY),
            _filter_by_kind(classified, COPY),
        ]
        chunks = _filter_by_kind(classified, CROWDED)
        if chunks.isEmpty():
            break
    # Distinct runs can share a full-window anchor only if the window is a single repeated byte.
    passages.append(chunks)
    return RoutedPassages(
        reduce(DataFrame.union, passages).select("home", "doc_id", "start", "data"),
        reduce(DataFrame.union, duplicates).select("doc_id", "start", "end"),
    )


def _filter_by_kind(passages: DataFrame, kind: int) -> DataFrame:
    return passages.filter(col("kind") == kind)


def _find_candidate_passages(
    pieces: DataFrame,
    window: int,
    anchor_bytes: int,
    skew_threshold_bytes: int,
    store: Materializer,
) -> DataFrame:
    """Return the passages in ``pieces`` with repeated anchors, with their ``kind`` and ``home``."""
    pieces = pieces.select("doc_id", "start", "data")
    find_runs = partial(_find_anchor_runs, window=window, anchor_bytes=anchor_bytes)
    anchor_runs = map_partitions(
        pieces,
        lambda batches: map(find_runs, split_batches(batches, "data")),
        "anchor long, doc_id long, start long, skip int, windows int, sightings int",
    )
    group_hash = F.hash(
        "doc_id", floor((col("start") + col("skip")) / ROUTING_GROUP_WINDOWS)
    )
    routing_keys = (
        anchor_runs.groupBy("anchor")
        .agg(
            F.min(group_hash).alias("home"),
            (F.sum("sightings") > 1).alias("recurs"),
            (F.sum(col("windows") + window - 1) > skew_threshold_bytes).alias(
                "crowded"
            ),
        )
        .filter("recurs")
        .withColumn(
            "home", when(col("crowded"), F.hash("anchor")).otherwise(col("home"))
        )
        .drop("recurs")
    )
    # Materialize the routing keys so that AQE can split partitions skewed by a hot anchor.
    runs_by_chunk = (
        anchor_runs.join(store(routing_keys), "anchor")
        .repartition("doc_id", "start")
        .groupBy("doc_id", "start")
        .agg(collect_list(struct("skip", "windows", "home", "crowded")).alias("runs"))
    )
    return map_partitions(
        pieces.join(runs_by_chunk, ["doc_id", "start"]).sortWithinPartitions(
            "doc_id", "start"
        ),
        partial(_extract_partition_passages, window=window),
        "kind int, home int, doc_id long, start long, end long, data binary",
    )


def _find_anchor_runs(pieces: pa.RecordBatch, window: int, anchor_bytes: int):
    """Find runs of consecutive windows with the same anchor, split at routing group boundaries.

    ``sightings`` counts how often the anchor enters the sliding window during a run. It can exceed
    one in periodic text, and is zero if the run merely continues from the previous routing group.
    """
    data, offsets = flatten_bytes(pieces["data"])
    window_counts = np.diff(offsets) - window + 1
    group_counts = -(-window_counts // ROUTING_GROUP_WINDOWS)
    group_indices = concat_ranges(np.zeros_like(group_counts), group_counts)
    is_chunk_start, is_boundary = np.zeros((2, len(data)), bool)
    is_chunk_start[offsets[:-1]] = True
    is_boundary[
        np.repeat(offsets[:-1], group_counts) + group_indices * ROUTING_GROUP_WINDOWS
    ] = True
    is_boundary[offsets[:-1] + window_counts] = True

    run_starts, anchors, occurrences = [], [], []
    for base in range(0, len(data) - window + 1, HASH_BATCH_SIZE):
        lookback = min(base, 1)
        stop = base + HASH_BATCH_SIZE + window - 1
        min_hashes, last_hashes = _hash_windows(
            data[base - lookback : stop], window, anchor_bytes
        )
        batch_slice = slice(base, base + len(min_hashes) - lookback)
        is_new_anchor = (
            run_start_mask(min_hashes)[lookback:] | is_chunk_start[batch_slice]
        )
        is_run_start = is_new_anchor | is_boundary[batch_slice]
        run_starts.append(base + np.flatnonzero(is_run_start))
        anchors.append(min_hashes[lookback:][is_run_start].view(np.int64))
        occurrences.append(
            base
            + np.flatnonzero(is_new_anchor | (min_hashes == last_hashes)[lookback:])
        )
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    occurrence_counts = np.diff(
        np.searchsorted(np.concatenate(occurrences), np.append(run_starts, len(data)))
    )
    run_lengths = np.diff(run_starts, append=len(data) - window + 1)
    row_indices = np.searchsorted(offsets, run_starts, "right") - 1
    run_offsets = run_starts - offsets[row_indices]
    in_bounds = run_offsets < window_counts[row_indices]
    doc_ids, starts = (
        pieces[name].take(row_indices[in_bounds]) for name in ("doc_id", "start")
    )
    return (
        anchors[in_bounds],
        doc_ids,
        starts,
        run_offsets[in_bounds],
        run_lengths[in_bounds],
        occurrence_counts[in_bounds],
    )


def _hash_windows(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the minimum and last hash of each window's substrings of length ``anchor_bytes``."""
    hashes = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1).copy()
    covered = WORD_BYTES
    while covered < anchor_bytes:
        step = min(covered, anchor_bytes - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    min_hashes = hashes
    while covered < window:
        step = min(covered - anchor_bytes + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes, hashes[-len(min_hashes) :]


def _extract_partition_passages(batches: Iterator[pa.RecordBatch], window: int):
    seen = set()
    for batch in batches:
        yield _extract_passages(batch, window, seen)
        if len(seen) > MAX_CACHED_RUNS:
            seen.clear()


def _extract_passages(pieces: pa.RecordBatch, window: int, seen: set[bytes]):
    """Extract passages from runs; skewed runs already in ``seen`` become duplicates with no data.

    Adjacent runs are merged if both are duplicates, or both are routed with the same key and group.
    """
    data = pieces["data"].to_pylist()
    flat_runs = pieces["runs"].flatten()
    row_indices = pc.list_parent_indices(pieces["runs"]).to_numpy()
    order = np.lexsort([flat_runs.field("skip").to_numpy(), row_indices])
    starts, run_lengths, routing_keys, is_skewed = map(
        np.asarray, flat_runs.take(order).flatten()
    )
    ends = starts + run_lengths + window - 1

    kinds = np.full(len(starts), ROUTED)
    for run in np.flatnonzero(is_skewed):
        text = data[row_indices[run]][starts[run] : ends[run]]
        kinds[run] = COPY if text in seen else CROWDED
        seen.add(text)
    is_passage_start = (
        run_start_mask(row_indices) | run_start_mask(kinds) | (kinds == CROWDED)
    )
    is_passage_start |= (kinds == ROUTED) & (
        run_start_mask(routing_keys) | run_start_mask(starts // ROUTING_GROUP_WINDOWS)
    )
    is_passage_start[1:] |= starts[1:] != (starts + run_lengths)[:-1]

    first_runs, run_counts = runs(is_passage_start)
    kinds = kinds[first_runs]
    row_indices = row_indices[first_runs]
    starts = starts[first_runs]
    ends = ends[first_runs + run_counts - 1]
    passages = zip(kinds, row_indices, starts, ends, strict=True)
    texts = [
        None if kind == COPY else data[row][start:end]
        for kind, row, start, end in passages
    ]
    chunk_starts = pieces["start"].to_numpy()[row_indices]
    return (
        kinds,
        routing_keys[first_runs],
        pieces["doc_id"].take(row_indices),
        chunk_starts + starts,
        chunk_starts + ends,
        texts,
    )
