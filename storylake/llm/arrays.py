"""Ragged data inside a task: flat numpy values with offsets, and their Arrow counterparts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SMALL_BATCH_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths begin, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive items of these lengths, the number of its item."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` over all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def runs(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs that begin wherever ``opens`` is true."""
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most ``budget`` plus their last item."""
    for start, length in zip(
        *runs(run_start_mask(lengths_to_offsets(weights)[:-1] // budget)), strict=True
    ):
        yield slice(start, start + length)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Batches cut by the bytes of ``column``, for work that may take a hundred times as many."""
    for batch in batches:
        for some in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), SMALL_BATCH_BYTES
        ):
            yield batch[some]


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = first * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= HASH_MULTIPLIER
    return mixed


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and each value's offset in them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a list array without nulls, and each list's offset among them."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of ``values``, cut at ``offsets``, which count values and not bytes."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """``values`` cut into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
