"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each start position, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths into one array."""
    shifts = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return shifts + np.arange(len(shifts))


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values, lengths) -> pa.ListArray:
    """Split consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def iter_slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` to limit memory use. Texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*find_run_starts(ends // target_bytes).tolist(), len(texts)]
        )
    )


def rebatch_by_size(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches so that each holds about ``target_bytes`` in its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slice_bounds(batch["text"], target_bytes)
    )


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Regroup batches sorted by ``key`` so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = int(find_run_starts(batch[key].to_numpy())[-1])
        if last_run_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixer to uint64 values, so that all output bits look random."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


class RollingHash:
    """Polynomial rolling hash that hashes any range of a symbol sequence in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers[:-1] * symbols, out=self._sums[1:])
        self._inverses = powers[::-1] * np.uint64(
            pow(_HASH_BASE, -len(powers), 1 << 64)
        )

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
