"""Small NumPy and Arrow helpers for the work that is done inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: the usual odd multiplier of multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def combine_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into the 64-bit hash ``state``; the order of the calls matters."""
    state = (state ^ values) * _GOLDEN_RATIO_64
    state ^= state >> np.uint64(29)
    return state


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``size`` bytes plus one value in each."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        for start, end in zip(*find_run_bounds(start_offsets(lengths) // size)):
            yield batch.slice(start, end - start)


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the end of each run of equal neighbours."""
    edges = np.ones(len(values) + 1, dtype=bool)
    edges[1:-1] = values[1:] != values[:-1]
    places = np.flatnonzero(edges)
    return places[:-1], places[1:]


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item begins when items of these lengths are laid end to end."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All the ranges ``start .. start + length - 1``, one after another."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, end to end, and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
