"""Split strings into pieces by minimizer and find candidates for substring deduplication.

Each window has an *anchor*, or minimizer: its leftmost fixed-size substring with the lowest hash
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Identical windows have identical anchors. Consecutive windows with the same anchor position form
a *piece*, and only pieces with the same anchor can share a window.

Only piece metadata is shuffled, serialized into one binary value per batch and target group.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.llm.arrays import (
    combine_hash,
    split_batches,
    concat_ranges,
    find_run_bounds,
    start_offsets,
)

_BATCH_BYTES = 2**22
_GROUP_BYTES = 2**23
# Hash in chunks small enough to fit in the CPU cache.
_STEP_BYTES = 2**15

_PIECE_FIELDS = [("doc", "i8"), ("variant", "i8"), ("string_start", "i4")]
_PIECE_FIELDS += [("start", "i4"), ("end", "i4"), ("anchor", "i8"), ("is_copy", "?")]
_PIECE_DTYPE = np.dtype([*_PIECE_FIELDS, ("is_contested", "?"), ("fingerprint", "i8")])


def find_candidate_pieces(strings: DataFrame, window: int, anchor: int) -> DataFrame:
    """Find the pieces of ``(doc, variant, start, data)`` that may contain a duplicate ``window``.

    Returns ``doc, variant, string_start, start, end, anchor, is_copy``. A copy has the same
    64-bit anchor and 64-bit fingerprint as an earlier piece. All other returned pieces share
    their anchor with a different piece (flagged internally as ``is_contested``). Every string
    must be at least ``window`` bytes long.
    """
    (n_bytes,) = strings.agg(F.sum(F.length("data"))).first()
    groups = math.ceil((n_bytes or 1) / _GROUP_BYTES)
    return (
        strings.mapInArrow(
            partial(_partition_pieces, window, anchor, groups),
            "group long, records binary",
        )
        .groupBy("group")
        .applyInArrow(
            _filter_group_candidates,
            "doc long, variant long, string_start int, start int, end int, "
            "anchor long, is_copy boolean",
        )
    )


def _partition_pieces(
    window: int, anchor: int, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag pieces within each batch and route one representative per anchor to its group.

    The other pieces are already flagged and can go to any group, which avoids skew from
    frequent anchors or pieces.
    """
    for batch in split_batches(batches, "data", _BATCH_BYTES):
        chunks = split_batches([batch], "data", _STEP_BYTES)
        pieces = _flag_pieces(
            np.concatenate(
                [_split_into_pieces(chunk, window, anchor) for chunk in chunks]
            )
        )
        group_keys = pieces["fingerprint"] + pieces["is_copy"] * (
            pieces["doc"] + pieces["start"]
        )
        representatives = find_run_bounds(pieces["anchor"])[0]
        group_keys[representatives] = pieces["anchor"][representatives]
        group_keys %= groups
        order = np.argsort(group_keys)
        starts, _ = find_run_bounds(group_keys[order])
        offsets = (np.r_[starts, len(order)] * _PIECE_DTYPE.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(pieces.take(order).tobytes()),
        ]
        serialized = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        yield pa.record_batch(
            {"group": group_keys[order[starts]], "records": serialized}
        )


def _filter_group_candidates(group: pa.Table) -> pa.Table:
    pieces = _flag_pieces(
        np.frombuffer(b"".join(group["records"].to_pylist()), _PIECE_DTYPE)
    )
    pieces = pieces.compress(pieces["is_copy"] | pieces["is_contested"])
    return pa.table({name: pieces[name].copy() for name, _ in _PIECE_FIELDS})


def _flag_pieces(pieces: np.ndarray) -> np.ndarray:
    """Set ``is_copy`` and ``is_contested`` among these pieces and return them grouped by anchor."""
    pieces = pieces.take(np.argsort(pieces["anchor"].copy()))
    starts, ends = find_run_bounds(pieces["anchor"])
    has_unique_anchor = np.repeat(ends - starts == 1, ends - starts)
    shared = pieces.compress(~has_unique_anchor)
    sort_keys = ["anchor", "fingerprint", "doc", "variant", "start"]
    shared = shared.take(np.lexsort([shared[name] for name in reversed(sort_keys)]))
    starts, ends = find_run_bounds(shared["anchor"])
    fingerprints_differ = (
        shared["fingerprint"][starts] != shared["fingerprint"][ends - 1]
    )
    is_contested = fingerprints_differ | np.logical_or.reduceat(
        shared["is_contested"], starts
    )
    shared["is_contested"] = np.repeat(is_contested, ends - starts)
    # Duplicate rows produce the same piece at the same position, which must not count as a copy.
    shared = shared.take(find_run_bounds(shared[sort_keys])[0])
    shared["is_copy"][1:] |= shared[sort_keys[:2]][1:] == shared[sort_keys[:2]][:-1]
    return np.concatenate([pieces.compress(has_unique_anchor), shared])


def _split_into_pieces(strings: pa.RecordBatch, window: int, anchor: int) -> np.ndarray:
    data = strings["data"].to_pylist()
    lengths = np.array([len(string) for string in data])
    offsets = start_offsets(lengths)
    hashes = _substring_hashes(b"".join(data), anchor)
    anchor_pos = _sliding_argmin(hashes, window - anchor + 1)
    anchor_pos[
        concat_ranges(offsets + lengths - window + 1, np.full_like(lengths, window - 1))
    ] = -1
    starts, ends = find_run_bounds(anchor_pos)
    starts, ends = (
        starts[anchor_pos[starts] >= 0],
        ends[anchor_pos[starts] >= 0] + window - 1,
    )
    fingerprints = (ends - starts).astype(np.uint64)
    for offset in range(0, 2 * window - anchor, anchor):
        fingerprints = combine_hash(
            fingerprints, hashes[np.minimum(starts + offset, ends - anchor)]
        )

    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    pieces = np.zeros(len(starts), _PIECE_DTYPE)
    for field, column in (
        ("doc", "doc"),
        ("variant", "variant"),
        ("string_start", "start"),
    ):
        pieces[field] = strings[column].to_numpy()[row_indices]
    shift = pieces["string_start"] - offsets[row_indices]
    pieces["start"], pieces["end"] = starts + shift, ends + shift
    pieces["anchor"], pieces["fingerprint"] = hashes[anchor_pos[starts]], fingerprints
    return pieces


def _substring_hashes(data: bytes, size: int) -> np.ndarray:
    """Hash the ``size`` bytes starting at each position, zero-padding past the end."""
    words = np.ndarray(len(data) + size, "<u8", data + bytes(size + 8), strides=(1,))
    words = words & np.uint64(256 ** min(size, 8) - 1)
    hashes = np.ones(len(data), dtype=np.uint64)
    for offset in (*range(0, size - 8, 8), max(size - 8, 0)):
        hashes = combine_hash(hashes, words[offset : offset + len(data)])
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in the window starting at each position."""
    minima = hashes & np.uint64(2**64 - 2**32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima.astype(np.int32)
