"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them in a single task.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014).
Longest common prefix (LCP) lengths are computed as a by-product, as in Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017). A symbol is a UTF-8 byte plus
one, and 0 is the string terminator. Terminators sort in the order of their strings and never
match each other.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class MergedSuffixes(NamedTuple):
    """Each suffix's string index, start offset and LCP with the previous suffix, in merged order.

    Strings are numbered consecutively across shards, in input order.
    """

    string: np.ndarray
    start: np.ndarray
    common_prefix: np.ndarray


def transform(strings: Sequence[bytes]) -> bytes:
    """Compute the BWT of one shard: the symbol preceding each suffix, in sorted suffix order."""
    # The byte 0xFF never occurs in UTF-8, and adding one overflows it to the terminator.
    symbols = np.frombuffer(b"\xff".join([*strings, b""]), dtype=np.uint8) + np.uint8(1)
    return symbols[_build_suffix_array(symbols) - 1].tobytes()


def merge(bwts: Sequence[bytes], depth: int) -> MergedSuffixes:
    """Interleave the shards' rows until they are sorted by their first ``depth`` symbols.

    The initial interleave has one *block* of equal prefixes per first symbol, with rows in shard
    order. Each pass stable-sorts the rows by their preceding symbol and applies the LF mapping
    to move each to the suffix that is one symbol longer. This extends the sorted prefix by one
    symbol without comparing any suffixes. A block splits between adjacent rows that came from
    different blocks, and the pass number at that point is their LCP. A row in a singleton block
    is in its final position, so later passes skip it.
    """
    shards = [np.frombuffer(shard, dtype=np.uint8) for shard in bwts]
    symbols = np.concatenate(shards)
    lf_mapping, terminator_rows = _build_lf_mapping(shards)
    inverse_lf = np.empty_like(lf_mapping)
    inverse_lf[lf_mapping] = np.arange(len(symbols))

    order = np.argsort(symbols, kind="stable")
    interleave = lf_mapping[order]
    first_column = symbols[order]
    is_boundary = np.r_[
        True, (first_column[1:] != first_column[:-1]) | (first_column[1:] == 0), True
    ]
    lcp = np.where(is_boundary[:-1], 0, depth)
    rows = interleave.copy()
    positions = np.arange(len(symbols))
    sort_keys = symbols.copy()
    for prefix_length in range(1, depth):
        block_ids = np.cumsum(is_boundary.view(np.uint8), dtype=np.int32)
        is_singleton = is_boundary[:-1] & is_boundary[1:]
        singletons = np.flatnonzero(is_singleton)
        interleave[positions[singletons]] = rows[singletons]
        # Rows that map to a finalised row get key 0, so they sort first and are sliced off.
        sort_keys[inverse_lf[rows[singletons]]] = 0
        positions = positions[~is_singleton]
        is_boundary = np.append(is_boundary[:-1][~is_singleton], True)
        order = np.argsort(sort_keys.take(rows), kind="stable")[len(singletons) :]
        rows = lf_mapping.take(rows.take(order))
        block_ids = block_ids.take(order)
        splits = (
            np.flatnonzero((block_ids[1:] != block_ids[:-1]) > is_boundary[1:-1]) + 1
        )
        lcp[positions[splits]] = prefix_length
        is_boundary[splits] = True
    interleave[positions] = rows
    string_ids, starts = _locate_suffixes(symbols, lf_mapping, terminator_rows)
    return MergedSuffixes(string_ids[interleave], starts[interleave], lcp)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard using prefix doubling."""
    size = len(symbols)
    rank = np.where(symbols == 0, np.arange(size), symbols + np.int64(size))
    is_new_rank = np.zeros(size, dtype=np.int64)
    prefix_length = 1
    while True:
        rank_pairs = rank << 32
        rank_pairs[:-prefix_length] |= rank[prefix_length:]
        order = np.argsort(rank_pairs)
        rank_pairs = rank_pairs.take(order)
        is_new_rank[1:] = rank_pairs[1:] != rank_pairs[:-1]
        if is_new_rank[1:].all():
            return order
        rank[order] = np.cumsum(is_new_rank)
        prefix_length *= 2


def _build_lf_mapping(shards: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the last-to-first (LF) mapping within each shard, and the terminator rows."""
    lf_mapping = np.empty(sum(map(len, shards)), dtype=np.int64)
    terminator_rows = []
    offset = 0
    for symbols in shards:
        lf_mapping[offset + np.argsort(symbols, kind="stable")] = offset + np.arange(
            len(symbols)
        )
        terminator_rows.append(offset + np.arange(np.count_nonzero(symbols == 0)))
        offset += len(symbols)
    return lf_mapping, np.concatenate(terminator_rows)


def _locate_suffixes(
    symbols: np.ndarray, lf_mapping: np.ndarray, terminator_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's string index and start offset by traversing all strings backwards."""
    string_ids, suffix_lengths = np.empty((2, len(symbols)), dtype=np.int32)
    string_lengths = np.zeros(len(terminator_rows), dtype=np.int32)
    rows = terminator_rows
    active_ids = np.arange(len(terminator_rows))
    steps = 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows], string_lengths[active_ids] = (
            active_ids,
            steps,
            steps,
        )
        has_more = symbols[rows] != 0
        rows = lf_mapping[rows[has_more]]
        active_ids = active_ids[has_more]
        steps = steps + 1
    return string_ids, string_lengths[string_ids] - suffix_lengths
