"""Task-local routines for adaptive prefix filtering in Jaccard similarity joins.

Given a global token order, the first ``m`` common tokens of two similar sets lie within the first
``size - min_overlap + m`` tokens of each. A prefix extended by ``m - 1`` tokens beyond the
standard length can therefore require ``m`` matches, and each set can choose its own ``m``
(Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from earmark.llm.arrays import flatten_lists, concat_ranges, start_offsets

MAX_PREFIX_MATCHES = 32


def min_overlap(size: int, threshold: Fraction) -> int:
    """Return the minimum number of tokens a set of ``size`` shares with any similar set."""
    return -(-size * threshold.numerator // threshold.denominator)


def choose_match_count(posting_counts: np.ndarray, shortest: int, size: int) -> int:
    """Return the required number of prefix matches that minimizes the cost for a set.

    ``posting_counts`` holds the number of other sets containing each token, in token order, and
    ``shortest`` is the standard prefix length. A longer prefix scans more posting lists but leaves
    fewer candidates to verify, at ``size`` steps each, since each must appear in ``m`` lists.
    """
    scan_costs = np.cumsum(posting_counts)[shortest - 1 :][:MAX_PREFIX_MATCHES]
    n_candidates = np.minimum(
        scan_costs[0], scan_costs // np.arange(1, len(scan_costs) + 1)
    )
    return int(np.argmin(scan_costs + n_candidates * float(size))) + 1


def find_spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return verified links ``(a, b)`` that form a spanning forest of a tile's similar sets.

    Each row has a set's ``node`` and ``size``, the ordered ``tokens`` it shares with any other
    set, its ``prefix`` length and its required ``matches``. Sets with the same ``label`` are
    already connected. If a tile has two ``block`` values, only cross-block pairs are compared.
    """
    tile = tile.sort_by([("unshared", "ascending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    sets = _TokenSets(tile)
    links = []
    for i in range(len(tile) - 1):
        is_eligible = sets.to_meet(i) & (labels != labels[i])
        if not is_eligible.any():
            continue
        neighbors = sets.similar(i, is_eligible, threshold)
        merged_labels, first_indices = np.unique(labels[neighbors], return_index=True)
        links += [(nodes[i], nodes[j]) for j in neighbors[first_indices]]
        labels[np.isin(labels, merged_labels)] = labels[i]
    return pa.table(list(np.array(links, dtype=np.int64).reshape(-1, 2).T), ["a", "b"])


def count_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return ``(node, links)``, summing ``copies`` over each node's similar sets in the tile."""
    copies = tile["copies"].to_numpy()
    sets = _TokenSets(tile)
    link_counts = np.zeros(len(tile), dtype=np.int64)
    for i in range(len(tile) - 1):
        neighbors = sets.similar(i, sets.to_meet(i), threshold)
        link_counts[i] += copies[neighbors].sum()
        link_counts[neighbors] += copies[i]
    return pa.table({"node": tile["node"], "links": link_counts}).filter(
        link_counts > 0
    )


def _is_similar(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator
        >= (summed_sizes - overlaps) * threshold.numerator
    )


class _TokenSets:
    """The token sets of one tile, with an inverted index of their prefixes."""

    def __init__(self, tile: pa.Table):
        names = ("size", "matches", "block", "prefix")
        self._size, self._matches, self._block, prefix = (
            tile[name].to_numpy() for name in names
        )
        self._is_one_block = self._block.min() == self._block.max()
        flat_tokens, lengths = flatten_lists(tile["tokens"])
        vocabulary, self._tokens = np.unique(flat_tokens, return_inverse=True)
        self._lengths = lengths.astype(np.int64)
        self._starts = start_offsets(lengths)
        self._prefix = prefix
        prefix_tokens = self._tokens[concat_ranges(self._starts, prefix)]
        self._holders = np.repeat(np.arange(len(lengths)), prefix)[
            np.argsort(prefix_tokens)
        ]
        self._list_lengths = np.bincount(prefix_tokens, minlength=len(vocabulary))
        self._list_starts = start_offsets(self._list_lengths)

    def to_meet(self, i: int) -> np.ndarray:
        """Return a mask of the sets after ``i`` that must be compared with it in this tile."""
        is_eligible = self._is_one_block | (self._block != self._block[i])
        is_eligible[: i + 1] = False
        return is_eligible

    def similar(
        self, i: int, is_eligible: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the eligible sets that pass the prefix filter, length filter and verification."""
        is_candidate = self._prefix_matches(i) >= np.minimum(
            self._matches, self._matches[i]
        )
        candidates = np.flatnonzero(is_eligible & is_candidate)
        summed_sizes = self._size[candidates] + self._size[i]
        max_overlaps = np.minimum(self._lengths[candidates], self._lengths[i])
        length_mask = _is_similar(max_overlaps, summed_sizes, threshold)
        candidates = candidates[length_mask]
        summed_sizes = summed_sizes[length_mask]
        return candidates[
            _is_similar(self._overlaps(i, candidates), summed_sizes, threshold)
        ]

    def _prefix_matches(self, i: int) -> np.ndarray:
        """Count the tokens that each set's prefix shares with the prefix of set ``i``."""
        probes = self._own(i)[: self._prefix[i]]
        postings = self._holders[
            concat_ranges(self._list_starts[probes], self._list_lengths[probes])
        ]
        return np.bincount(postings, minlength=len(self._lengths))

    def _overlaps(self, i: int, candidates: np.ndarray) -> np.ndarray:
        """Count the tokens that each of the ``candidates`` shares with set ``i``."""
        token_mask = np.zeros(len(self._list_lengths), dtype=bool)
        token_mask[self._own(i)] = True
        counts = (np.count_nonzero(token_mask.take(self._own(j))) for j in candidates)
        return np.fromiter(counts, np.int64, len(candidates))

    def _own(self, i: int) -> np.ndarray:
        return self._tokens[self._starts[i] : self._starts[i] + self._lengths[i]]
