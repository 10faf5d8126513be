"""Pack documents into training sequences of several allowed lengths.

Implements best-fit decreasing for variable-sized bins (Kang and Park, "Algorithms for the
variable sized bin packing problem", 2003). Each piece goes into the open sequence, of any
length, with the tightest fit. If none has room, a new sequence is opened at the length with the
lowest expected cost per token. Finally, each sequence is resized to the cheapest length that
fits its contents.

Pieces are hash-partitioned into shards that are packed independently. Each shard has the same
length distribution as the corpus, so sharding only reduces efficiency in its last few sequences.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.documents import index_range, let
from earmark.sources.scratch import stage

PIECES_PER_SHARD = 20_000


def training_cost(length: int) -> float:
    """Return a sequence's cost in tokens: fixed overhead, length and quadratic attention."""
    return 64 + length + length**2 / 65_536


COSTS = {length: training_cost(length) for length in (512, 1024, 2048, 4096, 8192)}


@dataclass
class Bin:
    """A training sequence with its capacity, used token count and piece indices."""

    capacity: int
    used: int = 0
    pieces: list[int] = field(default_factory=list)


def pack_sequences(
    docs: DataFrame,
    length: Column,
    costs: Mapping[int, float] = COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents of ``length`` tokens, given the ``costs`` of the allowed sequence lengths.

    Returns one row per piece: ``doc_id``, the piece's ``start`` in the document, its ``length``,
    the ``sequence_id``, the piece's ``offset`` in that sequence, and the sequence's ``used``
    tokens and ``capacity``. Documents are split only if they exceed the maximum sequence length,
    at multiples of that length.

    Every row is packed, so duplicate rows and null ids are preserved. A null or non-positive
    length produces a piece of length 0 that is not assigned to a sequence. Length ties are
    broken by id, so the result is deterministic. Other columns are ignored, and empty input
    produces empty output.
    """
    max_length = _max_sequence_length(costs)
    doc_length = F.greatest(length.cast("long"), F.lit(0))
    pieces_per_doc = F.greatest(F.ceil(F.col("size") / max_length), F.lit(1))
    start = F.col("piece") * max_length
    # Count identical pieces first so heavily duplicated rows can be salted across shards.
    piece_counts = stage(
        docs.select(F.col("doc_id").cast("long"), doc_length.alias("size"))
        .withColumn("piece", F.explode(index_range(pieces_per_doc)))
        .withColumns(
            {
                "start": start,
                "length": F.least(F.col("size") - start, F.lit(max_length)),
            }
        )
        .groupBy("doc_id", "start", "length")
        .count()
    )
    (n_pieces,) = piece_counts.agg(F.sum("count")).first()
    n_shards = math.ceil((n_pieces or 1) / pieces_per_shard)
    shard_id = F.pmod(F.xxhash64("doc_id", "start", "copy"), F.lit(n_shards))
    return (
        _explode_copies(piece_counts, pieces_per_shard)
        .select(shard_id.alias("shard"), "doc_id", "start", "length")
        .groupBy("shard")
        .applyInArrow(
            lambda pieces: _pack_shard(pieces, costs, n_shards),
            "doc_id long, start long, length long, "
            "sequence_id long, offset long, used long, capacity long",
        )
    )


def pack_tokens(
    docs: DataFrame,
    tokens: Column,
    pad_token_id: int,
    costs: Mapping[int, float] = COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build packed token sequences from documents whose ``tokens`` are an array of integers.

    Returns one row per ``sequence_id``: its ``tokens``, padded to its ``capacity`` with
    ``pad_token_id``, the ``used`` token count, and the ``(doc_id, start, offset, length)`` of
    its ``pieces`` in order, which can be used to build attention masks.

    Edge cases are handled as in :func:`pack_sequences`, except that rows without tokens are
    dropped and length ties are broken by input order.
    """
    max_length = _max_sequence_length(costs)

    def split_tokens(doc_tokens: Column) -> Column:
        indices = index_range(F.ceil(F.size(doc_tokens) / max_length).cast("int"))
        return F.transform(
            indices, lambda i: F.slice(doc_tokens, i * max_length + 1, max_length)
        )

    chunks = F.posexplode(let(tokens.cast("array<int>"), split_tokens)).alias(
        "place", "tokens"
    )
    pieces = stage(
        docs.select("doc_id", chunks).select(
            F.monotonically_increasing_id().alias("piece"),
            F.col("doc_id").cast("long"),
            (F.col("place").cast("long") * max_length).alias("start"),
            F.size("tokens").alias("length"),
            "tokens",
        )
    )
    lengths = pieces.select(F.col("piece").alias("doc_id"), "length")
    assignments = pack_sequences(lengths, F.col("length"), costs, pieces_per_shard)
    piece_struct = F.struct(
        "offset", F.struct("doc_id", "start", "offset", "length").alias("at"), "tokens"
    )
    padding = F.array_repeat(
        F.lit(pad_token_id), (F.col("capacity") - F.col("used")).cast("int")
    )
    return (
        assignments.select(
            F.col("doc_id").alias("piece"), "sequence_id", "offset", "used", "capacity"
        )
        .join(pieces, "piece")
        .groupBy("sequence_id", "capacity", "used")
        .agg(F.sort_array(F.collect_list(piece_struct)).alias("held"))
        .withColumn("tokens", F.concat(F.flatten("held.tokens"), padding))
        .select(
            "sequence_id",
            "tokens",
            "capacity",
            "used",
            F.col("held.at").alias("pieces"),
        )
    )


def pack_best_fit(lengths: list[int], costs: Mapping[int, float]) -> list[Bin]:
    """Pack pieces by best-fit decreasing; ``lengths`` must be positive and sorted ascending."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for piece, length in reversed(list(enumerate(lengths))):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            _, bin_index = open_bins.pop(best_fit)
        else:
            bin_index = len(bins)
            valid_sizes = (size for size in sorted(costs) if size >= length)
            bins.append(
                Bin(
                    min(
                        valid_sizes, key=partial(_cost_per_token, lengths, piece, costs)
                    )
                )
            )
        target_bin = bins[bin_index]
        target_bin.pieces.append(piece)
        target_bin.used += length
        if target_bin.used < target_bin.capacity:
            insort(open_bins, (target_bin.capacity - target_bin.used, bin_index))
    for packed_bin in bins:
        valid_sizes = (size for size in sorted(costs) if size >= packed_bin.used)
        packed_bin.capacity = min(valid_sizes, key=costs.get)
    return bins


def _max_sequence_length(costs: Mapping[int, float]) -> int:
    if not costs or min(costs) < 1:
        raise ValueError("give at least one sequence length, and only positive ones")
    return max(costs)


def _cost_per_token(
    lengths: list[int], piece: int, costs: Mapping[int, float], size: int
) -> float:
    """Estimate the cost per token of a new bin with ``piece`` and the longest others that fit."""
    used_tokens = lengths[piece]
    while (piece := bisect_right(lengths, size - used_tokens, hi=piece) - 1) >= 0:
        used_tokens += lengths[piece]
    return costs[size] / used_tokens


def _explode_copies(piece_counts: DataFrame, batch_size: int) -> DataFrame:
    """Explode to one row per ``copy``, repartitioning batches of copies first to avoid skew."""
    batch_starts = F.sequence(F.lit(0), F.col("count") - 1, F.lit(batch_size))
    batch_end = F.least(F.col("first") + batch_size, F.col("count")) - 1
    return (
        piece_counts.withColumn("first", F.explode(batch_starts))
        .repartition("doc_id", "start", "first")
        .withColumn("copy", F.explode(F.sequence("first", batch_end)))
    )


def _pack_shard(
    pieces: pa.Table, costs: Mapping[int, float], n_shards: int
) -> pa.Table:
    shard_id = pieces["shard"][0].as_py()
    sort_keys = [
        ("length", "ascending"),
        ("doc_id", "descending"),
        ("start", "descending"),
    ]
    pieces = pieces.drop_columns("shard").sort_by(sort_keys)
    lengths = pieces["length"].to_pylist()
    n_empty = bisect_right(lengths, 0)
    assignments = np.zeros((len(lengths), 4), dtype=np.int64)
    for bin_index, packed_bin in enumerate(pack_best_fit(lengths[n_empty:], costs)):
        offset = 0
        for piece in packed_bin.pieces:
            assignments[n_empty + piece] = (
                bin_index * n_shards + shard_id,
                offset,
                packed_bin.used,
                packed_bin.capacity,
            )
            offset += lengths[n_empty + piece]
    is_empty = np.arange(len(lengths)) < n_empty
    for name, values in zip(
        ("sequence_id", "offset", "used", "capacity"), assignments.T
    ):
        pieces = pieces.append_column(name, pa.array(values, mask=is_empty))
    return pieces
