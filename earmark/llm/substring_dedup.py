"""Exact substring deduplication using merged per-shard Burrows-Wheeler transforms (BWTs).

Suffixes that begin with the same ``window`` bytes form an interval of the suffix order. That
order is derived from the BWTs of small shards, which are built independently and then merged by
interleave refinement (see :mod:`earmark.llm.bwt`).

A single corpus-wide merge would shuffle every byte once per pass. To avoid this, the corpus is
first split into pieces so that identical windows share an anchor (see :mod:`earmark.llm.pieces`).
Pieces are hash-partitioned into buckets by anchor, and each bucket's shards are merged in one
task. Three steps keep the buckets small without missing any duplicates:

* Pieces with a unique anchor cannot contain a duplicate and are filtered out.
* Identical pieces are processed once; all but the first are marked as duplicates in full.
* Pieces with a hot anchor (one that would fill a bucket alone) are re-split with longer anchors.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm import bwt
from earmark.llm.documents import (
    DOC_KEY_COLUMNS,
    to_keyed_texts,
    let,
    merge_spans,
    map_span_gaps,
    text_or_empty,
    unpack_rows,
    with_spans,
)
from earmark.llm.pieces import find_candidate_pieces
from earmark.operators.joins import lookup
from earmark.sources.scratch import Scratch, stage

WINDOW_BYTES = 100
BUCKET_BYTES = 2**17

# Shorter anchors produce fewer pieces but more chance collisions.
_ANCHOR_FRACTION = 0.32
_SHARDS_PER_BUCKET = 4
_BLOCK_BYTES = 2**16
_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Windows may overlap, never cross documents, and are matched against the original input. Adds
    ``removed``, the maximal ``(start, end)`` spans of removed bytes, and ``kept_bytes``, the
    remaining bytes. The latter is binary because a span may end inside a multi-byte character.

    Texts are never truncated; nothing is removed from texts that are null, empty or shorter than
    ``window``. Null and duplicate ids, duplicate rows and extra columns are handled as described
    in :mod:`earmark.llm.documents`. Empty input produces empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        strings, anchor_length, span_dfs = (
            _split_into_blocks(docs, window),
            math.ceil(window * _ANCHOR_FRACTION),
            [],
        )
        while strings is not None:
            spans, strings = _find_repeats(
                strings, window, anchor_length, bucket_bytes, scratch
            )
            span_dfs.append(spans)
            anchor_length = min(2 * anchor_length, window)
        removed_spans = stage(merge_spans(reduce(DataFrame.unionByName, span_dfs)))

    def remove_spans(data: Column) -> Column:
        parts = map_span_gaps(
            F.col("spans"), F.length(data), lambda i, n: F.substr(data, i + 1, n)
        )
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    kept_bytes = let(_utf8("row.text"), remove_spans)
    return unpack_rows(
        with_spans(docs, removed_spans), removed=F.col("spans"), kept_bytes=kept_bytes
    )


def _find_repeats(
    strings: DataFrame,
    window: int,
    anchor_length: int,
    bucket_bytes: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame | None]:
    """Return duplicate spans in ``(doc, variant, start, data)`` and any hot pieces to re-split."""
    candidates = scratch.stage(find_candidate_pieces(strings, window, anchor_length))
    exact_duplicates = candidates.filter("is_copy").select(*_POSITION_COLUMNS, "end")
    unresolved = candidates.filter("NOT is_copy")
    weight = F.sum(F.col("end") - F.col("start")).alias("weight")
    anchor_weights = scratch.stage(unresolved.groupBy("anchor").agg(weight))
    is_hot = (F.col("weight") > bucket_bytes) & F.lit(anchor_length < window)
    required_buckets = F.ceil(F.sum(F.when(~is_hot, F.col("weight"))) / bucket_bytes)
    n_hot, n_buckets = anchor_weights.agg(F.count_if(is_hot), required_buckets).first()
    pieces = scratch.stage(
        _with_bytes(lookup(unresolved, anchor_weights, "anchor", "doc"), strings)
    )
    repeated_spans = scratch.stage(
        _find_repeated_windows(pieces.filter(~is_hot), window, n_buckets or 1)
    )
    hot_pieces = (
        pieces.filter(is_hot).select(*_POSITION_COLUMNS, "data") if n_hot else None
    )
    return exact_duplicates.unionByName(repeated_spans), hot_pieces


def _split_into_blocks(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded-size blocks that overlap so each window is in exactly one block."""

    def split_text(data: Column) -> Column:
        last_start = F.length(data) - window
        starts = F.when(
            last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(_BLOCK_BYTES))
        )
        size = F.lit(_BLOCK_BYTES + window - 1)
        return F.transform(
            starts,
            lambda i: F.struct(
                i.alias("start"), F.substr(data, i + 1, size).alias("data")
            ),
        )

    return to_keyed_texts(docs).select(
        *DOC_KEY_COLUMNS, F.inline(let(_utf8("text"), split_text))
    )


def _with_bytes(positions: DataFrame, strings: DataFrame) -> DataFrame:
    def extract_pieces(data: Column) -> Column:
        def with_data(piece: Column) -> Column:
            relative_start = piece["start"] - F.col("string_start") + 1
            return piece.withField(
                "data", F.substr(data, relative_start, piece["end"] - piece["start"])
            )

        return F.transform("pieces", with_data)

    pieces_by_string = positions.groupBy(*DOC_KEY_COLUMNS, "string_start").agg(
        F.collect_set(F.struct("anchor", "weight", "start", "end")).alias("pieces")
    )
    return (
        strings.dropDuplicates(_POSITION_COLUMNS)
        .withColumnRenamed("start", "string_start")
        .join(pieces_by_string, [*DOC_KEY_COLUMNS, "string_start"])
        .select(*DOC_KEY_COLUMNS, F.inline(let(F.col("data"), extract_pieces)))
    )


def _find_repeated_windows(pieces: DataFrame, window: int, n_buckets: int) -> DataFrame:
    """Build a BWT per shard, merge the BWTs in each bucket, and return the duplicate spans."""
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(n_buckets)).alias("bucket")
    shard = F.pmod(F.hash(*_POSITION_COLUMNS), F.lit(_SHARDS_PER_BUCKET)).alias("shard")
    return (
        pieces.select(bucket, shard, *_POSITION_COLUMNS, "data")
        .groupBy("bucket", "shard")
        .applyInArrow(
            _transform_shard,
            "bucket long, transform binary, doc array<long>, variant array<long>, start array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda shards: _merge_bucket(shards, window),
            "doc long, variant long, start int, end int",
        )
    )


def _transform_shard(pieces: pa.Table) -> pa.Table:
    transform = bwt.transform(pieces["data"].to_pylist())
    shard = {"bucket": pieces["bucket"][:1], "transform": [transform]}
    return pa.table(
        shard | {name: [pieces[name].to_numpy()] for name in _POSITION_COLUMNS}
    )


def _merge_bucket(shards: pa.Table, window: int) -> pa.Table:
    """Merge a bucket's shard BWTs and return the duplicate spans.

    In each interval of suffixes that share a window, all but the earliest are duplicates. The
    windows of a piece are distinct and all overlap, so its duplicates form a single span.
    """
    doc, variant, start = (
        np.concatenate(shards[name].to_numpy()) for name in _POSITION_COLUMNS
    )
    piece_ranks = np.argsort(np.lexsort((start, variant, doc)))
    merged = bwt.merge(shards["transform"].to_pylist(), window)
    is_interval_start = merged.common_prefix < window
    suffix_piece_ranks = piece_ranks[merged.string]
    min_ranks = np.minimum.reduceat(
        suffix_piece_ranks, np.flatnonzero(is_interval_start)
    )
    is_repeat = suffix_piece_ranks > min_ranks[np.cumsum(is_interval_start) - 1]
    repeat_piece_ids = merged.string[is_repeat]
    repeat_starts = start[repeat_piece_ids] + merged.start[is_repeat]
    repeats = pa.table(
        {
            "piece": repeat_piece_ids,
            "start": repeat_starts,
            "end": repeat_starts + window,
        }
    )
    by_piece = repeats.group_by("piece", use_threads=False)
    spans = by_piece.aggregate([("start", "min"), ("end", "max")])
    piece_ids = spans["piece"].to_numpy()
    columns = [doc[piece_ids], variant[piece_ids], spans["start_min"], spans["end_max"]]
    return pa.table(columns, [*_POSITION_COLUMNS, "end"])


def _utf8(column: str) -> Column:
    return F.encode(text_or_empty(column), "UTF-8")
