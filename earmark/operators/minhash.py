"""Find one similar word set per probe using MinHash LSH with exact verification."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.numbers import is_similar, meets_min_ratio
from earmark.operators.joins import lookup, prefilter_by_keys
from earmark.operators.prefixes import build_prefix_signatures
from earmark.operators.rows import last_per_key
from earmark.sources.scratch import Scratch

# Target number of (probe, bucket) rows per pass. Sets the bands per pass and bounds scratch file size.
_BUCKETS_PER_PASS = 4_000_000
# Buckets with more unmatched probes than this are split by prefix signature before generating pairs.
_CROWD = 128
# Size in bytes of the bitmap that records the probe vocabulary.
_VOCABULARY_BYTES = 2**23


def find_similar(
    probes: DataFrame, corpus: DataFrame, threshold: Fraction, recall: float = 0.95
) -> DataFrame:
    """Find a similar set in ``corpus(id, words)`` for each row of ``probes(id, words)``.

    Returns ``(id, match_id, similarity)`` with the exact Jaccard similarity, which is at least
    ``threshold``. If a probe's only match is exactly at the threshold, it is found with
    probability ``recall``; the probability is higher with closer or additional matches.

    Bands are searched a few at a time. Each pass processes only the probes that are still
    unmatched, and its scratch files are deleted before the next pass starts.
    """
    spark, matches = probes.sparkSession, []
    result_scratch = Scratch(spark)
    with Scratch(spark) as input_scratch:
        probes = input_scratch.stage(
            _hash_words(probes).select("*", *_word_bitmasks(""))
        ).filter("size > 0")
        corpus = _prune_corpus(probes, _hash_words(corpus), threshold)
        corpus = input_scratch.stage(corpus.select("*", *_word_bitmasks("match_")))
        lsh_shape = choose_lsh_params(corpus.count(), threshold, recall)
        pending_bands = (
            np.random.default_rng(0).integers(2**63, size=lsh_shape, dtype=np.int64) | 1
        )
        while True:
            bands, pending_bands = np.split(
                pending_bands, [math.ceil(_BUCKETS_PER_PASS / max(probes.count(), 1))]
            )
            with Scratch(spark) as pass_scratch:
                matches.append(
                    result_scratch.stage(
                        _search_bands(probes, corpus, bands, threshold, pass_scratch)
                    )
                )
            if not len(pending_bands):
                return reduce(DataFrame.union, matches)
            probes = input_scratch.stage(probes.join(matches[-1], "id", "left_anti"))


def choose_lsh_params(
    corpus_size: int, threshold: Fraction, recall: float
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Band size grows with the corpus to keep random collisions rare; the band count grows to maintain recall.
    """
    band_size = max(5, math.ceil(math.log10(corpus_size + 1) + 0.5))
    return (
        math.ceil(math.log(1 - recall) / math.log(1 - threshold**band_size)),
        band_size,
    )


def _search_bands(
    probes: DataFrame,
    corpus: DataFrame,
    bands: np.ndarray,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return one match for each probe that shares a bucket with a similar set in these ``bands``.

    Each probe is first compared with one representative per bucket, which resolves large clusters
    of near-duplicates at linear cost. Unmatched probes are then compared with the other members.
    """
    probe_buckets = scratch.stage(_assign_lsh_buckets(probes, "words", bands))
    members = scratch.stage(
        prefilter_by_keys(
            _assign_lsh_buckets(corpus, "match_words", bands), probe_buckets, "bucket"
        )
    )
    representative_cols = (
        F.min_by(name, "match_id").alias(name)
        for name in members.drop("bucket").columns
    )
    initial_pairs = lookup(
        probe_buckets,
        members.groupBy("bucket").agg(*representative_cols),
        "bucket",
        by="id",
    )
    initial_matches = scratch.stage(
        _best_matches(initial_pairs, probes, corpus, threshold, scratch)
    )

    unmatched = scratch.stage(probe_buckets.join(initial_matches, "id", "left_anti"))
    hot_buckets = scratch.stage(
        unmatched.groupBy("bucket").count().filter(F.col("count") > _CROWD)
    )
    unskewed = lookup(unmatched, hot_buckets, "bucket", "id", "left_anti")
    pairs = lookup(
        prefilter_by_keys(members, unskewed, "bucket"),
        unskewed,
        "bucket",
        by="match_id",
    ).drop("bucket")
    if not hot_buckets.isEmpty():
        unmatched = lookup(unmatched, hot_buckets, "bucket", "id", "left_semi")
        members = scratch.stage(
            lookup(members, hot_buckets, "bucket", "match_id", "left_semi")
        )
        word_sets = prefilter_by_keys(probes, unmatched, "id"), prefilter_by_keys(
            corpus, members, "match_id"
        )
        signatures = scratch.stage(_prune_signatures(*word_sets, threshold, scratch))
        pairs = pairs.unionByName(
            _signature_candidate_pairs(unmatched, members, signatures, scratch)
        )
    return initial_matches.unionByName(
        _best_matches(pairs, probes, corpus, threshold, scratch)
    )


def _signature_candidate_pairs(
    probes: DataFrame, members: DataFrame, signatures: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return same-bucket pairs that also share a rare-word prefix signature, as all true matches do."""
    blocking_key = F.xxhash64("bucket", "signature")
    probes = probes.join(
        signatures.filter("is_probe").selectExpr("node AS id", "signature"), "id"
    )
    probes = scratch.stage(
        probes.withColumn("cell", blocking_key).drop("bucket", "signature")
    )
    candidates = signatures.filter("NOT is_probe").selectExpr(
        "node AS match_id", "signature"
    )
    candidates = (
        members.join(candidates, "match_id")
        .withColumn("cell", blocking_key)
        .drop("bucket", "signature")
    )
    return lookup(
        probes, prefilter_by_keys(candidates, probes, "cell"), "cell", by="id"
    ).drop("cell")


def _hash_words(word_sets: DataFrame) -> DataFrame:
    hashes = F.array_distinct(F.transform("words", lambda word: F.xxhash64(word)))
    return word_sets.select("id", hashes.alias("words")).withColumn(
        "size", F.size("words")
    )


def _word_bitmasks(side: str) -> list[Column]:
    """Return a 128-bit mask as two 64-bit columns, with each hashed word setting one bit."""
    mask_template = "aggregate({}words, 0L, (bits, w) -> bits | shiftleft((w >> 6 & 1) ^ {}, w & 63))"
    return [
        F.expr(mask_template.format(side, half)).alias(f"{side}mask{half}")
        for half in (0, 1)
    ]


def _prune_corpus(
    probes: DataFrame, corpus: DataFrame, threshold: Fraction
) -> DataFrame:
    """Remove words outside the probe vocabulary from the corpus, then deduplicate it.

    These words affect similarity only through the set size, which is preserved, so false positives
    from the bitmap are harmless. Texts that differ only in a token such as an order number
    collapse into a single entry.
    """
    bitmap_entries = (
        probes.select(F.explode("words").alias("word"))
        .groupBy(F.pmod("word", F.lit(_VOCABULARY_BYTES)).alias("place"))
        .agg(F.expr("bit_or(shiftleft(1, word >> 61 & 7))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_VOCABULARY_BYTES, np.uint8)
    bitmap[bitmap_entries["place"].to_numpy()] = bitmap_entries["bits"].to_numpy()
    vocabulary = probes.sparkSession.sparkContext.broadcast(bitmap)

    def filter_to_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].values.to_numpy()
            offsets = batch["words"].offsets.to_numpy()
            in_vocabulary = (
                vocabulary.value[words % _VOCABULARY_BYTES] >> (words >> 61 & 7) & 1
                == 1
            )
            offsets = np.append(0, in_vocabulary.cumsum())[offsets]
            filtered_words = pa.ListArray.from_arrays(offsets, words[in_vocabulary])
            yield batch.drop_columns(["words"]).append_column("words", filtered_words)

    return (
        corpus.mapInArrow(
            filter_to_vocabulary,
            corpus.select("id", "size", "words").schema.toNullable(),
        )
        .filter(
            (F.col("size") > 0)
            & meets_min_ratio(F.size("words"), F.col("size"), threshold)
        )
        .groupBy(
            F.sort_array("words").alias("match_words"),
            F.col("size").alias("match_size"),
        )
        .agg(F.min("id").alias("match_id"))
    )


def _prune_signatures(
    probes: DataFrame, corpus: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Build prefix signatures for both sides and apply a positional filter.

    A signature is dropped if it occurs too late in its set to reach the threshold with any set that
    shares it on the other side. This depends only on sizes and positions, so it is evaluated once
    per distinct combination of side, signature, size and position.
    """
    word_sets = probes.selectExpr(
        "true AS is_probe", "id AS node", "size", "words"
    ).union(corpus.selectExpr("false", "match_id", "match_size", "match_words"))
    word_sets = scratch.stage(word_sets)
    shape = F.struct("is_probe", "signature", "size", "skipped").alias("shape")
    signatures = scratch.stage(
        build_prefix_signatures(word_sets, threshold, scratch)
    ).select("*", shape)
    shapes = scratch.stage(signatures.select("signature", "shape").distinct())
    probe_shapes = shapes.filter("shape.is_probe").toDF("signature", "one")
    corpus_shapes = shapes.filter("NOT shape.is_probe").toDF("signature", "other")
    max_overlap = F.expr("least(one.size - one.skipped, other.size - other.skipped)")
    candidate_shapes = (
        probe_shapes.join(corpus_shapes, "signature")
        .filter(
            is_similar(max_overlap, F.col("one.size"), F.col("other.size"), threshold)
        )
        .select(F.explode(F.array("one", "other")).alias("shape"))
    )
    return lookup(
        signatures,
        scratch.stage(candidate_shapes.distinct()),
        "shape",
        "node",
        "left_semi",
    )


def _assign_lsh_buckets(
    word_sets: DataFrame, words_col: str, bands: np.ndarray
) -> DataFrame:
    """Emit one row per set and band, replacing the non-empty hashed set ``words_col`` with its ``bucket``."""

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(batch: pa.Array) -> pa.Array:
        words = batch.flatten().to_numpy()
        start_offsets = batch.offsets.to_numpy()[:-1] - batch.offsets[0].as_py()
        keys = np.zeros((len(bands), len(batch)), np.int64)
        for band_keys, band in zip(keys, bands):
            for multiplier in band:
                band_keys += np.minimum.reduceat(words * multiplier, start_offsets)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(bands), keys.T.ravel()
        )

    return word_sets.withColumn("bucket", F.explode(compute_band_keys(words_col))).drop(
        words_col
    )


def _best_matches(
    pairs: DataFrame,
    probes: DataFrame,
    corpus: DataFrame,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Verify candidate pairs and return each probe's most similar match that meets ``threshold``."""
    sizes = (F.col("size"), F.col("match_size"))
    # Each bit set in only one mask implies a word missing from the other set, which bounds the overlap.
    max_overlap = F.least(
        F.expr(
            "size - bit_count(mask0 & ~match_mask0) - bit_count(mask1 & ~match_mask1)"
        ),
        F.expr(
            "match_size - bit_count(match_mask0 & ~mask0) - bit_count(match_mask1 & ~mask1)"
        ),
    )
    candidates = pairs.filter(is_similar(max_overlap, *sizes, threshold))
    pairs = scratch.stage(candidates.select("id", "match_id").distinct())
    overlap = F.size(F.array_intersect("words", "match_words"))
    matches = (
        lookup(
            pairs.join(probes, "id"),
            prefilter_by_keys(corpus, pairs, "match_id"),
            "match_id",
            by="id",
        )
        .filter(is_similar(overlap, *sizes, threshold))
        .select(
            "id", "match_id", (overlap / (sum(sizes) - overlap)).alias("similarity")
        )
    )
    return last_per_key(matches, "id", F.struct("similarity", "match_id"))
