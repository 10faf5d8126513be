"""Prefix-filter signatures for set similarity joins.

Any two similar word sets share a signature, while few dissimilar sets do.

Words are sorted by ascending global frequency. A set can be missing only a bounded number of a
similar set's words, so their first two common words fall within a short prefix of each (Xiao et
al., "Efficient similarity joins for near duplicate detection", 2008). A pair of rare words is
far more selective than a single word, and boilerplate sorts too late to form a signature.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.numbers import floor_div, meets_min_ratio
from earmark.operators.joins import lookup
from earmark.sources.scratch import Scratch

# Larger sets would produce too many pairs, so they and their candidates use single-word signatures.
_MAX_PAIRED_SET_SIZE = 100


def build_prefix_signatures(
    sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Explode ``sets(node, size, words)`` into one row per ``signature``, keeping other columns.

    ``skipped`` is the number of the set's words that a matching set must be missing if this is
    their first common signature. ``words`` may omit words that cannot occur in any match.
    """
    passthrough_cols = sets.drop("words").columns
    words = sets.select(*passthrough_cols, F.explode("words").alias("word"))
    word_counts = scratch.stage(words.groupBy("word").count().filter("count > 1"))
    size, last_idx = F.col("size"), F.col("last")
    n_unshared = size - F.size("words")
    max_skips = (max_droppable_words(size, threshold) - n_unshared).cast("int")

    def build_signature(skipped: Column, *tokens: Column) -> Column:
        return F.struct(
            F.xxhash64(*tokens).alias("signature"), skipped.alias("skipped")
        )

    word = F.get("words", last_idx)
    pairs = F.transform(
        F.slice("words", 1, last_idx),
        lambda w: build_signature(n_unshared + last_idx - 1, w, word),
    )
    needs_singles = meets_min_ratio(F.lit(1), size, threshold) | (
        size > float(_MAX_PAIRED_SET_SIZE * threshold)
    )
    signatures = F.concat(
        F.when(size <= _MAX_PAIRED_SET_SIZE, pairs).otherwise(F.array()),
        F.when(
            needs_singles & (last_idx <= max_skips),
            F.array(build_signature(n_unshared + last_idx, word)),
        ).otherwise(F.array()),
    )
    return (
        lookup(words, word_counts, "word", by="node")
        .groupBy(*passthrough_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            )
        )
        .filter(max_skips >= 0)
        .withColumn("last", F.explode(F.sequence(F.lit(0), max_skips + 1)))
        .filter(last_idx < F.size("words"))
        .select(*passthrough_cols, F.inline(signatures))
    )


def max_droppable_words(size: Column, min_ratio: Fraction) -> Column:
    """Return how many words a set can drop while keeping at least ``min_ratio`` of them."""
    return floor_div(
        size * (min_ratio.denominator - min_ratio.numerator),
        F.lit(min_ratio.denominator),
    )
