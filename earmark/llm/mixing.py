"""Mixing sources to target weights by Pareto order sampling.

Each source is assigned a target size and is first replicated in full as many times as fit in that
target. The remainder is a fixed-size sample with unequal probabilities: documents are ranked by
their random odds divided by their inclusion odds, and the lowest ranks are selected
(Rosén, "On sampling with probability proportional to size", 1997).

A fixed number of documents could still contain far too many or too few words, so each source is
stratified by document size. Sample sizes are allocated per stratum before any random number is
drawn, and each stratum's rounding error is carried over to the next smaller size class. Large
sources and strata are only ever aggregated, or ranked across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.documents import (
    DOC_KEY_COLUMNS,
    to_keyed_rows,
    text_or_empty,
    unpack_rows,
    split_words,
)
from earmark.operators.joins import lookup
from earmark.operators.numbering import add_row_numbers
from earmark.sources.scratch import stage

_STRATA_PER_DOUBLING = 2


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning the weights in ``cycle`` round-robin.

    Sources are sorted by code point, with nulls last.
    """
    sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.get(
        F.lit([float(w) for w in cycle]), (F.col("position") - 1) % len(cycle)
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: float = 2.0,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs(doc_id, text, source)`` the mix includes.

    Sizes are in words. A total of ``budget`` times the corpus size is allocated to the sources
    according to ``weights(source, weight)``. Each target is capped at ``max_copies`` times its
    source's size, and the excess is redistributed by weight. Inclusion probabilities increase
    with ``priority``, which defaults to the square root of the size. Returns
    ``doc_id, size, source_size, target``, ``taken`` (the words selected), ``source``, ``copies``
    and ``chance`` (the probability of one copy beyond the guaranteed ones).

    Every row is a separate sampling unit, even if it is a duplicate or has no id. Null is treated
    as a regular source, and a source without a positive weight gets no allocation. Rows without
    words are never selected. A null or negative priority counts as 0. Ties are broken by id and
    text, so results are deterministic. Other columns are ignored, and empty input produces empty
    output.
    """
    plan = _build_plan(docs, weights, budget, max_copies, priority, seed)
    selected_words = (F.col("copies") * F.col("size")).alias("taken")
    detail_columns = ("origin.source", "copies", "chance")
    return plan.select(
        "doc_id", "size", "source_size", "target", selected_words, *detail_columns
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: float = 2.0,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` as many times as :func:`plan_mix` specifies.

    Copies are split evenly among rows with the same id, text and source. Any remainder goes to
    the first of those rows, so the output has exactly the planned word count.
    """
    join_keys = [*DOC_KEY_COLUMNS, "origin"]
    plan = _build_plan(docs, weights, budget, max_copies, priority, seed)
    remainder = F.sum("copies") - F.min("copies") * F.count("*")
    copy_counts = stage(
        plan.groupBy(join_keys).agg(
            F.min("copies").alias("copies"), remainder.alias("extra")
        )
    )
    rows = to_keyed_rows(docs).withColumn(
        "origin", _source_join_key(F.col("row.source"))
    )
    mixed = rows.join(copy_counts.filter("copies > 0"), join_keys)
    mixed = mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row")
    extra_counts = copy_counts.filter("extra > 0")
    if extra_counts.isEmpty():
        return unpack_rows(mixed)
    duplicates = rows.withColumn("number", F.monotonically_increasing_id()).join(
        stage(extra_counts), join_keys
    )
    extra_rows = add_row_numbers(
        stage(duplicates), [F.asc("number")], join_keys
    ).filter("position <= extra")
    return unpack_rows(mixed.union(extra_rows.select("row")))


def compute_source_targets(
    sources: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Add a ``target`` word count to each source, given its ``source_size`` and ``weight``.

    Uses water-filling: the words per unit of weight increase until no more sources reach their cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= size * max_copies
        remaining_budget = F.sum(
            size * budget - F.when(is_capped, size * max_copies).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, size * max_copies)
            )
        level = next_level


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: float,
    priority: Column | None,
    seed: int,
) -> DataFrame:
    rows = _measure_documents(docs, priority)
    sources = compute_source_targets(
        stage(_aggregate_sources(rows, weights)), budget, max_copies
    )
    rows = stage(
        _with_sampling_probabilities(lookup(rows, stage(sources), "origin", "number"))
    )
    probability = F.col("chance")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOC_KEY_COLUMNS), 12) + 0.5
    ) / 2.0**52
    rank = F.try_divide(uniform * (1 - probability), (1 - uniform) * probability)
    order = [F.asc_nulls_last("rank"), *DOC_KEY_COLUMNS, "number"]
    ranked = add_row_numbers(rows.withColumn("rank", rank), order, ["stratum"])
    is_sampled = (F.col("position") <= F.col("sample_size")).eqNullSafe(True)
    copies = F.when(
        F.col("size") > 0, F.col("certain") + is_sampled.cast("long")
    ).otherwise(0)
    plan = lookup(
        ranked, stage(_allocate_sample_sizes(rows)), "stratum", "number", "left"
    )
    return plan.withColumn("copies", copies)


def _measure_documents(docs: DataFrame, priority: Column | None) -> DataFrame:
    """Return each document's key, source, size and priority. No other planning step reads text."""
    input_priority = F.lit(priority).cast("double").alias("priority")
    rows = to_keyed_rows(docs.select("doc_id", "text", "source", input_priority))
    effective_priority = (
        F.sqrt("size") if priority is None else F.nanvl("row.priority", F.lit(0.0))
    )
    return stage(
        rows.withColumn(
            "size", F.size(split_words(text_or_empty("row.text"))).cast("long")
        ).select(
            *DOC_KEY_COLUMNS,
            "row.doc_id",
            _source_join_key(F.col("row.source")).alias("origin"),
            "size",
            F.greatest(effective_priority, F.lit(0.0)).alias("priority"),
            F.monotonically_increasing_id().alias("number"),
        )
    )


def _aggregate_sources(rows: DataFrame, weights: DataFrame) -> DataFrame:
    size = F.col("size")
    sources = rows.groupBy("origin").agg(
        F.sum(size).alias("source_size"),
        F.try_divide(F.sum(size * F.col("priority")), F.sum(size)).alias(
            "mean_priority"
        ),
        F.max(F.when(size > 0, F.col("priority"))).alias("top_priority"),
    )
    weights = weights.groupBy(_source_join_key(F.col("source")).alias("origin"))
    sources = sources.join(
        weights.agg(F.sum("weight").alias("weight")), "origin", "left"
    )
    return sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))


def _with_sampling_probabilities(rows: DataFrame) -> DataFrame:
    """Add each row's guaranteed copies (``certain``) and probability of one more (``chance``).

    Probabilities are proportional to priority, with the slope reduced if any would exceed 1. In
    both cases the expected word count equals the source's target.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)
    mean = F.col("mean_priority")
    max_deviation = F.greatest(F.col("top_priority") - mean, F.lit(0.0))
    slope = F.least(
        F.try_divide(fraction, mean), F.try_divide(1 - fraction, max_deviation)
    )
    probability = fraction + F.coalesce(slope * (F.col("priority") - mean), F.lit(0.0))
    size_class = F.floor(F.log2(F.col("size") + 1) * _STRATA_PER_DOUBLING)
    return rows.withColumns(
        {
            "certain": F.floor(rate),
            # Round off floating-point noise in the mean, which depends on summation order.
            "chance": F.when(F.col("size") > 0, F.round(probability, 9)).otherwise(0.0),
            "stratum": F.struct("origin", size_class.alias("size_class")),
        }
    ).drop("weight", "mean_priority", "top_priority", "priority")


def _allocate_sample_sizes(rows: DataFrame) -> DataFrame:
    """Return ``(stratum, sample_size)``, allocated per source by descending document size."""
    decimal_probability = F.col("chance").cast("decimal(10, 9)")
    strata = (
        rows.filter("chance > 0")
        .groupBy("origin", "stratum")
        .agg(
            F.sum(decimal_probability * F.col("size")).cast("double").alias("words"),
            F.sum(decimal_probability).cast("double").alias("documents"),
            F.count("*").alias("available"),
        )
    )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["words"]
        mean_words = stratum["words"] / stratum["documents"]
        target_docs = F.greatest(
            F.round(target_words / mean_words).cast("long"), F.lit(0)
        )
        size = F.least(target_docs, stratum["available"])
        sizes = F.array_append(acc["sizes"], size)
        return F.struct(
            (target_words - size * mean_words).alias("owed"), sizes.alias("sizes")
        )

    initial = F.struct(F.lit(0.0), F.array()).cast(
        "struct<owed: double, sizes: array<bigint>>"
    )
    stratum_stats = F.struct("stratum", "words", "documents", "available")
    return (
        strata.groupBy("origin")
        .agg(F.sort_array(F.collect_list(stratum_stats), asc=False).alias("strata"))
        .select(
            F.col("strata.stratum").alias("stratum"),
            F.aggregate("strata", initial, allocate_stratum)["sizes"].alias(
                "sample_size"
            ),
        )
        .select(F.inline(F.arrays_zip("stratum", "sample_size")))
    )


def _source_join_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.alias("source"))
