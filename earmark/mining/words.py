"""Full-text search and keyword extraction over feedback text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.labels import is_negative, is_processed
from earmark.functions.text import tokenise_words
from earmark.operators.rows import explode_matches, repartition_if_small, top_per_group
from earmark.sources.scratch import stage

# Standard BM25 parameters: term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75


def search(feedback: DataFrame, queries: Sequence[str], top_k: int = 20) -> DataFrame:
    """Return the ``top_k`` rows per query by BM25 score, as ``(search, position, id, score)``.

    Texts are tokenised once for all queries. Only each document's length and query term
    occurrences are staged; corpus statistics and scores are computed from those.
    """
    query_terms = F.array_distinct(tokenise_words(F.lit(" ".join(queries))))
    tokenised = repartition_if_small(feedback).select(
        "id", tokenise_words("text").alias("words")
    )
    documents = stage(
        tokenised.select(
            "id",
            F.size("words").alias("length"),
            F.filter("words", lambda word: F.array_contains(query_terms, word)).alias(
                "hits"
            ),
        )
    )
    postings = documents.select(
        "*", F.explode(F.array_distinct("hits")).alias("word")
    ).withColumn(
        "times", F.size("hits") - F.size(F.array_remove("hits", F.col("word")))
    )
    corpus_stats = documents.agg(
        F.struct(F.count("*").alias("rows"), F.avg("length").alias("length"))
    )
    doc_freq = F.col("count")
    word_in_query = {
        query: F.array_contains(tokenise_words(F.lit(query)), F.col("word"))
        for query in queries
    }
    term_weights = (
        explode_matches(postings.groupBy("word").count(), "search", word_in_query)
        .withColumn("corpus", corpus_stats.scalar())
        .select(
            "search",
            "word",
            F.log1p((F.col("corpus.rows") - doc_freq + 0.5) / (doc_freq + 0.5)).alias(
                "weight"
            ),
            F.col("corpus.length").alias("mean_length"),
        )
    )
    term_freq = F.col("times")
    length_norm = _K1 * (1 - _B + _B * F.col("length") / F.col("mean_length"))
    scores = (
        # Safe to broadcast: one row per query and term, regardless of table size.
        postings.join(F.broadcast(term_weights), "word")
        .groupBy("search", "id")
        .agg(
            F.sum(
                F.col("weight") * (_K1 + 1) * term_freq / (term_freq + length_norm)
            ).alias("score")
        )
    )
    ranked = top_per_group(
        scores, ["search"], [F.round("score", 6).desc(), "id"], top_k, "position"
    )
    return ranked.select("search", "position", "id", "score")


def complaint_keywords(
    feedback: DataFrame, top_k: int = 20, min_rows: int = 5
) -> DataFrame:
    """Return the words most associated with negative feedback in each category.

    Words that occur in at least ``min_rows`` negative rows are ranked by the ratio of negative
    to other rows containing them, with add-one smoothing.
    """
    negative = is_negative().eqNullSafe(True)
    counts = (
        repartition_if_small(feedback)
        .filter(is_processed())
        .dropna(subset="category")
        .withColumn("word", F.explode(F.array_distinct(tokenise_words("text"))))
        .groupBy("category", "word")
        .agg(
            F.count_if(negative).alias("negative_rows"),
            F.count_if(~negative).alias("other_rows"),
        )
        .filter(F.col("negative_rows") >= min_rows)
    )
    # A decimal scale of 25 distinguishes any two ratios of counts up to 10**12.
    ratio = (F.col("negative_rows") + 1).cast("decimal(24,11)") / (
        F.col("other_rows") + 1
    ).cast("decimal(13,0)")
    ranked = top_per_group(
        counts, ["category"], [ratio.desc(), "word"], top_k, "position"
    )
    return ranked.select("category", "position", "word", "negative_rows", "other_rows")
