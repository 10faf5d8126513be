"""Find similar labelled feedback as a starting point for manual review."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.labels import is_failed, is_processed
from earmark.functions.text import tokenise_words
from earmark.operators.joins import lookup
from earmark.operators.minhash import find_similar
from earmark.operators.rows import repartition_if_small
from earmark.sources.scratch import stage


def similar_labelled_feedback(
    feedback: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Match each failed row to a processed row with word-set similarity of at least ``threshold``.

    Returns the match's id, similarity, category and urgency, or nulls if no match is found.
    """
    tokenised = repartition_if_small(feedback).select(
        "id", "processing_failed", tokenise_words("text").alias("words")
    )
    matches = find_similar(
        tokenised.filter(is_failed()), tokenised.filter(is_processed()), threshold
    )
    labels = feedback.select(F.col("id").alias("match_id"), "category", "urgency")
    labelled_matches = lookup(stage(matches), labels, "match_id", by="id")
    return (
        feedback.filter(is_failed())
        .select("id")
        .join(labelled_matches, "id", "left")
        .select("id", "match_id", "similarity", "category", "urgency")
    )
