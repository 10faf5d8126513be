"""Reuse existing labels for duplicate texts to avoid redundant model calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.labels import is_processed
from earmark.functions.text import fingerprint
from earmark.operators.joins import lookup
from earmark.schema import INSIGHT_COLUMNS
from earmark.sources.scratch import stage


def find_reusable_labels(new_rows: DataFrame, feedback: DataFrame) -> DataFrame:
    """Match each new ``(id, text)`` to the earliest fully labelled row with identical text.

    Returns ``id``, the matched row's id as ``donor_id``, and its insight columns. All but ``id``
    are null for rows that still need a model call. Labelled rows are deduplicated by text before
    the join to prevent row explosion when a text is frequent on both sides.
    """
    join_key = fingerprint("text").alias("fingerprint")
    new_keys = stage(new_rows.select("id", join_key))
    labelled = feedback.filter(is_processed()).dropna(subset=INSIGHT_COLUMNS)
    match_ids = (
        labelled.groupBy(join_key)
        .agg(F.min("id").alias("donor_id"))
        .join(new_keys.select("fingerprint").distinct(), "fingerprint", "left_semi")
    )
    insights = labelled.select(F.col("id").alias("donor_id"), *INSIGHT_COLUMNS)
    reusable_labels = stage(match_ids.join(insights, "donor_id"))
    return lookup(new_keys, reusable_labels, "fingerprint", "id", "left").drop(
        "fingerprint"
    )
