"""Label quality metrics: self-consistency, drift across models and agreement with human reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.labels import is_processed
from earmark.functions.numbers import total
from earmark.functions.text import fingerprint
from earmark.labelling.call_log import get_logged_insights
from earmark.labelling.reviews import get_latest_valid_reviews
from earmark.operators.rows import top_per_group
from earmark.schema import LABELS
from earmark.sources.scratch import stage


def label_consistency(feedback: DataFrame) -> DataFrame:
    """Find groups of duplicate texts with conflicting labels, each identified by its minimum id."""
    distinct_count_cols = {
        "sentiments": "sentiment",
        "categories": "category",
        "urgencies": "urgency",
    }
    return (
        feedback.filter(is_processed())
        .groupBy(fingerprint("text").alias("text"), *LABELS)
        .agg(F.count("*").alias("rows"), F.min("id").alias("id"))
        .withColumn("variants", F.count("*").over(Window.partitionBy("text")))
        .filter("variants > 1")
        .groupBy("text")
        .agg(
            F.min("id").alias("first_id"),
            F.sum("rows").alias("row_count"),
            *(
                F.count_distinct(field).alias(name)
                for name, field in distinct_count_cols.items()
            ),
            F.max("rows").alias("agreeing_rows"),
        )
        .filter(F.greatest(*distinct_count_cols) > 1)
        .drop("text")
    )


def relabel_drift(feedback: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute the distribution of new labels for each model and stored label after relabelling."""
    transitions = _confusion_counts(feedback, get_logged_insights(calls), "model_name")
    old_label_total = F.sum("row_count").over(
        Window.partitionBy("model_name", "field", "old_label")
    )
    return transitions.dropna(subset="old_label").withColumn(
        "share", F.col("row_count") / old_label_total
    )


def review_agreement(feedback: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall per allowed label, using the latest valid review as ground truth."""
    allowed_labels = feedback.sparkSession.range(1).select(
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(field).alias("field"), F.lit(label).alias("label"))
                    for field, labels in LABELS.items()
                    for label in labels
                )
            )
        )
    )
    is_predicted, is_actual = (
        F.col(name) == F.col("label") for name in ("old_label", "new_label")
    )
    conditions = {
        "model_rows": is_predicted,
        "review_rows": is_actual,
        "agreed_rows": is_predicted & is_actual,
    }
    return (
        allowed_labels.join(
            _confusion_counts(feedback, get_latest_valid_reviews(reviews)),
            "field",
            "left",
        )
        .groupBy("field", "label")
        .agg(
            *(
                total(F.when(cond, F.col("row_count"))).alias(name)
                for name, cond in conditions.items()
            )
        )
        .withColumn("label_precision", F.try_divide("agreed_rows", "model_rows"))
        .withColumn("label_recall", F.try_divide("agreed_rows", "review_rows"))
    )


def spot_check_sample(
    feedback: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of ``sample_size`` processed rows per category and urgency.

    Rows are sampled uniformly by taking the lowest hashes of seed and id, so the result does not
    depend on row order or partitioning. Texts are fetched only for the sampled rows.
    """
    stratum_cols = ("category", "urgency")
    processed = feedback.filter(is_processed()).select("id", *stratum_cols)
    sampled_ids = top_per_group(
        processed, stratum_cols, [F.xxhash64(F.lit(seed), "id")], sample_size, "draw"
    )
    sizes = processed.groupBy(*stratum_cols).agg(F.count("*").alias("stratum_rows"))
    # Wrap the labels in a struct to make the join null-safe.
    join_key = F.struct(*stratum_cols).alias("stratum")
    sample = stage(
        sampled_ids.select("id", join_key).join(
            sizes.select(join_key, "stratum_rows"), "stratum"
        )
    )
    return feedback.join(sample, "id").select(
        "id", *stratum_cols, "text", "stratum_rows"
    )


def _confusion_counts(
    feedback: DataFrame, new_labels: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute confusion counts per field between the stored labels and ``new_labels``, joined on id."""
    stored_labels = feedback.filter(is_processed()).select(
        "id", F.struct(*LABELS).alias("old")
    )
    label_pairs = [
        F.struct(
            F.lit(field).alias("field"),
            F.col("old")[field].alias("old_label"),
            F.col(field).alias("new_label"),
        )
        for field in LABELS
    ]
    return (
        stored_labels.join(new_labels, "id")
        .select(*group_cols, F.inline(F.array(*label_pairs)))
        .groupBy(*group_cols, "field", "old_label", "new_label")
        .agg(F.count("*").alias("row_count"))
    )
