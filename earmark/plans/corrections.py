"""Jobs that update stored rows: retries, manual reviews, edits and relabelling backfills.

Each job writes only the affected rows, and a rerun writes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark import schema
from earmark.functions.labels import first_insight_error, is_failed, is_processed
from earmark.functions.text import clean_text
from earmark.labelling.extraction import Labeller
from earmark.labelling.reviews import get_latest_valid_reviews, is_valid_review
from earmark.operators.joins import lookup, prefilter_by_keys, get_existing_rows
from earmark.operators.rows import last_per_key
from earmark.plans.ingest import split_by_id_range
from earmark.schema import FEEDBACK_COLUMNS, INPUT_COLUMNS, INSIGHT_COLUMNS
from earmark.sources.messages import to_input_rows, deduplicate_messages
from earmark.sources.scratch import Scratch, stage
from earmark.sources.table import Table


def retry_failed(table: Table, labeller: Labeller) -> int:
    """Retry labelling the failed rows and return how many succeeded."""
    failed = table.read().filter(is_failed()).select(*INPUT_COLUMNS)
    with Scratch(table.spark) as scratch:
        recovered = labeller.label(scratch.stage(failed), scratch).filter(
            is_processed()
        )
        n_recovered = recovered.count()
        if n_recovered:
            table.upsert(recovered)
    return n_recovered


def merge_reviews(reviews: DataFrame, table: Table) -> DataFrame:
    """Update each reviewed row's insight from its latest valid review and clear its failure flag.

    Invalid reviews and reviews of unknown ids go to :func:`rejected_reviews_table`. Returns the
    updated table, including the ``review_id`` stored with each merged row.
    """
    merged_fields = F.struct(
        *INSIGHT_COLUMNS, "processed_at", "processing_failed", "review_id"
    )
    with Scratch(table.spark) as scratch:
        latest_reviews = scratch.stage(get_latest_valid_reviews(reviews))
        reviewed_ids = latest_reviews.select(F.col("id").cast("long"))
        existing = prefilter_by_keys(table.read(notes=True), reviewed_ids, "id")
        matched = scratch.stage(
            latest_reviews.withColumnRenamed("reviewed_at", "processed_at")
            .withColumn("processing_failed", F.lit(0))
            .join(existing.select(*INPUT_COLUMNS, merged_fields.alias("before")), "id")
        )
        quarantine_reviews(reviews, matched, table)
        changed = matched.filter(~merged_fields.eqNullSafe(F.col("before")))
        if not changed.isEmpty():
            table.upsert(changed)
    return table.read(notes=True).select(*FEEDBACK_COLUMNS, "review_id")


def quarantine_reviews(reviews: DataFrame, existing: DataFrame, table: Table) -> None:
    """Quarantine reviews that are invalid or whose feedback id is not in ``existing``."""
    known_ids = existing.select(F.col("id").alias("feedback_id"))
    orphans = lookup(
        reviews.filter(is_valid_review()),
        known_ids,
        "feedback_id",
        "review_id",
        "left_anti",
    )
    reason = F.coalesce(first_insight_error(), F.lit("unknown_id"))
    rejected_reviews_table(table).append_missing(
        reviews.filter(~is_valid_review())
        .unionByName(orphans)
        .withColumn("reject_reason", reason)
    )


def rejected_reviews_table(table: Table) -> Table:
    """Return the quarantine table for manual reviews, each listed once with its reject reason."""
    columns = f"{schema.REVIEWS_SCHEMA}, reject_reason string"
    return table.companion("rejected_reviews", columns, ("review_id",))


def upsert_edited(messages: DataFrame, table: Table, labeller: Labeller) -> DataFrame:
    """Insert new ids, and update and relabel existing rows whose text has been edited.

    Uses the latest complete message per id and ignores whitespace-only changes. Returns the
    updated table with this run's ``action`` for each row: ``inserted``, ``updated`` or ``kept``.
    """
    complete = messages.dropna(subset=["id", "text", "created_at"])
    latest = to_input_rows(last_per_key(complete, "id", "message_id"))
    existing = get_existing_rows(latest, table.read()).select(
        "id", clean_text("text").alias("old_text")
    )
    old_text = F.col("old_text")
    action = F.when(old_text.isNull(), "inserted").when(
        F.col("text") != old_text, "updated"
    )
    with Scratch(table.spark) as scratch:
        compared = latest.join(existing, "id", "left").select(
            *INPUT_COLUMNS, action.alias("action")
        )
        edits = scratch.stage(compared.dropna(subset="action"))
        if not edits.isEmpty():
            table.upsert(labeller.label(edits, scratch))
        actions = stage(edits.select("id", "action"))
    return table.read().join(actions, "id", "left").fillna("kept", subset="action")


def relabel(
    table: Table, labeller: Labeller, backfill_name: str, parts: int | None = None
) -> DataFrame:
    """Backfill labels from a newer model for every row without a merged review.

    A row keeps its current insight if labelling fails. Rows are committed in ``parts`` batches
    and marked with ``backfill_name``, so a rerun with the same name processes only the
    remaining rows. Returns the updated table with each row's ``outcome``: ``reviewed``,
    ``relabelled`` or ``kept``.
    """
    is_reviewed = F.col("review_id").isNotNull()
    succeeded = F.col("new.processing_failed") == 0
    pending = table.read(notes=True).filter(
        ~is_reviewed & ~F.col("backfill").eqNullSafe(backfill_name)
    )
    label_cols = [name for name in FEEDBACK_COLUMNS if name not in INPUT_COLUMNS]
    updates = {
        c: F.when(succeeded, F.col("new")[c]).otherwise(F.col(c)) for c in label_cols
    }
    updates["backfill"] = F.lit(backfill_name)
    updates["backfill_outcome"] = F.when(succeeded, "relabelled").otherwise("kept")
    with Scratch(table.spark) as split_scratch:
        for batch in split_by_id_range(pending, pending.count(), split_scratch, parts):
            with Scratch(table.spark) as scratch:
                new_labels = labeller.label(batch.select("id", "text"), scratch)
                new_labels = new_labels.select("id", F.struct(*label_cols).alias("new"))
                table.upsert(batch.join(new_labels, "id").withColumns(updates))
    outcome = F.when(is_reviewed, "reviewed").otherwise(F.col("backfill_outcome"))
    return table.read(notes=True).select(*FEEDBACK_COLUMNS, outcome.alias("outcome"))


def find_ignored_edits(messages: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return messages that differ from the stored row with the same id, which a load would skip.

    A null message field means "not sent" and does not count as a change.
    """
    existing = feedback.select(
        "id", F.struct("source", "text", "created_at").alias("stored")
    )
    change_conditions = {
        "text_changed": F.col("text").isNotNull()
        & (clean_text("text") != clean_text("stored.text")),
        "source_changed": F.col("source") != F.col("stored.source"),
        "time_changed": F.col("created_at") != F.col("stored.created_at"),
    }
    flags = [
        cond.eqNullSafe(True).alias(name) for name, cond in change_conditions.items()
    ]
    compared = lookup(messages, existing, "id", by="message_id").select(
        "message_id", "id", *flags
    )
    return deduplicate_messages(compared.filter(F.greatest(*change_conditions)))
