"""Audit history (SCD type 2): every version of a row's insight, with its validity interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark import schema
from earmark.functions.labels import is_processed
from earmark.labelling.reviews import is_valid_review
from earmark.operators.joins import lookup, anti_join
from earmark.operators.numbering import add_row_numbers
from earmark.sources.scratch import Scratch
from earmark.sources.table import Table

_HISTORY_SCHEMA = (
    f"id bigint, version int, review_id bigint, {schema.INSIGHT_SCHEMA}, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def history_table(table: Table) -> Table:
    """Return the table of insight versions. Model-generated versions have a null ``review_id``."""
    return table.companion("insight_history", _HISTORY_SCHEMA, ("id", "version"))


def record_history(
    labelled: DataFrame, reviews: DataFrame, history: Table
) -> DataFrame:
    """Write the versions derived from the full set of ``reviews`` and return the history table.

    ``labelled`` holds the rows as labelled by the model, before any review was merged. Only
    new or changed versions are written, so a rerun writes nothing.
    """
    with Scratch(history.spark) as scratch:
        versions = _build_versions(
            _build_history_entries(labelled, reviews), scratch
        ).select(*history.schema.names)
        versions, existing = scratch.stage(versions), history.read()
        deletes = anti_join(existing, versions, history.key).withColumn(
            "is_gone", F.lit(True)
        )
        upserts = versions.exceptAll(existing)
        changes = scratch.stage(upserts.unionByName(deletes, allowMissingColumns=True))
        if not history.exists():
            history.replace(changes)
        elif not changes.isEmpty():
            history.upsert(changes, remove=F.col("is_gone"))
    return history.read()


def _build_history_entries(labelled: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union the model's insights with the valid reviews.

    A review's ``valid_from`` is never earlier than that of the insight it corrects.
    """
    insight = F.struct(*schema.INSIGHT_COLUMNS).alias("insight")
    labelled_at = F.when(is_processed(), F.coalesce("processed_at", "created_at"))
    labelled = labelled.withColumn("valid_from", labelled_at)
    valid_reviews = reviews.filter(is_valid_review()).select(
        F.col("feedback_id").alias("id"), "review_id", "reviewed_at", insight
    )
    return (
        lookup(valid_reviews, labelled.select("id", "valid_from"), "id", "review_id")
        .withColumn("valid_from", F.greatest("valid_from", "reviewed_at"))
        .unionByName(
            labelled.filter(is_processed()).select("id", "valid_from", insight), True
        )
    )


def _build_versions(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop consecutive duplicate insights, then assign ``version`` and ``valid_to``.

    Self-joins on row number replace lag/lead, so one id's reviews need not fit in one task.
    """
    order_by = ("reviewed_at", "review_id")
    join_keys = ["id", "position"]
    entries = scratch.stage(add_row_numbers(entries, order_by, ["id"]))
    previous = entries.select("id", F.col("position") + 1, "insight").toDF(
        *join_keys, "previous"
    )
    changed = entries.join(previous, join_keys, "left").filter(
        "NOT insight <=> previous"
    )
    versions = scratch.stage(
        add_row_numbers(changed.drop("position", "previous"), order_by, ["id"])
    )
    following = versions.select("id", F.col("position") - 1, "valid_from").toDF(
        *join_keys, "valid_to"
    )
    version = F.col("position").cast("int").alias("version")
    return versions.join(following, join_keys, "left").select("*", version, "insight.*")
