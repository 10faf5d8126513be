"""Ingestion of new feedback from CSV files or queue messages.

Loads are idempotent by id. Existing ids, including failed ones, are skipped before any model
call, so a rerun or a restart after a crash does only the remaining work.
"""

import logging
import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark import schema
from earmark.functions.text import clean_text
from earmark.labelling.extraction import Labeller
from earmark.operators.rows import observe_counts
from earmark.plans.admission import (
    ADD,
    BAD_FILES,
    REJECTED,
    SKIPPED,
    triage,
    typed_rows,
)
from earmark.sources.csv_files import scan_csv
from earmark.sources.database import FeedbackDatabase
from earmark.sources.files import Folder
from earmark.sources.messages import deduplicate_messages, new_feedback, reject_reason
from earmark.sources.scratch import Scratch
from earmark.sources.table import Table

log = logging.getLogger(__name__)

# Large loads are labelled and committed in batches, so a crash wastes at most one batch of calls.
ROWS_PER_COMMIT = 100_000_000
# The top N errors in each batch are counted by name; the rest are grouped under "other".
MAX_REPORTED_ERRORS = 20

Store = Table | FeedbackDatabase

_REJECTED_RECORDS_SCHEMA = (
    "file string, row_no bigint, raw_id string, source string, text string, "
    "raw_created_at string, reject_reason string, missing_columns string"
)
_FAILED_ATTEMPTS_SCHEMA = "id bigint, attempt int, verdict string, transport_error string, invalid_fields string"


class RejectedInputError(ValueError):
    """Raised when a strict load encounters invalid records or files."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for a CSV load.

    With ``strict``, any invalid record or file raises :class:`RejectedInputError` before the
    table is modified. ``parts`` overrides the number of batches that new rows are committed
    in, and ``stop_after`` ends the run after that many, leaving the rest for the next run.
    """

    strict: bool = False
    parts: int | None = None
    stop_after: int | None = None


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: the added rows, counts by outcome, and failed-row counts by last error."""

    added: DataFrame = field(repr=False)
    processed: int
    failed: int
    skipped: int
    rejected: int
    rejected_files: int
    errors: dict[str, int]


def ingest_csv(
    path: str, table: Store, labeller: Labeller, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Load the CSV files at ``path`` in filename order, creating the table if it does not exist.

    Rows that cannot be labelled are stored with ``processing_failed`` 1, and the errors go
    to :func:`failed_attempts`. Invalid records and files go to :func:`rejected_records`.
    """
    with Scratch(table.spark) as scratch:
        return load_scan(scan_csv(table.spark, path, scratch), table, labeller, options)


def seed_if_empty(path: str, table: Store, labeller: Labeller) -> LoadResult | None:
    """Create the table, and load ``path`` only if it exists and the table is empty."""
    table.create()
    if table.read().isEmpty() and Folder(table.spark, path).glob():
        return ingest_csv(path, table, labeller)
    return None


def dry_run(scan: DataFrame, existing: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the typed rows of a CSV scan, each with the ``outcome`` that a load would assign."""
    return triage(scratch.stage(typed_rows(scan)), existing, scratch)


def load_scan(
    scan: DataFrame,
    table: Store,
    labeller: Labeller,
    options: LoadOptions = LoadOptions(),
) -> LoadResult:
    """Load an already scanned set of CSV files; see :func:`ingest_csv`."""
    outcome = F.col("outcome")
    with Scratch(table.spark) as scratch:
        outcomes = dry_run(scan, table.read(), scratch)
        groups = {
            "new": [ADD],
            "skipped": SKIPPED,
            "rejected": REJECTED,
            "bad_files": BAD_FILES,
        }
        observed, observation = observe_counts(
            outcomes, **{name: outcome.isin(*groups[name]) for name in groups}
        )
        rejects = scratch.stage(observed.filter(outcome.isin(*REJECTED, *BAD_FILES)))
        n_new, n_skipped, n_rejected, n_bad_files = (
            observation.get[name] for name in groups
        )
        if n_rejected or n_bad_files:
            if options.strict:
                raise RejectedInputError(
                    f"{n_rejected} bad records and {n_bad_files} bad files"
                )
            rejected_records(table).append_missing(rejects)
        new_rows = outcomes.filter(outcome == ADD).select(*schema.INPUT_COLUMNS)
        new_rows = new_rows.withColumn("text", clean_text("text"))
        parts = split_by_id_range(new_rows, n_new, scratch, options.parts)
        added, errors = _label_and_append(
            parts[: options.stop_after], table, table.append, labeller
        )
    n_added = n_new if options.stop_after is None else added.count()
    n_failed = errors.total()
    result = LoadResult(
        added,
        n_added - n_failed,
        n_failed,
        n_skipped,
        n_rejected,
        n_bad_files,
        dict(errors),
    )
    log.info("loaded files: %s", result)
    return result


def load_messages(
    messages: DataFrame, table: Table, labeller: Labeller, tag: str | None = None
) -> LoadResult:
    """Load the earliest valid queue message for each new id.

    Invalid messages go to :func:`rejected_messages`. Rows written by an interrupted load
    with the same ``tag`` are counted as part of this load.
    """
    with Scratch(table.spark) as scratch:
        validated = deduplicate_messages(messages).withColumn(
            "reject_reason", reject_reason()
        )
        validated = scratch.stage(validated)
        reason_counts = _count_by(validated, "reject_reason")
        n_rejected = reason_counts.total() - reason_counts[None]
        if n_rejected:
            rejected_messages(table).append_missing(
                validated.dropna(subset="reject_reason")
            )
        new_rows = scratch.stage(new_feedback(validated, table.read()))
        parts = split_by_id_range(new_rows, new_rows.count(), scratch)
        added, errors = _label_and_append(
            parts, table, partial(table.append, tag=tag), labeller
        )
    added = table.appended(tag) if tag else added
    flag_counts = _count_by(added, "processing_failed")
    n_skipped = reason_counts[None] - flag_counts.total()
    result = LoadResult(
        added, flag_counts[0], flag_counts[1], n_skipped, n_rejected, 0, dict(errors)
    )
    log.info("loaded messages into %s: %s", table.location, result)
    return result


def failed_attempts(table: Store) -> Table:
    """Return the table of model attempts that failed during loads, with their causes.

    A failed row's highest ``attempt`` holds its last error.
    """
    return table.companion(
        "failed_attempts", _FAILED_ATTEMPTS_SCHEMA, ("id", "attempt")
    )


def rejected_records(table: Store) -> Table:
    """Return the quarantine table for CSV records and files, each listed once with its reason."""
    key = ("file", "row_no", "raw_id", "raw_created_at")
    return table.companion("rejected_records", _REJECTED_RECORDS_SCHEMA, key)


def rejected_messages(table: Table) -> Table:
    """Return the quarantine table for queue messages, each listed once with its reject reason."""
    columns = f"{schema.MESSAGES_SCHEMA}, reject_reason string"
    return table.companion("rejected_messages", columns, ("message_id",))


def split_by_id_range(
    rows: DataFrame, size: int, scratch: Scratch, parts: int | None = None
) -> list[DataFrame]:
    """Split ``rows`` by id range into roughly equal batches. ``size`` is the total row count."""
    parts = min(parts or math.ceil(size / ROWS_PER_COMMIT), size)
    if parts <= 1:
        return [rows] * parts
    sorted_rows = scratch.stage(rows.orderBy("id"))
    quantiles = [i / parts for i in range(1, parts)]
    (bounds,) = sorted_rows.agg(F.percentile_approx("id", quantiles)).first()
    ranges = zip([-(2**63), *(bound + 1 for bound in bounds)], [*bounds, 2**63 - 1])
    return [
        sorted_rows.filter(F.col("id").between(low, high))
        for low, high in ranges
        if low <= high
    ]


def _label_and_append(
    parts: list[DataFrame],
    table: Store,
    append: Callable[[DataFrame], DataFrame],
    labeller: Labeller,
) -> tuple[DataFrame, Counter]:
    """Label and append each batch; return the added rows and the failed-row counts by error."""
    added, errors = [], Counter()
    for batch in parts:
        with Scratch(table.spark) as scratch:
            attempts = labeller.ask(batch, scratch)
            # Write the errors first, so a crash cannot leave a failed row without them.
            failed_attempts(table).append_missing(attempts.failures())
            added.append(append(labeller.records(batch, attempts)))
            if attempts.failed:
                counts = attempts.outcomes().groupBy("last_error").count().dropna()
                top_errors = dict(
                    counts.orderBy(F.desc("count"), "last_error").take(
                        MAX_REPORTED_ERRORS
                    )
                )
                errors += Counter(
                    top_errors, other=attempts.failed - sum(top_errors.values())
                )
    table.create()
    return reduce(DataFrame.union, added) if added else table.read().limit(0), errors


def _count_by(rows: DataFrame, column: str) -> Counter:
    """Collect row counts grouped by ``column``, which must have low cardinality."""
    return Counter(dict(rows.groupBy(column).count().collect()))
