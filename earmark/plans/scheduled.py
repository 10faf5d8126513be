"""Loading a queue on a schedule, each run taking what arrived since the one before."""

from datetime import datetime

from pyspark.sql import functions as F

from earmark.functions.times import timestamp_literal, utc
from earmark.labelling.extraction import Labeller
from earmark.plans.ingest import LoadResult, load_messages
from earmark.sources.table import Table

_RUN_LOG_SCHEMA = (
    "run_no int, cutoff timestamp_ntz, messages bigint, rejected bigint, skipped bigint, "
    "processed bigint, failed bigint, table_rows bigint"
)


def run_log(table: Table) -> Table:
    """One row per finished run. The latest ``cutoff`` is the position reached."""
    return table.companion("run_log", _RUN_LOG_SCHEMA, ("run_no",))


def ingest_until(
    cutoff: datetime, queue: Table, table: Table, labeller: Labeller
) -> LoadResult | None:
    """Load what ``queue`` received from the last run's cut-off until just before ``cutoff``.

    A cut-off that has been reached already does nothing and returns None. The log entry is
    written last, so a run that dies is simply made again, and reports the same figures.
    """
    cutoff = utc(cutoff)
    runs = run_log(table)
    last_run, reached = runs.read().agg(F.max("run_no"), F.max("cutoff")).first()
    if reached and cutoff <= reached:
        return None
    due = queue.read_period(reached or datetime.min, cutoff)
    result = load_messages(due, table, labeller, tag=f"until-{cutoff:%Y%m%dT%H%M%S%f}")
    figures = {
        name: vars(result)[name]
        for name in ("rejected", "skipped", "processed", "failed")
    }
    figures["messages"] = sum(figures.values())
    runs.append(
        table.read().agg(
            F.lit((last_run or 0) + 1).alias("run_no"),
            timestamp_literal(cutoff).alias("cutoff"),
            *(F.lit(count).cast("long").alias(name) for name, count in figures.items()),
            F.count("*").alias("table_rows"),
        )
    )
    return result
