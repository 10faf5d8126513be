"""Detect queued feedback that the model did not answer within a timeout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.numbers import floor_div
from earmark.functions.times import MICROS_PER_MINUTE, epoch_micros, from_epoch_micros
from earmark.labelling.replies import is_valid, validate_replies
from earmark.operators.joins import lookup, filter_new_rows
from earmark.sources.messages import reject_reason
from earmark.sources.scratch import Scratch
from earmark.sources.table import Table
from earmark.streaming.job import StreamJob

_UNANSWERED_SCHEMA = (
    "message_id bigint, id bigint, received_at timestamp_ntz, calls bigint"
)


def unanswered_messages(
    messages: DataFrame,
    calls: DataFrame,
    feedback: DataFrame,
    location: str,
    minutes: int = 10,
) -> StreamJob:
    """Maintain a table of messages with a new id and no valid reply within ``minutes``.

    ``messages`` and ``calls`` are streams and ``feedback`` is the stored table. A message is
    listed from its arrival until such a reply is seen, with the number of calls made in time.

    A stream-stream outer join would drop rows older than its watermark, and would pair every
    message from a sender stuck on one id with every call. Instead, both streams are unioned into
    one timeline per id, bucketed into time slots, and each batch recomputes only affected slots.
    """
    timeout_micros = minutes * MICROS_PER_MINUTE
    events = _union_events(messages, calls)
    table = Table(messages.sparkSession, location, _UNANSWERED_SCHEMA, ("message_id",))
    timeline = table.companion("timeline", events.schema.toDDL())

    def process_batch(batch: DataFrame) -> None:
        with Scratch(table.spark) as scratch:
            new_events = timeline.append(
                filter_new_rows(scratch.stage(batch), feedback, by="event_id")
            )
            # The range filter lets the Parquet reader skip older timeline files.
            time_range = new_events.agg(
                F.min("at") - 2 * timeout_micros, F.max("at") + 2 * timeout_micros
            ).first()
            nearby_events = timeline.read().filter(F.col("at").between(*time_range))
            nearby_events = scratch.stage(
                _find_neighbouring_events(
                    nearby_events, new_events, timeout_micros, scratch
                ).distinct()
            )
            counts = scratch.stage(
                _count_timely_calls(
                    _build_interval_deltas(nearby_events, timeout_micros),
                    _build_interval_deltas(new_events, timeout_micros),
                )
            )
            arrivals = nearby_events.filter("NOT is_call").select(
                F.col("event_id").alias("message_id"),
                "id",
                from_epoch_micros(F.col("at")).alias("received_at"),
                F.struct("id", "at").alias("point"),
            )
            arrivals_with_counts = lookup(arrivals, counts, "point", by="message_id")
            table.upsert(arrivals_with_counts, remove=F.col("valid_calls") > 0)

    return StreamJob("unanswered", events, "append", process_batch, table)


def _union_events(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Union accepted messages and validated calls, with ``at`` in epoch microseconds."""
    columns = ("is_call", "event_id", "id", "at", "valid")
    message_events = messages.filter(reject_reason().isNull()).select(
        F.lit(False),
        "message_id",
        "id",
        epoch_micros(F.col("received_at")),
        F.lit(False),
    )
    call_events = validate_replies(calls).select(
        F.lit(True),
        "call_id",
        "feedback_id",
        epoch_micros(F.col("called_at")),
        is_valid(),
    )
    return message_events.toDF(*columns).unionByName(call_events.toDF(*columns))


def _find_neighbouring_events(
    events: DataFrame, new_events: DataFrame, timeout_micros: int, scratch: Scratch
) -> DataFrame:
    """Return events that share an id with a new event and fall in the same or an adjacent slot."""
    slot = floor_div(F.col("at"), F.lit(timeout_micros))
    affected_slots = new_events.select(
        "id", F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
    )
    join_keys = scratch.stage(
        affected_slots.select(F.array("id", "slot").alias("cell")).distinct()
    )
    keyed_events = events.withColumn("cell", F.array("id", slot))
    return lookup(keyed_events, join_keys, "cell", "event_id", "left_semi").drop("cell")


def _build_interval_deltas(events: DataFrame, timeout_micros: int) -> DataFrame:
    """Convert events to sweep-line deltas, with messages as points and calls as intervals.

    A call's interval covers the arrival times for which it is within the timeout. ``step`` is +1
    at its start, -1 just after its end, and 0 for a message. An interval is as long as a slot,
    so it is opened in both the call's slot and the previous one.
    """
    event_time = F.col("at")
    slot = floor_div(event_time, F.lit(timeout_micros))
    interval_start = event_time - timeout_micros

    def make_delta(value: int, timestamp: Column, target_slot: Column = slot) -> Column:
        return F.struct(
            target_slot.alias("slot"), timestamp.alias("at"), F.lit(value).alias("step")
        )

    call_deltas = F.array(
        make_delta(1, interval_start, slot - 1),
        make_delta(1, interval_start),
        make_delta(-1, event_time + 1),
    )
    deltas = F.when(F.col("is_call"), call_deltas).otherwise(
        F.array(make_delta(0, event_time))
    )
    return events.select("id", "valid", F.inline(deltas))


def _count_timely_calls(deltas: DataFrame, new_deltas: DataFrame) -> DataFrame:
    """Count calls within the timeout per message ``point``, in slots affected by ``new_deltas``."""
    cumulative_window = Window.partitionBy("id", "slot").orderBy("at")
    return (
        deltas.groupBy("id", "slot", "at")
        .agg(
            F.sum("step").alias("calls"),
            F.sum(F.when(F.col("valid"), F.col("step"))).alias("valid_calls"),
            F.bool_or(F.col("step") == 0).alias("has_message"),
        )
        .join(new_deltas.select("id", "slot").distinct(), ["id", "slot"], "left_semi")
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("calls", "valid_calls")
            }
        )
        .filter("has_message")
        .select(F.struct("id", "at").alias("point"), "calls", "valid_calls")
    )
