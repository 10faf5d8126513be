"""Queue monitoring: sliding-window counts of incoming messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.times import epoch_micros, from_epoch_micros
from earmark.sources.messages import reject_reason
from earmark.sources.table import Table
from earmark.streaming.job import StreamJob


def intake_windows(messages: DataFrame, location: str) -> StreamJob:
    """Maintain message counts per source over one-hour windows that slide every 30 minutes.

    Redelivered messages are deduplicated. A message is ``late`` if it was created more than a day
    before it was received. No watermark drops messages, at the cost of one state entry each.
    """
    is_rejected = reject_reason().isNotNull()
    delay = F.col("received_at") - F.col("created_at")
    arrivals = messages.select(
        "message_id",
        F.timestamp_micros(epoch_micros(F.col("received_at"))).alias("received"),
        F.coalesce("source", F.lit("")).alias("source"),
        is_rejected.alias("rejected"),
        (~is_rejected & (delay > F.expr("INTERVAL 24 HOURS"))).alias("late"),
    )
    counts = (
        arrivals.dropDuplicates(["message_id", "received"])
        .groupBy(F.window("received", "1 hour", "30 minutes"), "source")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("rejected").alias("rejected"),
            F.count_if("late").alias("late"),
        )
        .select(
            from_epoch_micros(F.unix_micros("window.start")).alias("window_start"), "*"
        )
        .drop("window")
    )
    table = Table(
        counts.sparkSession, location, counts.schema.toDDL(), ("window_start", "source")
    )
    return StreamJob("intake", counts, "update", table.upsert, table)
