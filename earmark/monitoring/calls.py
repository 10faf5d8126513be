"""Reports on the model call log: errors, retries, token usage, outages and concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.numbers import floor_div, total
from earmark.functions.times import (
    MICROS_PER_MINUTE,
    day_of,
    epoch_micros,
    from_epoch_micros,
    hour_of,
)
from earmark.labelling.call_log import (
    ATTEMPTS,
    first_value_for_attempt,
    validate_calls,
    get_accepted_calls,
)
from earmark.labelling.replies import NO_REPLY, VALID, VERDICTS, is_fenced, is_valid
from earmark.operators.joins import lookup
from earmark.operators.periods import sessionize
from earmark.sources.scratch import stage


def reply_faults_by_day(calls: DataFrame) -> DataFrame:
    """Count calls per model and day by verdict, plus valid replies wrapped in a code fence."""
    return (
        validate_calls(calls)
        .groupBy("model_name", day_of("called_at").alias("day"))
        .agg(
            F.count("*").alias("calls"),
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            ),
            F.count_if(is_valid() & is_fenced("reply")).alias("valid_fenced"),
        )
    )


def retry_funnel(calls: DataFrame) -> DataFrame:
    """Return the number of ids tried, verdict counts and cumulative success rate per attempt."""
    verdicts = [
        F.coalesce(first_value_for_attempt(attempt, "verdict"), F.lit(NO_REPLY))
        for attempt in ATTEMPTS
    ]
    # The second aggregation yields one row per verdict sequence, so at most 64 rows.
    attempt_outcomes = (
        validate_calls(calls)
        .groupBy("feedback_id")
        .agg(F.array(*verdicts).alias("verdicts"))
        .groupBy("verdicts")
        .agg(F.count("*").alias("ids"))
        .select("*", F.posexplode("verdicts").alias("attempt", "verdict"))
        .withColumn("attempt", F.col("attempt") + 1)
        .withColumn("labelled_at", F.nullifzero(F.array_position("verdicts", VALID)))
    )
    attempts = calls.sparkSession.range(1).select(
        F.explode(F.lit(list(ATTEMPTS))).alias("attempt")
    )
    was_attempted = F.col("labelled_at").isNull() | (
        F.col("labelled_at") >= F.col("attempt")
    )
    labelled_count = _count_ids_where(F.col("labelled_at") <= F.col("attempt"))
    return (
        attempt_outcomes.unionByName(attempts, allowMissingColumns=True)
        .groupBy("attempt")
        .agg(
            _count_ids_where(was_attempted).alias("tried"),
            *(
                _count_ids_where(was_attempted & (F.col("verdict") == name)).alias(name)
                for name in VERDICTS
            ),
            F.try_divide(labelled_count, F.sum("ids")).alias("success_rate"),
        )
    )


def token_usage(calls: DataFrame) -> DataFrame:
    """Aggregate tokens and latency by model and outcome (``kept``, ``surplus`` or ``unusable``)."""
    validated = stage(
        validate_calls(calls).select(
            *calls.drop("reply", "error", "called_at").columns, "verdict"
        )
    )
    accepted = get_accepted_calls(validated, "call_id").select(
        "call_id", F.lit("kept").alias("kept")
    )
    outcome = F.coalesce("kept", F.when(is_valid(), "surplus").otherwise("unusable"))
    return (
        validated.join(accepted, "call_id", "left")
        .groupBy("model_name", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("calls"),
            total("prompt_tokens").alias("prompt_tokens"),
            total("reply_tokens").alias("reply_tokens"),
            F.avg("latency_ms").alias("avg_latency_ms"),
        )
    )


def outage_periods(calls: DataFrame, min_calls: int = 3) -> DataFrame:
    """Find runs of consecutive hours that each have at least ``min_calls`` calls, over half with transport errors."""
    calls_with_hour = calls.withColumn("hour", hour_of("called_at"))
    outage_hours = (
        calls_with_hour.groupBy("hour")
        .agg(F.count("*").alias("calls"), F.count("error").alias("errors"))
        .filter((F.col("calls") >= min_calls) & (F.col("errors") * 2 > F.col("calls")))
    )
    sessionized = stage(sessionize(outage_hours, [], "hour", "hour", "1 HOUR"))
    periods = sessionized.groupBy("run").agg(
        F.min("hour").alias("started_at"),
        (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("ended_at"),
        F.sum("calls").alias("calls"),
        F.sum("errors").alias("errors"),
    )
    affected_counts = (
        lookup(
            calls_with_hour.filter(F.col("error").isNotNull()),
            sessionized,
            "hour",
            by="call_id",
        )
        .groupBy("run")
        .agg(F.count_distinct("feedback_id").alias("affected_ids"))
    )
    return periods.join(affected_counts, "run").drop("run")


def peak_calls_in_flight(calls: DataFrame) -> DataFrame:
    """Return peak concurrent calls per model and hour, measured at call start times.

    Each call emits +1 at its start and -1 at its end. Running sums are computed in parallel within
    each second, then offset by the net change of the preceding seconds and minutes, so no task
    has to sort more than one second of event timestamps.
    """
    end = F.col("start") + F.col("latency_ms").cast("long") * 1000
    events = F.create_map(F.lit(1), "start", F.lit(-1), end)
    buckets = (
        calls.filter(F.col("latency_ms") > 0)
        .withColumn("start", epoch_micros(F.col("called_at")))
        .select("model_name", F.explode(events).alias("step", "instant"))
        .groupBy("model_name", "instant")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("calls")
        )
        .withColumn("peak", F.when(F.col("calls") > 0, F.col("change")))
    )
    for bucket_micros in (1_000_000, MICROS_PER_MINUTE):
        buckets = buckets.withColumn(
            "span", floor_div(F.col("instant"), F.lit(bucket_micros)) * bucket_micros
        )
        buckets = (
            buckets.withColumn("peak", _peak_concurrency("model_name", "span"))
            .groupBy("model_name", F.col("span").alias("instant"))
            .agg(
                *(F.sum(name).alias(name) for name in ("change", "calls")),
                F.max("peak").alias("peak"),
            )
        )
    hour = hour_of(from_epoch_micros(F.col("instant")))
    return (
        buckets.withColumn("peak", _peak_concurrency("model_name"))
        .filter(F.col("calls") > 0)
        .groupBy("model_name", hour.alias("hour_start"))
        .agg(F.sum("calls").alias("calls"), F.max("peak").alias("peak_in_flight"))
    )


def _peak_concurrency(*group_cols: str) -> Column:
    """Return a time bucket's local peak plus the net change of earlier buckets in its group."""
    running_total = F.sum("change").over(
        Window.partitionBy(*group_cols).orderBy("instant")
    )
    return F.col("peak") + running_total - F.col("change")


def _count_ids_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("ids")))
