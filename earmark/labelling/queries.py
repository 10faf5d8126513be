"""Queries that run each labelling step against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions import text
from earmark.labelling import extraction, replies
from earmark.labelling.backends import Backend, ChatBackend, HttpChat, ReplayBackend
from earmark.labelling.call_log import validate_calls, get_logged_insights
from earmark.labelling.prompts import build_prompt
from earmark.labelling.reuse import find_reusable_labels
from earmark.operators.rows import repartition_if_small
from earmark.schema import FEEDBACK_COLUMNS, INSIGHT_COLUMNS
from earmark.sources.dataset import SNAPSHOT_TIME, Dataset
from earmark.sources.messages import deduplicate_messages, new_feedback
from earmark.sources.scratch import Scratch


def build_replay_labeller(
    dataset: Dataset, calls: DataFrame | None = None
) -> extraction.Labeller:
    """Build a labeller that replays ``calls`` (default: the dataset's log) with no backoff."""
    backend = ReplayBackend(dataset.calls if calls is None else calls)
    return extraction.Labeller(backend, backoff_seconds=0, run_time=SNAPSHOT_TIME)


def build_labeller_from_config(spark: SparkSession) -> extraction.Labeller | None:
    """Build a labeller for ``spark.earmark.model.endpoint``, or return None if it is unset.

    ``spark.earmark.model.name`` sets the model, and ``spark.earmark.model.keyVariable`` names
    the environment variable that holds the API key.
    """
    endpoint = spark.conf.get("spark.earmark.model.endpoint", None)
    if not endpoint:
        return None
    client_factory = HttpChat(
        endpoint, spark.conf.get("spark.earmark.model.keyVariable", None)
    )
    return extraction.Labeller(
        ChatBackend(client_factory, spark.conf.get("spark.earmark.model.name"))
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise whitespace in the text of each queued message."""
    messages = deduplicate_messages(Dataset(spark, data_dir).messages)
    return messages.select("message_id", text.clean_text("text").alias("text"))


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt for each queued feedback record that is not yet stored."""
    dataset = Dataset(spark, data_dir)
    new_rows = new_feedback(dataset.messages, dataset.feedback)
    return new_rows.select("id", "text", build_prompt("text").alias("prompt"))


def model_inference(spark: SparkSession, data_dir: str, backend: Backend) -> DataFrame:
    """Send the raw text of each queued message to ``backend`` and return its reply or error."""
    messages = deduplicate_messages(Dataset(spark, data_dir).messages)
    requests = messages.select(
        "message_id", F.coalesce("text", F.lit("")).alias("prompt")
    )
    return extraction.run_inference(requests, backend).select(
        "message_id", "reply", "failed", "error"
    )


def live_model_labels(
    spark: SparkSession, data_dir: str, labeller: extraction.Labeller
) -> DataFrame:
    """Use ``labeller`` to extract an insight for each queued feedback record not yet stored."""
    dataset = Dataset(spark, data_dir)
    scratch = Scratch(spark)
    return labeller.extract(
        scratch.stage(new_feedback(dataset.messages, dataset.feedback)), scratch
    )


def strip_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip Markdown code fences from each logged reply."""
    calls = Dataset(spark, data_dir).calls
    return calls.select("call_id", replies.strip_fences("reply").alias("payload"))


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each logged reply is one strict JSON object, and its unvalidated summary."""
    parsed = replies.parse_replies(
        repartition_if_small(Dataset(spark, data_dir).calls, "call_id")
    )
    return parsed.select("call_id", "is_object", "issue_summary")


def validate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation verdict for each logged call, with its insight if valid."""
    validated_calls = validate_calls(Dataset(spark, data_dir).calls)
    return validated_calls.select("call_id", "verdict", *INSIGHT_COLUMNS)


def extract_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retry loop for every id in the call log, replaying the logged replies."""
    dataset = Dataset(spark, data_dir)
    # Use an empty placeholder: the log has no texts, and replay does not need them.
    input_rows = dataset.calls.select(
        F.col("feedback_id").alias("id"), F.lit("").alias("text")
    ).distinct()
    outcomes = build_replay_labeller(dataset).ask(input_rows, Scratch(spark)).outcomes()
    return outcomes.drop("last_error").withColumnRenamed("id", "feedback_id")


def assemble_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the records that would be stored for new queued feedback, using the logged calls."""
    dataset = Dataset(spark, data_dir)
    new_rows = new_feedback(dataset.messages, dataset.feedback)
    extracted = new_rows.join(get_logged_insights(dataset.calls), "id", "left")
    return extraction.assemble_records(extracted, SNAPSHOT_TIME).select(
        *FEEDBACK_COLUMNS
    )


def reuse_known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match new queued feedback to a stored, labelled row with the same text, if any."""
    dataset = Dataset(spark, data_dir)
    return find_reusable_labels(
        new_feedback(dataset.messages, dataset.feedback), dataset.feedback
    )
