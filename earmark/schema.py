"""Table schemas and the allowed values for insight labels."""

# Allowed values for each insight label, and the maximum summary length.
SENTIMENTS = ("positive", "negative", "neutral", "mixed")
CATEGORIES = (
    "bug",
    "feature_request",
    "praise",
    "support_experience",
    "billing",
    "other",
)
URGENCIES = ("low", "medium", "high")
MAX_SUMMARY_LENGTH = 200

LABELS = {"sentiment": SENTIMENTS, "category": CATEGORIES, "urgency": URGENCIES}

INPUT_COLUMNS = ("id", "source", "text", "created_at")
INSIGHT_COLUMNS = ("sentiment", "category", "issue_summary", "urgency")
FEEDBACK_COLUMNS = (
    *INPUT_COLUMNS,
    *INSIGHT_COLUMNS,
    "processed_at",
    "processing_failed",
)

INPUT_SCHEMA = "id bigint, source string, text string, created_at timestamp_ntz"
INSIGHT_SCHEMA = (
    "sentiment string, category string, issue_summary string, urgency string"
)

FEEDBACK_SCHEMA = f"{INPUT_SCHEMA}, {INSIGHT_SCHEMA}, processed_at timestamp_ntz, processing_failed int"
# Per-row metadata: the review that set the labels, and the last backfill that attempted the row.
FEEDBACK_METADATA_SCHEMA = "review_id bigint, backfill string, backfill_outcome string"
UPLOADS_SCHEMA = "file_id bigint, file_name string, content string"
MESSAGES_SCHEMA = f"message_id bigint, received_at timestamp_ntz, {INPUT_SCHEMA}"
CALLS_SCHEMA = (
    "call_id bigint, feedback_id bigint, attempt int, called_at timestamp_ntz, "
    "model_name string, reply string, error string, "
    "latency_ms int, prompt_tokens int, reply_tokens int"
)
REVIEWS_SCHEMA = (
    f"review_id bigint, feedback_id bigint, reviewed_at timestamp_ntz, {INSIGHT_SCHEMA}"
)
ERASURE_REQUESTS_SCHEMA = (
    "request_id bigint, feedback_id bigint, requested_at timestamp_ntz"
)
