"""Model reply validation: strip code fences, parse strict JSON, and check against the schema."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.labels import first_insight_error, invalid_fields
from earmark.functions.text import strip
from earmark.operators.rows import with_column_once
from earmark.schema import INSIGHT_SCHEMA, INSIGHT_COLUMNS

NO_REPLY, BAD_JSON, BAD_FIELDS, VALID = VERDICTS = (
    "no_reply",
    "bad_json",
    "bad_fields",
    "valid",
)

_FENCE_PATTERN = r"\A(?:```json)?(?:```)?|```\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_ENVELOPE_SCHEMA = f"items array<struct<{INSIGHT_SCHEMA}, seal string>>, corrupt string"

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
# Spark also parses +INF, -INF and +Infinity as numbers; this matches them outside strings.
_NONSTANDARD_INFINITY_PATTERN = (
    rf'\A(?:"{_STRING_TAIL_PATTERN}|[^"+-]++|-(?!INF)|\+(?!I))*+[+-]'
)
# Matches a number, boolean, array or object that Spark has coerced to a string.
_NON_STRING_VALUE_PATTERN = r'\A(?:[\[{"\d-]|(?:true|false|NaN|Infinity)\z)'


def strip_fences(reply: Column | str) -> Column:
    """Strip surrounding whitespace and Markdown code fences from the reply."""
    unfenced = F.when(
        F.contains(reply, F.lit("```")),
        F.regexp_replace(strip(reply), _FENCE_PATTERN, ""),
    )
    return strip(F.coalesce(unfenced, reply))


def is_fenced(reply: Column | str) -> Column:
    """Return whether the reply has a code fence that :func:`strip_fences` would remove."""
    return strip(reply).startswith("```") | strip(reply).endswith("```")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse the ``reply`` column, adding ``is_object`` and the four unvalidated insight fields.

    ``is_object`` indicates whether the payload is exactly one strict JSON object; the fields
    are null if it is not. ``issue_summary`` is also null unless it is a JSON string.

    ``from_json`` ignores trailing content after the first value, so the payload is wrapped in
    an array between two sentinels that contain its hash. Any text outside the object then
    either makes the array malformed or shifts a sentinel.
    """
    payload, envelope, is_object, fields = _build_parsing_exprs()
    parsed = with_column_once(
        replies.withColumn("_payload", payload), "_envelope", envelope
    )
    return parsed.withColumn("is_object", is_object).select(
        *replies.columns, "is_object", *fields
    )


def validate_replies(replies: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the insight to rows that have ``reply`` and ``error`` columns.

    The verdict is ``no_reply`` after a transport error, ``bad_json`` if the payload is not a
    single JSON object, ``bad_fields`` if it violates the schema, and otherwise ``valid``. The
    four insight columns are null unless it is ``valid``. For ``bad_fields``, the
    ``invalid_fields`` column lists the fields that failed validation.
    """
    verdict, result_columns = _build_validation_exprs()
    validated = parse_replies(replies).withColumn("verdict", verdict)
    return validated.select(*replies.columns, "verdict", *result_columns)


def is_valid(verdict_column: str = "verdict") -> Column:
    """Return whether ``verdict_column`` marks the reply as containing a valid insight."""
    return F.col(verdict_column) == VALID


# Cache these large expressions because the retry loop applies them many times.
@cache
def _build_parsing_exprs() -> tuple[Column, Column, Column, list[Column]]:
    payload = F.col("_payload")
    items = F.col("_envelope.items")
    sentinel = F.xxhash64(payload).cast("string")
    parts = [
        '{"items":[{"seal":"',
        sentinel,
        '"},',
        payload,
        ',{"seal":"',
        sentinel,
        '"}]}',
    ]
    envelope_json = F.when(
        payload.startswith("{") & payload.endswith("}"), F.concat(*map(F.lit, parts))
    )
    is_object = (
        F.col("_envelope.corrupt").isNull()
        & (F.size(items) == 3)
        & (F.get(items, 0)["seal"] == sentinel)
        & (F.get(items, 2)["seal"] == sentinel)
        & ~(
            (payload.contains("-INF") | payload.contains("+I"))
            & payload.rlike(_NONSTANDARD_INFINITY_PATTERN)
        )
    )
    fields = {name: F.get(items, 1)[name] for name in INSIGHT_COLUMNS}
    fields["issue_summary"] = _json_string_or_null(fields["issue_summary"], payload)
    return (
        strip_fences("reply"),
        F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        is_object.eqNullSafe(True),
        [
            F.when(F.col("is_object"), value).alias(name)
            for name, value in fields.items()
        ],
    )


@cache
def _build_validation_exprs() -> tuple[Column, list[Column]]:
    verdict = (
        F.when(F.col("error").isNotNull() | F.col("reply").isNull(), NO_REPLY)
        .when(~F.col("is_object"), BAD_JSON)
        .when(first_insight_error().isNotNull(), BAD_FIELDS)
        .otherwise(VALID)
    )
    invalid_field_names = F.when(
        F.col("verdict") == BAD_FIELDS, invalid_fields()
    ).alias("invalid_fields")
    insight_columns = [
        F.when(is_valid(), F.col(name)).alias(name) for name in INSIGHT_COLUMNS
    ]
    return verdict, [invalid_field_names, *insight_columns]


def _json_string_or_null(summary: Column, payload: Column) -> Column:
    """Return ``summary`` if it was a JSON string in the payload, otherwise null.

    Only ambiguous values such as 42 vs. "42" need a second parse, which prefixes every string
    with an underscore to tell them apart.
    """
    prefixed_payload = F.regexp_replace(payload, f'"({_STRING_TAIL_PATTERN})', '"_$1')
    was_quoted = F.from_json(prefixed_payload, "_issue_summary string")[
        "_issue_summary"
    ].startswith("_")
    return F.when(~summary.rlike(_NON_STRING_VALUE_PATTERN) | was_quoted, summary)
