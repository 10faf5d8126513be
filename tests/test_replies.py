"""Tests for model reply validation. All replies here, valid or malformed, are synthetic."""

import json
import random

from earmark.labelling.replies import validate_replies
from earmark.schema import INSIGHT_COLUMNS, LABELS
from tests.support import make_df, read_table, reply, collect_tuples

VALID_REPLY = reply()


def reply_with_extra_fields(extra_fields: str) -> str:
    return f"{VALID_REPLY[:-1]}, {extra_fields}}}"


CASES = {
    "valid": [
        VALID_REPLY,
        f"```json\n{VALID_REPLY}\n```",
        f" ```\u3000{VALID_REPLY}```\x1c",
        f"```json{VALID_REPLY}",
        f"```json```{VALID_REPLY}```",
        reply_with_extra_fields('"extra": {"urgency": "soon", "list": ["}", 1e999]}'),
        reply_with_extra_fields(
            '"a": NaN, "b": Infinity, "c": -Infinity, "d": "-INF +I"'
        ),
        reply_with_extra_fields('"seal": 1, "items": [], "corrupt": "x"'),
        reply_with_extra_fields(
            '"issue_summary": {"a": 1, "a": 2}, "issue_summary": "42"'
        ),
        '{"urgency": "soon", ' + VALID_REPLY[1:],
        VALID_REPLY.replace("bug", "\\u0062ug").replace("urgency", "\\u0075rgency"),
        json.dumps(json.loads(reply(issue_summary="👍" * 200))),
        *(
            reply(issue_summary=s)
            for s in ["", "👍" * 200, "42", "true", "{}", '"NaN"', "a\n\\"]
        ),
    ],
    "bad_fields": [
        "{}",
        f'{{"insight": {VALID_REPLY}}}',
        *(
            reply(issue_summary=s)
            for s in ["x" * 201, 42, -1.5, None, True, {}, [], float("nan")]
        ),
        reply_with_extra_fields('"issue_summary": {"a": 1, "a": 2}'),
        reply_with_extra_fields('"urgency": null'),
        reply(sentiment="Negative"),
        reply(category=" bug"),
        reply(urgency="critical"),
        reply(urgency=["high"]),
        VALID_REPLY.replace("urgency", "Urgency"),
    ],
    "bad_json": [
        *["", "null", "```", "42", f"[{VALID_REPLY}]", f"```JSON{VALID_REPLY}```"],
        *[f"Sure: {VALID_REPLY}", f"\ufeff{VALID_REPLY}"],
        *(
            VALID_REPLY + suffix
            for suffix in [
                " thanks",
                VALID_REPLY,
                f",{VALID_REPLY}",
                ',"q":{}',
                "] x",
                "}",
                ",",
            ]
        ),
        VALID_REPLY + "``````",
        VALID_REPLY + ',{"seal":"0"}]}',
        VALID_REPLY + '],"items":[{},' + VALID_REPLY,
        VALID_REPLY.replace('"', "'"),
        VALID_REPLY[:-1],
        VALID_REPLY.replace('"s"', '"a\nb"'),
        *(
            reply_with_extra_fields(f'"x": {value}')
            for value in ["01", "+1", ".5", "1."]
        ),
        *(
            reply_with_extra_fields(f'"x": {value}')
            for value in ["-INF", "+Infinity", "nan"]
        ),
        *(
            reply_with_extra_fields(fields)
            for fields in ["", '"x": "\t"', '"x": "\\q"', '"x": 1 /* c */', "x: 1"]
        ),
    ],
    "no_reply": [None],
}


def reference_verdict(text: str | None, error: str | None = None) -> tuple:
    """Compute the expected verdict and insight fields using Python's JSON parser."""
    null_fields = (None,) * 4
    if text is None or error is not None:
        return ("no_reply", *null_fields)
    payload = text.strip()
    for fence in ("```json", "```"):
        payload = payload.removeprefix(fence)
    try:
        parsed = json.loads(payload.removesuffix("```").strip())
        summary = parsed.get("issue_summary")
    except (ValueError, AttributeError):
        return ("bad_json", *null_fields)
    has_valid_labels = all(
        parsed.get(field) in values for field, values in LABELS.items()
    )
    if has_valid_labels and isinstance(summary, str) and len(summary) <= 200:
        return ("valid", *(parsed[name] for name in INSIGHT_COLUMNS))
    return ("bad_fields", *null_fields)


def assert_verdicts_match_reference(spark, reply_error_pairs):
    validated_df = validate_replies(
        make_df(spark, reply_error_pairs, "reply string, error string")
    )
    rows = collect_tuples(validated_df, "reply", "error", "verdict", *INSIGHT_COLUMNS)
    assert len(rows) == len(reply_error_pairs)
    assert [row for row in rows if row[2:] != reference_verdict(*row[:2])] == []


def test_known_cases(spark):
    for verdict, texts in CASES.items():
        assert {reference_verdict(text)[0] for text in texts} == {verdict}
    assert_verdicts_match_reference(
        spark, [(text, None) for texts in CASES.values() for text in texts]
    )


def test_reply_is_ignored_when_error_is_set(spark):
    assert_verdicts_match_reference(
        spark, [(VALID_REPLY, "timeout"), (VALID_REPLY, "")]
    )


def test_fuzzed_replies(spark):
    rng = random.Random(1)
    fragments = [
        *"{}[]\",:\\`' \n\t\x00\x0c-+.0e/é",
        "null",
        "NaN",
        '"x":',
        "```",
        "\\u00",
        "",
    ]

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(fragments) + text[pos + rng.choice([0, 0, 1]) :]
            )
        return text

    seed_replies = [
        text for text in CASES["valid"] + CASES["bad_fields"] if "\\ud" not in text
    ]
    assert_verdicts_match_reference(
        spark, [(mutate(rng.choice(seed_replies)), None) for _ in range(20_000)]
    )


def test_logged_replies(spark, sample_dir):
    calls = read_table(sample_dir, "model_replies")
    assert_verdicts_match_reference(
        spark, [(call["reply"], call["error"]) for call in calls]
    )
