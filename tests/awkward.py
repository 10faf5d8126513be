"""A small edge-case dataset covering ties, boundary values, nulls and hot keys.

All data is synthetic, including the corrupted files and model replies.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from earmark.schema import CATEGORIES, SENTIMENTS, URGENCIES
from tests.support import parse_ts, reply, make_review

SOURCES = ["web"] * 5 + ["Web", " web", "", "mail", "chat", "почта"]
WORDS = "route planner freezes charged cancelled battery app slow Über naïve 42 again".split()
EDGE_CASE_TEXTS = [
    "",
    " ",
    "ok",
    "ok",
    "OK",
    "👍",
    " a\u00a0\tb\n",
    'say "hi", \\',
    "x\u200by",
    "%s {0}",
]
# Year ends, week starts, a daylight-saving gap, and the cutoff timestamps used by queries.
BASE_TIMESTAMPS = [
    "2023-03-12 02:30",
    "2023-11-05 01:30",
    "2023-12-31 23:59:59",
    "2024-01-01",
    "2024-01-02",
    "2024-01-25",
    "2024-01-29 14:00",
    "2024-01-31",
    "2024-02-01",
]
TIME_OFFSETS = [timedelta(0)] * 3 + [timedelta(microseconds=n) for n in (-1, 1)]
RAW_IDS = [
    " 7 ",
    "+7",
    "007",
    "7.0",
    "",
    "x",
    "-5",
    "9223372036854775807",
    "9223372036854775808",
]
RAW_TIMES = [
    "2024-01-09",
    "20240109",
    "2024-01-09 05:06",
    "2023-03-12T02:30:00",
    "2024-01-09T05:06:07.1234569Z",
    "2024-01-01T00:10:00+05:30",
    "2024-01-09T23:00-00:30",
    "2024-02-30",
    "2024-1-9",
    "",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows for each table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "feedback": [_feedback(rng, id) for id in [*range(0, 900, 2), -3, 2**62]],
        "feedback_files": _random_files(rng),
        "feedback_inbox": _random_messages(rng),
        "model_replies": [_random_call(rng, call_id) for call_id in range(1500)],
        "manual_reviews": [_random_review(rng, review_id) for review_id in range(400)],
        "backfill_replies": [_random_call(rng, call_id) for call_id in range(900)],
        "erasure_requests": [
            (n, _random_id(rng) if n else None, _random_timestamp(rng))
            for n in range(200)
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    hours = timedelta(hours=rng.choice([0, 0, 0, 6, 24, 48, -24, -168]))
    return parse_ts(rng.choice(BASE_TIMESTAMPS)) + hours + rng.choice(TIME_OFFSETS)


def _random_queue_timestamp(rng: random.Random) -> datetime:
    start = parse_ts(rng.choice(["2023-03-12 02:00", "2024-01-15", "2024-01-25"]))
    return (
        start
        + timedelta(minutes=rng.choice([-10, 0, 10, 30, 60]))
        + rng.choice(TIME_OFFSETS)
    )


def _random_id(rng: random.Random) -> int:
    return 11 if rng.random() < 1 / 3 else rng.randrange(260)


def _random_text(rng: random.Random) -> str:
    if rng.random() < 0.35:
        return rng.choice(EDGE_CASE_TEXTS)
    padded_ref, malformed_refs = (
        f"#00{rng.randrange(900)}",
        f"#{rng.randrange(900)}x #{10**20}",
    )
    reference = rng.choice(["", "", "#4", padded_ref, malformed_refs])
    return f"{' '.join(rng.choices(WORDS, k=rng.randint(1, 8)))} {reference}".strip()


def _random_insight(rng: random.Random) -> dict:
    def choose_value(valid_values, invalid_values):
        return rng.choice(invalid_values if rng.random() < 0.12 else valid_values)

    summary = rng.choice([" ", ", "]).join(rng.sample(WORDS[:8], rng.randint(3, 7)))
    summaries = [summary, summary, "App slow!", "app  SLOW", "", "...", "é" * 200]
    return {
        "sentiment": choose_value(
            [*SENTIMENTS, "negative", "negative"], [None, "Negative", ""]
        ),
        "category": choose_value(
            [*CATEGORIES, "bug", "bug"], [None, None, "Bug", " bug", ""]
        ),
        "issue_summary": choose_value(summaries, [None, "é" * 201]),
        "urgency": choose_value([*URGENCIES, "high"], [None, "HIGH"]),
    }


def _feedback(rng: random.Random, id: int) -> dict:
    created_at = _random_timestamp(rng)
    return _random_insight(rng) | {
        "id": id,
        "source": rng.choice(SOURCES),
        "text": _random_text(rng),
        "created_at": created_at,
        "processed_at": rng.choice(
            [None, created_at, created_at + timedelta(1), _random_timestamp(rng)]
        ),
        "processing_failed": rng.choice([0] * 9 + [1, 1, None, 2]),
    }


def _random_files(rng: random.Random) -> list[tuple]:
    contents = [
        "",
        "\r\n\n",
        "id,source,text,created_at",
        "id,source,created_at\n1,web,20240101\n",
    ]
    for _ in range(8):
        columns = rng.sample(["id", "source", "text", "created_at", "stars"], 5)
        line_ending = rng.choice(["\n", "\r\n"])
        buffer = io.StringIO(newline="")
        buffer.write(rng.choice(["", "\ufeff", line_ending]))
        writer = csv.writer(
            buffer, lineterminator=line_ending, quoting=rng.choice([0, 1])
        )
        writer.writerow(columns)
        for _ in range(25):
            values = {
                "id": rng.choice(RAW_IDS) if rng.random() < 0.2 else _random_id(rng),
                "source": rng.choice(SOURCES),
                "text": _random_text(rng) + rng.choice(["", "", "\r\n\r\nmore"]),
                "created_at": rng.choice(RAW_TIMES),
                "stars": "5",
            }
            fields = [values[name] for name in columns]
            writer.writerow(
                rng.choice([fields] * 8 + [fields[:3], [*fields, "x"], [], [""] * 4])
            )
        contents.append(buffer.getvalue().removesuffix(rng.choice(["", line_ending])))
    contents.append(contents[-1])
    ids = [-(2**63), -10, 0, 1, -2, 2, 9, 10, 11, 100, 101, 2**40, 2**63 - 1]
    return [
        (id, "../my upload: [1].csv.gz", content) for id, content in zip(ids, contents)
    ]


def _random_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for message_id in range(400):
        fields = (
            _random_id(rng),
            rng.choice(SOURCES),
            _random_text(rng),
            _random_timestamp(rng),
        )
        payload = (None if rng.random() < 0.08 else field for field in fields)
        messages.append((message_id, _random_queue_timestamp(rng), *payload))
    return messages + rng.sample(messages, 40)


def _random_call(rng: random.Random, call_id: int) -> dict:
    reply_json = reply(**_random_insight(rng))
    variants = [
        f"```json\n{reply_json}\n```",
        f"\u00a0{reply_json}```",
        f"{reply_json} ok",
        reply_json[:-2],
    ]
    called_at = _random_queue_timestamp(rng)
    return {
        "call_id": call_id,
        "feedback_id": _random_id(rng),
        "attempt": rng.choice([0, 1, 1, 2, 3, 4]),
        "called_at": called_at,
        "model_name": rng.choice(["large", "small"]),
        "reply": rng.choice([reply_json] * 4 + variants + ["", None]),
        "error": (
            "timeout"
            if rng.random() < (0.7 if called_at.hour in (0, 23) else 0.1)
            else None
        ),
        "latency_ms": rng.choice([None, 0, -5, 1, 600_000, 2**31 - 1]),
        "prompt_tokens": rng.choice([None, 100, 2**31 - 1]),
        "reply_tokens": rng.choice([None, 30]),
    }


def _random_review(rng: random.Random, review_id: int) -> dict:
    return make_review(
        review_id,
        _random_id(rng),
        reviewed_at=parse_ts(rng.choice(BASE_TIMESTAMPS)),
        **_random_insight(rng),
    )
