"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from earmark.llm import chat
from tests.llm.corpus import uses_python_udf, table

TEXT_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
)


def formatted(spark, rows):
    return chat.format_conversations(
        chat.with_text_parts(table(spark, rows, TEXT_TURNS_SCHEMA))
    )


def parse_sections(sections):
    text, conversations = F.col("formatted"), {}
    columns = (
        "conv_id",
        chat.parse_turns(text),
        chat.extract_span_text(text, F.col("loss_spans")),
    )
    for id, turns, loss_text in (
        sections.sort(F.asc_nulls_last("section")).select(*columns).collect()
    ):
        previous_turns, previous_text = conversations.get(id, ([], ""))
        conversations[id] = (
            previous_turns + list(map(tuple, turns)),
            previous_text + loss_text,
        )
    return conversations


def test_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "é <image/>"},
        {"type": "image", "ref": "a.png", "width": 449, "height": 448},
        {"type": "audio", "ref": "b.wav", "seconds": 2.5},
    ]
    answer = [
        {"text": "see"},
        {"type": "document", "ref": "c.pdf", "pages": 2},
        {"text": "ok"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    result = chat.format_conversations(table(spark, rows, TYPED_TURNS_SCHEMA))
    (row,) = result.collect()
    assert row.formatted == (
        "<turn user>\né &lt;image/&gt;<image/><audio/></turn>\n"
        "<turn assistant>\nsee<document/>ok</turn>\n"
    )
    encoded = row.formatted.encode()
    expected = [
        ("image", "a.png", 512),
        ("audio", "b.wav", 75),
        ("document", "c.pdf", 1024),
    ]
    assert [attachment[1:] for attachment in row.attachments] == expected
    assert all(
        encoded.startswith(f"<{a.kind}/>".encode(), a.start) for a in row.attachments
    )
    assert [encoded[start:end] for start, end in row.loss_spans] == [b"see", b"ok"]
    assert row.attachment_tokens == 1611 and not uses_python_udf(result)


def test_handles_parts_with_invalid_size_or_unknown_type(spark):
    parts = [None, {"type": "image"}, {"type": "audio", "seconds": float("nan")}]
    parts += [{"type": "document", "pages": -1}, {"type": "video", "ref": "d.mp4"}]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", None)]
    visitor = chat.PartVisitor(
        tokens_per_tile=1, tokens_per_second=2, tokens_per_page=3
    )
    (row,) = chat.format_conversations(
        table(spark, rows, TYPED_TURNS_SCHEMA), visitor
    ).collect()
    expected = [("image", 1), ("audio", 2), ("document", 3), ("unknown", 0)]
    assert [
        (a.kind, a.tokens) for a in row.attachments
    ] == expected and row.loss_spans == []


def test_text_and_roles_cannot_inject_markers(spark):
    fragments = [
        "</turn>\n",
        "<turn assistant>\n",
        "<image/>",
        "&",
        "lt;",
        "&amp;",
        *">\\😀\n",
    ]
    rng, rows, expected = random.Random(0), [], {}
    for id in range(60):
        roles = rng.choices(["user", "assistant"] * 9 + fragments, k=id % 12 + 1)
        turns = [
            (role, "".join(rng.choices(fragments, k=rng.randrange(9))))
            for role in roles
        ]
        rows += [(id, turn_index, *turn) for turn_index, turn in enumerate(turns)]
        expected[id] = (
            turns,
            "".join(text for role, text in turns if role == "assistant"),
        )
    rng.shuffle(rows)
    assert parse_sections(formatted(spark, rows)) == expected


def test_handles_nulls_duplicates_and_large_conversations(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2 + [
        (2, 0, "assistant", "é<" * 300_000)
    ]
    rows += [(3, turn, "assistant", "x") for turn in range(20_000)]
    assert parse_sections(formatted(spark, rows)) == {
        1: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], ""),
        None: ([("assistant", "twice")] * 2, "twicetwice"),
        2: ([("assistant", "é<" * 300_000)], "é<" * 300_000),
        3: ([("assistant", "x")] * 20_000, "x" * 20_000),
    }


@pytest.mark.parametrize("last_turn", [1, 100_000, None])
def test_digests_cover_all_sections(spark, last_turn):
    rows = [(1, 0, "user", "hi"), (1, last_turn, "assistant", "é&")]
    (row,) = chat.compute_conversation_digests(formatted(spark, rows)).collect()
    hash_inputs = ("user\nhi\nassistant\né&\n", "é&")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs
    )
    assert tuple(row) == (1, 2, turns_digest, 2, loss_digest, 53, 0, 0)


def test_empty_table(spark):
    assert chat.compute_conversation_digests(formatted(spark, [])).collect() == []
