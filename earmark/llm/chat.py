"""Format conversations made of typed content parts as training text.

A turn is rendered as ``<turn role>``, a newline, its parts in order, ``</turn>`` and a newline.
A visitor renders each part by type: text is emitted as text, while an image, audio clip or
document is replaced by a placeholder such as ``<image/>``. The attachment's reference and the
number of tokens it will expand to are recorded alongside the text.

``&``, ``<`` and ``>`` in texts and roles are XML-escaped, so input cannot inject a marker or
placeholder, and :func:`parse_turns` recovers the original. No Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.numbers import floor_div
from earmark.llm.documents import let, text_or_empty

PART_SCHEMA = (
    "struct<type: string, text: string, ref: string, "
    "width: int, height: int, seconds: double, pages: int>"
)
TRAINED_ROLE = "assistant"
TURNS_PER_SECTION = 256

_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_OPEN = "<turn "
_AFTER_ROLE = ">\n"
_CLOSE = "</turn>\n"


def content_part(
    kind: str,
    text: Column | None = None,
    ref: Column | None = None,
    width: Column | None = None,
    height: Column | None = None,
    seconds: Column | None = None,
    pages: Column | None = None,
) -> Column:
    """Build a ``PART_SCHEMA`` struct; ``kind`` is text, image, audio or document."""
    return F.struct(*map(F.lit, (kind, text, ref, width, height, seconds, pages))).cast(
        PART_SCHEMA
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part as ``(markup, kind, ref, tokens)``; ``kind`` is null for plain text.

    Set the fields to match a model's encoders, or override a ``visit_`` method. An attachment
    with a missing or invalid size counts as one tile, second or page.
    """

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null and untyped parts are treated as text."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _rendered_part(escape(text_or_empty(part["text"])), None, None, 0)

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_units(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return _render_attachment(
            "image", part, tiles_x * tiles_y * self.tokens_per_tile
        )

    def visit_audio(self, part: Column) -> Column:
        return _render_attachment(
            "audio", part, _ceil_units(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return _render_attachment(
            "document", part, _ceil_units(part["pages"]) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        return _render_attachment("unknown", part, F.lit(0))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` rows, where ``parts`` is an array of ``PART_SCHEMA``.

    Returns one row per ``conv_id`` and ``section``. A section covers ``turns_per_section`` turn
    numbers, so a very long conversation is spread across tasks. Concatenate its sections in
    order to reconstruct it. Output columns:

    * ``formatted``: the rendered text;
    * ``loss_spans``: the ``(start, end)`` of each assistant text part;
    * ``attachments``: the ``(start, kind, ref, tokens)`` of each placeholder, in order;
    * ``attachment_tokens``: the sum of those token counts.

    Offsets are in UTF-8 bytes. Turns are ordered by ``turn`` (nulls last), then by role and parts.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    A null role, text or parts array is treated as empty, and nothing is truncated. Other columns
    are ignored, and empty input produces empty output.
    """
    key_cols = ("conv_id", "section")
    turns = turns.withColumn(
        "section", floor_div(F.col("turn"), F.lit(turns_per_section))
    )
    window = Window.partitionBy(*key_cols)
    turn_number = F.row_number().over(
        window.orderBy(F.asc_nulls_last("turn"), "role", "parts")
    )
    open_marker = _marker_piece(
        F.concat(F.lit(_OPEN), escape(text_or_empty("role")), F.lit(_AFTER_ROLE))
    )
    rendered = F.transform("parts", lambda part: _content_piece(visitor.visit(part)))
    pieces = F.concat(
        open_marker, F.coalesce(rendered, F.array()), _marker_piece(F.lit(_CLOSE))
    )
    byte_length = F.octet_length("markup")
    running_window = window.orderBy("number", "place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_loss_span = F.col("is_text") & (F.col("role") == TRAINED_ROLE)
    return (
        turns.select(*key_cols, "role", "parts", turn_number.alias("number"))
        .select(
            *key_cols, "role", "number", F.posexplode(pieces).alias("place", "piece")
        )
        .select(*key_cols, "role", "number", "place", "piece.*")
        .withColumn("end", F.sum(byte_length).over(running_window))
        .withColumn("start", F.col("end") - byte_length)
        .groupBy(*key_cols)
        .agg(
            F.array_join(
                _collect_sorted_spans(F.lit(True), "markup")["markup"], ""
            ).alias("formatted"),
            _collect_sorted_spans(is_loss_span, "end").alias("loss_spans"),
            _collect_sorted_spans(
                F.col("kind").isNotNull(), "kind", "ref", "tokens"
            ).alias("attachments"),
            F.sum("tokens").alias("attachment_tokens"),
        )
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    return turns.withColumn("parts", F.array(content_part("text", F.col("text"))))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into ``(role, text)`` turns, dropping placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, _AFTER_ROLE, 1), F.lit(len(_OPEN) + 1))
        text = F.regexp_replace(turn, r"\A<[^>]*>\n|<[^>]*>", "")
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Return the concatenated, unescaped text of ``spans`` in a formatted conversation."""

    def slice_spans(data: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.substr(data, span["start"] + 1, span["end"] - span["start"]),
        )

    return unescape(
        F.array_join(
            let(formatted.cast("binary"), slice_spans).cast("array<string>"), ""
        )
    )


def escape(text: Column) -> Column:
    """Replace ``&``, ``<`` and ``>`` with their XML entities."""
    for character, entity in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    """Restore the characters replaced by :func:`escape`."""
    for character, entity in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def compute_conversation_digests(sections: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests from formatted conversations to audit a dataset.

    Sections are parsed independently, but each digest's full input must fit in a single value.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    turn_texts = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )

    def compute_digest(text: Column) -> Column:
        sortable_text = F.struct(F.isnull("section"), "section", text.alias("text"))
        return F.sha2(
            F.array_join(F.sort_array(F.collect_list(sortable_text))["text"], ""), 256
        )

    parsed_cols = {
        "turns": parse_turns(formatted),
        "trained": extract_span_text(formatted, F.col("loss_spans")),
    }
    return (
        sections.withColumns(parsed_cols)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            compute_digest(F.array_join(turn_texts, "")).alias("turns_sha256"),
            F.sum(F.length("trained")).alias("loss_chars"),
            compute_digest(F.col("trained")).alias("loss_sha256"),
            F.sum(F.length(formatted)).alias("formatted_chars"),
            F.sum(F.size("attachments")).alias("n_attachments"),
            F.sum("attachment_tokens").alias("attachment_tokens"),
        )
    )


def _rendered_part(
    markup: Column, kind: str | None, ref: Column | None, tokens: Column | int
) -> Column:
    fields = F.struct(*map(F.lit, (markup, kind, ref, tokens)))
    return fields.cast(
        "struct<markup: string, kind: string, ref: string, tokens: bigint>"
    )


def _render_attachment(kind: str, part: Column, tokens: Column) -> Column:
    return _rendered_part(F.lit(f"<{kind}/>"), kind, part["ref"], tokens)


def _ceil_units(size: Column) -> Column:
    return F.greatest(F.ceil(size).try_cast("int"), F.lit(1)).cast("long")


def _marker_piece(markup: Column) -> Column:
    return F.array(
        _rendered_part(markup, None, None, 0).withField("is_text", F.lit(False))
    )


def _content_piece(rendered: Column) -> Column:
    return let(
        rendered, lambda piece: piece.withField("is_text", piece["kind"].isNull())
    )


def _collect_sorted_spans(condition: Column, *fields: str) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.struct("start", *fields))))
