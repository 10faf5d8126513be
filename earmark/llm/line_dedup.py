"""Line-level deduplication using a suffix array over line ids.

Each document is encoded as a sequence of 128-bit line digests. Lines are split on line feeds and
compared exactly; lines without words are skipped, so blank lines do not hide a duplicate. Suffix
array intervals identify the repeated runs, and all but the first occurrence are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    index_range,
    to_keyed_texts,
    let,
    merge_spans,
    original_id,
    map_span_gaps,
    total,
    unpack_rows,
    with_spans,
)
from earmark.llm.suffix_array import POSITION_COLUMNS, SuffixArray
from earmark.sources.scratch import Scratch, stage

MIN_LINES = 3
LONG_LINE_CHARS = 40


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_chars: int = LONG_LINE_CHARS
) -> DataFrame:
    """Find every occurrence of the runs that :func:`remove_repeated_lines` treats as repeated.

    Returns ``doc_id``, ``start`` (an index into the lines that contain a word), ``n_lines`` (the
    length common to all ``copies``), and the ``first_doc_id`` and ``first_start`` of the first
    occurrence.
    """
    with Scratch(docs.sparkSession) as scratch:
        runs = _find_repeats(docs, min_lines, long_line_chars, scratch).select(
            original_id("doc").alias("doc_id"),
            "start",
            F.col("length").alias("n_lines"),
            "copies",
            original_id("first.doc").alias("first_doc_id"),
            F.col("first.start").alias("first_start"),
        )
        return stage(runs)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_chars: int = LONG_LINE_CHARS
) -> DataFrame:
    """Remove repeated runs of lines from ``text``, keeping the first occurrence.

    A run qualifies if it has at least ``min_lines`` lines, or if its later copies total at least
    ``long_line_chars`` characters. Shorter runs therefore need more copies to rule out a chance
    match, but there is no minimum length. Occurrences are ordered by document id, then by
    position in the input text. Lines without words are removed only if they lie between two
    removed lines. Adds ``n_removed_lines``, which counts lines that contain a word, and
    ``n_removed_runs``.

    Texts are not truncated. Null and empty texts are unchanged, and a text with every line
    removed becomes empty. Null ids, duplicate ids, duplicate rows and other columns are handled
    as described in :mod:`earmark.llm.documents`, and empty input produces empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        repeats = _find_repeats(docs, min_lines, long_line_chars, scratch)
        duplicates = repeats.filter(F.struct(*POSITION_COLUMNS) != F.col("first"))
        duplicate_spans = stage(
            merge_spans(duplicates.withColumn("end", F.col("start") + F.col("length")))
        )
    spans = F.col("spans")
    deduped_text = let(
        F.split("row.text", "\n"), lambda lines: _remove_line_spans(lines, spans)
    )
    return unpack_rows(
        with_spans(docs, duplicate_spans),
        text=F.when(F.size(spans) > 0, deduped_text).otherwise(F.col("row.text")),
        n_removed_lines=total(
            F.transform(spans, lambda span: span["end"] - span["start"])
        ),
        n_removed_runs=F.size(spans).cast("long"),
    )


def _find_repeats(
    docs: DataFrame, min_lines: int, long_line_chars: int, scratch: Scratch
) -> DataFrame:
    def encode_line(lines: Column, start: Column) -> Column:
        symbol = F.unhex(F.md5(F.get(lines, start))).alias("symbol")
        lookahead = (F.get(lines, start + offset) for offset in range(min_lines - 1))
        line_lengths = (
            F.array(*map(F.length, lookahead)).cast("array<int>").alias("widths")
        )
        return F.struct(start.alias("start"), symbol, line_lengths)

    lines = let(
        F.filter(F.split("text", "\n"), _has_word),
        lambda content_lines: F.transform(
            content_lines, lambda _, i: encode_line(content_lines, i)
        ),
    )
    depths = F.lit(list(range(1, min_lines + 1)))
    symbols = (
        to_keyed_texts(docs)
        .select(*DOC_KEY_COLUMNS, lines.alias("lines"))
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select(*DOC_KEY_COLUMNS, F.inline_outer("lines"))
        .dropna(subset="start")
        .select(*POSITION_COLUMNS, "symbol", depths.alias("depths"), "widths")
    )
    runs = SuffixArray(scratch.stage(symbols), scratch).repeats()
    repeated_chars = total(F.slice("widths", 1, F.col("length"))) * (
        F.col("copies") - 1
    )
    is_repeat = (F.col("length") >= min_lines) | (repeated_chars >= long_line_chars)
    return runs.filter(is_repeat).drop("widths")


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    """Return the text with ``spans`` removed. Span offsets count only lines that contain a word."""

    def remap_spans(line_indices: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                F.get(line_indices, span["start"]).alias("start"),
                (F.get(line_indices, span["end"] - 1) + 1).alias("end"),
            ),
        )

    def drop_spans(line_spans: Column) -> Column:
        return F.flatten(
            map_span_gaps(
                line_spans, F.size(lines), lambda i, n: F.slice(lines, i + 1, n)
            )
        )

    line_indices = F.filter(
        index_range(F.size(lines)), lambda i: _has_word(F.get(lines, i))
    )
    return F.array_join(let(let(line_indices, remap_spans), drop_spans), "\n")


def _has_word(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)
