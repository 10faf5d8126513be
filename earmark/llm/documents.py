"""Shared helpers for the text operators: document keys, word splitting and spans.

Inputs must have the columns ``doc_id`` (an integer) and ``text``. For every operator:

* Null text is treated as empty, and null ids sort last.
* A document is keyed by its id and text. Rows that match on both are the same document and
  get the same result. Different texts with the same id are ordered by their 64-bit hash.
* Other columns are passed through unchanged, unless overwritten by a result column of the
  same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# In Spark regular expressions, whitespace means the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"
DOC_KEY_COLUMNS = ["doc", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text, or an empty string if it is null."""
    return F.coalesce(column, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def sortable_id(column: str) -> Column:
    """Replace a null id with a sentinel that sorts last; :func:`original_id` is the inverse."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_NULL_ID_SENTINEL))


def original_id(column: Column | str) -> Column:
    """Convert the sentinel from :func:`sortable_id` back to null."""
    return F.nullif(column, F.lit(_NULL_ID_SENTINEL))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each row's document key and text as non-null ``(doc, variant, text)`` columns."""
    return docs.select(*_doc_key_exprs(), text_or_empty().alias("text"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(doc, variant, row)``, nesting input columns in a struct to avoid name collisions."""
    return docs.select(*_doc_key_exprs(), F.struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, overwriting columns of the same name."""
    rows = rows.select("row", *(value.alias(name) for name, value in results.items()))
    result_cols = {name: F.col(name) for name in results}
    row_cols = {
        name: result_cols.pop(name.lower(), F.col("row")[name])
        for name in _row_field_names(rows)
    }
    return rows.select(
        *(value.alias(name) for name, value in (row_cols | result_cols).items())
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reuse it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(size: Column) -> Column:
    """Return the array 0 .. ``size`` - 1, or an empty array if ``size`` is not positive."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array())


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per document.

    Input rows are ``(doc, variant, start, end)``.
    """
    preceding_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.col("start") > F.coalesce(
        F.max("end").over(preceding_window), F.lit(-1)
    )
    running_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    return (
        spans.withColumn("opens", is_run_start)
        .withColumn("run", F.count_if("opens").over(running_window))
        .groupBy(*DOC_KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join documents to the output of :func:`merge_spans`.

    Returns ``(row, spans)``, with an empty array for documents that have no spans.
    """
    joined = to_keyed_rows(docs).join(spans, DOC_KEY_COLUMNS, "left")
    return joined.select("row", F.coalesce("spans", F.array()).alias("spans"))


def map_span_gaps(
    spans: Column, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, length)`` to each gap that the sorted ``spans`` leave in 0 .. ``size``."""
    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["start"], size)
    return F.zip_with(gap_starts, gap_ends, lambda start, end: func(start, end - start))


def total(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _doc_key_exprs() -> list[Column]:
    return [
        sortable_id("doc_id").alias("doc"),
        F.xxhash64(text_or_empty()).alias("variant"),
    ]


def _row_field_names(rows: DataFrame) -> list[str]:
    return rows.schema["row"].dataType.names
