"""Queries that apply the corpus operators to full tables with production settings.

Each function takes a directory containing ``documents.parquet``, ``embeddings.parquet`` and
``pages.parquet``, and returns a report with one row per input row or per piece of an input row.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm import mixing, quality, secret_scan, warc
from earmark.llm.documents import text_or_empty, total
from earmark.llm.embedding_dedup import link_embeddings
from earmark.llm.jaccard_join import group_near_duplicates
from earmark.llm.line_dedup import remove_repeated_lines
from earmark.llm.packing import pack_sequences
from earmark.llm.substring_dedup import remove_repeats
from earmark.llm.tokens import token_count
from earmark.sources.scratch import Scratch

WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to training sequences of 512 to 8,192 tokens."""
    return pack_sequences(read_table(spark, data_dir), token_count("text"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; report each document's removal counts and output hash."""
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total(span_lengths).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and group at a cosine similarity threshold of 0.9."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document with a new ledger and list its secrets as ``kind:start:end``.

    The span of an assignment runs from its keyword to the end of its value.
    """
    ledger = secret_scan.secret_ledger(spark, Scratch(spark).child("ledger"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds) for rule in secret_scan.RULES
    ]
    return secret_scan.scan_history(_read_texts(spark, data_dir), ledger, rules).select(
        "doc_id",
        *(
            F.size(_filter_findings([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_findings(_filter_findings(base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_findings(F.col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a mix of 1.5 times the corpus size."""
    docs = read_table(spark, data_dir)
    weights = mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE)
    return mixing.plan_mix(docs, weights, MIX_BUDGET, MIX_MAX_COPIES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and index the records."""
    archive_dir = Scratch(spark).child("archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir), shingle_words=4, threshold=0.85
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and return each document's text and removal count."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it fails a base rule and whether it is kept."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = F.greatest(*(rule.breaks(F.col) for rule in quality.BASE_RULES))
    evaluated = quality.evaluate_documents(
        _read_texts(spark, data_dir), report=metric_names
    )
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir).select("doc_id", "text")


def _filter_findings(kinds: Sequence[str]) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def _format_findings(findings: Column) -> Column:
    entries = F.transform(
        findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return F.array_join(entries, ",")
