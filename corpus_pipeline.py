"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Its result is written to Parquet and read back, so executor loss never recomputes an earlier stage.
All stages but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.documents import WORD_PATTERN
from earmark.llm.jaccard_join import drop_near_duplicates
from earmark.llm.line_dedup import remove_repeated_lines
from earmark.llm.mixing import assign_cyclic_weights, mix_sources
from earmark.llm.packing import pack_sequences
from earmark.llm.quality import filter_documents
from earmark.llm.queries import MIX_BUDGET, MIX_MAX_COPIES, WEIGHT_CYCLE, read_table
from earmark.llm.tokens import token_count
from earmark.sources.scratch import stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Rows are evaluated independently, so duplicate rows and null ids get no special handling.
    """
    return filter_documents(docs.select(*COLUMNS))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Documents that had no words to begin with are
    kept, as are duplicate rows, which all get the same text.
    """
    is_changed = F.col("n_removed_lines") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    deduplicated = remove_repeated_lines(docs.select(*COLUMNS)).withColumn(
        "n_chars", n_chars
    )
    return deduplicated.filter(~is_changed | F.col("text").rlike(WORD_PATTERN)).select(
        *COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Null ids
    sort last, duplicate rows are collapsed, and all documents without words are kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that the sources reach their target weights.

    Upsampled documents appear as duplicate rows. A null source is treated as its own source,
    and documents without words are excluded.
    """
    weights = assign_cyclic_weights(docs, WEIGHT_CYCLE)
    return mix_sources(docs.select(*COLUMNS), weights, MIX_BUDGET, MIX_MAX_COPIES)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row into training sequences, skipping texts with no tokens."""
    return pack_sequences(docs, token_count("text"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequence segments.

    Every stage ignores extra columns, processes texts without truncation, and returns an empty
    DataFrame for empty input.
    """
    docs = read_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
