"""Tests for document keys."""

from pyspark.sql import functions as F

from earmark.llm.documents import DOC_KEY_COLUMNS, to_keyed_texts


def test_distinct_texts_with_null_ids_get_unique_keys(spark):
    text = F.md5(F.col("id").cast("string")).alias("text")
    docs = spark.range(400_000).select(F.lit(None).alias("doc_id"), text)
    assert to_keyed_texts(docs).select(*DOC_KEY_COLUMNS).distinct().count() == 400_000
