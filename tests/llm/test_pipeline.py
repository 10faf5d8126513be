"""Tests for the corpus pipeline, using synthetic documents."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from earmark.llm.tokens import token_count
from earmark.sources.scratch import stage
from tests.llm.corpus import random_text, table
from tests.support import collect_tuples

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    footer = random_text(0, 12)
    article = random_text(1, 200)
    texts = {
        1: f"{article}\n{footer}",
        2: f"{random_text(2, 60)}\n{footer}",
        3: f"{article}\n{footer}",
        4: f"{article} and a little more",
        5: "too short",
        6: None,
        7: random_text(7, 9_000),
        None: random_text(8, 30),
    }
    rows = [
        (id, text, None, "web" if id == 7 else None, None) for id, text in texts.items()
    ]
    docs = table(spark, [*rows, rows[1]], DOCS_SCHEMA)
    results = []
    for _, transform in corpus_pipeline.STAGES:
        results.append(docs := stage(transform(spark, docs, "unused")))
    filtered, line_deduped, doc_deduped, mixed, packed = results

    def count_ids(df):
        return Counter(id for (id,) in collect_tuples(df, "doc_id"))

    assert all(
        result.columns == list(corpus_pipeline.COLUMNS) for result in results[:-1]
    )
    assert count_ids(filtered) == Counter([1, 2, 2, 3, 4, 7, None])
    assert count_ids(line_deduped) == Counter([1, 2, 2, 4, 7, None])
    assert count_ids(doc_deduped) == Counter([1, 2, 7, None])
    assert collect_tuples(doc_deduped.filter("doc_id = 2"), "text", "n_chars") == [
        (random_text(2, 60), 419)
    ]
    assert count_ids(mixed) == {1: 2, 2: 2, None: 2, 7: 1}
    token_counts = mixed.withColumn("length", token_count("text"))
    totals = (
        dict(collect_tuples(df.groupBy("doc_id").agg(F.sum("length"))))
        for df in (token_counts, packed)
    )
    assert next(totals) == next(totals)


def test_line_dedup_drops_duplicate_with_short_first_line(spark):
    text = f"A short title\n{random_text(1, 45)}"
    docs = table(
        spark, [(id, text, None, None, len(text)) for id in (1, 2)], DOCS_SCHEMA
    )
    line_deduped = corpus_pipeline.delete_repeated_lines(spark, docs, "unused")
    assert collect_tuples(line_deduped, "doc_id", "text") == [(1, text)]


def test_empty_corpus(spark, tmp_path):
    table(spark, [], DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
