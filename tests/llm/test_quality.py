"""Tests for the quality filter cascade. The low-quality texts in this file are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from earmark.llm import quality, queries
from earmark.llm.quality import RULES, Rule, CascadeStep
from earmark.statements import load_statement
from tests.llm.corpus import (
    keeps_extra_columns,
    random_text,
    uses_python_udf,
    table,
    split_words,
)
from tests.support import assert_matches_sql, read_table, collect_tuples

STEPS_IN_RULE_ORDER = [CascadeStep(rule, 0, 0) for rule in RULES]
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\t", "b\n", "😀# ", "\xa0\r\n", "\x0b"]
    texts = ["".join(rng.choices(fragments[: 2 + n % 6], k=n)) for n in range(200)]
    texts.append(f"{random_text(1, 60_000)} {random_text(1, 20)}")
    result = quality.evaluate_documents(
        table(spark, list(enumerate(texts))), STEPS_IN_RULE_ORDER, METRIC_COLUMNS
    )
    assert collect_tuples(result.orderBy("doc_id"), *METRIC_COLUMNS) == [
        reference_metrics(text) for text in texts
    ]


def test_rejection_reasons_and_base_rule_thresholds(spark):
    repeated_text = f"{random_text(1, 15)} {random_text(1, 15)}"
    expected = {
        random_text(2, 19): "too_short",
        random_text(2, 20): None,
        f"{repeated_text} {random_text(3, 70)}": None,
        f"{repeated_text} {random_text(3, 69)}": "repeated_words",
        random_text(4, 50) + "\nmenu" * 5: "repeated_lines",
        " ".join(sorted(random_text(7, 15).split() * 3)): "stuttering",
        random_text(5, 50).replace(" ", " | "): "symbols",
        random_text(6, 50).upper(): "shouting",
        " ".join(map(str, range(1000, 1050))): "digits",
    }
    result = quality.evaluate_documents(
        table(spark, list(enumerate(expected))), STEPS_IN_RULE_ORDER
    )
    assert dict(collect_tuples(result, "text", "rejected_by")) == expected


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, None) for name in ("slow", "quick", "redundant", "idle")]
    outcomes = [([1, 1, 1, 0], 30), ([1, 0, 0, 0], 35), ([0, 0, 0, 0], 35)]
    steps = quality.order_rules(rules, [10, 1, 2, 0.5], outcomes)
    expected = [("quick", 0.3), ("slow", 0.5), ("idle", 0), ("redundant", 0)]
    assert [(step.rule.name, step.selectivity) for step in steps] == expected


def test_fit_cascade_orders_only_selective_rule_first(spark):
    docs = table(spark, [(id, random_text(id, 30).upper()) for id in range(200)])
    first, *others = quality.fit_cascade(docs, sample_rows=50)
    assert (first.rule.name, first.selectivity) == ("shouting", 1) and len(
        others
    ) == len(RULES) - 1


def test_cascade_short_circuits_after_rejection(spark):
    div_by_zero_rule = Rule("trap", lambda metric: F.lit(1) / metric("n_words") > 1)
    cascade = [STEPS_IN_RULE_ORDER[0], CascadeStep(div_by_zero_rule, 0, 0)]
    docs = table(spark, [(1, ""), (2, random_text(1, 30))])
    assert collect_tuples(quality.filter_documents(docs, cascade), "doc_id") == [(2,)]
    assert collect_tuples(quality.evaluate_documents(docs, cascade), "kept") == [
        (False,),
        (True,),
    ]


def test_handles_nulls_duplicates_and_blank_text(spark):
    valid_text = random_text(1, 40)
    rows = [
        (None, valid_text),
        (1, valid_text),
        (1, valid_text),
        (2, None),
        (3, ""),
        (4, " \n"),
    ]
    docs = table(spark, rows).selectExpr("*", "'old' AS kept")
    result = quality.evaluate_documents(docs)
    assert collect_tuples(result, "doc_id", "kept") == [
        (id, text == valid_text) for id, text in rows
    ]
    assert keeps_extra_columns(result) and not uses_python_udf(result)
    assert (
        quality.filter_documents(docs, STEPS_IN_RULE_ORDER[::-1]).collect()
        == docs.collect()[:3]
    )


def test_empty_table(spark):
    assert quality.evaluate_documents(table(spark, [])).collect() == []


def test_sample_documents(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(result, load_statement("quality_verdicts"), sample_dir)
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    predictions = collect_tuples(result.filter("NOT base_failed"), "doc_id", "kept")
    counts = Counter((labels[id], kept) for id, kept in predictions if id in labels)
    assert (
        counts[1, True] > 20 * counts[1, False] and counts[0, False] > counts[0, True]
    )
