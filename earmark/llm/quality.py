"""Document quality rules, evaluated as a short-circuit cascade.

A document is rejected by the first rule it fails, and later rules are skipped. The rule order is
fitted on a sample: each rule is timed, then rules are picked greedily by how many of the
remaining documents they reject per second. The order affects only performance, never which
documents are kept. Evaluation needs no shuffle and runs no Python on the executors.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.documents import (
    WORD_PATTERN,
    let,
    text_or_empty,
    total,
    unpack_rows,
    split_words,
)
from earmark.operators.rows import with_column_once
from earmark.sources.scratch import Scratch

REPEAT_WINDOW = 8
SAMPLE_ROWS = 1_000

# Timing differences below this threshold are noise.
_MIN_SECONDS = 0.005


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _count_repeated_words(text: Column) -> Column:
    """Count words in repeated windows, pruning with cheap hashes before comparing exactly."""

    def find_repeat_starts(words: Column) -> Column:
        def build_window(start: Column) -> Column:
            window = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
            return F.struct(window.alias("window"), start.alias("start"))

        hashed = F.transform(_window_hashes(words), lambda h, i: F.shiftleft(h, 31) + i)
        candidates = _entries_with_duplicate_keys(
            hashed, lambda entry: F.shiftright(entry, 31)
        )
        windows = F.transform(
            candidates, lambda entry: build_window(entry.bitwiseAND(2**31 - 1))
        )
        return F.sort_array(
            _entries_with_duplicate_keys(windows, lambda entry: entry["window"])[
                "start"
            ]
        )

    return let(let(split_words(text), find_repeat_starts), _count_covered_words)


def _window_hashes(words: Column) -> Column:
    def extend_hashes(step: int, prev_hashes: Column) -> Column:
        count = F.greatest(F.size(prev_hashes) - step, F.lit(0))
        left = F.slice(prev_hashes, 1, count)
        right = F.slice(prev_hashes, step + 1, count)
        return F.zip_with(left, right, lambda a, b: F.shiftleft(a, step).bitwiseXOR(b))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    width = 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes = let(hashes, partial(extend_hashes, step))
        width = width + step
    return hashes


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicate ``key``, which must be their leading sort key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping(start: Column, i: Column) -> Column:
        return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))

    return total(F.transform(starts, count_non_overlapping))


def _make_pattern_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern))


METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": _make_pattern_counter(WORD_PATTERN),
    "word_chars": lambda text: F.length(text) - _make_pattern_counter(r"\s")(text),
    "n_symbols": _make_pattern_counter(r"[#*$%&|<>]"),
    # Lines that contain a word and duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by a repeated 8-gram, including its first occurrence.
    "n_repeat_words": _count_repeated_words,
    # Words immediately followed by the same word.
    "n_stutters": lambda text: _make_pattern_counter(r"\s(\S++)(?=\s++\1(?!\S))")(
        F.concat(F.lit(" "), text)
    ),
    "n_lines": lambda text: F.size(F.split(text, "\n")),
    "n_code_points": F.length,
    "n_capitals": _make_pattern_counter(r"\p{Lu}"),
    "n_digits": _make_pattern_counter(r"[0-9]"),
}

MetricLookup = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """A quality rule. Its failure predicate, ``breaks``, takes a lookup of ``METRICS`` by name."""

    name: str
    breaks: Callable[[MetricLookup], Column]


def max_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> Rule:
    """Build a rule that fails when ``numerator`` exceeds ``max_percent`` of ``denominator``."""
    return Rule(
        name, lambda metric: 100 * metric(numerator) > max_percent * metric(denominator)
    )


BASE_RULES = (
    Rule("too_short", lambda metric: metric("n_words") < 20),
    max_ratio_rule("repeated_words", "n_repeat_words", "n_words", 30),
)
RULES = (
    *BASE_RULES,
    max_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
    max_ratio_rule("stuttering", "n_stutters", "n_words", 40),
    max_ratio_rule("symbols", "n_symbols", "n_code_points", 4),
    max_ratio_rule("shouting", "n_capitals", "n_code_points", 30),
    max_ratio_rule("digits", "n_digits", "n_code_points", 40),
)


@dataclass(frozen=True)
class CascadeStep:
    """A cascade rule with its runtime on the sample and the fraction of its input it rejects."""

    rule: Rule
    seconds: float
    selectivity: float


def fit_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[CascadeStep]:
    """Order ``rules`` by rejections per second on about ``sample_rows`` random documents."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    predicates = [rule.breaks(_make_metric_lookup(F.col("text"))) for rule in rules]
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.stage(
            docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)
        )
        # One row per combination of failed rules. This also serves as a warm-up before timing.
        outcomes = sample.groupBy(F.array(*predicates)).count().collect()
        scan_seconds = _time_expression(sample, F.octet_length("text"))
        seconds = [
            max(_time_expression(sample, predicate) - scan_seconds, _MIN_SECONDS)
            for predicate in predicates
        ]
    return order_rules(rules, seconds, outcomes)


def order_rules(
    rules: Sequence[Rule],
    seconds: Sequence[float],
    outcomes: Sequence[tuple[Sequence[bool], int]],
) -> list[CascadeStep]:
    """Order rules greedily, given the document count for each combination of failed rules.

    Documents rejected by an earlier rule do not count for later ones. Ties go to the faster rule.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        n_rejected = {
            i: sum(count for failed, count in outcomes if failed[i]) for i in remaining
        }
        best = max(remaining, key=lambda i: (n_rejected[i] / seconds[i], -seconds[i]))
        n_docs = sum(count for _, count in outcomes)
        steps.append(
            CascadeStep(rules[best], seconds[best], n_rejected[best] / max(n_docs, 1))
        )
        outcomes = [(failed, count) for failed, count in outcomes if not failed[best]]
        remaining.remove(best)
    return steps


def evaluate_documents(
    docs: DataFrame,
    cascade: Sequence[CascadeStep] | None = None,
    report: Sequence[str] = (),
) -> DataFrame:
    """Add the columns ``rejected_by`` (the first failed rule, or null) and ``kept``.

    The ``METRICS`` named in ``report`` are also added, so they are computed for every row. By
    default the cascade is fitted on ``docs``. Fitting depends on timings, so ``rejected_by`` may
    vary between runs for a text that fails several rules.

    Rows are evaluated independently, so ids, ties and duplicate rows have no effect. A null text
    is treated as empty and therefore too short. Texts are not truncated. Result columns overwrite
    existing columns of the same name, and empty input produces empty output.
    """
    cascade = fit_cascade(docs) if cascade is None else cascade
    compute_metric = _make_metric_lookup(text_or_empty("row.text"))
    report_metrics = F.struct(*(compute_metric(name).alias(name) for name in report))
    rows = with_column_once(
        docs.select(F.struct("*").alias("row")), "known", report_metrics
    )
    precomputed = {name: F.col("known")[name] for name in report}

    def get_metric(name: str) -> Column:
        return precomputed[name] if name in precomputed else compute_metric(name)

    checks = [F.when(step.rule.breaks(get_metric), step.rule.name) for step in cascade]
    rows = with_column_once(
        rows, "rule", F.coalesce(*checks, F.lit(None).cast("string"))
    )
    return unpack_rows(
        rows, **precomputed, rejected_by=F.col("rule"), kept=F.col("rule").isNull()
    )


def filter_documents(
    docs: DataFrame, cascade: Sequence[CascadeStep] | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_documents`, with columns unchanged."""
    cascade = fit_cascade(docs) if cascade is None else cascade
    get_metric = _make_metric_lookup(text_or_empty())
    checks = [F.when(step.rule.breaks(get_metric), False) for step in cascade]
    return docs.filter(F.coalesce(*checks, F.lit(True)))


def _make_metric_lookup(text: Column) -> MetricLookup:
    return lambda name: METRICS[name](text).cast("long")


def _time_expression(sample: DataFrame, expr: Column) -> float:
    start_time = time.perf_counter()
    sample.select(expr.alias("value")).write.save(format="noop", mode="append")
    return time.perf_counter() - start_time
