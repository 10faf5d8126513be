"""Check the error bounds of sketches, sampling and similarity search against brute-force results."""

import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from earmark.mining import queries as mining
from earmark.mining import sketches
from earmark.monitoring import queries as monitoring
from earmark.monitoring.labels import spot_check_sample
from earmark.sources.dataset import Dataset
from tests.support import make_df, jaccard, read_table, record, collect_tuples, tokenize


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows_with_failure_flag(data_dir: str, flag: int) -> list[dict]:
    return [
        row
        for row in read_table(data_dir, "feedback")
        if row["processing_failed"] == flag
    ]


def issues_by_day(data_dir: str) -> dict[date, list[str]]:
    daily_issues = defaultdict(list)
    for row in rows_with_failure_flag(data_dir, 0):
        if issue := " ".join(tokenize(row["issue_summary"])):
            daily_issues[row["created_at"].date()].append(issue)
    return daily_issues


def test_distinct_issues(spark, folder):
    daily_issues = issues_by_day(folder)
    result = collect_tuples(mining.approx_distinct_issues(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(
        (day, len(daily_issues[day])) for day in daily_issues
    )
    for day, _, daily_estimate, weekly_estimate in result:
        weekly_issues = {
            issue
            for lag in range(7)
            for issue in daily_issues.get(day - timedelta(lag), [])
        }
        assert daily_estimate == pytest.approx(
            len(set(daily_issues[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_issues), rel=0.05, abs=2)


def test_daily_sketches_merge_over_date_range(spark, sample_dir):
    daily_sketches = sketches.build_daily_issue_sketches(
        Dataset(spark, sample_dir).feedback
    )
    daily_issues = issues_by_day(sample_dir)
    issues_2023 = {
        issue for day in daily_issues if day.year == 2023 for issue in daily_issues[day]
    }
    estimate = sketches.estimate_distinct_issues_between(
        daily_sketches, date(2023, 1, 1), date(2023, 12, 31)
    )
    assert estimate.first().issues == pytest.approx(len(issues_2023), rel=0.05)


def assert_frequent_issues(result, counts: Counter):
    rows, n = collect_tuples(result), counts.total()
    assert {row[0] for row in rows} >= {
        issue for issue in counts if counts[issue] * 500 >= n
    }
    for issue, estimate, total in rows:
        assert total == n and counts[issue] >= n / 1000 >= abs(estimate - counts[issue])


def test_frequent_issues(spark, folder):
    counts = Counter(
        issue for issues in issues_by_day(folder).values() for issue in issues
    )
    assert_frequent_issues(mining.approx_frequent_issues(spark, folder), counts)


def test_frequent_issues_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"hot": 20_000, "just in": 120, "just out": 59})
    counts.update(f"rare {n}" for n in range(60_000 - counts.total()))
    rows = [
        record(id, issue_summary=issue) for id, issue in enumerate(counts.elements())
    ]
    assert_frequent_issues(
        sketches.estimate_frequent_issues(make_df(spark, rows)), counts
    )


def test_spot_checks_sample_each_stratum_uniformly(spark, folder):
    rows_by_id = {row["id"]: row for row in rows_with_failure_flag(folder, 0)}
    strata = defaultdict(list)
    for row in rows_by_id.values():
        strata[row["category"], row["urgency"]].append(row["id"])
    sample = collect_tuples(monitoring.spot_check_sample(spark, folder))
    assert len(set(sample)) == len(sample)
    quotas = {stratum: min(len(ids), 25) for stratum, ids in strata.items()}
    assert Counter(row[1:3] for row in sample) == quotas
    for id, category, urgency, text, size in sample:
        ids = strata[category, urgency]
        assert id in ids and size == len(ids) and text == rows_by_id[id]["text"]
    below_median = [
        row[0] < statistics.median(strata[row[1:3]]) for row in sample if row[4] >= 100
    ]
    assert len(below_median) < 250 or 0.35 <= statistics.mean(below_median) <= 0.65


def test_spot_checks_depend_on_seed_not_row_order(spark):
    def sample_ids(ids, seed):
        return set(
            collect_tuples(
                spot_check_sample(make_df(spark, [*map(record, ids)]), 5, seed), "id"
            )
        )

    assert (
        sample_ids(range(200), 1)
        == sample_ids(reversed(range(200)), 1)
        != sample_ids(range(200), 2)
    )


def is_similar(a: set, b: set) -> bool:
    overlap = len(a & b)
    return overlap > 0 and overlap * 10 >= (len(a) + len(b) - overlap) * 7


def test_similarity_search_precision_and_recall(spark, folder):
    labelled = {
        r["id"]: r | {"words": set(tokenize(r["text"]))}
        for r in rows_with_failure_flag(folder, 0)
    }
    failed = {
        row["id"]: set(tokenize(row["text"]))
        for row in rows_with_failure_flag(folder, 1)
    }
    result = collect_tuples(mining.similar_labelled_feedback(spark, folder))
    assert sorted(row[0] for row in result) == sorted(failed)
    true_positives = false_negatives = 0
    for id, match_id, similarity, *labels in result:
        if match := labelled.get(match_id):
            assert similarity == float(jaccard(failed[id], match["words"])) >= 0.7
            assert labels == [match["category"], match["urgency"]]
            true_positives += 1
        else:
            assert [match_id, similarity, *labels] == [None] * 4
            false_negatives += any(
                is_similar(failed[id], row["words"]) for row in labelled.values()
            )
    assert false_negatives * 10 <= true_positives + false_negatives
