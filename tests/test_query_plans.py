"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from earmark.mining import queries as mining
from earmark.session import session_settings


@pytest.fixture
def plan_of(spark, sample_dir):
    def get_physical_plan(query) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            return (
                query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
            )

    return get_physical_plan


@pytest.mark.parametrize("query", [mining.emerging_issues, mining.complaint_keywords])
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))
