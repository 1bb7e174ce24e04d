"""Every job with an exact SQL equivalent returns the same rows as its reference query."""

import pytest

from tests.comparing import (
    JOBS,
    SQL_STATEMENTS,
    assert_same_rows,
    assert_scalable_plan,
    run_sql,
)

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_sample_data(spark, sample, name):
    _assert_job_matches_sql(spark, name, sample)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_edge_cases(spark, odd_source, name):
    _assert_job_matches_sql(spark, name, odd_source)


def _assert_job_matches_sql(spark, job_name, source):
    expected = run_sql(SQL_STATEMENTS[job_name], source)
    assert expected.num_rows > 0
    result_df = JOBS[job_name](spark, source)
    assert_same_rows(result_df, expected)
    assert_scalable_plan(result_df)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_source, name):
    assert JOBS[name](spark, empty_source).collect() == []
