"""Test that each exact job matches its reference SQL in DuckDB on columns, types and rows."""

import pytest

from tests.support import (
    as_if_huge,
    assert_matches_sql,
    run_cases_in_parallel,
    sample_dir,
    settings,
)
from tillbook.catalog import JOBS, get_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Jobs that use a different query plan when a lookup table is large or a group is skewed.
SIZE_AWARE_JOBS = [
    "balance_continuity_breaks",
    "bi_star_model",
    "category_amount_outliers",
    "clean_and_insert_transactions",
    "constraint_audit",
    "customer_spend_ranking",
    "failed_payment_retries",
    "imputed_amount_log",
    "load_star_schema",
    "lookup_and_label_rows",
    "monthly_region_summary",
    "overdraft_ledger",
    "payment_failure_incidents",
    "quarantine_staging_rows",
    "refresh_monthly_summary",
    "running_balance",
    "stream_customer_balances",
    "stream_insert_ignore",
    "stream_pending_settlement",
    "stream_quality_monitor",
    "suspected_double_charges",
    "upsert_transactions",
]

# Jobs that parse or derive dates, times or numbers from strings.
CONVERTING_JOBS = [
    "date_parse_audit",
    "monthly_spend_growth",
    "monthly_statements",
    "payment_failure_incidents",
    "recurring_payments",
    "staging_outliers",
    "stream_hourly_failure_rate",
    "stream_pending_settlement",
    "stream_quality_monitor",
]


def compare_jobs_with_sql(request, spark, data_dir):
    def compare_job(name):
        assert_matches_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)

    return run_cases_in_parallel(request, compare_job)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark):
    return compare_jobs_with_sql(request, spark, sample_dir("sf0.001"))


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_books):
    return compare_jobs_with_sql(request, spark, odd_books)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_books):
    return compare_jobs_with_sql(request, spark, empty_books)


@pytest.fixture(scope="module")
def with_plans_for_large_data(request, spark, odd_books):
    with as_if_huge(spark):
        return compare_jobs_with_sql(request, spark, odd_books)


@pytest.fixture(scope="module")
def in_an_unusual_session(request, spark, odd_books):
    overrides = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, overrides):
        return compare_jobs_with_sql(request, spark, odd_books)


@pytest.mark.parametrize("name", CONVERTING_JOBS)
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    in_an_unusual_session, name
):
    in_an_unusual_session[name].result()
