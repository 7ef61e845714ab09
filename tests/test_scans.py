"""Tests that multi-stage jobs reuse input scans without changing their output tables."""

from contextlib import nullcontext

import pytest

from tests.books import (
    BRANCH_ROWS,
    make_customer,
    money,
    generate_edge_case_rows,
    make_raw_row,
    transaction,
)
from tests.support import (
    as_if_huge,
    assert_matches_sql,
    assert_same_rows,
    count_rows_read,
    settings,
    write_dataset,
    read_output_table,
)
from tillbook import cleaning, plans, quality
from tillbook.schemas import STAGING
from tillbook.session import BROADCAST_BYTES
from tillbook.sources.scratch import stored_bytes
from tillbook.sources.tables import read_table

ROWS = 2000
SPEND_REPORTS = [
    "monthly_spend_by_category",
    "monthly_spend_growth",
    "monthly_region_summary",
]

parametrize_sizes = pytest.mark.parametrize(
    "size", [nullcontext, as_if_huge], ids=["small", "huge"]
)


@pytest.mark.parametrize(
    ("names", "scans"), [(SPEND_REPORTS, 1), (["status_share", "running_balance"], 2)]
)
def test_reports_share_fact_table_scans(spark, tmp_path, out, names, scans):
    data_dir = write_dataset(
        tmp_path,
        bank_branches=BRANCH_ROWS,
        bank_customers=[make_customer()],
        bank_transactions=[transaction(f"T{i}") for i in range(ROWS)],
    )
    rows_read = count_rows_read(
        spark, lambda: plans.run_report_suite(spark, data_dir, out, names)
    )
    assert rows_read // ROWS == scans


@parametrize_sizes
def test_shared_spend_handles_nulls_and_duplicate_or_unknown_customers(
    spark, tmp_path, out, size
):
    facts = [
        transaction("T1", 1),
        transaction("T1", 1),
        transaction("T2", 20, customer_id="listed twice"),
        transaction("T3", 300, customer_id="without branch"),
        transaction("T4", 4000, customer_id="unknown"),
        transaction("T5", 50_000, customer_id=None),
        transaction("T6", None, category=None),
        transaction(None, 7, transaction_date=None),
    ]
    customers = [
        make_customer("listed twice", branch_code=code) for code in ("B1", "B2")
    ]
    customers += [
        make_customer(),
        make_customer(None),
        make_customer("without branch", branch_code=None),
    ]
    data_dir = write_dataset(
        tmp_path,
        bank_branches=BRANCH_ROWS,
        bank_customers=customers,
        bank_transactions=facts,
    )
    with size(spark):
        plans.run_report_suite(spark, data_dir, out, SPEND_REPORTS)
    category_df, growth_df, region_df = (
        read_output_table(spark, out, name) for name in SPEND_REPORTS
    )
    assert_same_rows(
        category_df,
        [
            (None, "Groceries", 1, money(7)),
            ("2024-01", None, 1, None),
            ("2024-01", "Groceries", 6, money(54_322)),
        ],
    )
    assert_same_rows(
        growth_df,
        [
            (None, money(7), None, None),
            ("2024-01", money(54_322), money(7), money("775928.57")),
        ],
    )
    assert_same_rows(
        region_df,
        [
            (None, "North", "Groceries", 1, money(7)),
            ("2024-01", "North", None, 1, None),
            ("2024-01", "North", "Groceries", 3, money(22)),
            ("2024-01", "South", "Groceries", 1, money(20)),
        ],
    )


@pytest.fixture(scope="module")
def long_export(tmp_path_factory) -> str:
    """Edge-case dataset with mostly clean staging rows. The padded and blank IDs are synthetic."""
    tables = generate_edge_case_rows(seed=7)
    tables["bank_transactions"] = [
        *tables["bank_transactions"],
        transaction("P1"),
        transaction("P2"),
    ]
    tables[STAGING.name] = [
        *tables[STAGING.name],
        *(make_raw_row(f"S{i}") for i in range(10 * ROWS)),
        *[make_raw_row("copied", city=None), make_raw_row("copied", city="")],
        *[make_raw_row("padded", amount="1"), make_raw_row("\tpadded ", amount="2")],
        *[
            make_raw_row("half bad", customer_name=None),
            make_raw_row("half bad", amount="3"),
        ],
        *[make_raw_row(" P1"), make_raw_row("P2"), make_raw_row("P2", amount="4")],
        *[make_raw_row(None), make_raw_row(None), make_raw_row(""), make_raw_row(" ")],
        make_raw_row("alone and bad", transaction_date="", city=""),
    ]
    return write_dataset(tmp_path_factory.mktemp("long"), **tables)


def with_large_export(spark, data_dir):
    """Set the broadcast threshold so that only tables smaller than the staging table qualify."""
    threshold = stored_bytes(read_table(spark, data_dir, STAGING)) - 1
    return settings(spark, {BROADCAST_BYTES.key: threshold})


def test_summary_pipeline_scans_for_duplicates_once(spark, long_export, out):
    with with_large_export(spark, long_export):
        rows_read = count_rows_read(
            spark, lambda: plans.raw_to_monthly_summary(spark, long_export, out)
        )
    for table, job in {
        "monthly_summary": plans.raw_to_monthly_summary,
        "quality_report": quality.staging_defect_rates,
        "cleaning_counts": cleaning.cleaning_summary,
        "quarantined_rows": plans.quarantine_staging_rows,
    }.items():
        assert_matches_sql(read_output_table(spark, out, table), job, long_export)
    assert rows_read // (10 * ROWS) <= 9


def test_insert_scans_for_duplicate_and_existing_ids_once(spark, long_export, out):
    job = plans.clean_and_insert_transactions
    results = []
    with with_large_export(spark, long_export):
        rows_read = count_rows_read(
            spark, lambda: results.append(job(spark, long_export, out))
        )
        assert job(spark, long_export, out).isEmpty()
    assert_matches_sql(results[0], job, long_export)
    quarantined_df = read_output_table(spark, out, "quarantined_rows")
    assert_matches_sql(quarantined_df, plans.quarantine_staging_rows, long_export)
    assert rows_read // (10 * ROWS) <= 8


@pytest.mark.parametrize(
    "job", [plans.raw_to_monthly_summary, plans.clean_and_insert_transactions]
)
def test_cleans_edge_case_and_empty_inputs_with_broadcast_disabled(
    spark, long_export, empty_books, job
):
    with settings(spark, {BROADCAST_BYTES.key: -1}):
        for data_dir in (long_export, empty_books):
            assert_matches_sql(job(spark, data_dir), job, data_dir)


@pytest.mark.parametrize("ids", [1, 20], ids=["one hot id", "every row twice"])
def test_skips_duplicate_prefilter_when_duplicates_are_common(
    spark, tmp_path, out, ids
):
    staging_rows = [make_raw_row(f"T{i % ids}", amount=str(i)) for i in range(20)] * 2
    data_dir = write_dataset(
        tmp_path,
        bank_branches=BRANCH_ROWS,
        bank_customers=[make_customer()],
        **{STAGING.name: staging_rows},
    )
    with with_large_export(spark, data_dir):
        result = plans.raw_to_monthly_summary(spark, data_dir, out)
    assert_matches_sql(result, plans.raw_to_monthly_summary, data_dir)
    assert "may_repeat" not in read_output_table(spark, out, "parsed_rows").columns
