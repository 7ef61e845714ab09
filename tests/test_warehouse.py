"""Crash recovery and idempotency tests for the warehouse maintenance and publishing jobs."""

from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.books import make_arrival, make_customer, money, transaction
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    stop_at_write,
    write_dataset,
    read_output_table,
)
from tillbook import plans, reports
from tillbook.schemas import TRANSACTIONS
from tillbook.sources.outputs import OutputFolder, OutputTable
from tillbook.sources.tables import InputChangedError, read_table


def make_arrival_on_day(day, arrival_id, transaction_id, amount, month):
    row = make_arrival(
        arrival_id, transaction_id, amount, transaction_date=date(2024, month, 9)
    )
    return row | {"received_at": datetime(2025, 1, day, 23, 59, 59)}


def write_weekly_dataset(data_dir, *extra_arrivals):
    """Write a dataset with arrivals in two weeks: Sunday, January 5, then January 6 and 12."""
    arrivals = [
        make_arrival_on_day(5, 1, "T2", 20, 3),
        make_arrival_on_day(5, 2, "N", 4, 3),
    ]
    arrivals += [
        make_arrival_on_day(12, 3, "N", None, 3),
        make_arrival_on_day(6, 4, "N", 5, 1),
    ]
    fact_rows = [
        transaction(f"T{n}", n, transaction_date=date(2024, n, 1)) for n in (1, 2)
    ]
    return write_dataset(
        data_dir,
        bank_customers=[make_customer()],
        bank_transactions=fact_rows,
        incoming_transactions=[*arrivals, *extra_arrivals],
    )


EXPECTED_JOURNAL = [
    (date(2024, 12, 30), "2024-02", 0, 0, 0, 1, 0, None),
    (date(2024, 12, 30), "2024-03", 1, 0, 1, 0, 2, money(24)),
    (date(2025, 1, 6), "2024-03", 0, 1, 0, 0, 2, money(20)),
]


@pytest.mark.parametrize("table", [TRANSACTIONS.name, "delivery_journal"])
def test_weekly_upserts_match_expected_journal_after_crash(spark, tmp_path, out, table):
    data_dir = write_weekly_dataset(tmp_path)
    first_week_df = plans.maintain_live_fact_table(
        spark, data_dir, out, before="2025-01-06"
    )
    assert_same_rows(first_week_df, EXPECTED_JOURNAL[:2])
    january_files = {
        file for file in list_data_files(out) if file.parent.name == "month=2024-01-01"
    }
    with stop_at_write(table):
        plans.maintain_live_fact_table(spark, data_dir, out)
    assert read_table(spark, out, TRANSACTIONS).count() == 3

    for _ in range(2):
        assert_same_rows(
            plans.maintain_live_fact_table(spark, data_dir, out), EXPECTED_JOURNAL
        )
    assert january_files and january_files <= list_data_files(out)
    assert (
        plans.find_transactions(spark, out, transaction_id="N").first().amount is None
    )


def write_dataset_with_corrections(data_dir):
    """Write 200 rows in one month, plus four weekly corrections that each update a different row."""
    fact_rows = [
        transaction(f"T{n}", 1, transaction_date=date(2024, 1, 1)) for n in range(200)
    ]
    return write_dataset(
        data_dir,
        bank_customers=[make_customer()],
        bank_transactions=fact_rows,
        incoming_transactions=[
            make_arrival_on_day(1 + 7 * n, n, f"T{n}", 2, 1) for n in range(4)
        ],
    )


def test_weekly_corrections_rewrite_unchanged_partition_rows_only_once(
    spark, tmp_path, out
):
    data_dir = write_dataset_with_corrections(tmp_path)
    journal_df = plans.maintain_live_fact_table(spark, data_dir, out)
    assert_matches_sql(journal_df, plans.maintain_live_fact_table, data_dir)
    current_files = list_data_files(f"{out}/{TRANSACTIONS.name}")
    superseded_files = list_data_files(f"{out}/_superseded/{TRANSACTIONS.name}")
    assert sum(pq.read_metadata(file).num_rows for file in current_files) == 200
    assert (
        sum(pq.read_metadata(file).num_rows for file in superseded_files)
        == 200 + 3 + 2 + 1
    )


def test_crash_before_archiving_superseded_files_causes_no_duplicates(
    spark, tmp_path, out
):
    data_dir = write_dataset_with_corrections(tmp_path)
    with patch.object(
        OutputTable, "_retire", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        plans.maintain_live_fact_table(spark, data_dir, out)
    totals_df = read_table(spark, out, TRANSACTIONS).selectExpr(
        "count(*)", "sum(amount)"
    )
    assert_same_rows(totals_df, [(200, money(201))])

    journal_df = plans.maintain_live_fact_table(spark, data_dir, out)
    assert_matches_sql(journal_df, plans.maintain_live_fact_table, data_dir)
    assert spark.read.parquet(f"{out}/{TRANSACTIONS.name}").count() == 200
    plans.store_transactions_by_month(spark, out, out)
    fact_table = OutputFolder(spark, out).table(TRANSACTIONS.name, TRANSACTIONS.schema)
    assert fact_table.read_tag(fact_table.history()[1].tag).count() == 200


def test_late_arrival_for_processed_week_raises_error(spark, tmp_path, out):
    plans.maintain_live_fact_table(spark, write_weekly_dataset(tmp_path), out)
    data_dir = write_weekly_dataset(tmp_path, make_arrival_on_day(1, 9, "L", 1, 1))
    with pytest.raises(InputChangedError, match="2024-12-30"):
        plans.maintain_live_fact_table(spark, data_dir, out)


def test_end_to_end_pipeline_resumes_and_totals_match_reports(spark, odd_books, out):
    with stop_at_write("staging_posted"):
        plans.deliveries_to_reports(spark, odd_books, out)
    plans.deliveries_to_reports(spark, odd_books, out)
    files_before_rerun = list_data_files(out)
    totals_df = plans.deliveries_to_reports(spark, odd_books, out)
    assert list_data_files(out) == files_before_rerun
    assert_matches_sql(totals_df, plans.deliveries_to_reports, odd_books)
    assert_same_rows(
        totals_df.filter("spend_count > 0").groupBy("month").sum("total_spend"),
        read_output_table(spark, out, "monthly_spend_growth").select(
            "month", "total_spend"
        ),
    )


def test_published_views_are_readable_from_another_session(spark, odd_books, out):
    for _ in range(2):
        result_df = plans.publish_reporting_database(
            spark, odd_books, out, database="handed_over"
        )
        assert_matches_sql(result_df, plans.publish_reporting_database, odd_books)
    reader_session = spark.newSession()
    data_dirs = [out, odd_books]
    assert (
        reader_session.table("handed_over.transactions").columns == TRANSACTIONS.columns
    )
    for view, job in (
        ("v_monthly_summary", reports.monthly_region_summary),
        ("v_customer_spend", reports.customer_spend_summary),
    ):
        published_df = reader_session.table(f"handed_over.{view}")
        expected_df = job(spark, data_dirs)
        assert published_df.dtypes == expected_df.dtypes
        assert_same_rows(published_df, expected_df)


def test_publishing_does_not_drop_managed_table(spark, empty_books, out):
    spark.sql("CREATE DATABASE taken")
    spark.range(1).write.saveAsTable("taken.customers")
    with pytest.raises(ValueError, match="taken.customers"):
        plans.publish_tables(spark, empty_books, out, database="taken")
    assert spark.table("taken.customers").count() == 1
