"""Streaming jobs match batch results for any micro-batch split and after a mid-batch failure."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from tests.books import make_arrival, make_customer, money, generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query,
    write_dataset,
    write_rows,
    read_output_table,
)
from tillbook import streaming
from tillbook.catalog import JOBS
from tillbook.schemas import ARRIVALS, CSV_LINES, CUSTOMERS, STAGING, TRANSACTIONS
from tillbook.sources.outputs import OutputFolder

# Per job: its source table, and the write in the second micro-batch at which a crash is injected.
STREAMS = {
    "stream_csv_ingest": (CSV_LINES, "file_counts", "lines_1"),
    "stream_clean_staging": (STAGING, "undated_rows", "raw_rows_1"),
    "stream_insert_ignore": (ARRIVALS, "bank_transactions", "inserts_1"),
    "stream_quality_monitor": (ARRIVALS, "daily_quality", "quality_1"),
    "stream_hourly_failure_rate": (ARRIVALS, "hourly_failure_rates", "events_1"),
    "stream_outlier_alerts": (ARRIVALS, "outlier_alerts", "alerts_1"),
    "stream_monthly_spend": (ARRIVALS, "monthly_spend", "spend_1"),
    "stream_customer_balances": (ARRIVALS, "customer_balances", "balances_1"),
    "stream_pending_settlement": (ARRIVALS, "pending_payments", "payments_1"),
}

# Side output tables, each with a SQL query for its expected row count.
SIDE_TABLES = {
    "stream_insert_ignore": (
        "quarantined_arrivals",
        """SELECT count(*) FROM incoming_transactions
           WHERE transaction_id || customer_name || account_type || transaction_date IS NULL
              OR (customer_id IN (SELECT customer_id FROM bank_customers)) IS NOT TRUE""",
    ),
    "stream_hourly_failure_rate": (
        "late_arrivals",
        """SELECT count(transaction_id) FROM incoming_transactions
           WHERE received_at > transaction_date + transaction_time::TIME + INTERVAL 1 DAY""",
    ),
}


def test_every_stream_is_covered():
    assert STREAMS.keys() == set(streaming.__all__)


@pytest.mark.parametrize("name", ["stream_insert_ignore", "stream_outlier_alerts"])
def test_keeps_earliest_arrival_when_files_are_out_of_order(
    spark, empty_books, tmp_path, name
):
    write_rows(tmp_path / f"{CUSTOMERS.name}.parquet", CUSTOMERS, [make_customer()])
    for mtime, row in enumerate(
        [make_arrival(9, "T1", 3_000_000), make_arrival(1, "T1", 2_000_000)], start=1
    ):
        path = tmp_path / f"{ARRIVALS.name}.parquet" / f"{mtime}.parquet"
        write_rows(path, ARRIVALS, [row])
        os.utime(path, (mtime, mtime))
    for files_per_batch in (1, 2):
        out = str(tmp_path / f"by_{files_per_batch}")
        result_df = JOBS[name](
            spark, [tmp_path, empty_books], out, files_per_batch=files_per_batch
        )
        for df in (result_df, spark.read.parquet(f"{out}/{STREAMS[name][1]}")):
            assert_same_rows(df.select("arrival_id", "amount"), [(1, money(2_000_000))])


# Per job: its full history table and its large output table, if any.
HISTORY_TABLES = {
    "stream_insert_ignore": ("id_claims", "bank_transactions"),
    "stream_monthly_spend": ("spend_versions", None),
    "stream_customer_balances": ("balance_versions", "customer_balances"),
    "stream_pending_settlement": ("status_history", "pending_payments"),
}


@contextmanager
def unreadable(paths):
    """Temporarily overwrite the files with zeros, preserving their sizes and timestamps."""

    def overwrite_file(path, content):
        timestamps = path.stat().st_atime_ns, path.stat().st_mtime_ns
        path.write_bytes(content)
        os.utime(path, ns=timestamps)

    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        overwrite_file(path, bytes(len(content)))
    yield
    for path, content in original_contents.items():
        overwrite_file(path, content)


def test_replaying_uncommitted_batch_is_idempotent(spark, odd_books, out):
    for job, query_name in [
        (streaming.stream_outlier_alerts, "alerts"),
        (streaming.stream_monthly_spend, "spend"),
    ]:
        job(spark, odd_books, out)
        for commit_file in os.scandir(f"{out}/_progress/{query_name}/commits"):
            os.remove(commit_file)
        assert_matches_sql(job(spark, odd_books, out), job, odd_books)


def test_balances_reflect_fact_table_changes_between_runs(spark, tmp_path, out):
    job = streaming.stream_customer_balances
    data_dir = write_dataset(tmp_path, **generate_edge_case_rows(seed=1))
    job(spark, data_dir, out)
    updated_rows = generate_edge_case_rows(seed=2)[TRANSACTIONS.name]
    write_rows(tmp_path / f"{TRANSACTIONS.name}.parquet", TRANSACTIONS, updated_rows)
    assert_matches_sql(job(spark, data_dir, out), job, data_dir)


def test_csv_files_are_ingested_exactly_once_regardless_of_mtime(spark, tmp_path, out):
    # The file contents are synthetic test data.
    (tmp_path / "branches_1.csv").write_bytes(
        b"header\r\nB1,Gate,Sol,North\r\n\r\nB2,Gate\r\n"
    )
    streaming.stream_csv_ingest(spark, str(tmp_path), out)
    (tmp_path / "raw_1.csv").write_bytes(b"header\n" + b"," * 12)
    os.utime(tmp_path / "raw_1.csv", (1, 1))
    result_df = streaming.stream_csv_ingest(spark, str(tmp_path), out)
    assert_same_rows(
        result_df.drop("file_name"), [("branches", 1, 1, 1), ("staging", 1, 0, 0)]
    )
    malformed_df = read_output_table(spark, out, "malformed_lines").select(
        "line_no", "reason"
    )
    assert_same_rows(malformed_df, [(4, "wrong_field_count")])


def test_job_with_trigger_interval_runs_until_stopped(
    spark, empty_books, tmp_path, out
):
    data_dirs = [tmp_path, empty_books]
    alerts_table = OutputFolder(spark, out).table(
        "outlier_alerts", "transaction_id string"
    )
    source_dir = tmp_path / f"{ARRIVALS.name}.parquet"
    source_dir.mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_outlier_alerts, spark, data_dirs, out, interval="1 second"
        )
        try:
            for number in (1, 2):
                write_rows(
                    tmp_path / "part",
                    ARRIVALS,
                    [make_arrival(number, f"T{number}", 2_000_000)],
                )
                (tmp_path / "part").rename(source_dir / f"{number}.parquet")
                deadline = time.monotonic() + 120
                while alerts_table.read().count() < number:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for active_query in spark.streams.active:
                active_query.processAllAvailable()
                active_query.stop()
    assert_same_rows(future.result().select("transaction_id"), [("T1",), ("T2",)])


def test_empty_source_directory_returns_empty_table(spark, tmp_path):
    (tmp_path / f"{ARRIVALS.name}.parquet").mkdir()
    assert streaming.stream_monthly_spend(spark, str(tmp_path)).collect() == []
