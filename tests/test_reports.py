"""Tests for report parameters, side outputs, approximation error bounds and query plans."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from tests.books import make_customer, money, generate_edge_case_rows, transaction
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_output,
    get_final_plan,
    query,
    sample_dir,
    to_tuples,
    write_dataset,
    read_output_table,
)
from tillbook import quality, reports
from tillbook.catalog import JOBS
from tillbook.schemas import TRANSACTIONS


@pytest.fixture(params=["sample", "odd", "empty"])
def books(request):
    if request.param == "sample":
        return sample_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_books")


def test_overdraft_ledger_matches_hand_computed_values(spark, tmp_path):
    rows = [
        transaction("T1", 500),
        transaction("T2", "0.01"),
        transaction("T3", 900, status="Pending"),
        transaction("T4", 50, transaction_type="Deposit"),
        transaction("T5", 9_000_000, transaction_type="Credit", is_outlier=1),
        transaction("T6", 20, transaction_type="Transfer"),
    ]
    data_dir = write_dataset(
        tmp_path, bank_customers=[make_customer()], bank_transactions=rows
    )
    assert_same_rows(
        reports.overdraft_ledger(spark, data_dir).drop("customer_id"),
        [
            ("T1", "Success", False, money(500)),
            ("T2", "Failed", True, money(500)),
            ("T3", "Pending", False, money(500)),
            ("T4", "Success", False, money(550)),
            ("T6", "Success", False, money(530)),
        ],
    )


def test_growth_metrics_differ_after_missing_month(spark, tmp_path):
    rows = [
        transaction("T1", 100),
        transaction("T2", 150, transaction_date=date(2024, 3, 1)),
    ]
    data_dir = write_dataset(tmp_path, bank_transactions=rows)
    march_filter = "month = '2024-03'"
    assert (
        reports.monthly_spend_growth(spark, data_dir)
        .filter(march_filter)
        .first()
        .mom_growth_pct
        == 50
    )
    assert (
        reports.calendar_month_growth(spark, data_dir)
        .filter(march_filter)
        .first()
        .mom_growth
        is None
    )


@pytest.mark.parametrize(
    "feed", [reports.spreadsheet_dashboard_feeds, reports.bi_dashboard_feeds]
)
def test_slicers_filter_every_panel(spark, odd_books, tmp_path, feed):
    matching_rows = [
        row
        for row in generate_edge_case_rows(seed=7)["bank_transactions"]
        if row["transaction_date"] == date(2024, 2, 29) and row["city"] == "Sérovane"
    ]
    result = feed(spark, odd_books, month="2024-02", city="Sérovane")
    assert_matches_sql(
        result, feed, write_dataset(tmp_path, bank_transactions=matching_rows)
    )


def test_each_panel_is_written(spark, odd_books, out):
    feed_df = reports.spreadsheet_dashboard_feeds(spark, odd_books, out)
    spreadsheet_counts = Counter(row.panel for row in feed_df.collect())
    for panel, row_count in spreadsheet_counts.items():
        files = read_csv_output(spark, out, panel)
        assert {lines[0] for lines in files} == {
            "label,transaction_count,total_amount,failed_rate"
        }
        assert sum(len(lines) - 1 for lines in files) == row_count
    bi_counts = Counter(
        row.panel for row in reports.bi_dashboard_feeds(spark, odd_books, out).collect()
    )
    assert {
        panel: read_output_table(spark, out, panel).count() for panel in bi_counts
    } == bi_counts
    assert len(spreadsheet_counts) == len(bi_counts) == 5


def test_rerun_replaces_existing_views(spark, odd_books, empty_books, out):
    for data_dir in (empty_books, odd_books):
        reports.monthly_region_summary(spark, data_dir)
        reports.customer_spend_summary(spark, data_dir, out)
    assert_matches_sql(
        spark.table("v_monthly_summary"), reports.monthly_region_summary, odd_books
    )
    assert_matches_sql(
        spark.table("v_customer_spend"), reports.customer_spend_summary, odd_books
    )
    assert_matches_sql(
        read_output_table(spark, out, "highest_spenders"),
        reports.highest_spenders,
        odd_books,
    )


def test_calendar_is_written_without_gaps(spark, odd_books, out):
    reports.calendar_daily_spend(spark, odd_books, out)
    span = date(2024, 12, 1) - date(2023, 1, 7)
    assert read_output_table(spark, out, "calendar").count() == span.days + 1


def test_audit_writes_one_row_per_failed_check(spark, odd_books, out):
    report_df = quality.constraint_audit(spark, odd_books, out).select(
        "check_name", "bad_rows"
    )
    violations_df = read_output_table(spark, out, "offending_rows").dropDuplicates(
        ["arrival_id", "check_name"]
    )
    assert_same_rows(violations_df.groupBy("check_name").count(), report_df)


def test_quantile_estimates_are_within_rank_error_bound(spark, books):
    sql = """SELECT category, list(amount ORDER BY amount) FROM bank_transactions
                   WHERE amount IS NOT NULL GROUP BY ALL"""
    amounts = dict(to_tuples(query(books, sql)))
    rows = reports.approx_amount_quantiles(spark, books).collect()
    expected_counts = {category: len(values) for category, values in amounts.items()}
    assert {row.category: row.amount_count for row in rows} == expected_counts
    for category, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts[category], estimate) + 1
            max_rank = bisect_right(amounts[category], estimate)
            assert min_rank <= max_rank
            assert min_rank - 0.001 * n - 1 <= quantile * n <= max_rank + 0.001 * n + 1


def test_distinct_customer_estimates_are_within_five_percent(spark, books):
    sql = """SELECT grouping(month) = 1, grouping(city) = 1, month, city,
                          count(*), count(DISTINCT customer_id)
                   FROM (SELECT *, strftime(transaction_date, '%Y-%m') AS month
                         FROM bank_transactions)
                   GROUP BY CUBE (month, city) HAVING count(*) > 0"""
    exact = {row[:5]: row[5] for row in to_tuples(query(books, sql))}
    estimated = {
        row[:5]: row[5]
        for row in reports.approx_active_customers(spark, books).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def check_heavy_customers(spark, data_dir):
    counts = Counter(
        query(data_dir, "SELECT customer_id FROM bank_transactions")[0].to_pylist()
    )
    rows = reports.approx_heavy_customers(spark, data_dir).collect()
    error_bound = 0.001 * counts.total()
    heavy_hitters = {
        customer_id for customer_id, n in counts.items() if n > 2 * error_bound
    }
    assert {row.customer_id for row in rows} >= heavy_hitters
    for customer_id, estimate, total_rows in rows:
        assert (
            counts[customer_id] >= error_bound
            and abs(estimate - counts[customer_id]) <= error_bound
        )
        assert total_rows == counts.total()


def test_heavy_hitter_estimates_are_within_error_bound(spark, books):
    check_heavy_customers(spark, books)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    customer_ids = [f"C{i}" for i in range(60_000)] + ["heavy"] * 125 + ["light"] * 55
    rows = [
        {"customer_id": customer_id} for customer_id in sorted(customer_ids, key=hash)
    ]
    check_heavy_customers(spark, write_dataset(tmp_path, bank_transactions=rows))


def test_sample_covers_every_stratum_and_is_representative(spark, books, out):
    sql = """SELECT strftime(transaction_date, '%Y-%m'), category, payment_mode
                   FROM bank_transactions"""
    population = to_tuples(query(books, sql))
    sample = reports.sample_for_spreadsheet(spark, books, out).collect()
    assert len({row.transaction_id for row in sample}) == len(sample)

    stratum_sizes = Counter(row[:2] for row in population)
    sample_sizes = Counter((row.month, row.category) for row in sample)
    assert sample_sizes == {
        stratum: math.ceil(n / 100) for stratum, n in stratum_sizes.items()
    }
    assert all(
        row.weight == stratum_sizes[row[1:3]] / sample_sizes[row[1:3]] for row in sample
    )
    for mode, n in Counter(row[2] for row in population).items():
        weight = sum(row.weight for row in sample if row.payment_mode == mode)
        assert abs(weight - n) / len(population) <= 2 / math.sqrt(len(sample))

    files = read_csv_output(spark, out, "sample")
    assert {lines[0] for lines in files} == {
        ",".join([*TRANSACTIONS.columns, "month", "weight"])
    }
    assert sum(len(lines) - 1 for lines in files) == len(sample)


def test_trimmed_means_exclude_amounts_above_four_stddevs(spark, books):
    sql = """SELECT category, count(*) FROM bank_transactions
                   WHERE transaction_type = 'Debit' AND amount IS NOT NULL GROUP BY ALL"""
    rows = quality.trimmed_category_means(spark, books).collect()
    category_counts = {row.category: row.kept_count + row.removed_count for row in rows}
    assert category_counts == dict(to_tuples(query(books, sql)))
    for row in rows:
        assert float(row.max_kept) <= row.mean_amount + 4 * row.stddev_amount + 1e-6


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_books):
    plan = get_final_plan(reports.monthly_spend_by_category(spark, odd_books))
    assert "EqualTo(transaction_type,Debit)" in plan and "EqualTo(is_outlier,0)" in plan
    assert "customer_name" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "calendar_month_growth",
        "category_affinity",
        "category_medians",
        "kpi_measures",
        "outlier_impact",
        "status_share",
        "top_customers_per_branch",
        "top_spend_categories",
    ],
)
def test_totals_and_details_come_from_one_scan(spark, odd_books, name):
    scans = re.findall(
        r"FileScan .*transactions", get_final_plan(JOBS[name](spark, odd_books))
    )
    assert len(scans) == 1


def test_top_n_per_branch_applies_group_limit_before_shuffle(spark, odd_books):
    plan = get_final_plan(reports.top_customers_per_branch(spark, odd_books))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
