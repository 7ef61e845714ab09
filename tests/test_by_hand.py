"""Tests that compare reports on small synthetic inputs with hand-computed results."""

from datetime import date, datetime

import pytest

from tests.books import make_customer, money, make_raw_row, transaction
from tests.support import assert_same_rows, write_dataset
from tillbook import plans, quality, reports


@pytest.fixture
def posted(spark, tmp_path):
    def run_job(job, *rows, **options):
        data_dir = write_dataset(
            tmp_path, bank_transactions=rows, bank_customers=[make_customer()]
        )
        return job(spark, data_dir, **options)

    return run_job


@pytest.fixture
def staged(spark, tmp_path):
    def run_job(job, column, values):
        rows = [make_raw_row("R", **{column: value}) for value in values]
        return job(spark, write_dataset(tmp_path, raw_transactions_staging=rows))

    return run_job


def make_time_fields(time, day=15, month=1):
    return {"transaction_date": date(2024, month, day), "transaction_time": time}


def test_running_balance_with_ties_and_nulls(posted):
    result = posted(
        reports.running_balance,
        transaction("no amount yet", None, **make_time_fields("23:00:00", 14)),
        transaction("no time", 1, **make_time_fields(None)),
        transaction(
            "no time either", 2, transaction_type=None, **make_time_fields(None)
        ),
        transaction(
            "tie", 50, transaction_type="Deposit", **make_time_fields("00:00:00")
        ),
        transaction(
            "other tie", 7, transaction_type="Transfer", **make_time_fields("00:00:00")
        ),
        transaction("failed", 9, status="Failed"),
        transaction("flagged", 9, is_outlier=1),
        transaction("adds nothing", None),
    )
    expected = {
        "no amount yet": None,
        "no time": -3,
        "no time either": -3,
        "adds nothing": 40,
    }
    expected |= {"tie": 40, "other tie": 40}
    actual = dict(result.select("transaction_id", "running_balance").collect())
    assert actual == {
        transaction_id: money(balance) for transaction_id, balance in expected.items()
    }


def test_net_change_with_two_names_for_one_id_and_an_all_null_sum(posted):
    result = posted(
        reports.top_customers_by_net_change,
        transaction("T1", 100, transaction_type="Credit"),
        transaction("T2", 30),
        transaction("T3", 20, transaction_type="Transfer"),
        transaction("T4", 50, transaction_type="Deposit", customer_name="A. Rao"),
        transaction("T5", None, customer_id="C0"),
    )
    assert list(map(tuple, result.collect())) == [
        ("C1", "A. Rao", 1, money(50), money(0), money(50)),
        ("C1", "Asha Rao", 3, money(100), money(30), money(50)),
        ("C0", "Asha Rao", 1, money(0), None, None),
    ]


@pytest.mark.parametrize("top", [1, 10])
def test_spender_ranks_are_dense_with_nulls_last(posted, top):
    totals = {"b": 9, "B": 9, "c": 5, "a": None, "d": None}
    rows = (
        transaction(customer_id, total, customer_id=customer_id)
        for customer_id, total in totals.items()
    )
    ranks_df = posted(reports.top_spender_ranks, *rows, top=top).select(
        "customer_id", "spend_rank"
    )
    assert_same_rows(ranks_df, [("B", 1), ("b", 1), ("c", 2), ("a", 3), ("d", 3)][:top])


def test_statement_carries_balance_forward_through_inactive_month(posted):
    result = posted(
        reports.monthly_statements,
        transaction("T1", 200, transaction_type="Credit"),
        transaction("T2", 50),
        transaction(
            "T3", 2000, transaction_type="Transfer", **make_time_fields(None, month=3)
        ),
        transaction("T4", None, **make_time_fields(None, month=3)),
        transaction("T5", 1, status="Pending", **make_time_fields(None, month=5)),
    )
    expected = [
        ("2024-01", 2, 1000, 200, 50, 1150),
        ("2024-02", 0, 1150, 0, 0, 1150),
        ("2024-03", 2, 1150, 0, 2000, -850),
    ]
    assert_same_rows(
        result, [("C1", *row[:2], *map(money, row[2:])) for row in expected]
    )


def test_retry_window_is_one_hour_inclusive(posted):
    result = posted(
        reports.failed_payment_retries,
        transaction("F1", status="Failed", **make_time_fields("23:30:00")),
        transaction("F2", status="Failed", **make_time_fields("23:29:59")),
        transaction("F3", status="Failed", **make_time_fields("00:30:00", 16)),
        transaction("F4", status="Failed", **make_time_fields("00:30:01", 16)),
        transaction("S2", **make_time_fields("00:30:00", 16)),
        transaction("S1", **make_time_fields("00:30:00", 16)),
        transaction("S0", 99, **make_time_fields("23:45:00")),
    )
    assert_same_rows(
        result.select("transaction_id", "retry_id", "seconds_to_retry"),
        [("F1", "S1", 3600), ("F2", None, None), ("F3", "S1", 0), ("F4", None, None)],
    )


def test_double_charge_window_is_one_minute_inclusive(posted):
    result = posted(
        quality.suspected_double_charges,
        transaction("T1", **make_time_fields("23:59:30")),
        transaction("T2", **make_time_fields("00:00:30", 16)),
        transaction("T3", **make_time_fields("00:01:31", 16)),
        transaction("T4", **make_time_fields("00:01:31", 16)),
        transaction("T5", payment_mode="Card", **make_time_fields("00:01:32", 16)),
    )
    actual_df = result.select("transaction_id", "previous_id", "seconds_apart")
    assert_same_rows(actual_df, [("T2", "T1", 60), ("T4", "T3", 0)])


def test_only_nulls_empty_strings_and_spaces_count_as_missing(staged):
    result = staged(
        quality.missing_value_profile, "category", [None, "", "  ", "\t", "n/a"]
    )
    assert_same_rows(result, [(3, 0, 0, 5)])
    assert_same_rows(
        staged(quality.missing_value_profile, "amount", []), [(None, None, None, 0)]
    )


def test_duplicate_groups_treat_empty_as_null_and_are_case_sensitive(staged):
    statuses = [None, "", "ok", "ok", "OK", "z", "z", "z"]
    result = staged(quality.top_duplicate_groups, "status", statuses).collect()
    assert [(row.status, row.copies) for row in result] == [
        ("z", 3),
        (None, 2),
        ("ok", 2),
    ]


def test_counts_date_formats_by_pattern_only(staged):
    raw_dates = ["2024-13-45", "2024-01-01", "31/02/2024", "01-02-2024", "01-xYz-2024"]
    raw_dates += [" 2024-01-01", "2024-01-01\n", "1/2/2024", None]
    result = staged(quality.date_format_profile, "transaction_date", raw_dates)
    assert_same_rows(result, [(2, 1, 1, 1, 9)])


def test_detects_text_formatted_amounts_and_outliers(staged):
    amounts = [
        "₹",
        ",",
        "1000000.004",
        "1000000.005",
        *[" ₹20,00,000"] * 2,
        "1e9",
        "9" * 11,
        None,
    ]
    formatted_df = staged(quality.text_formatted_amounts, "amount", amounts).select(
        "amount"
    )
    assert_same_rows(formatted_df, [("₹",), (",",), *[(" ₹20,00,000",)] * 2])
    outliers_df = staged(quality.staging_outliers, "amount", amounts).select(
        "parsed_amount"
    )
    assert_same_rows(outliers_df, [(money("1000000.01"),), *[(money(2_000_000),)] * 2])


def test_invalid_time_is_inserted_as_null(spark, tmp_path):
    times = {
        " 23:59:59 ": "23:59:59",
        "24:00:00": None,
        "9:00:00": None,
        "१०:००:००": None,
    }
    rows = [make_raw_row(time, transaction_time=time) for time in times]
    data_dir = write_dataset(
        tmp_path, raw_transactions_staging=rows, bank_customers=[make_customer()]
    )
    inserted_df = plans.clean_and_insert_transactions(spark, data_dir)
    assert_same_rows(
        inserted_df.select("transaction_time"), [(time,) for time in times.values()]
    )


def test_classifies_customers_as_new_lapsed_returning_or_continuing(posted):
    payments = [
        ("C1", 1, 10),
        ("C1", 3, None),
        ("C1", 4, 5),
        ("C2", 1, 1),
        ("C3", 4, 7),
    ]
    rows = (
        transaction(
            "T", amount, customer_id=customer_id, **make_time_fields(None, month=month)
        )
        for customer_id, month, amount in payments
    )
    expected = [
        ("2024-02", "lapsed", 2, 0, 11, -11),
        ("2024-03", "returning", 1, 0, 0, 0),
        ("2024-04", "continuing", 1, 5, 0, 5),
        ("2024-04", "new", 1, 7, 0, 7),
    ]
    result = posted(reports.spend_growth_drivers, *rows)
    assert_same_rows(result, [(*row[:3], *map(money, row[3:])) for row in expected])


def test_missed_month_ends_recurring_payment_streak(posted):
    payments = [
        (1, "Rent"),
        (2, None),
        (2, None),
        (3, "Loan"),
        (5, None),
        (6, None),
        (7, None),
    ]
    rows = [
        transaction("T", category=category, **make_time_fields(None, month=month))
        for month, category in payments
    ]
    rows += [
        transaction("T", 101, **make_time_fields(None, month=month)) for month in (3, 4)
    ]
    assert_same_rows(
        posted(reports.recurring_payments, *rows).drop(
            "customer_id", "transaction_type", "amount"
        ),
        [
            ("2024-01", "2024-03", 3, 4, "Loan", False),
            ("2024-05", "2024-07", 3, 3, None, True),
        ],
    )


def test_incident_spans_midnight_and_excludes_hour_at_threshold(posted):
    """The baseline failure rate is 25%, so the threshold for a three-row hour is exactly three."""
    failure_times = (
        [make_time_fields("23:10:00")] * 4
        + [make_time_fields("00:59:59", 16)] * 4
        + [make_time_fields("01:00:00", 16)] * 3
    )
    rows = [
        transaction("T", 5, status="Failed", **time_fields)
        for time_fields in failure_times
    ]
    rows += [transaction("T", **make_time_fields("12:00:00"))] * 33
    start = datetime(2024, 1, 15, 23)
    end = datetime(2024, 1, 16, 1)
    result = posted(reports.payment_failure_incidents, *rows)
    assert_same_rows(result, [("UPI", start, end, 8, 8, 2.0, 1, money(40))])
