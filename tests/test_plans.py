"""Tests for batch job side outputs, failure recovery and idempotency.

The dirty raw values in these tests are synthetic.
"""

import gzip
import os
from collections import Counter
from datetime import date

import pytest

from tests.books import (
    BRANCH_ROWS,
    SPELLING_ROWS,
    make_arrival,
    make_customer,
    money,
    generate_edge_case_rows,
    make_raw_row,
    transaction,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_output,
    list_data_files,
    get_final_plan,
    stop_at_write,
    write_dataset,
    read_output_table,
)
from tillbook import cleaning, plans, quality, reports
from tillbook.operators.dedup import deduplicate_with_counts
from tillbook.plans.publishing import DuplicateKeyError
from tillbook.schemas import STAGING, STAR_TABLES, TRANSACTIONS
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import InputChangedError, SchemaMismatchError, read_table


def make_csv_lines(file_name, kind, *records):
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "file_kind": kind,
            "line_text": text,
        }
        for line_no, text in enumerate(["header", *records], start=1)
    ]


def test_malformed_lines_are_rejected_with_first_error(spark, tmp_path, out):
    lines = make_csv_lines(
        "customers.csv",
        "customers",
        'C1," Rao, ""A""",,,Sérovane,,Savings,\r',
        "",
        'C2,"Rao,30,F,Sérovane,B1,Savings,1',
        "C3,Rao,30",
        "C4,Rao,forty,F,Sérovane,B1,Savings,1",
        'C5,Rao,30,F,Sérovane,B1,Savings,"1,000"',
        'C6,Rao,30,F,"",B1,Savings,1',
    )
    loaded_df = plans.read_customers_csv(
        spark, write_dataset(tmp_path, csv_lines=lines), out
    )
    assert_same_rows(
        loaded_df.drop("file_name"),
        [(2, "C1", ' Rao, "A"', None, None, "Sérovane", None, "Savings", money(0))],
    )
    rejected_df = read_output_table(spark, out, "rejected_customers_lines").select(
        "line_no", "reason"
    )
    assert dict(rejected_df.collect()) == {
        4: "bad_quoting",
        5: "wrong_field_count",
        6: "bad_age",
        7: "bad_opening_balance",
        8: "missing_city",
    }
    assert_same_rows(read_output_table(spark, out, "customers_counts"), [(1, 5)])


@pytest.mark.parametrize("table", ["bank_customers", "load_counts"])
def test_interrupted_load_resumes_without_reloading_files(spark, odd_books, out, table):
    with stop_at_write(table, "delivery_1"):
        plans.load_star_schema(spark, odd_books, out)
    for _ in range(2):
        result = plans.load_star_schema(spark, odd_books, out)
        assert_matches_sql(result, plans.load_star_schema, odd_books)


def test_incremental_load_ingests_only_new_files(spark, tmp_path, out):
    first_batch = make_csv_lines("b1", "branches", "B1,Gate,Sérovane,North")
    first_batch += make_csv_lines("s1", "staging", "," * 12)
    second_batch = make_csv_lines(
        "b2", "branches", "B1,Other,Sérovane,East"
    ) + make_csv_lines(
        "c1",
        "customers",
        "C1,Orphan,,,Sérovane,B9,Savings,",
        "C1,Rao,,,Sérovane,B1,Savings,",
    )
    plans.load_star_schema(
        spark, write_dataset(tmp_path / "monday", csv_lines=first_batch), out
    )
    friday_dir = write_dataset(
        tmp_path / "friday", csv_lines=first_batch + second_batch
    )
    result = plans.load_star_schema(spark, friday_dir, out)
    assert_same_rows(
        result,
        [
            ("branches", 2, 0, 0, 1, 1, 1),
            ("customers", 2, 0, 1, 0, 1, 1),
            ("transactions", 0, 0, 0, 0, 0, 0),
            ("staging", 1, 0, 0, 0, 1, 1),
        ],
    )
    assert (
        read_output_table(spark, out, "bank_customers").first().customer_name == "Rao"
    )


def test_reloads_modified_files_and_skips_unchanged_files(spark, tmp_path, out):
    branches_path = tmp_path / "branches [1%].csv"
    raw_path = tmp_path / "raw.csv.gz"
    branches_path.write_text("header\nB1,Gate,Sol,North\n")
    raw_path.write_bytes(gzip.compress(b"header\n" + b"," * 12))
    os.utime(raw_path, (1, 1))
    plans.load_star_schema(spark, tmp_path, out)

    branches_path.write_text("header\nB1,Gate,Sol,North\nB2,Quay,Sol,South\n")
    raw_path.write_bytes(bytes(raw_path.stat().st_size))
    os.utime(raw_path, (1, 1))
    result = plans.load_star_schema(spark, tmp_path, out).filter("lines_read > 0")
    assert_same_rows(
        result, [("branches", 3, 0, 0, 1, 2, 2), ("staging", 1, 0, 0, 0, 1, 1)]
    )


def test_exported_files_match_returned_records(spark, odd_books, empty_books, out):
    plans.export_star_csv(spark, empty_books, out)
    records = plans.export_star_csv(spark, odd_books, out).collect()
    for kind, table in STAR_TABLES.items():
        files = read_csv_output(spark, out, kind)
        header = ",".join(table.columns).replace("is_outlier", "Is_Outlier")
        assert {lines[0] for lines in files} == {header}
        assert sorted(line for lines in files for line in lines[1:]) == sorted(
            record.line_text for record in records if record.file_kind == kind
        )
    counts = read_output_table(spark, out, "export_counts").first().asDict()
    assert counts == Counter(record.file_kind for record in records)


def test_csv_export_round_trips(spark, odd_books):
    row_counts = [
        read_table(spark, odd_books, table).count() for table in STAR_TABLES.values()
    ]
    expected = [
        (kind, count, count, 0, 0) for kind, count in zip(STAR_TABLES, row_counts)
    ]
    assert_same_rows(plans.verify_csv_export(spark, odd_books), expected)


def test_csv_round_trip_preserves_newlines_and_counts_mismatches(spark, tmp_path):
    rows = [
        transaction("T1", customer_name=""),
        transaction("T2", city='two\n"lines"\r\n'),
    ]
    result = plans.verify_csv_export(
        spark, write_dataset(tmp_path, bank_transactions=rows)
    )
    assert_same_rows(
        result,
        [
            ("branches", 0, 0, 0, 0),
            ("customers", 0, 0, 0, 0),
            ("transactions", 2, 1, 1, 0),
        ],
    )


def test_direct_csv_read_has_no_duplicates_after_export_rerun(spark, odd_books, out):
    for _ in range(2):
        plans.export_star_csv(spark, odd_books, out)
    for kind, table in STAR_TABLES.items():
        exported_df = spark.read.csv(
            f"{out}/{kind}_csv", header=True, escape='"'
        ).select(table.key)
        assert_same_rows(
            exported_df, read_table(spark, odd_books, table).select(table.key)
        )


def get_partition_filters(plan):
    return plan.split("PartitionFilters:")[1].split("PushedFilters:")[0]


def test_monthly_partitioning_preserves_rows_and_enables_pruning(spark, odd_books, out):
    plans.store_transactions_by_month(spark, odd_books, out)
    assert_same_rows(
        *(read_table(spark, data_dir, TRANSACTIONS) for data_dir in (out, odd_books))
    )

    filters = {"month": "2024-02", "customer_id": "C1", "category": "Rent"}
    filtered_df = plans.find_transactions(spark, out, **filters)
    assert_same_rows(filtered_df, plans.find_transactions(spark, odd_books, **filters))
    plan = get_final_plan(filtered_df)
    assert "2024-02-01" in get_partition_filters(plan)
    assert "EqualTo(customer_id,C1)" in plan and "EqualTo(category,Rent)" in plan

    view_report_df = reports.top_region_categories(spark, [out, odd_books])
    assert_matches_sql(view_report_df, reports.top_region_categories, odd_books)
    assert "2024-12" in get_partition_filters(get_final_plan(view_report_df))

    date_range = {"first_date": "2024-02-29", "last_date": "2024-03-01"}
    filtered_df = plans.find_transactions(spark, out, **date_range)
    assert {row.transaction_date.isoformat() for row in filtered_df.collect()} == set(
        date_range.values()
    )
    assert "2024-02-01" in get_partition_filters(get_final_plan(filtered_df))


def test_view_month_filter_pushes_down_date_range_on_unpartitioned_table(
    spark, odd_books
):
    plan = get_final_plan(reports.top_region_categories(spark, odd_books))
    assert "GreaterThanOrEqual(transaction_date,2024-12-01)" in plan
    assert "LessThanOrEqual(transaction_date,2024-12-31)" in plan
    assert_matches_sql(
        spark.table("v_monthly_summary"), reports.monthly_region_summary, odd_books
    )


def test_in_place_jobs_preserve_rows_and_monthly_partitioning(spark, tmp_path):
    data_dir = write_dataset(tmp_path, **generate_edge_case_rows(seed=3))
    original_rows = read_table(spark, data_dir, TRANSACTIONS).collect()
    plans.read_transactions_csv(spark, data_dir, data_dir)
    plans.store_transactions_by_month(spark, data_dir, data_dir, month="2024-02")
    plans.store_transactions_by_month(spark, data_dir, data_dir)
    assert_same_rows(read_table(spark, data_dir, TRANSACTIONS), original_rows)
    february_df = plans.find_transactions(spark, data_dir, month="2024-02")
    assert "2024-02-01" in get_partition_filters(get_final_plan(february_df))


def test_overwriting_one_month_preserves_other_partitions(spark, tmp_path, out):
    def write_input(name, amount):
        days = [date(2024, 1, 31), date(2024, 2, 1)]
        rows = [transaction(str(day), amount, transaction_date=day) for day in days]
        return write_dataset(tmp_path / name, bank_transactions=rows)

    plans.store_transactions_by_month(spark, write_input("old", 1), out)
    manifest_df = plans.store_transactions_by_month(
        spark, write_input("new", 2), out, month="2024-02"
    )
    assert_same_rows(
        manifest_df.select("month", "total_amount"),
        [("2024-01", money(1)), ("2024-02", money(2))],
    )


def test_bi_star_model_rejects_duplicate_dimension_keys(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, bank_customers=[make_customer("C1"), make_customer("C1", age=50)]
    )
    with pytest.raises(DuplicateKeyError, match="C1"):
        plans.bi_star_model(spark, data_dir)


def test_cleaning_matches_hand_computed_values(spark, tmp_path, out):
    dirty_row = make_raw_row(
        " R5 ",
        customer_name=" o'neil\t RAO",
        account_type="CC",
        transaction_date="03-05-2024",
        transaction_type="DEBIT",
        category=" grocery",
        amount="n/a",
        balance_after_transaction="-1,000.005",
        city="pt ilvane",
        payment_mode="",
        status=None,
    )
    rows = [make_raw_row(f"R{amount}", amount=f"₹{amount}") for amount in (1, 2, 3)]
    rows += [
        make_raw_row("R4", amount="2,000,000", transaction_date="31/02/2024"),
        dirty_row,
        dirty_row,
    ]
    data_dir = write_dataset(
        tmp_path, raw_transactions_staging=rows, spelling_rules=SPELLING_ROWS
    )
    for _ in range(2):
        plans.clean_transactions(spark, data_dir, out)

    cleaned_df = read_output_table(spark, out, "cleaned_transactions")
    assert (
        cleaned_df.count()
        == spark.read.parquet(f"{out}/cleaned_transactions").count()
        == 4
    )
    assert cleaned_df.filter("transaction_id = 'R5'").first().asDict() == transaction(
        "R5",
        3,
        customer_name="O'Neil Rao",
        account_type="Credit Card",
        transaction_date=date(2024, 3, 5),
        balance_after_transaction=money("1000.01"),
        city="Port Ilvane",
        payment_mode="Unknown",
        status="Unknown",
        copies=2,
        median_source="category",
        balance_fixed=True,
    )
    assert_same_rows(
        read_output_table(spark, out, "undated_rows").select("transaction_id"),
        [("R4",)],
    )
    assert_same_rows(
        read_output_table(spark, out, "cleaning_counts"), [(6, 1, 1, 1, 1)]
    )
    assert (
        sum(
            len(lines) - 1
            for lines in read_csv_output(spark, out, "cleaned_transactions")
        )
        == 4
    )


def test_quarantined_plus_accepted_rows_equal_deduplicated_input(spark, odd_books, out):
    quarantined_df = plans.quarantine_staging_rows(spark, odd_books, out).drop(
        "reasons"
    )
    combined_df = quarantined_df.union(read_output_table(spark, out, "accepted_rows"))
    assert_same_rows(
        combined_df, deduplicate_with_counts(read_table(spark, odd_books, STAGING))
    )


def test_clean_and_insert_is_idempotent(spark, odd_books, out):
    existing_df = read_table(spark, odd_books, TRANSACTIONS)
    inserted_count = plans.clean_and_insert_transactions(spark, odd_books, out).count()
    assert plans.clean_and_insert_transactions(spark, odd_books, out).count() == 0
    facts_df = read_output_table(spark, out, TRANSACTIONS.name)
    assert existing_df.exceptAll(facts_df.select(*existing_df.columns)).isEmpty()
    reported_total = read_output_table(spark, out, "insert_counts").first().rows_total
    assert facts_df.count() == existing_df.count() + inserted_count == reported_total


def test_pipeline_resumes_after_completed_stages(spark, odd_books, out):
    with stop_at_write("monthly_summary"):
        plans.raw_to_monthly_summary(spark, odd_books, out)
    fact_table = OutputFolder(spark, out).table(TRANSACTIONS.name)
    committed_dirs = fact_table.folders()
    result = plans.raw_to_monthly_summary(spark, odd_books, out)
    assert fact_table.folders() == committed_dirs
    assert_matches_sql(result, plans.raw_to_monthly_summary, odd_books)
    for table, job in {
        "quality_report": quality.staging_defect_rates,
        "cleaning_counts": cleaning.cleaning_summary,
        "quarantined_rows": plans.quarantine_staging_rows,
    }.items():
        assert_matches_sql(read_output_table(spark, out, table), job, odd_books)


def test_incoming_rows_are_inserted_skipped_or_rejected(spark, tmp_path, out):
    incoming_rows = [
        make_arrival(1, "T1", 1),
        make_arrival(2, "T2", 2, customer_id="C404", customer_name=None),
        make_arrival(3, "T2", 3, is_outlier=None),
        make_arrival(4, "T2", 4),
    ]
    data_dir = write_dataset(
        tmp_path,
        bank_customers=[make_customer()],
        bank_transactions=[transaction("T1")],
        incoming_transactions=incoming_rows,
    )
    expected = [row.values() for row in (transaction("T1"), transaction("T2", 3))]
    assert_same_rows(plans.insert_ignore_transactions(spark, data_dir, out), expected)
    assert read_output_table(spark, out, "insert_counts").first().asDict() == {
        "rows_arrived": 4,
        "rows_added": 1,
        "rows_rejected": 1,
        "rows_skipped": 2,
    }
    quarantined_df = read_output_table(spark, out, "quarantined_arrivals").select(
        "arrival_id", "reasons"
    )
    assert_same_rows(quarantined_df, [(2, "missing_name,unknown_customer")])
    assert_same_rows(plans.insert_ignore_transactions(spark, data_dir, out), expected)


def test_upsert_is_atomic_and_idempotent(spark, odd_books, out):
    def read_current_rows():
        return read_table(spark, [out, odd_books], TRANSACTIONS).collect()

    original_rows = read_current_rows()
    with stop_at_write(TRANSACTIONS.name, "merge_after_1"):
        plans.upsert_transactions(spark, odd_books, out)
    assert_same_rows(read_current_rows(), original_rows)
    result = plans.upsert_transactions(spark, odd_books, out)
    assert_matches_sql(result, plans.upsert_transactions, odd_books)
    merged_rows = result.drop("row_source").collect()
    plans.upsert_transactions(spark, odd_books, out)
    assert_same_rows(read_current_rows(), merged_rows)
    stored_df = spark.read.parquet(f"{out}/{TRANSACTIONS.name}")
    assert_same_rows(stored_df.select(*TRANSACTIONS.columns), merged_rows)


def test_upsert_rewrites_only_partitions_with_replaced_rows(spark, tmp_path):
    def date_kwargs(month):
        return {"transaction_date": date(2024, month, 9)}

    data_dir = write_dataset(
        tmp_path,
        bank_customers=[make_customer()],
        bank_transactions=[
            transaction(f"T{n}", n, **date_kwargs(n)) for n in (1, 2, 3)
        ],
        incoming_transactions=[
            make_arrival(1, "T2", 20, **date_kwargs(3)),
            make_arrival(2, "T4", 4, **date_kwargs(1)),
        ],
    )
    plans.store_transactions_by_month(spark, data_dir, data_dir)
    files_before = list_data_files(tmp_path / TRANSACTIONS.name)
    result = plans.upsert_transactions(spark, data_dir, data_dir).select(
        "amount", "row_source"
    )
    expected_sources = {1: "kept", 3: "kept", 4: "added", 20: "replaced"}
    assert_same_rows(
        result, [(money(amount), source) for amount, source in expected_sources.items()]
    )
    rewritten_files = files_before - list_data_files(tmp_path / TRANSACTIONS.name)
    assert {file.parent.name for file in rewritten_files} == {"month=2024-02-01"}


@pytest.mark.parametrize(
    "job",
    [
        plans.insert_ignore_transactions,
        plans.upsert_transactions,
        plans.clean_and_insert_transactions,
    ],
)
def test_reusing_output_dir_fails_if_input_fact_table_changed(
    spark, tmp_path, out, job
):
    def write_input(*transaction_ids):
        return write_dataset(
            tmp_path,
            bank_customers=[make_customer()],
            bank_transactions=map(transaction, transaction_ids),
            incoming_transactions=[make_arrival(1, "T1", 5), make_arrival(2, "T9")],
        )

    job(spark, write_input("T1"), out)
    job(spark, write_input("T1"), out)
    with pytest.raises(InputChangedError, match="another bank_transactions"):
        job(spark, write_input("T1", "T2", "T3"), out)


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path, out):
    def date_kwargs(month):
        return {"transaction_date": date(2024, month, 9)}

    data_dir = write_dataset(
        tmp_path,
        bank_branches=BRANCH_ROWS,
        bank_customers=[make_customer()],
        bank_transactions=[
            transaction(f"T{n}", n, **date_kwargs(n)) for n in (1, 2, 3)
        ],
        incoming_transactions=[
            make_arrival(1, "T1", 1, **date_kwargs(1)),
            make_arrival(2, "T2", 20, **date_kwargs(4)),
            make_arrival(3, "T3", None, **date_kwargs(3)),
        ],
    )
    expected = [
        ("2024-01", 1, money(1), "same"),
        ("2024-03", 1, None, "changed"),
        ("2024-04", 1, money(20), "new"),
    ]
    summary_table = OutputFolder(spark, out).monthly("monthly_summary")
    files_per_run = []
    for _ in range(2):
        result = plans.refresh_monthly_summary(spark, data_dir, out)
        assert_same_rows(result.drop("region", "category"), expected)
        files_per_run.append(list_data_files(summary_table.path))
    assert files_per_run[0] == files_per_run[1]
    assert [f.parent.name for f in files_per_run[0] if "-full-" in str(f)] == [
        "month=2024-01-01"
    ]


def test_report_suite_rejects_unknown_reports_and_schema_mismatches(
    spark, odd_books, out
):
    with pytest.raises(ValueError, match="weather"):
        plans.run_report_suite(spark, odd_books, reports=["weather"])
    transactions_df = read_table(spark, odd_books, TRANSACTIONS)
    transactions_df.drop("status").write.parquet(f"{out}/bank_transactions.parquet")
    with pytest.raises(SchemaMismatchError, match="status"):
        plans.run_report_suite(spark, [out, odd_books])


def test_in_place_inserts_are_visible_to_downstream_jobs(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        bank_customers=[make_customer()],
        incoming_transactions=[make_arrival(1, "T1")],
    )
    plans.insert_ignore_transactions(spark, data_dir, output_dir=data_dir)
    assert_same_rows(
        read_table(spark, data_dir, TRANSACTIONS), [transaction("T1").values()]
    )


def test_dataframe_inputs_are_always_treated_as_changed(
    spark, odd_books, empty_books, out
):
    for data_dir in (empty_books, odd_books):
        sources = [{STAGING.name: read_table(spark, data_dir, STAGING)}, odd_books]
        result = plans.raw_to_monthly_summary(spark, sources, out)
    assert_matches_sql(result, plans.raw_to_monthly_summary, odd_books)
