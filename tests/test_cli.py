"""End-to-end CLI tests, from CSV files to a report. The file contents are synthetic."""

import gzip

import pytest

from tests.books import money
from tests.support import assert_same_rows, read_output_table
from tillbook.catalog import JOBS
from tillbook.cli import build_parser, main

FILES = {
    "branches.csv": ["code,name,city,region", "B1,Gate,Sérovane,North"],
    "customers.csv": [
        "id,name,age,gender,city,branch,type,opening",
        "C1,Rao,34,F,Sérovane,B1,Savings,",
    ],
    "cleaned_transactions.csv": [""],
    "raw_transactions.csv": [
        "id,customer,name,account,date,time,type,category,amount,balance,city,mode,status",
        'T1,C1,rao,SAV,15/01/2024,10:00:00,debit,grocery,"₹1,000.50",5,Sérovane,upi,success',
        "T2,C1,rao,SAV,16-Jan-2024,10:00:00,debit,GROCERIES,,5,Sérovane,,failed",
        "T3,C1,rao",
    ],
}


def get_file_bytes(name):
    return "".join(f"{line}\r\n" for line in FILES[name]).encode()


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def test_builds_report_from_csv_files(spark, landing, out, capsys):
    for name in FILES:
        (landing / name).write_bytes(get_file_bytes(name))
    in_place_args = ["--data", out, "--output", out]

    main(["load_star_schema", "--data", str(landing), "--output", out])
    main(["clean_and_insert_transactions", *in_place_args])
    main(["top_region_categories", *in_place_args, "--month", "2024-01", "--top", "1"])

    report_df = read_output_table(spark, out, "top_region_categories")
    assert_same_rows(report_df, [("2024-01", "North", "Groceries", 2, money(2001))])
    assert "2001.00" in capsys.readouterr().out

    statement = """SELECT status, num_transactions FROM transactions
                   JOIN v_customer_spend USING (customer_id) WHERE payment_mode = 'Unknown'"""
    main(["run_sql", *in_place_args, "--statement", statement])
    assert_same_rows(read_output_table(spark, out, "run_sql"), [("Failed", 2)])


def test_nonstandard_file_names_require_staging(spark, landing, out):
    (landing / "monday.txt.gz").write_bytes(
        gzip.compress(get_file_bytes("raw_transactions.csv"))
    )
    with pytest.raises(FileNotFoundError, match="raw"):
        main(["load_staging_csv", "--data", str(landing), "--output", out])

    main(
        [
            "stage_csv_files",
            "--data",
            str(landing),
            "--output",
            out,
            "--staging",
            "*day.txt.gz",
        ]
    )
    main(["load_staging_csv", "--data", out, "--output", out])
    loaded_df = read_output_table(spark, out, "delivered_staging").select(
        "line_no", "amount"
    )
    assert_same_rows(loaded_df, [(2, "₹1,000.50"), (3, None)])


def test_order_by_sorts_printed_rows(spark, odd_books, capsys):
    order_args = ["--order-by", "transaction_count:desc", "status"]
    main(["status_share", "--data", odd_books, "--show", "1", *order_args])
    assert "|Success|" in capsys.readouterr().out


def test_option_types_match_job_parameters():
    def parse(command):
        return build_parser().parse_args(command.split())

    assert parse("stream_csv_ingest --data d --files-per-batch 2").files_per_batch == 2
    assert parse("run_report_suite --data d --reports a b").reports == ["a", "b"]


def test_every_job_has_help(capsys):
    parser = build_parser()
    for args in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out
