"""Tests for table and file readers, and for atomic writes to output tables."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.books import make_customer, transaction
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    settings,
    write_dataset,
)
from tillbook.schemas import CUSTOMERS, TRANSACTIONS
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import read_lines, parse_typed_records
from tillbook.sources.outputs import OutputFolder, OutputTable
from tillbook.sources.scratch import materialize, scratch_scope, shared_folder
from tillbook.sources.tables import SchemaMismatchError, check_schema, read_table
from tillbook.streaming import changes


def ids(table, **options):
    return sorted(row.id for row in table.read(**options).collect())


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, out):
    table = OutputFolder(spark, out).table("numbers", "id long")
    assert not table.exists() and ids(table) == []
    table.append(spark.range(5, 6))
    table.replace(spark.range(2))
    table.append(spark.range(7, 8), "late")
    assert ids(table) == [0, 1, 7]
    assert ids(table, without="late") == [0, 1]


def test_tagged_write_is_idempotent(spark, out):
    table = OutputFolder(spark, out).table("numbers")
    table.append(spark.range(2), "batch_1")
    retry_df = table.append(spark.range(9), "batch_1")
    table.append(spark.range(1), "batch_10")
    assert retry_df.count() == 2 and ids(table) == [0, 0, 1]


def test_stage_is_rewritten_when_reverting_to_earlier_version(spark, out):
    outputs = OutputFolder(spark, out)
    for size in (1, 2, 1, 1):
        assert (
            outputs.once("numbers", f"v{size}", partial(spark.range, size)).count()
            == size
        )
    assert (
        ids(outputs.table("numbers")) == [0]
        and len(outputs.table("numbers").history()) == 3
    )


def test_failed_write_leaves_table_unchanged(spark, out):
    table = OutputFolder(spark, out).table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), "next"
        )
    assert ids(table) == [0, 1] and not table.has("next")
    table.replace(spark.range(3), "next")
    assert ids(table) == [0, 1, 2]


def test_overwrite_hides_old_rows_from_direct_reads_without_deleting_files(spark, out):
    unrelated_file = Path(out, "numbers", "_notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not ours")
    OutputFolder(spark, out).table("numbers").replace(spark.range(2), "first")
    table = OutputFolder(spark, out).table("numbers")
    table.replace(spark.range(1))
    table.append(spark.range(5, 6))
    assert sorted(row.id for row in spark.read.parquet(table.path).collect()) == [0, 5]
    assert table.read_tag("first").count() == 2 and unrelated_file.exists()


def test_retry_recovers_from_crash_before_archiving_old_rows(spark, out):
    table = OutputFolder(spark, out).table("numbers")
    table.replace(spark.range(2))
    with patch.object(
        OutputTable, "_retire", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        table.replace(spark.range(1), "next")
    assert ids(table) == [0]
    table.replace(spark.range(1), "next")
    assert spark.read.parquet(table.path).count() == 1


def test_stream_deletes_only_stale_writes_from_current_run(spark, out):
    OutputFolder(spark, out).table("numbers").advance(spark.range(1), "earlier")
    table = OutputFolder(spark, out).table("numbers")
    for batch_id in range(4):
        table.advance(spark.range(batch_id), str(batch_id))
    assert [write.tag for write in table.history()] == ["earlier", "3"] and ids(
        table
    ) == [0, 1, 2]


def test_changes_are_appended_until_compaction_threshold(spark, out, monkeypatch):
    monkeypatch.setattr(changes, "FOLD_AT_WRITES", 3)
    backing_table = OutputFolder(spark, out).table("numbers", "id long")
    table = changes.MergeOnReadTable(backing_table, lambda df: df.distinct())
    table.add(spark.range(50_000), "start")
    write_counts = []
    for batch_id in range(5):
        for _ in range(2):
            table.add(spark.range(-batch_id - 1, 1, numPartitions=1), str(batch_id))
        write_counts.append(len(backing_table.writes()))
        assert table.read().count() == 50_001 + batch_id
    table.add(spark.range(25_000), "large")
    assert write_counts == [2, 3, 4, 1, 2] and backing_table.tags() == ["large"]


def test_reading_unwritten_table_without_schema_fails(spark, out):
    with pytest.raises(FileNotFoundError):
        OutputFolder(spark, out).table("numbers").read()


def test_month_partitions_are_overwritten_or_cleared_independently(spark, out):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    table = OutputFolder(spark, out).monthly("numbers", "month date, id long")
    table.replace(
        spark.createDataFrame([(january, 1), (february, 2), (march, 3)], table.schema)
    )
    files_before = list_data_files(table.path)
    updates_df = spark.createDataFrame([(january, 10), (february, 20)], table.schema)
    table.replace_months(updates_df, [february, march])
    expected = [(january, 1), (january, 10), (february, 20)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.read.parquet(table.path).select("month", "id"), expected)
    assert {
        file.parent.name for file in files_before & list_data_files(table.path)
    } == {"month=2024-01-01"}
    table.replace(updates_df)
    assert_same_rows(spark.read.parquet(table.path).select("month", "id"), updates_df)


def test_read_table_uses_first_data_dir_containing_table(spark, tmp_path, out):
    rows = [transaction("T1"), transaction("T2")]
    data_dir = write_dataset(
        tmp_path, bank_customers=[make_customer()], bank_transactions=rows
    )
    transactions_df = read_table(spark, data_dir, TRANSACTIONS)
    OutputFolder(spark, out).table(TRANSACTIONS.name).replace(transactions_df.limit(1))
    assert read_table(spark, [out, data_dir], TRANSACTIONS).count() == 1
    assert read_table(spark, [out, data_dir], CUSTOMERS).count() == 1
    with pytest.raises(FileNotFoundError, match="bank_customers"):
        read_table(spark, out, CUSTOMERS)


def test_schema_mismatch_is_reported(spark, odd_books, out):
    check_schema(spark, odd_books, CUSTOMERS)
    mismatched_df = (
        read_table(spark, odd_books, CUSTOMERS)
        .drop("gender")
        .withColumn("age", lit("old"))
    )
    mismatched_df.write.parquet(f"{out}/bank_customers.parquet")
    with pytest.raises(
        SchemaMismatchError, match="age should be int but is string; gender .* missing"
    ):
        check_schema(spark, out, CUSTOMERS)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"₹{i}," * (i % 5) + "\r" * (i % 2) for i in range(1, 600)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines_df = read_lines(spark, {"staging": [str(tmp_path)]})
    assert_same_rows(
        lines_df.select("line_no", "line_text"), list(enumerate(lines, start=1)) * 2
    )


def test_parses_multiline_records_and_rejects_only_line_with_unmatched_quote(
    spark, tmp_path
):
    # The file content is synthetic.
    records = [
        "code,name,city,region",
        'B1,"two\r\nlines","and\n\n""three""",North',
        'B2,"stray,Sol,North',
        "B3,Plain,Sol,North",
        'B4,"ends with a break\n",Sol,North',
        'B5,"\n' + "long " * 300 + '\n",Sol,North',
    ]
    (tmp_path / "branches.csv").write_bytes("\r\n".join(records).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        lines_df = read_lines(spark, {"branches": [str(tmp_path)]})
    assert_same_rows(
        parse_typed_records(lines_df, "branches").select(
            "line_no", "branch_name", "city", "reason"
        ),
        [
            (2, "two\r\nlines", 'and\n\n"three"', None),
            (6, None, None, "bad_quoting"),
            (7, "Plain", "Sol", None),
            (8, "ends with a break\n", "Sol", None),
            (10, "\n" + "long " * 300 + "\n", "Sol", None),
        ],
    )


def test_quoted_field_can_span_any_number_of_lines(spark, tmp_path):
    # The file content is synthetic.
    multiline_name = 'a, ""b""\n' * 12_000
    unquoted_records = ["B3,Plain,Sol,North"] * 12_000
    records = [
        "header",
        f'B1,"{multiline_name}",Sol,North',
        'B2,"stray,Sol,North',
        *unquoted_records,
        'B4,x,y,stray"',
    ]
    (tmp_path / "branches.csv").write_text("\n".join(records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        lines_df = read_lines(spark, {"branches": [str(tmp_path)]})
    counts = (
        parse_typed_records(lines_df, "branches")
        .groupBy("branch_name", "reason")
        .count()
        .collect()
    )
    assert sum(count for _, reason, count in counts if reason) == 2
    expected = [(multiline_name.replace('""', '"'), None, 1), ("Plain", None, 12_000)]
    assert_same_rows(counts, [*expected, (None, "bad_quoting", 2)])


def test_scratch_dir_is_created_in_shared_folder_and_cleaned_up(spark):
    with scratch_scope():
        (df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scratch_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert (
            scratch_dir.is_relative_to(urlparse(shared_folder(spark)).path)
            and df.count() == 3
        )
    assert not scratch_dir.exists()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
