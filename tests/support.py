"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import io
import math
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from tillbook import schemas
from tillbook.catalog import Job, get_reference_sql
from tillbook.functions.text import WHITE_SPACE
from tillbook.schemas import Table
from tillbook.session import BROADCAST_BYTES, SEGMENT_ROWS, SLICE_ROWS, build_session
from tillbook.sources.outputs import OutputFolder, OutputTable
from tillbook.sources.scratch import materialize

TABLES = [value for value in vars(schemas).values() if isinstance(value, Table)]


def create_local_session() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def run_cases_in_parallel(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run `check` concurrently on the `name` parameter of each selected test using the fixture.

    Small Spark jobs leave most cores idle when run serially. Returns one future per name;
    calling `result()` re-raises any exception from that check.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in dict.fromkeys(names)}


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    schema = pa.schema(
        {column.name: to_arrow_type(column.dataType) for column in table.schema}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_dataset(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write a dataset from rows keyed by table name. Unspecified tables are written empty."""
    assert rows_by_table.keys() <= {table.name for table in TABLES}
    for table in TABLES:
        write_rows(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(data_dir)


def stored(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Materialize rows as a single-file table so that sampling is deterministic."""
    return materialize(spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def as_if_huge(spark: SparkSession, slice_rows: int = 8, keep_partitions: bool = False):
    """Force large-data code paths by disabling broadcasts and using tiny slices and segments."""
    return settings(
        spark,
        {
            BROADCAST_BYTES.key: -1,
            SLICE_ROWS.key: slice_rows,
            SEGMENT_ROWS.key: 4 * slice_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": not keep_partitions,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        },
    )


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert rows match in any order: floats within tolerance, others by exact value and type."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def query(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that the result's columns, types and rows match the job's reference SQL."""
    expected = query(data_dir, get_reference_sql(job))
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan and subqueries, minus initial AQE plans."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        executed_df = df.select("*")
        executed_df.collect()
        with redirect_stdout(io.StringIO()) as plan:
            executed_df.explain()
    plan_lines, skipped_depth = [], math.inf
    for line in plan.getvalue().replace(WHITE_SPACE, " ").splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if depth <= skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else math.inf
            plan_lines.append(line)
    return "\n".join(plan_lines)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its Spark jobs read from files."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_write(table_name: str, tag: str = "") -> Iterator[None]:
    """Inject a crash just before the named output table is written and assert the job fails."""
    original_write = OutputTable._write

    def write_or_crash(
        table: OutputTable, rows: DataFrame, kind: str, write_tag: str, *args
    ):
        if table.path.endswith(f"/{table_name}") and write_tag.endswith(tag):
            raise SimulatedCrash("killed for the test")
        return original_write(table, rows, kind, write_tag, *args)

    with patch.object(OutputTable, "_write", write_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="killed for the test"
        ):
            yield


def read_output_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return OutputFolder(spark, output_dir).table(name).read()


def read_csv_output(spark: SparkSession, output_dir: str, name: str) -> list[list[str]]:
    """Return the lines of each file in a CSV output."""
    (csv_dir,) = OutputFolder(spark, output_dir).csv(name).folders()
    return [
        path.read_bytes().decode().split("\n")[:-1]
        for path in Path(csv_dir).glob("*.csv")
    ]


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list all Parquet files in a directory, as an external tool would see them."""
    return set(Path(directory).rglob("*.parquet"))
