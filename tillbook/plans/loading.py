"""Load delivered CSV files. Fields are mapped by position, regardless of header names.

The jobs read the CSV files in the data folder, or the `csv_lines` table if the files were staged.
No line is dropped: each one is either loaded or written to `rejected_<kind>_lines` with its file,
line number and reject reason.
"""

from __future__ import annotations

from concurrent.futures import Future
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, lit, when, zeroifnull

from tillbook.operators.keys import flag_key_conflicts, with_membership
from tillbook.operators.summaries import count_table_rows
from tillbook.schemas import CSV_LINES, FILE_KINDS, LINE_KEY, TRANSACTIONS
from tillbook.session import create_literal_df, run_concurrently, side_by_side
from tillbook.sources.csv_files import (
    DELIVERED_FILE_SCHEMA,
    FILE_PATTERNS,
    REJECTED_LINE_COLUMNS,
    find_files,
    list_deliveries,
    read_deliveries,
    read_lines,
    read_listed_files,
    parse_typed_records,
)
from tillbook.sources.facts import prepare_new_facts
from tillbook.sources.outputs import OutputFolder, OutputTable
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, working_copy

RecordsByKind = dict[str, DataFrame]

ORPHAN = "unknown_parent"
DUPLICATE = "duplicate_key"

_LINE_COUNTS = [
    "lines_read",
    "rows_invalid",
    "rows_orphan",
    "rows_duplicate",
    "rows_loaded",
]
_LOAD_COUNTS_SCHEMA = "file_kind string, " + ", ".join(
    f"{name} long" for name in _LINE_COUNTS
)


def stage_csv_files(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    branches_glob: str = FILE_PATTERNS["branches"],
    customers_glob: str = FILE_PATTERNS["customers"],
    transactions_glob: str = FILE_PATTERNS["transactions"],
    staging_glob: str = FILE_PATTERNS["staging"],
) -> DataFrame:
    """Stage CSV files with custom names into the `csv_lines` table for the load jobs.

    Each file kind is matched by a glob pattern. Returns the line count per file.
    """
    patterns = dict(
        zip(
            FILE_KINDS, (branches_glob, customers_glob, transactions_glob, staging_glob)
        )
    )
    outputs = OutputFolder(spark, output_dir, "stage_csv_files")
    matched_files = find_files(spark, data_dir, patterns)
    lines_df = outputs.table(CSV_LINES.name).replace(read_lines(spark, matched_files))
    return lines_df.groupBy("file_name", "file_kind").agg(
        count("*").alias("line_count")
    )


def _ingest_file_kind(data_dir: DataDir, outputs: OutputFolder, kind: str) -> DataFrame:
    """Write the valid rows, the rejected lines and their counts for one file kind.

    Valid rows go to `delivered_<kind>` so that they never shadow a warehouse table.
    """
    spark, table = outputs.spark, FILE_KINDS[kind]
    records = parse_typed_records(read_deliveries(spark, data_dir, kind), kind)
    valid_df = records.filter("reason IS NULL").select(*LINE_KEY, *table.columns)
    invalid_df = records.filter("reason IS NOT NULL").select(*REJECTED_LINE_COLUMNS)
    loaded_df, rejected_df = run_concurrently(
        spark,
        partial(outputs.table(f"delivered_{kind}").replace, valid_df),
        partial(outputs.table(f"rejected_{kind}_lines").replace, invalid_df),
    )
    counts_df = count_table_rows(rows_loaded=loaded_df, lines_rejected=rejected_df)
    outputs.table(f"{kind}_counts").replace(counts_df)
    return loaded_df


def read_customers_csv(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Read customer files into the typed table `delivered_customers`, quarantining invalid lines.

    A missing opening balance defaults to 0.00. Keys are not validated; `load_star_schema` does that.
    """
    outputs = OutputFolder(spark, output_dir, "read_customers_csv")
    return _ingest_file_kind(data_dir, outputs, "customers")


def read_transactions_csv(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Read cleaned transaction files into `delivered_transactions`, quarantining invalid lines.

    A missing outlier flag defaults to 0. Keys are not validated; `load_star_schema` does that.
    """
    outputs = OutputFolder(spark, output_dir, "read_transactions_csv")
    return _ingest_file_kind(data_dir, outputs, "transactions")


def load_staging_csv(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load raw transaction files into `delivered_staging` as unmodified strings."""
    outputs = OutputFolder(spark, output_dir, "load_staging_csv")
    return _ingest_file_kind(data_dir, outputs, "staging")


def load_star_schema(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Append delivered files to the four tables, enforcing types and keys, and reconcile counts.

    Each run registers new files as a delivery, then loads every delivery that has no load counts
    yet, so a restart resumes incomplete loads without loading any file twice. A modified file with
    an existing name is treated as new. The result covers all deliveries in the output folder.
    """
    outputs = OutputFolder(spark, output_dir, "load_star_schema")
    counts_table = outputs.table("load_counts", _LOAD_COUNTS_SCHEMA)
    pending_deliveries, *targets = run_concurrently(
        spark,
        partial(
            _prepare_pending_deliveries,
            data_dir,
            outputs,
            loaded=set(counts_table.tags()),
        ),
        *(
            partial(working_copy, outputs, data_dir, table)
            for table in FILE_KINDS.values()
        ),
    )
    for tag, records in pending_deliveries.items():
        counts_table.append(_load_delivery(records, outputs, tag), tag)

    row_count_dfs = (
        target.read().agg(lit(kind).alias("file_kind"), count("*").alias("rows_total"))
        for kind, target in zip(FILE_KINDS, targets)
    )
    return (
        reduce(DataFrame.union, row_count_dfs)
        .unionByName(counts_table.read(), allowMissingColumns=True)
        .groupBy("file_kind")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in [*_LINE_COUNTS, "rows_total"]
            )
        )
    )


def _prepare_pending_deliveries(
    data_dir: DataDir, outputs: OutputFolder, loaded: set[str]
) -> dict[str, RecordsByKind]:
    """Register new files as a delivery, and parse every delivery that isn't loaded yet."""
    deliveries = outputs.table("deliveries", DELIVERED_FILE_SCHEMA)
    current_files_df = materialize(list_deliveries(outputs.spark, data_dir))
    # A file modified since an interrupted run registered it belongs to the new delivery instead.
    manifests = {
        tag: current_files_df.join(
            deliveries.read_tag(tag), current_files_df.columns, "left_semi"
        )
        for tag in deliveries.tags()
        if tag not in loaded
    }
    new_files_df = current_files_df.join(
        deliveries.read(), current_files_df.columns, "left_anti"
    )
    if not new_files_df.isEmpty():
        tag = f"delivery_{len(deliveries.tags()) + 1}"
        manifests[tag] = deliveries.append(new_files_df, tag)

    def parse_delivery(manifest_df: DataFrame) -> RecordsByKind:
        raw_lines = read_listed_files(data_dir, manifest_df)
        tasks = (
            partial(materialize, parse_typed_records(raw_lines, kind))
            for kind in FILE_KINDS
        )
        return dict(zip(FILE_KINDS, run_concurrently(outputs.spark, *tasks)))

    return {tag: parse_delivery(manifest_df) for tag, manifest_df in manifests.items()}


def _load_delivery(
    records: RecordsByKind, outputs: OutputFolder, tag: str
) -> DataFrame:
    """Load one delivery and return its line counts by outcome.

    All file kinds are validated and written concurrently, but a child table's rows are committed
    only after its parent table's.
    """
    keys_by_table: dict[str, DataFrame] = {}
    futures: dict[str, Future] = {}
    with side_by_side(outputs.spark) as submit:
        for kind, table in FILE_KINDS.items():
            parent = table.parent.name if table.parent else None
            target = outputs.table(table.name, table.schema).after(futures.get(parent))
            validated_df = (
                _flag_orphans(records[kind], keys_by_table[parent])
                if parent
                else records[kind]
            )
            if table.key:
                incoming_keys_df = validated_df.filter("reason IS NULL").select(
                    table.key
                )
                keys_by_table[table.name] = (
                    target.read().select(table.key).union(incoming_keys_df).distinct()
                )
            futures[table.name] = submit(
                partial(_load_file_kind, validated_df, kind, target, outputs, tag)
            )
    return create_literal_df(
        outputs.spark,
        [future.result() for future in futures.values()],
        _LOAD_COUNTS_SCHEMA,
    )


def _load_file_kind(
    records: DataFrame, kind: str, target: OutputTable, outputs: OutputFolder, tag: str
) -> tuple:
    """Write the valid and rejected records for one file kind, and return its load counts."""
    table = FILE_KINDS[kind]
    if table.key:
        existing_df = target.read(without=tag)
        flagged_df = flag_key_conflicts(
            records, existing_df, table.key, LINE_KEY, among="reason IS NULL"
        )
        records = _with_reject_reason(flagged_df, "is_stored OR is_repeat", DUPLICATE)
    valid_df = records.filter("reason IS NULL").select(*table.columns)
    if table is TRANSACTIONS:
        valid_df = prepare_new_facts(valid_df, "delivered")
    rejected_df = records.filter("reason IS NOT NULL").select(*REJECTED_LINE_COLUMNS)
    reject_conditions = {
        "rows_invalid": f"reason NOT IN ('{ORPHAN}', '{DUPLICATE}')",
        "rows_orphan": f"reason = '{ORPHAN}'",
        "rows_duplicate": f"reason = '{DUPLICATE}'",
    }
    rejected_counts, loaded_counts = run_concurrently(
        outputs.spark,
        partial(
            _append_with_counts,
            outputs.table(f"rejected_{kind}_lines"),
            rejected_df,
            tag,
            **reject_conditions,
        ),
        partial(_append_with_counts, target, valid_df, tag, rows_loaded="true"),
    )
    return kind, sum(rejected_counts + loaded_counts), *rejected_counts, *loaded_counts


def _append_with_counts(
    table: OutputTable, rows: DataFrame, tag: str, **conditions: str
) -> list[int]:
    """Append the rows and, in the same pass, count how many match each SQL condition."""
    count_exprs = [
        count_if(expr(condition)).alias(name) for name, condition in conditions.items()
    ]
    if table.has(tag):
        return list(table.read_tag(tag, rows.schema).agg(*count_exprs).first())
    observation = Observation()
    table.append(rows.observe(observation, *count_exprs), tag)
    return [observation.get[name] for name in conditions]


def _flag_orphans(records: DataFrame, parent_keys_df: DataFrame) -> DataFrame:
    (foreign_key,) = parent_keys_df.columns
    flagged_df = with_membership(records, foreign_key, parent_keys_df, "known")
    return _with_reject_reason(
        flagged_df, f"{foreign_key} IS NOT NULL AND NOT known", ORPHAN
    )


def _with_reject_reason(records: DataFrame, condition: str, reason: str) -> DataFrame:
    """Set the reject reason on records that match the condition, keeping any existing reason."""
    return records.withColumn(
        "reason", coalesce("reason", when(expr(condition), reason))
    )
