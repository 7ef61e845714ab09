"""Streaming ingestion of CSV files, raw rows and arrivals, with exactly-once appends."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, sha2, struct, to_json, unhex

from tillbook.cleaning.admission import get_valid_arrivals, validate_arrivals, rejected
from tillbook.cleaning.rules import (
    clean_raw_rows,
    has_parseable_date,
    imputation_medians,
    read_spelling_rules,
)
from tillbook.operators.dedup import replace_empty_with_null, first_per_key
from tillbook.schemas import (
    ARRIVAL_ORDER,
    ARRIVALS,
    CSV_LINES,
    CUSTOMERS,
    FILE_KINDS,
    LINE_KEY,
    STAGING,
    TRANSACTIONS,
)
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import (
    FILE_PATTERNS,
    REJECTED_LINE_COLUMNS,
    read_file_splits,
    is_record,
    malformed_reason,
    assign_line_numbers,
    parse_text_records,
    merge_multiline_records,
)
from tillbook.sources.facts import (
    live_facts,
    upsert_versions,
    prepare_new_facts,
    with_stored_month,
)
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, data_folders, has_table, read_table
from tillbook.streaming.runner import (
    Flow,
    track_earliest_arrivals,
    create_file_reader,
    read_table_stream,
    read_stream,
    run_flows,
)

_FILE_COUNT_CONDITIONS = {
    "accepted_lines": "is_record AND reason IS NULL",
    "malformed_lines": "is_record AND reason IS NOT NULL",
    "empty_lines": "line_no > 1 AND NOT is_record",
}


def _read_landing_stream(
    spark: SparkSession, data_dir: DataDir, files_per_batch: int | None
) -> DataFrame:
    streams = (
        read_file_splits(
            create_file_reader(spark, files_per_batch), f"{folder}/{pattern}", kind
        )
        for folder in data_folders(data_dir)
        for kind, pattern in FILE_PATTERNS.items()
    )
    return reduce(DataFrame.union, streams)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming CSV files and return accepted, malformed and empty line counts per file.

    Streams from the `csv_lines` table if it exists, otherwise from the data directory's CSV files.
    Well-formed records are written as strings to one table per file kind, `<kind>_records`, and the
    rest to `malformed_lines`. Values, types and keys are not validated here.
    """
    outputs = OutputFolder(spark, output_dir, "stream_csv_ingest")
    counts_schema = "file_name string, file_kind string, " + ", ".join(
        f"{n} long" for n in _FILE_COUNT_CONDITIONS
    )
    file_counts = outputs.table("file_counts", counts_schema)

    def ingest_lines(lines: DataFrame, tag: str) -> None:
        def append_records(kind: str) -> None:
            records = parse_text_records(lines, kind).filter("reason IS NULL")
            output_records = records.select(*LINE_KEY, *FILE_KINDS[kind].columns)
            outputs.table(f"{kind}_records").append(output_records, tag)

        validated = lines.withColumns(
            {"is_record": is_record(), "reason": malformed_reason()}
        )
        malformed = validated.filter(_FILE_COUNT_CONDITIONS["malformed_lines"]).select(
            *REJECTED_LINE_COLUMNS
        )
        counts = validated.groupBy("file_name", "file_kind").agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in _FILE_COUNT_CONDITIONS.items()
            )
        )
        run_concurrently(
            spark,
            *(partial(append_records, kind) for kind in FILE_KINDS),
            partial(outputs.table("malformed_lines").append, malformed, tag),
            partial(file_counts.append, counts, tag),
        )

    if has_table(spark, data_dir, CSV_LINES):
        flow = Flow(
            "lines",
            read_stream(spark, data_dir, CSV_LINES, files_per_batch),
            ingest_lines,
        )
    else:
        file_splits = _read_landing_stream(spark, data_dir, files_per_batch)
        flow = Flow(
            "files",
            file_splits,
            lambda batch, tag: ingest_lines(
                merge_multiline_records(assign_line_numbers(batch)), tag
            ),
        )
    run_flows(outputs, interval, flow)
    return (
        file_counts.read()
        .groupBy("file_name", "file_kind")
        .agg(*(F.sum(name).alias(name) for name in _FILE_COUNT_CONDITIONS))
    )


def stream_clean_staging(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean incoming raw rows and deduplicate them across all batches.

    Medians are not available on a stream, so missing amounts are imputed with medians of the posted
    transactions, computed once on the first run. Rows go to `cleaned_transactions`, or to
    `undated_rows` if the date cannot be parsed. Each batch is deduplicated first, and the state
    stores only each row's SHA-256 hash. Returns the main columns of the cleaned table.
    """
    outputs = OutputFolder(spark, output_dir, "stream_clean_staging")
    cleaned_table = outputs.table("cleaned_transactions", TRANSACTIONS.schema)
    spelling_rules = read_spelling_rules(spark, data_dir)
    history = read_table(spark, data_dir, TRANSACTIONS)
    medians = outputs.once(
        "history_medians", "first_start", partial(imputation_medians, history)
    )

    def clean_and_append(raw_rows: DataFrame, tag: str) -> None:
        has_date = has_parseable_date()
        cleaned_rows = clean_raw_rows(
            raw_rows.filter(has_date), spelling_rules, medians
        ).select(*TRANSACTIONS.columns)
        run_concurrently(
            spark,
            partial(cleaned_table.append, cleaned_rows, tag),
            partial(
                outputs.table("undated_rows").append, raw_rows.filter(~has_date), tag
            ),
        )

    stream = replace_empty_with_null(
        read_stream(spark, data_dir, STAGING, files_per_batch)
    )
    landing_table = outputs.table("landed_rows", STAGING.schema)
    digest = unhex(sha2(to_json(struct(*STAGING.columns)), 256))
    deduplicated = (
        read_table_stream(landing_table)
        .withColumn("digest", digest)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    run_flows(
        outputs,
        interval,
        Flow(
            "landing",
            stream,
            lambda raw_rows, tag: landing_table.append(raw_rows.distinct(), tag),
        ),
        Flow("raw_rows", deduplicated, clean_and_append, stateful=True),
    )
    return cleaned_table.read().select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "category",
        "amount",
        "status",
        "is_outlier",
    )


def stream_insert_ignore(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Insert arrivals into the fact table, once per transaction id, and return the inserted rows.

    Existing ids are tracked in keyed state, so duplicates are ignored however late they arrive,
    without a table scan per batch. The state is seeded with the table's ids on the first run, and
    again if another job has written to the table. If an id's earliest arrival lands after a later
    one was inserted, it replaces that row. Inserted rows retain their `arrival_id`.
    """
    outputs = OutputFolder(spark, output_dir, "stream_insert_ignore")
    facts = live_facts(outputs, data_dir)
    candidate_log = outputs.log("id_claims", ARRIVALS.schema)
    *_, last_external_write = (
        write for write in facts.writes() if not write.tag.startswith("inserts_")
    )
    posted_ids = facts.read().filter("arrival_id IS NULL").select("transaction_id")
    candidate_log.append(posted_ids, f"posted_{last_external_write.number}")

    def stage_arrivals(arrivals: DataFrame, tag: str) -> None:
        validated = validate_arrivals(arrivals, read_table(spark, data_dir, CUSTOMERS))
        candidates = first_per_key(
            get_valid_arrivals(validated), "transaction_id", ARRIVAL_ORDER
        )
        run_concurrently(
            spark,
            partial(candidate_log.append, candidates, tag),
            partial(
                outputs.table("quarantined_arrivals").append, rejected(validated), tag
            ),
        )

    def write_facts(earliest_arrivals: DataFrame, tag: str) -> None:
        if earliest_arrivals.filter("is_correction").isEmpty():
            facts.append(
                prepare_new_facts(earliest_arrivals, "arrived", "arrival_id"), tag
            )
        else:
            upsert_versions(
                facts,
                materialize(with_stored_month(earliest_arrivals, facts)),
                tag,
                "arrival_id",
            )

    earliest_arrivals = track_earliest_arrivals(
        read_table_stream(candidate_log)
    ).filter("arrival_id IS NOT NULL")
    run_flows(
        outputs,
        interval,
        Flow(
            "claims",
            read_stream(spark, data_dir, ARRIVALS, files_per_batch),
            stage_arrivals,
        ),
        Flow(
            "inserts",
            earliest_arrivals,
            write_facts,
            stateful=True,
            logs=[candidate_log],
        ),
    )
    return (
        facts.read()
        .dropna(subset="arrival_id")
        .select("arrival_id", *TRANSACTIONS.columns)
    )
