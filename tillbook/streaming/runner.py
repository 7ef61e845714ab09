"""Read tables as file streams and run micro-batch handlers with exactly-once semantics.

Handlers receive each batch with a tag that stays the same if Spark replays it after a restart.
Output tables skip writes whose tag is already committed, so a restart causes no data loss or
duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, current_timestamp, struct
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillbook.schemas import ARRIVAL_ORDER, Table
from tillbook.session import STATE_TASK_BYTES, at_least, defaults
from tillbook.sources import files
from tillbook.sources.outputs import LogTable, OutputFolder, OutputTable
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import DataDir, data_folders

# Spark's default state store would keep every key on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each executor holds one write buffer per state partition.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


class Flow(NamedTuple):
    """A streaming DataFrame and its micro-batch handler. Set `stateful` if the query keeps state.

    `logs` are the source tables of its aggregation; their size sets the number of state partitions.
    """

    name: str
    rows: DataFrame
    handle: Callable[[DataFrame, str], object]
    stateful: bool = False
    logs: Sequence[LogTable] = ()


def create_file_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create an oldest-first file stream reader. By default, Spark would skip week-old files."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_stream(
    spark: SparkSession,
    data_dir: DataDir,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files landing in `<table>.parquet` as a stream."""
    for folder in data_folders(data_dir):
        if files.exists(spark, f"{folder}/{table.name}.parquet"):
            reader = create_file_reader(spark, files_per_batch).schema(table.schema)
            # Use a glob so the path can be either a single file or a directory.
            return reader.parquet(f"{folder}/{{{table.name}.parquet}}")
    raise FileNotFoundError(f"no {table.name}.parquet in {data_dir}")


def read_table_stream(table: OutputTable) -> DataFrame:
    """Read an append-only table as a stream."""
    files.make_folder(table.spark, table.path)
    reader = create_file_reader(table.spark).schema(table.schema)
    return reader.parquet(table.path, recursiveFileLookup=True)


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add `batch_time` so aggregations can distinguish current-batch rows from those in state."""
    return stream.withColumn("batch_time", current_timestamp())


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    `dropDuplicates` would send every duplicate of a row to a single task. An aggregation combines
    duplicates map-side, before the shuffle.
    """
    return (
        with_batch_time(stream)
        .groupBy(struct(*stream.columns).alias("row"))
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("row.*")
    )


def track_earliest_arrivals(stream: DataFrame) -> DataFrame:
    """Emit each transaction's earliest known arrival whenever it changes.

    Files may land out of order. If an arrival predates one already emitted for the same id, it is
    also emitted, with `is_correction` set.
    """
    payload_cols = [
        name
        for name in stream.columns
        if name not in ("transaction_id", *ARRIVAL_ORDER)
    ]
    return (
        with_batch_time(stream)
        .groupBy("transaction_id")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, *payload_cols, "batch_time")).alias(
                "earliest"
            ),
            F.max("batch_time").alias("this_batch"),
            (F.min("batch_time") < F.max("batch_time")).alias("is_correction"),
        )
        .filter("earliest.batch_time = this_batch")
        .select("transaction_id", "earliest.*", "is_correction")
        .drop("batch_time")
    )


def compute_version_changes(versions: DataFrame) -> DataFrame:
    """Emit each batch's new current versions (`sign` 1) and retract the superseded ones (-1).

    Each transaction's versions are kept in keyed state, so a batch looks up only its own ids. The
    input should contain one version per id per batch. A version with null arrival columns, such as
    a posted row, sorts before any arrival.
    """
    payload_cols = [
        name
        for name in versions.columns
        if name not in ("transaction_id", *ARRIVAL_ORDER)
    ]
    state_entry = struct(
        "batch_time", struct(*ARRIVAL_ORDER, *payload_cols).alias("version")
    )
    return (
        with_batch_time(versions)
        .groupBy("transaction_id")
        .agg(
            collect_list(state_entry).alias("seen"),
            F.max("batch_time").alias("this_batch"),
        )
        .selectExpr(
            "array_max(seen.version) AS new",
            "array_max(filter(seen, each -> each.batch_time < this_batch).version) AS old",
        )
        .filter("NOT new <=> old")
        .selectExpr("stack(2, 1, new, -1, old) AS (sign, version)")
        .filter("version IS NOT NULL")
        .select("sign", "version.*")
    )


def run_flows(outputs: OutputFolder, interval: str | None, *flows: Flow) -> None:
    """Process all available files and return, or keep polling if `interval` is set.

    A flow may stream from a table written by an earlier flow.
    """
    queries: list[StreamingQuery] = []
    try:
        for flow in flows:
            queries.append(_start_query(flow, outputs, interval))
            if not interval:
                queries[-1].awaitTermination()
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _estimate_state_partitions(flow: Flow, spark: SparkSession) -> int:
    """Estimate the partition count needed to bound the log data each task sorts.

    Spark fixes the number of state partitions when the query first starts.
    """
    return sum(
        files.size(spark, log.path) for log in flow.logs
    ) // STATE_TASK_BYTES.value(spark)


def _start_query(
    flow: Flow, outputs: OutputFolder, interval: str | None
) -> StreamingQuery:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Evaluating a stateful batch updates the state, so it must happen exactly once: not once
        # per write, and even if a replayed batch skips all its writes. A stateless batch is
        # re-read from its files for each write, which is cheaper than caching it.
        with scratch_scope():
            flow.handle(
                materialize(batch) if flow.stateful else batch,
                f"{flow.name}_{batch_id}",
            )

    writer = (
        flow.rows.writeStream.foreachBatch(process_batch)
        .outputMode("update" if flow.stateful else "append")
        .option("checkpointLocation", f"{outputs.path}/_progress/{flow.name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    spark = outputs.spark
    num_partitions = _estimate_state_partitions(flow, spark)
    # A query copies the session's settings when it starts.
    with defaults(spark, _ROCKSDB_STATE_STORE_CONF), at_least(
        spark, "spark.sql.shuffle.partitions", num_partitions
    ):
        return writer.start()
