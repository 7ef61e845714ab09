"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.session import BROADCAST_BYTES
from tillbook.sources import files

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/tillbook/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything materialized inside the `with` block when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def scratch_folder(spark: SparkSession, prefix: str = "scratch") -> str:
    """Create a folder deleted when the enclosing `scratch_scope`, or else the application, ends."""
    folder = files.ManagedFolder(spark, unique_path(spark, prefix))
    if (cleanup := _cleanup.get()) is None:
        folder.remove_at_exit()
    else:
        cleanup.callback(folder.remove)
    return folder.path


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch folder and read them back, computed once and with a known size."""
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    # Dictionary encoding would make these temporary files smaller, but much slower to write.
    writer = rows.write.option("parquet.enable.dictionary", False)
    writer.parquet(folder, mode="append", partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate results it materialized."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build())


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files, or a very large value if any size is unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the total size of the source files is within the broadcast threshold.

    File sizes are exact, unlike the optimizer's estimates for filters and aggregates. A source of
    unknown size never counts as small.
    """
    return stored_bytes(rows) <= BROADCAST_BYTES.value(rows.sparkSession)


def materialize_for_sizing(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary of large inputs so that `is_small` measures its size, not theirs."""
    return summary_df if is_small(summary_df) else materialize(summary_df)


def repartition_if_small(rows: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition an input too small to split across all cores, before expensive per-row work."""
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_partitions, *cols) if is_small(rows) else rows
