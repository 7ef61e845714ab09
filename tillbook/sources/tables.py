"""Resolve and read the declared tables.

A data directory stores each table as `<name>.parquet` (a file or directory) or as the output of an
earlier job. Jobs accept one directory or a list of them. The first one containing a table takes
precedence, so a job's output can be layered over its input data. For tables stored elsewhere, such
as in a catalog, a dict of DataFrames keyed by table name can be used in place of a directory.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from tillbook.functions.banking import is_spend
from tillbook.functions.dates import month_start
from tillbook.schemas import STORED_FACTS, TRANSACTIONS, Table
from tillbook.session import create_literal_df, defaults
from tillbook.sources import files
from tillbook.sources.default_rules import DEFAULT_ROWS
from tillbook.sources.outputs import OutputFolder, OutputTable
from tillbook.sources.scratch import is_small, repartition_if_small

log = logging.getLogger(__name__)

Layer = str | os.PathLike | Mapping[str, DataFrame]
DataDir = Layer | Sequence[Layer]

_COPY_TAG = "copy_"
# Each write task sorts its rows by month, and decompressed rows take over 10x their on-disk size.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


class SchemaMismatchError(ValueError):
    """A declared column is missing from a stored table or has a different type."""


class InputChangedError(ValueError):
    """A job's current input differs from the input its target table was built from."""


@dataclass(frozen=True)
class _ExternalTable:
    """A Parquet file or directory written by an external process."""

    spark: SparkSession
    path: str
    schema: StructType | None

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, "parquet", self.schema)


def _layers(data_dir: DataDir) -> list[Layer]:
    return (
        [data_dir]
        if isinstance(data_dir, str | os.PathLike | Mapping)
        else list(data_dir)
    )


def prepend_layer(layer: Layer, data_dir: DataDir) -> DataDir:
    """Return the data layers with `layer` first, so that its tables take precedence."""
    return [layer, *_layers(data_dir)]


def data_folders(data_dir: DataDir) -> list[str]:
    return [
        os.fspath(layer)
        for layer in _layers(data_dir)
        if not isinstance(layer, Mapping)
    ]


def _resolve_source(
    spark: SparkSession, data_dir: DataDir, name: str, schema: StructType | None = None
) -> DataFrame | _ExternalTable | OutputTable | None:
    for layer in _layers(data_dir):
        if isinstance(layer, Mapping):
            if name in layer:
                return layer[name]
            continue
        outputs = OutputFolder(spark, os.fspath(layer))
        external_table = _ExternalTable(spark, f"{outputs.path}/{name}.parquet", schema)
        for source in (outputs.table(name, schema), external_table):
            if source.exists():
                return source
    return None


def _open(
    spark: SparkSession, data_dir: DataDir, name: str, schema: StructType | None
) -> DataFrame:
    source = _resolve_source(spark, data_dir, name, schema)
    if isinstance(source, DataFrame):
        return source.select(*schema.names) if schema else source
    if source is not None:
        return source.read()
    if name not in DEFAULT_ROWS:
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    log.warning("No table %s in %s; using the default rules", name, data_dir)
    return create_literal_df(spark, DEFAULT_ROWS[name], schema)


def has_table(spark: SparkSession, data_dir: DataDir, table: Table) -> bool:
    return _resolve_source(spark, data_dir, table.name) is not None


def fingerprint_tables(spark: SparkSession, data_dir: DataDir, *tables: Table) -> str:
    """Return a short fingerprint of the tables' files to distinguish a restart from a new run.

    A table passed as a DataFrame cannot be fingerprinted, so it is always treated as changed.
    """
    sources = [_resolve_source(spark, data_dir, table.name) for table in tables]
    if any(isinstance(source, DataFrame) for source in sources):
        return uuid.uuid4().hex[:12]
    fingerprints = [
        source and files.fingerprint_path(spark, source.path) for source in sources
    ]
    return hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:12]


def read_table(spark: SparkSession, data_dir: DataDir, table: Table) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return _open(spark, data_dir, table.name, table.schema).drop("month")


def read_transactions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the fact table with a `month` column, for partition pruning if partitioned by month."""
    df = _open(spark, data_dir, TRANSACTIONS.name, TRANSACTIONS.schema)
    return df if "month" in df.columns else df.withColumn("month", month_start())


def read_stored_facts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Like `read_transactions`, but include row lineage if the table is a job output."""
    source = _resolve_source(spark, data_dir, TRANSACTIONS.name, STORED_FACTS)
    return (
        source.read()
        if isinstance(source, OutputTable)
        else read_transactions(spark, data_dir)
    )


def read_spend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the transactions that count as spend: unflagged debits of any status."""
    return read_transactions(spark, data_dir).filter(is_spend())


def working_copy(outputs: OutputFolder, data_dir: DataDir, table: Table) -> OutputTable:
    """Return a copy of the table that a job can add to without modifying its input.

    The first run copies the input, or creates an empty table if there is none. Later runs reuse
    the copy and raise `InputChangedError` if the input rows have changed: continuing would ignore
    those changes, and copying again would lose the rows added since.
    """
    spark = outputs.spark
    target = outputs.table(table.name, table.schema)
    source = _resolve_source(spark, data_dir, table.name)
    tag = _COPY_TAG + fingerprint_tables(spark, data_dir, table)
    copy_tags = [
        write.tag for write in target.history() if write.tag.startswith(_COPY_TAG)
    ]
    if not target.exists():
        if source is None:
            target.replace(target.read(), tag)
        else:
            _copy_table(data_dir, table, target, tag)
    elif not (
        source is None or _is_same_table(source, target) or copy_tags[-1:] == [tag]
    ):
        snapshot = target.read_tag(copy_tags[-1]) if copy_tags else target.read()
        if _checksum(snapshot, table) != _checksum(
            read_table(spark, data_dir, table), table
        ):
            raise InputChangedError(
                f"{target.path} was built from another {table.name} than the given one. Use a new"
                " output folder, or name this one as the first data folder to go on with it."
            )
    return target


def fresh_copy(outputs: OutputFolder, data_dir: DataDir, table: Table) -> OutputTable:
    """Return a working copy reset from the input, unless the target is itself the input."""
    target = outputs.table(table.name, table.schema)
    if tag := new_copy_tag(target, data_dir, table):
        _copy_table(data_dir, table, target, tag)
    return target


def new_copy_tag(target: OutputTable, data_dir: DataDir, table: Table) -> str:
    """Return a new tag for a copy of the input, or an empty string if the target is the input."""
    is_input = _is_same_table(
        _resolve_source(target.spark, data_dir, table.name), target
    )
    return "" if is_input else _COPY_TAG + uuid.uuid4().hex[:12]


def _copy_table(data_dir: DataDir, table: Table, target: OutputTable, tag: str) -> None:
    df = read_table(target.spark, data_dir, table)
    if table is not TRANSACTIONS:
        target.replace(df, tag)
    elif is_small(df):
        target.replace(repartition_if_small(df, month_start()), tag)
    else:
        with defaults(target.spark, _SMALL_SPLIT_SETTINGS):
            target.replace(df, tag)


def _is_same_table(source: object, target: OutputTable) -> bool:
    if not isinstance(source, OutputTable):
        return False
    return files.qualify_path(target.spark, source.path) == files.qualify_path(
        target.spark, target.path
    )


def _checksum(df: DataFrame, table: Table) -> tuple:
    row_hash = xxhash64(to_json(struct(*table.columns))).cast("decimal(38)")
    return df.agg(count("*"), F.sum(row_hash)).first()


def check_schema(spark: SparkSession, data_dir: DataDir, table: Table) -> None:
    """Fail fast on a schema mismatch. A missing column would otherwise be read as nulls."""
    source = _resolve_source(spark, data_dir, table.name)
    if isinstance(source, OutputTable) and not source.folders():
        return
    actual_types = dict(_open(spark, data_dir, table.name, None).dtypes)
    mismatches = [
        f"{column.name} should be {expected_type} but is {actual_types.get(column.name, 'missing')}"
        for column in table.schema
        if actual_types.get(column.name)
        != (expected_type := column.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
