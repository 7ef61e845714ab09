"""Output tables with atomic, idempotent writes.

Spark's overwrite mode deletes the old data before the new data exists, and its append mode
duplicates rows when a job is restarted. Every write is therefore staged, then renamed to a new
numbered subfolder of its table. Superseded data is moved out of the table's folder:

    quarantined_rows/write=00000002-full/
    quarantined_rows/write=00000003-append-batch_0/
    _superseded/quarantined_rows/write=00000001-full/

Any tool that reads the table's folder sees each row once. An interrupted job leaves the table
unchanged, a write whose tag is already committed is skipped, and no run deletes another run's
data. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DateType, StructType

from tillbook.functions.dates import month_start
from tillbook.schemas import TRANSACTIONS
from tillbook.session import create_literal_df
from tillbook.sources import files
from tillbook.sources.scratch import unique_path

log = logging.getLogger(__name__)

_WRITE_NAME_PATTERN = re.compile(r"write=(\d+)-([a-z]+)-?(.*)")
# An empty marker file named with this prefix and a month means the write replaces that partition.
_REPLACES_PREFIX = "_replaces-"
# Manifest of the individual files that a write replaces, as table-relative paths.
_REPLACED_FILES = "_replaced_files"
# Empty marker file, written once every file in the manifest has been moved out.
_MOVED_OUT_MARKER = "_moved_out"

LOG_FILE_ROWS = 50_000

# RFC 4180 with a header, and text written verbatim.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class TableWrite(NamedTuple):
    path: str
    number: int
    kind: str
    tag: str


class OutputTable:
    """A Parquet table with atomic overwrites and appends.

    With a declared schema, it reads as empty before its first write. `replace` and `append` return
    the written rows, read back from storage. As with any overwritten table, a DataFrame must be
    consumed before its underlying data is replaced.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        parent, _, name = path.rpartition("/")
        self._unfinished = f"{parent}/_unfinished/{name}"
        self._superseded = f"{parent}/_superseded/{name}"
        self._turn: Future | None = None
        self._own_writes: dict[str, files.ManagedFolder] = {}

    def after(self, dependency: Future | None) -> OutputTable:
        """Stage writes immediately, but commit them only after `dependency` succeeds."""
        self._turn = dependency
        return self

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        return self._write(df, "full", tag)

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        return self._write(df, "append", tag)

    def advance(self, df: DataFrame, tag: str = "") -> None:
        """Like `replace`, but for streaming: also delete this run's superseded writes."""
        self.replace(df, tag)
        for path, folder in list(self._own_writes.items()):
            if folder.path != path:
                self._own_writes.pop(path).remove()

    def replace_with(self, save: Callable[[str], None]) -> None:
        """Replace the contents with what `save` writes to a new folder, such as a fitted model."""
        self._commit(save, "full", "")
        self._retire_replaced()

    def exists(self) -> bool:
        return bool(self.writes())

    def has(self, tag: str) -> bool:
        return bool(self._tagged(tag))

    def writes(self) -> list[TableWrite]:
        """Return the current writes: the last full write and all later ones."""
        writes = self._writes_in(self.path)
        return writes[
            max((i for i, w in enumerate(writes) if w.kind == "full"), default=0) :
        ]

    def tags(self) -> list[str]:
        return [write.tag for write in self.writes()]

    def history(self) -> list[TableWrite]:
        """Return every write still in storage, current or superseded, oldest first."""
        writes = self._writes_in(self._superseded) + self._writes_in(self.path)
        return sorted(writes, key=lambda write: write.number)

    def read(self, without: str | None = None) -> DataFrame:
        """Read the current rows. A retried step passes its tag to exclude its own earlier write."""
        return self._load(self.folders(without), self.schema)

    def read_tag(self, tag: str, schema: StructType | None = None) -> DataFrame:
        """Read the rows of the write with this tag, even if later writes have superseded them."""
        dfs = [
            self._load([write.path], schema or self.schema)
            for write in self._tagged(tag)
        ]
        if not dfs:
            raise FileNotFoundError(f"{self.path} has no finished write tagged {tag!r}")
        return reduce(DataFrame.union, dfs)

    def folders(self, without: str | None = None) -> list[str]:
        """Return the folders that hold the current rows."""
        return [write.path for write in self.writes() if write.tag != without]

    def _writes_in(self, folder: str) -> list[TableWrite]:
        matches = map(
            _WRITE_NAME_PATTERN.fullmatch, files.list_names(self.spark, folder)
        )
        return [
            TableWrite(f"{folder}/{m[0]}", int(m[1]), m[2], m[3]) for m in matches if m
        ]

    def _tagged(self, tag: str) -> list[TableWrite]:
        """Return the latest write with this tag, which may have current and superseded parts."""
        tagged = [write for write in self.history() if write.tag == tag]
        return [write for write in tagged if write.number == tagged[-1].number]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str,
        markers: Mapping[str, Sequence[str]] | None = None,
    ) -> DataFrame:
        def save(folder: str) -> None:
            self._writer(df).save(folder)
            for marker, lines in (markers or {}).items():
                files.write_lines(self.spark, f"{folder}/{marker}", lines)

        # Never append the same rows twice, but allow a superseded full write to be repeated.
        if tag and (tag in self.tags() if kind == "full" else self.has(tag)):
            log.info("Kept the write %s to %s from an earlier attempt", tag, self.path)
            self._retire_replaced()
            return self.read_tag(tag, df.schema)
        path = self._commit(save, kind, tag)
        self._retire_replaced()
        return self._load([path], df.schema)

    def _commit(self, save: Callable[[str], None], kind: str, tag: str) -> str:
        number = 1 + max((write.number for write in self.writes()), default=0)
        path = f"{self.path}/write={number:08d}-{kind}" + (f"-{tag}" if tag else "")
        folder = files.ManagedFolder(
            self.spark, f"{self._unfinished}-{uuid.uuid4().hex}"
        )
        try:
            save(folder.path)
            if self._turn is not None:
                self._turn.result()
        except Exception:
            folder.remove()
            raise
        folder.move_to(path)
        self._own_writes[path] = folder
        log.info("Wrote %s", path)
        return path

    def _retire_replaced(self) -> None:
        """Move replaced data to `_superseded`. If interrupted, the next write resumes the move."""
        current = self.writes()
        for write in self._writes_in(self.path):
            if write not in current:
                self._retire(write.path)

    def _retired_path(self, path: str) -> str:
        return self._superseded + path.removeprefix(self.path)

    def _retire(self, path: str) -> None:
        target = self._retired_path(path)
        if files.exists(self.spark, target):
            target += "/_rest"
        if path in self._own_writes:
            self._own_writes[path].move_to(target)
        else:
            files.move(self.spark, path, target)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet").mode("append")

    def _load(self, paths: list[str], schema: StructType | None) -> DataFrame:
        if paths:
            return self.spark.read.load(paths, "parquet", schema)
        if schema is None:
            raise FileNotFoundError(f"{self.path} has no finished write")
        return create_literal_df(self.spark, [], schema)


def _has_files_to_move(entry_names: Sequence[str]) -> bool:
    return _REPLACED_FILES in entry_names and _MOVED_OUT_MARKER not in entry_names


class MonthlyTable(OutputTable):
    """An output table partitioned by the date column `month`, supporting partition overwrites."""

    def replace_months(
        self, df: DataFrame, months: Iterable[date], tag: str = ""
    ) -> DataFrame:
        """Atomically drop the given partitions and append `df`, whose rows may be in any month."""
        return self._write(
            df, "months", tag, {f"{_REPLACES_PREFIX}{month}": () for month in months}
        )

    def replace_files(
        self, df: DataFrame, paths: Sequence[str], tag: str = ""
    ) -> DataFrame:
        """Atomically replace the files at the given table-relative paths with `df`."""
        return self._write(df, "files", tag, {_REPLACED_FILES: paths})

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the files at the given table-relative paths."""
        return self._load([f"{self.path}/{path}" for path in paths], self.schema)

    def folders(self, without: str | None = None) -> list[str]:
        folders = []
        for write, (current, replaced) in self._parts().items():
            if current and write.tag != without:
                folders += current if replaced else [write.path]
        return folders

    def _parts(self) -> dict[TableWrite, tuple[list[str], list[str]]]:
        """Map each write in the table's folder to its current and replaced partition paths.

        A partition that may still contain a replaced file is listed as individual files.
        """
        paths_by_write = {}
        overwritten_months = set()
        all_overwritten = False
        files_to_move = defaultdict(set)
        for write in reversed(self._writes_in(self.path)):
            names = files.list_names(self.spark, write.path)
            current, replaced = paths_by_write[write] = [], []
            for name in names:
                if name.endswith(".parquet"):
                    raise ValueError(f"{write.path} is not divided by month")
                if name.startswith("month="):
                    is_replaced = (
                        all_overwritten
                        or name.removeprefix("month=") in overwritten_months
                    )
                    folder = f"{write.path}/{name}"
                    if is_replaced or folder not in files_to_move:
                        (replaced if is_replaced else current).append(folder)
                        continue
                    for file in files.list_names(self.spark, folder):
                        paths = replaced if file in files_to_move[folder] else current
                        paths.append(f"{folder}/{file}")
            if _has_files_to_move(names):
                for line in files.read_lines(
                    self.spark, f"{write.path}/{_REPLACED_FILES}"
                ):
                    folder, _, file = f"{self.path}/{line}".rpartition("/")
                    files_to_move[folder].add(file)
            overwritten_months |= {
                n.removeprefix(_REPLACES_PREFIX)
                for n in names
                if n.startswith(_REPLACES_PREFIX)
            }
            all_overwritten |= write.kind == "full"
        return paths_by_write

    def _retire_replaced(self) -> None:
        paths_by_write = self._parts()
        for _, replaced in paths_by_write.values():
            for path in replaced:
                if files.exists(self.spark, self._retired_path(path)):
                    # Move the remaining files next to those retired earlier, for `read_tag`.
                    for file in files.list_names(self.spark, path):
                        self._retire(f"{path}/{file}")
                self._retire(path)
        for write in paths_by_write:
            if _has_files_to_move(files.list_names(self.spark, write.path)):
                files.write_lines(self.spark, f"{write.path}/{_MOVED_OUT_MARKER}", ())
        super()._retire_replaced()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if "month" not in df.columns:
            df = df.withColumn("month", month_start())
        return super()._writer(df).partitionBy("month")

    def _load(self, paths: list[str], schema: StructType | None) -> DataFrame:
        if schema and "month" not in schema.names:
            schema = StructType(list(schema)).add("month", DateType())
        if not paths:
            return super()._load(paths, schema)
        base_path = paths[0].rpartition("/write=")[0]
        df = self.spark.read.load(paths, "parquet", schema, basePath=base_path)
        return df.select(*schema.names) if schema else df.drop("write")


class LogTable(OutputTable):
    """An output table used as input to keyed stateful processing.

    Narrow rows compress so well that a normal input partition holds tens of millions. Spark adds
    an open cost per file when packing partitions, so small files limit the rows each task sorts.
    """

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).option("maxRecordsPerFile", LOG_FILE_ROWS)


class CsvTable(OutputTable):
    """An output table of UTF-8 CSV files, each with a header, for spreadsheets and BI tools."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).format("csv").options(**CSV_OPTIONS)

    def _load(self, paths: list[str], schema: StructType | None) -> DataFrame:
        if not paths:
            return super()._load(paths, schema)
        return self.spark.read.csv(paths, schema, multiLine=True, **CSV_OPTIONS)


class OutputFolder:
    """The root folder for a job's tables. Defaults to a new folder inside the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None, job_name: str = "job"):
        self.spark = spark
        self.path = path or unique_path(spark, job_name)

    def table(self, name: str, schema: StructType | str | None = None) -> OutputTable:
        """Return the named table. The fact table is always partitioned by month."""
        table_cls = MonthlyTable if name == TRANSACTIONS.name else OutputTable
        return table_cls(self.spark, f"{self.path}/{name}", schema)

    def monthly(
        self, name: str, schema: StructType | str | None = None
    ) -> MonthlyTable:
        return MonthlyTable(self.spark, f"{self.path}/{name}_by_month", schema)

    def log(self, name: str, schema: StructType | str) -> LogTable:
        return LogTable(self.spark, f"{self.path}/{name}", schema)

    def csv(self, name: str, schema: StructType | str | None = None) -> CsvTable:
        return CsvTable(self.spark, f"{self.path}/{name}_csv", schema)

    def once(
        self, name: str, version: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Run a job stage idempotently: write the table unless it already has this version."""
        table = self.table(
            name, TRANSACTIONS.schema if name == TRANSACTIONS.name else None
        )
        is_committed = version in table.tags()
        return (
            table.read_tag(version) if is_committed else table.replace(build(), version)
        )
