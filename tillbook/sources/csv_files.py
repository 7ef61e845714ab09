"""Read delivered CSV files as numbered lines and parse them into validated, typed records."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    every,
    explode,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    sort_array,
    struct,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillbook.functions.csv import (
    get_record_error,
    parse_record,
    count_separators,
    parse_typed_value,
    without_final_return,
)
from tillbook.operators.joins import lookup_join
from tillbook.schemas import CSV_LINES, FILE_KINDS, LINE_KEY, TEXT
from tillbook.session import create_literal_df
from tillbook.sources import files
from tillbook.sources.scratch import materialize, materialize_for_sizing
from tillbook.sources.tables import DataDir, data_folders, has_table, read_table

REJECTED_LINE_COLUMNS = [*LINE_KEY, "file_kind", "line_text", "reason"]
# One row per delivered file. A new `fingerprint` for the same name means the content changed.
DELIVERED_FILE_SCHEMA = "file_name string, file_kind string, fingerprint string"
# Chunk size for generating a span's line numbers, so arrays stay bounded for any file size.
RUN_LINES = 10_000

# Glob pattern for each kind of delivered file. Spark decompresses files automatically.
FILE_PATTERNS = {
    "branches": "branches*.csv*",
    "customers": "customers*.csv*",
    "transactions": "{transactions,cleaned}*.csv*",
    "staging": "{staging,raw}*.csv*",
}


def read_file_splits(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], file_kind: str
) -> DataFrame:
    """Read files as lines, with the start offset of each line's file split in `piece`."""
    return reader.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("piece"),
        lit(file_kind).alias("file_kind"),
        col("value").alias("line_text"),
    )


def assign_line_numbers(splits_df: DataFrame) -> DataFrame:
    """Convert `read_file_splits` output to `csv_lines`, so errors can report a file and line.

    Each task numbers the lines of its own splits. Cumulative line counts per split then convert
    those numbers to positions in the file.
    """
    splits_df = materialize(
        splits_df.withColumn("serial", monotonically_increasing_id())
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("piece")
    )
    offsets_df = (
        splits_df.groupBy("file_name", "piece")
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(
            "file_name", "piece", (cumulative_lines - col("last_serial")).alias("shift")
        )
    )
    return (
        lookup_join(
            splits_df,
            materialize_for_sizing(offsets_df),
            ["file_name", "piece"],
            "inner",
        )
        .withColumn("line_no", expr("serial + shift"))
        .select(*CSV_LINES.columns)
    )


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each record with quoted newlines into one row, keyed by its first line number.

    A multiline record spans from one line with an odd number of quotes to the next. Lines are
    merged only if they form a well-formed record, so a stray quote invalidates only its own line.
    Validation is done per line, so records can be any length and invalid spans are never collected
    into a single row.
    """
    has_odd_quotes = regexp_count("line_text", lit('"')) % 2 == 1
    boundaries_df = materialize(
        lines_df.filter(is_record() & has_odd_quotes).select(*LINE_KEY)
    )
    if boundaries_df.isEmpty():
        return lines_df

    file_window = Window.partitionBy("file_name").orderBy("line_no")
    spans_df = boundaries_df.select(
        "file_name",
        col("line_no").alias("first_no"),
        lead("line_no").over(file_window).alias("last_no"),
    )
    # Balance the quotes at both ends so that each line of a record parses as complete fields.
    text, quote = col("line_text"), lit('"')
    balanced = when(expr("line_no < last_no"), concat(text, quote))
    balanced = balanced.otherwise(without_final_return(text))
    balanced = when(expr("line_no > first_no"), concat(quote, balanced)).otherwise(
        balanced
    )
    kind = col("file_kind")
    field_count = coalesce(
        *(when(kind == k, len(table.columns)) for k, table in FILE_KINDS.items())
    )
    valid_spans_df = materialize(
        lines_df.join(_explode_line_spans(spans_df), LINE_KEY)
        .withColumn("commas", count_separators(balanced))
        .groupBy("file_name", col("first_no").alias("line_no"), "last_no", "file_kind")
        .agg(
            every(isnotnull("commas")).alias("is_sound"),
            F.sum("commas").alias("commas"),
        )
        .filter(col("is_sound") & (col("commas") + 1 == field_count))
        .withColumn(
            "is_taken", lag("last_no").over(file_window).eqNullSafe(col("line_no"))
        )
        .filter("NOT is_taken")
        .select("file_name", col("line_no").alias("first_no"), "last_no")
    )
    span_lines_df = _explode_line_spans(valid_spans_df)
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged_df = materialize(
        lines_df.join(span_lines_df, LINE_KEY)
        .groupBy("file_name", col("first_no").alias("line_no"), "file_kind")
        .agg(array_join(sorted_lines, "\n").alias("line_text"))
    )
    return lines_df.join(span_lines_df, LINE_KEY, "left_anti").unionByName(merged_df)


def _explode_line_spans(spans_df: DataFrame) -> DataFrame:
    """Explode each span into one row per `line_no`, from `first_no` to `last_no` inclusive."""
    chunk_starts = explode(sequence("first_no", "last_no", lit(RUN_LINES)))
    chunk = sequence("start", least(col("start") + RUN_LINES - 1, "last_no"))
    exploded_df = spans_df.withColumn("start", chunk_starts).withColumn(
        "line_no", explode(chunk)
    )
    # Force a sort-merge join, or Spark would broadcast based on the size before the explode.
    return exploded_df.drop("start").hint("merge")


def read_lines(
    spark: SparkSession, paths_by_kind: Mapping[str, list[str]]
) -> DataFrame:
    """Read the files of each kind as `csv_lines`, with one row per record."""
    split_dfs = [
        read_file_splits(spark.read, paths, kind)
        for kind, paths in paths_by_kind.items()
        if paths
    ]
    if not split_dfs:
        return create_literal_df(spark, [], CSV_LINES.schema)
    return merge_multiline_records(
        assign_line_numbers(reduce(DataFrame.union, split_dfs))
    )


def find_files(
    spark: SparkSession, data_dir: DataDir, patterns: Mapping[str, str] = FILE_PATTERNS
) -> dict[str, list[str]]:
    """Return the glob paths for each file kind, one per data folder with a matching file."""
    globs_by_kind = {}
    for kind, pattern in patterns.items():
        globs = (f"{folder}/{pattern}" for folder in data_folders(data_dir))
        if matching := [glob for glob in globs if files.glob_exists(spark, glob)]:
            globs_by_kind[kind] = matching
    if not globs_by_kind:
        raise FileNotFoundError(
            f"no file in {data_dir} matches {' or '.join(patterns.values())}"
        )
    return globs_by_kind


def list_deliveries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the files in `csv_lines`, or else in the data folders, as DELIVERED_FILE_SCHEMA rows.

    A staged file's fingerprint is a checksum of its lines. A physical file's fingerprint is its
    size and modification time, which avoids opening it.
    """
    if has_table(spark, data_dir, CSV_LINES):
        checksum = concat_ws(" ", count("*"), bit_xor(xxhash64("line_no", "line_text")))
        by_file = read_table(spark, data_dir, CSV_LINES).groupBy(
            "file_name", "file_kind"
        )
        return by_file.agg(checksum.alias("fingerprint"))
    listing_dfs = (
        spark.read.load(globs, "binaryFile").select(
            col("_metadata.file_path").alias("file_name"),
            lit(kind).alias("file_kind"),
            concat_ws(" ", "length", unix_millis("modificationTime")).alias(
                "fingerprint"
            ),
        )
        for kind, globs in find_files(spark, data_dir).items()
    )
    return reduce(DataFrame.union, listing_dfs)


def read_listed_files(data_dir: DataDir, files_df: DataFrame) -> DataFrame:
    """Read the lines of a subset of the files from `list_deliveries`, without opening others."""
    spark = files_df.sparkSession
    if has_table(spark, data_dir, CSV_LINES):
        lines_df = read_table(spark, data_dir, CSV_LINES)
        return lookup_join(
            lines_df, files_df.select("file_name"), ["file_name"], "inner"
        )
    paths_by_kind = defaultdict(list)
    for uri, kind in files_df.select("file_name", "file_kind").collect():
        paths_by_kind[kind].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)))
    return read_lines(spark, paths_by_kind)


def read_deliveries(spark: SparkSession, data_dir: DataDir, *kinds: str) -> DataFrame:
    """Read the `csv_lines` table if it exists, otherwise the delivered files of the given kinds."""
    if has_table(spark, data_dir, CSV_LINES):
        return read_table(spark, data_dir, CSV_LINES)
    patterns = {kind: FILE_PATTERNS[kind] for kind in kinds}
    return read_lines(spark, find_files(spark, data_dir, patterns))


def is_record() -> Column:
    """Return whether a `csv_lines` row is neither a header nor empty."""
    return (col("line_no") > 1) & ~col("line_text").isin("", "\r")


def malformed_reason() -> Column:
    """Return why a `csv_lines` row is malformed for its file kind, or null if it is well-formed."""
    line = without_final_return(col("line_text"))
    return coalesce(
        *(
            when(col("file_kind") == kind, get_record_error(line, len(table.columns)))
            for kind, table in FILE_KINDS.items()
        )
    )


def parse_text_records(lines_df: DataFrame, file_kind: str) -> DataFrame:
    """Parse `file_kind` records into string columns by position; `reason` flags malformed rows."""
    columns = FILE_KINDS[file_kind].columns
    fields = when(col("reason").isNull(), parse_record("line_text", columns))
    return (
        lines_df.filter((col("file_kind") == file_kind) & is_record())
        .withColumn("line_text", without_final_return(col("line_text")))
        .withColumn("reason", get_record_error("line_text", len(columns)))
        # Unlike "fields.*", a generator keeps later filters from parsing the line once per field.
        .select(*REJECTED_LINE_COLUMNS, inline_outer(array(fields)))
    )


def parse_typed_records(lines_df: DataFrame, file_kind: str) -> DataFrame:
    """Like `parse_text_records`, with schema types and defaults; `reason` holds the first error."""
    table = FILE_KINDS[file_kind]
    dtypes = {
        column.name: column.dataType
        for column in table.schema
        if column.dataType != TEXT
    }

    def text_or_default(name: str) -> Column:
        default = table.defaults.get(name)
        return col(name) if default is None else coalesce(name, lit(str(default)))

    parse_errors = [
        when(expr(f"{name} IS NULL AND {name}_text IS NOT NULL"), f"bad_{name}")
        for name in dtypes
    ]
    missing_errors = [when(isnull(name), f"missing_{name}") for name in table.required]
    return (
        parse_text_records(lines_df, file_kind)
        .withColumns({f"{name}_text": text_or_default(name) for name in dtypes})
        .withColumns(
            {
                name: parse_typed_value(col(f"{name}_text"), dtypes[name])
                for name in dtypes
            }
        )
        .withColumn("reason", coalesce("reason", *parse_errors, *missing_errors))
        .select(*REJECTED_LINE_COLUMNS, *table.columns)
    )


def with_csv_headers(df: DataFrame) -> DataFrame:
    """Rename columns to the headers expected by downstream spreadsheets and BI models."""
    return df.withColumnRenamed("is_outlier", "Is_Outlier")
