"""Batch and streaming readers for the input tables, always using the declared schema.

A table is stored in a tables directory as `<name>.parquet`, falling back to `<name>.csv` or `<name>.json`
(JSON Lines). Each may be a single file or a directory of files. `tables` may be a comma-separated list of
directories; the first one containing a table is used, so a job's output can take precedence over other inputs.
`archive_samples` and `feed_records` may be partitioned by `day`, the UTC day on which a reading was taken.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fluxloom.operators.rows import KeySet
from fluxloom.sources.folders import exists, is_folder
from fluxloom.sources.schemas import SCHEMAS

# Standard CSV that preserves values exactly: quotes are escaped by doubling, and whitespace and newlines are kept.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS, "json": {}}


def get_table_columns(name: str) -> list[str]:
    """Return an input table's column names in schema order."""
    return StructType.fromDDL(SCHEMAS[name]).names


def locate_table(spark: SparkSession, tables: str, name: str) -> tuple[str, str]:
    """Return the first directory that contains the table, and the table's file format."""
    for folder, file_format in product(tables.split(","), _FORMAT_OPTIONS):
        if exists(spark, f"{folder}/{name}.{file_format}"):
            return folder, file_format
    raise FileNotFoundError(f"no table {name} in {tables}")


def has_table(spark: SparkSession, tables: str, name: str) -> bool:
    """Return whether the table exists in any of the directories."""
    candidates = product(tables.split(","), _FORMAT_OPTIONS)
    return any(
        exists(spark, f"{folder}/{name}.{file_format}")
        for folder, file_format in candidates
    )


def read_table(
    spark: SparkSession, tables: str, name: str, days: KeySet | None = None
) -> DataFrame:
    """Read an input table.

    If it is partitioned by `day`, only the partitions in `days` are scanned. The minimum and maximum day prune the
    scan at planning time, and dynamic partition pruning handles the days in between.
    """
    folder, file_format = locate_table(spark, tables, name)
    reader = spark.read.schema(SCHEMAS[name]).options(**_FORMAT_OPTIONS[file_format])
    df = reader.load(f"{folder}/{name}.{file_format}", file_format)
    if days and "day" in df.columns:
        df = KeySet.of(days.keys.select("day")).restrict(df)
    return df.selectExpr(*get_table_columns(name))


def stream_table(
    spark: SparkSession, tables: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first, picking up new files as they arrive."""
    folder, file_format = locate_table(spark, tables, name)
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **_FORMAT_OPTIONS[file_format]
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so wrap a single file's name in braces to make it a glob.
    table = f"{name}.{file_format}"
    path = (
        f"{folder}/{table}"
        if is_folder(spark, f"{folder}/{table}")
        else f"{folder}/{{{table}}}"
    )
    return reader.load(path, file_format).selectExpr(*get_table_columns(name))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
    )


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's Parquet table in schema column order, or return an empty DataFrame if it does not exist yet."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return empty_table(spark, fields)
    return spark.read.schema(fields).parquet(path).select(*fields.names)
