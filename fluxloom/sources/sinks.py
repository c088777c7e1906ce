"""Writers for tables, per-key CSV exports, JSON documents and job reports."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fluxloom.functions.clock import day_of
from fluxloom.functions.text import TIME_FORMAT
from fluxloom.session import repartition_across_cores, get_parallelism
from fluxloom.sources.folders import (
    absolute_path,
    exists,
    is_mounted,
    staging_folder,
    write_json,
)
from fluxloom.sources.tables import CSV_OPTIONS, read_stored
from fluxloom.sources.task_files import task_file

log = logging.getLogger("fluxloom")

_FILE_COLUMNS = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "timestampNTZFormat": TIME_FORMAT}
# Spark's placeholder for null values in partition folder names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_table(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    df.write.options(**(options or {})).parquet(path, mode="overwrite")
    return read_stored(df.sparkSession, path, df.schema)


def write_split(
    df: DataFrame, path: str, condition: Column, if_true: str, if_false: str
) -> dict[str, DataFrame]:
    """Split `df` by `condition` into two Parquet tables, `<path>/table=<name>`, in one pass, and read both back."""
    writer = df.withColumn(
        "table", F.when(condition, if_true).otherwise(if_false)
    ).write
    writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="table"
    )
    return {
        name: read_stored(df.sparkSession, f"{path}/table={name}", df.schema)
        for name in (if_true, if_false)
    }


def _write_partitioned(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    overwrite_mode: str,
    small_partitions: bool = False,
) -> None:
    # Rebalancing avoids small files while still splitting skewed partitions across several tasks.
    repartitioned_df = (
        repartition_across_cores(df, *columns)
        if small_partitions
        else df.hint("rebalance", *columns)
    )
    writer = repartitioned_df.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, mode="overwrite", partitionBy=list(columns))


def write_partitioned(df: DataFrame, path: str, *columns: str) -> None:
    """Overwrite an entire Parquet table, partitioned by `columns`."""
    _write_partitioned(df, path, columns, "static")


def replace_partitions(
    df: DataFrame, path: str, *columns: str, small_partitions: bool = False
) -> None:
    """Overwrite only the Parquet partitions present in `df` (dynamic partition overwrite).

    Set `small_partitions` to spread the write across all cores when its cost depends on partition count, not size.
    """
    _write_partitioned(df, path, columns, "dynamic", small_partitions)


def write_by_day(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table partitioned by `day`, derived from `ts`, and read it back."""
    write_partitioned(df.withColumn("day", day_of(F.col("ts"))), path, "day")
    return read_stored(df.sparkSession, path, df.schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV files, each with a header."""
    df.write.options(**_CSV_WRITE_OPTIONS).csv(path, mode="overwrite")


def _concat_lines_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Buffer]]:
    """Concatenate consecutive lines with the same key into one buffer. Each batch's last column holds the lines."""
    for batch in filter(len, batches):
        *keys, lines = batch.columns
        run_ends = sorted(
            {end for key in keys for end in pc.run_end_encode(key).run_ends.to_pylist()}
        )
        chunks = pc.binary_join(
            pa.ListArray.from_arrays([0, *run_ends], lines), pa.scalar("", lines.type)
        )
        for start, chunk in zip([0, *run_ends], chunks):
            yield tuple(key[start].as_py() for key in keys), chunk.as_buffer()


def _write_key_files(
    folder: Path, keys: Sequence[str], header: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for values, chunks in groupby(_concat_lines_by_key(batches), itemgetter(0)):
        path_parts = (
            f"{key}={_NULL_PARTITION_VALUE if value is None else value}"
            for key, value in zip(keys, values)
        )
        with task_file(folder.joinpath(*path_parts), "csv") as file:
            file.write(header.encode())
            file.writelines(chunk for _, chunk in chunks)
    yield from ()


def write_csv_folders(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write CSV partitioned by `keys`, overwriting only those keys' folders. Input partitions must be sorted by `keys`.

    Without its native library, Hadoop spawns three processes per output folder on a mounted file system, which takes
    longer than writing the rows. Tasks therefore write the files directly for new tables with integer keys on such a
    file system. Otherwise Spark's writer is used, since it escapes other key types and overwrites existing partitions.
    """
    spark = df.sparkSession
    columns = df.drop(*keys).columns
    has_integer_keys = all(
        isinstance(df.schema[key].dataType, IntegralType) for key in keys
    )
    if exists(spark, path) or not (has_integer_keys and is_mounted(spark, path)):
        df.write.options(
            **_CSV_WRITE_OPTIONS, partitionOverwriteMode="dynamic"
        ).partitionBy(*keys).csv(path, "overwrite")
        return

    def to_csv_line(fields: Sequence[Column | str]) -> Column:
        return F.concat(F.to_csv(F.struct(*fields), _CSV_WRITE_OPTIONS), F.lit("\n"))

    (header,) = (
        spark.range(1, numPartitions=1)
        .select(to_csv_line(list(map(F.lit, columns))))
        .first()
    )
    with staging_folder(spark, path) as staging_path:
        folder = Path(absolute_path(spark, staging_path))
        folder.mkdir(parents=True)
        lines_df = df.select(
            *keys, F.coalesce(to_csv_line(columns), F.lit("")).alias("_line")
        )
        write_df = lines_df.mapInArrow(
            partial(_write_key_files, folder, keys, header), "unused int"
        )
        write_df.write.save(format="noop", mode="append")
        folder.rename(absolute_path(spark, path))


def write_csv_per_key(
    df: DataFrame, path: str, keys: Sequence[str], time_col: str
) -> None:
    """Write each key's rows in time order to its own CSV folder, overwriting only those keys' folders.

    Rows with the same key and calendar month always share a file. To bound task size, longer exports may be split
    across several files, whose names sort chronologically. Range partitioning reads `df` twice.
    """
    range_df = df.repartitionByRange(
        get_parallelism(df.sparkSession),
        *keys,
        F.trunc(day_of(F.col(time_col)), "month"),
    )
    write_csv_folders(range_df.sortWithinPartitions(*keys, time_col), path, keys)


def truncate_csv_per_key(keys: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite any existing `write_csv_per_key` output for these keys with a header-only file."""
    if not exists(keys.sparkSession, path):
        return
    # Declare the key types to bypass partition type inference, which would parse `007` as 7.
    files_df = keys.sparkSession.read.load(
        path, "binaryFile", f"{_FILE_COLUMNS}, {keys.schema.toDDL()}"
    )
    stale_keys_df = keys.join(files_df.select(keys.columns), keys.columns, "left_semi")
    headers_df = stale_keys_df.withColumns({name: F.lit(name) for name in columns})
    headers_df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        keys.columns
    ).csv(path, mode="overwrite")


def write_documents(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder of JSON Lines files, keeping null fields, and read it back."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")


def observe_metrics(df: DataFrame, **figures: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected while `df` is written, avoiding a separate pass."""
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        ),
        observation,
    )


def total(column: str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def report_metrics(
    spark: SparkSession, output: str, name: str, figures: Mapping[str, object]
) -> None:
    """Log a job's metrics and write them to `<output>/reports/<name>.json`."""
    log.info(
        "%s: %s",
        name,
        ", ".join(f"{metric}={value}" for metric, value in figures.items()),
    )
    write_json(spark, f"{output}/reports/{name}.json", dict(figures))


def report_rows(df: DataFrame, output: str, name: str, **figures: Column) -> None:
    """Write `df` as JSON Lines to `<output>/reports/<name>`, and report its row count and the metrics in `figures`."""
    df, observation = observe_metrics(df, n_rows=F.count("*"), **figures)
    df.write.json(f"{output}/reports/{name}", mode="overwrite", ignoreNullFields=False)
    report_metrics(df.sparkSession, output, name, observation.get)
