"""Fully materialised training samples, for tools that cannot work on segments."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.clock import from_second
from fluxloom.models.shapes import N_CHANNELS, SampleShape
from fluxloom.operators.segments import explode_anchors, values_at
from fluxloom.sources.folders import absolute_path, is_mounted, staging_folder
from fluxloom.sources.sinks import write_table
from fluxloom.sources.tables import empty_table
from fluxloom.sources.task_files import task_file

# These rows are very wide, so use small row groups to limit a reader's batch to a few megabytes.
_ROW_GROUP_SIZE = 512
# Adjacent samples share long value sequences, which zstd can only exploit with dictionary encoding disabled.
_SPARK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": str(_ROW_GROUP_SIZE),
}
_ARROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "data_page_size": 2**22,
    "write_statistics": ["sensor_id", "ts"],
}
# Arrow writes a list in bulk only if its elements are non-nullable.
_VALUES_TYPE = pa.list_(pa.field("element", pa.float64(), nullable=False))
_SAMPLES_ARROW_SCHEMA = pa.schema(
    {
        "sensor_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "inputs": _VALUES_TYPE,
        "targets": _VALUES_TYPE,
    }
)
_READ_BATCH_SIZE = 64

_DESCRIPTION_SCHEMA = (
    "sensor_id bigint, ts timestamp_ntz, first_input double, last_input double, input_check double,"
    " first_target double, last_target double, target_check double"
)


def expand_samples(segments: DataFrame, shape: SampleShape) -> DataFrame:
    """Return one row per sample with its full `inputs` and `targets`. This multiplies the data by the window length."""
    long_values = F.filter("values", lambda _, position: position % N_CHANNELS == 0)
    first_target = F.col("rows_skipped") + shape.window + shape.target_rows.start
    return explode_anchors(segments.withColumn("long_values", long_values)).select(
        "sensor_id",
        "ts",
        values_at(0, shape.n_inputs).alias("inputs"),
        F.slice("long_values", first_target + 1, shape.n_targets).alias("targets"),
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), _VALUES_TYPE)


def _iter_row_groups(
    shape: SampleShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the same rows as `expand_samples`, in batches of at most `_ROW_GROUP_SIZE`."""
    for batch in batches:
        start_times = batch["first_ts"].to_numpy()
        anchor_counts = batch["n_anchors"].to_pylist()
        for sensor_id, first_ts, n_anchors, segment in zip(
            batch["sensor_id"], start_times, anchor_counts, batch["values"]
        ):
            values = segment.values.to_numpy()
            inputs = sliding_window_view(values, shape.n_inputs)[::N_CHANNELS]
            targets = sliding_window_view(
                values[shape.target_positions()[0] :: N_CHANNELS], shape.n_targets
            )
            for start in range(0, n_anchors, _ROW_GROUP_SIZE):
                indices = np.arange(start, min(start + _ROW_GROUP_SIZE, n_anchors))
                keys = pa.repeat(sensor_id, len(indices)), first_ts + indices.astype(
                    "timedelta64[m]"
                )
                yield pa.record_batch(
                    [
                        *keys,
                        _to_list_array(inputs[indices]),
                        _to_list_array(targets[indices]),
                    ],
                    schema=_SAMPLES_ARROW_SCHEMA,
                )


def _write_file(
    shape: SampleShape, folder: Path, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    row_groups = _iter_row_groups(shape, batches)
    if first_group := next(row_groups, None):
        with task_file(folder, "parquet") as file, pq.ParquetWriter(
            file, _SAMPLES_ARROW_SCHEMA, **_ARROW_WRITE_OPTIONS
        ) as writer:
            for row_group in chain([first_group], row_groups):
                writer.write_batch(row_group)
    yield from ()


def store_samples(segments: DataFrame, shape: SampleShape, path: str) -> DataFrame:
    """Overwrite a Parquet table with the `expand_samples` rows and return `describe_samples` of the stored data.

    Spark's Parquet writer and reader process lists one element at a time. To avoid that on a mounted filesystem,
    each task writes its segments' samples with Arrow, and a separate task reads each file back.
    """
    spark = segments.sparkSession
    samples = expand_samples(segments, shape)
    if not is_mounted(spark, path):
        return describe_samples(write_table(samples, path, _SPARK_WRITE_OPTIONS))
    timestamped = segments.select(
        "sensor_id",
        from_second(F.col("first_anchor")).alias("first_ts"),
        "n_anchors",
        "values",
    )
    with staging_folder(spark, path) as staging:
        staging_path = Path(absolute_path(spark, staging))
        timestamped.mapInArrow(
            partial(_write_file, shape, staging_path), "unused int"
        ).write.save(format="noop", mode="append")
        write_table(empty_table(spark, samples.schema), path)
        table_path = Path(absolute_path(spark, path))
        file_names = [file.name for file in staging_path.glob("*.parquet")]
        for name in file_names:
            (staging_path / name).rename(table_path / name)
    file_indices = spark.range(len(file_names), numPartitions=max(len(file_names), 1))
    return file_indices.mapInArrow(
        partial(_describe_files, table_path, file_names), _DESCRIPTION_SCHEMA
    )


def _describe_files(
    table: Path, names: list[str], numbers: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_index in chain.from_iterable(batch["id"].to_pylist() for batch in numbers):
        with pq.ParquetFile(table / names[file_index]) as file:
            for row_group in range(file.num_row_groups):
                batches = file.iter_batches(
                    _READ_BATCH_SIZE, [row_group], use_threads=False
                )
                yield from pa.Table.from_batches(
                    list(_describe_batches(batches))
                ).combine_chunks().to_batches()


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        columns = {"sensor_id": batch["sensor_id"], "ts": batch["ts"]}
        for part in ("input", "target"):
            values = batch[f"{part}s"].flatten().to_numpy().reshape(len(batch), -1)
            checksum = np.einsum("sp,p->s", values, np.arange(1.0, values.shape[1] + 1))
            columns |= {
                f"first_{part}": values[:, 0],
                f"last_{part}": values[:, -1],
                f"{part}_check": checksum,
            }
        yield pa.record_batch(columns)


def describe_samples(samples: DataFrame) -> DataFrame:
    """Return the first value, last value and checksum of each sample's inputs and targets, without a shuffle.

    The checksum is the sum of each value times its 1-based position, so it is order-sensitive. It is computed
    on Arrow batches because Spark would evaluate `aggregate` element by element in interpreted mode.
    """
    return samples.mapInArrow(_describe_batches, _DESCRIPTION_SCHEMA)
