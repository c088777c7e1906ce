"""Sliding windows over log-flux series, stored compactly as overlapping segments.

A window is anchored at a grid time: its inputs are the rows just before the *anchor*, and its targets lie at
or after it. Adjacent windows share nearly all their rows, so shuffling them individually would multiply the
data by the window length. A *segment* instead covers consecutive anchors and stores each required row once:

    sensor_id
    first_anchor   the time of the first anchor, in seconds
    n_anchors      the number of anchors in the segment
    values         log flux from the first anchor's oldest input onward; oldest first, long before short

Segments have a fixed maximum size and are partitioned by sensor and time range, so a long series does not
cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.clock import MINUTE, MINUTES_PER_DAY, from_second
from fluxloom.models.shapes import N_CHANNELS, SampleShape
from fluxloom.session import estimate_partition_count, get_parallelism

SEGMENT_MINUTES = MINUTES_PER_DAY

# Maximum number of consecutive segments shuffled as one chunk. Small inputs use fewer to keep all cores busy.
_SEGMENTS_PER_CHUNK = 8


def build_segments(
    series: DataFrame,
    anchors_from: Column,
    anchors_to: Column,
    rows_before: int,
    rows_after: int,
    stride: int = 1,
    segment_minutes: int = SEGMENT_MINUTES,
) -> DataFrame:
    """Group `build_log_series` output into segments, with an anchor every `stride` minutes between two bounds.

    A row is assigned to every segment with a window that includes it, but is shuffled only once per chunk of segments.
    Besides the segment columns, the result has the series' bounds in seconds, `anchors_from` and `anchors_to`, and
    `measured` with one entry per row of `values`.
    """
    if segment_minutes % stride:
        raise ValueError(
            f"a stride of {stride} minutes does not divide segments of {segment_minutes}"
        )
    segment_seconds = segment_minutes * MINUTE
    stride_seconds = stride * MINUTE
    start = F.col("anchors_from")
    end = F.col("anchors_to")
    second = F.col("second")
    min_anchor_offset = F.greatest(
        F.ceil((second - rows_after * MINUTE - start) / stride_seconds)
        * stride_seconds,
        F.lit(0),
    )
    max_anchor_offset = F.least(second + rows_before * MINUTE, end) - start
    n_partitions = estimate_partition_count(series)
    segments_per_chunk = min(max(n_partitions, 1), _SEGMENTS_PER_CHUNK)

    def explode_buckets(bucket_seconds: int) -> Column:
        return F.explode(
            F.sequence(
                F.floor(min_anchor_offset / bucket_seconds),
                F.floor(max_anchor_offset / bucket_seconds),
            )
        )

    bucketed = (
        series.withColumns({"anchors_from": anchors_from, "anchors_to": anchors_to})
        .where(min_anchor_offset <= max_anchor_offset)
        .withColumn("stretch", explode_buckets(segments_per_chunk * segment_seconds))
        .repartition(
            max(get_parallelism(series.sparkSession), n_partitions),
            "sensor_id",
            "stretch",
        )
        .withColumn("segment", explode_buckets(segment_seconds))
        .where(F.floor(F.col("segment") / segments_per_chunk) == F.col("stretch"))
    )
    row = F.struct(
        "second", F.array("log_long", "log_short").alias("values"), "measured"
    )
    first_anchor = start + F.col("segment") * segment_seconds
    n_anchors = F.least(
        F.floor((end - first_anchor) / stride_seconds) + 1,
        F.lit(segment_minutes // stride),
    )
    return (
        bucketed.groupBy(
            "sensor_id", "stretch", "segment", "anchors_from", "anchors_to"
        )
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .select(
            "sensor_id",
            first_anchor.alias("first_anchor"),
            n_anchors.cast("int").alias("n_anchors"),
            F.flatten("rows.values").alias("values"),
            F.col("rows.measured").alias("measured"),
            "anchors_from",
            "anchors_to",
        )
    )


def build_sample_segments(
    series: DataFrame, shape: SampleShape, segment_minutes: int = SEGMENT_MINUTES
) -> DataFrame:
    """Build the segments that hold all of a model's training samples, one sample per anchor."""
    return build_segments(
        series.withColumn("measured", F.lit(None).cast("double")),
        anchors_from=F.col("first_second") + shape.window * MINUTE,
        anchors_to=F.col("last_second") - shape.rows_after * MINUTE,
        rows_before=shape.window,
        rows_after=shape.rows_after,
        segment_minutes=segment_minutes,
    ).drop("measured")


def filter_samples_by_time(
    segments: DataFrame, since: Column | None = None, before: Column | None = None
) -> DataFrame:
    """Keep the samples anchored in [`since`, `before`), both given in seconds, without a shuffle."""
    first_anchor = F.col("first_anchor")
    n_anchors = F.col("n_anchors")
    start_index = (
        F.lit(0)
        if since is None
        else F.greatest(F.ceil((since - first_anchor) / MINUTE), F.lit(0))
    )
    end_index = (
        n_anchors
        if before is None
        else F.least(F.ceil((before - first_anchor) / MINUTE), n_anchors)
    )
    n_selected = end_index - start_index
    n_values = F.size("values") - N_CHANNELS * (n_anchors - n_selected)
    aligned_start, aligned_end = (
        first_anchor + F.ceil((F.lit(bound) - first_anchor) / MINUTE) * MINUTE
        for bound in (since, before)
    )
    return segments.where(n_selected > 0).withColumns(
        {
            "first_anchor": first_anchor + start_index * MINUTE,
            "n_anchors": n_selected.cast("int"),
            "anchors_from": F.greatest("anchors_from", aligned_start),
            "anchors_to": F.least("anchors_to", aligned_end - MINUTE),
            "values": F.slice(
                "values",
                (N_CHANNELS * start_index + 1).cast("int"),
                n_values.cast("int"),
            ),
        }
    )


def hold_out_latest(
    segments: DataFrame, test_divisor: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split samples into (train, test), holding out each sensor's latest 1/`test_divisor`, rounded down."""
    n_samples = (F.col("anchors_to") - F.col("anchors_from")) / MINUTE + 1
    test_start = F.col("anchors_to") - (F.floor(n_samples / test_divisor) - 1) * MINUTE
    return filter_samples_by_time(segments, before=test_start), filter_samples_by_time(
        segments, since=test_start
    )


def explode_anchors(segments: DataFrame, stride: int = 1) -> DataFrame:
    """Return one row per anchor, with its timestamp `ts` and its index within the segment, `anchor_no`.

    Select from the result with `value_at` and `values_at`, which read the segment in place without copying it.
    """
    return segments.withColumn(
        "anchor_no", F.explode(F.sequence(F.lit(0), F.col("n_anchors") - 1))
    ).withColumns(
        {
            "ts": from_second(
                F.col("first_anchor") + F.col("anchor_no") * (stride * MINUTE)
            ),
            "rows_skipped": F.col("anchor_no") * stride,
        }
    )


def value_at(position: int) -> Column:
    """Return the value at `position` in an anchor's window, where 0 is the oldest input."""
    return F.expr(f"values[{N_CHANNELS} * rows_skipped + {position}]")


def values_at(position: int, count: int) -> Column:
    """Return `count` consecutive values of an anchor's window, starting at `position`."""
    return F.slice("values", N_CHANNELS * F.col("rows_skipped") + position + 1, count)


def unpack_segments(
    batches: Iterable[pd.DataFrame],
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each segment's rows (one column per channel) and anchor count. Runs inside a task."""
    for batch in batches:
        for values, n_anchors in zip(batch["values"], batch["n_anchors"]):
            yield values.reshape(-1, N_CHANNELS), int(n_anchors)
