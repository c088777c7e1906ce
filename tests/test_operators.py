"""Operator tests on handcrafted rows, focusing on day and segment boundaries."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fluxloom.functions.clock import timestamp_literal, to_second
from fluxloom.models.shapes import SampleShape
from fluxloom.operators import cleaning, history, scaling
from fluxloom.operators.rows import with_preceding_max, repeat_rows
from fluxloom.operators.samples import expand_samples
from fluxloom.operators.segments import (
    filter_samples_by_time,
    hold_out_latest,
    build_sample_segments,
)
from tests.brute_force import to_log_flux
from tests.compare import assert_same_rows
from tests.made_up import at

MINUTES_SCHEMA = (
    "sensor_id bigint, ts timestamp_ntz, long_flux double, short_flux double"
)
SMALL_SHAPE = SampleShape("small", window=7, target_rows=range(1, 4), rows_after=5)


def collect_in_time_order(df, column):
    return [row[column] for row in df.orderBy("ts").collect()]


def make_segments(spark, lengths, segment_minutes=4):
    """Build segments from series with a long log flux of `-row_index / 100` and a constant short flux."""
    rows = [
        (sensor_id, at(1430 + i), 10 ** (-i / 100), 3e-8)
        for sensor_id, n in enumerate(lengths)
        for i in range(n)
    ]
    return build_sample_segments(
        cleaning.build_log_series(spark.createDataFrame(rows, MINUTES_SCHEMA)),
        SMALL_SHAPE,
        segment_minutes,
    )


def expected_samples(sensor_id, anchors):
    return [
        {
            "sensor_id": sensor_id,
            "ts": at(1430 + anchor),
            "inputs": [
                value
                for i in range(anchor - 7, anchor)
                for value in (-i / 100, float(np.log10(3e-8)))
            ],
            "targets": [-(anchor + offset) / 100 for offset in (1, 2, 3)],
        }
        for anchor in anchors
    ]


def test_interpolate_fills_gaps_linearly_and_edges_with_nearest_value(spark):
    rows = [
        (1, at(minute), flux, None)
        for minute, flux in enumerate([None, 1.0, None, 3.0, None])
    ]
    cleaned_rows = (
        cleaning.interpolate(spark.createDataFrame(rows, MINUTES_SCHEMA))
        .orderBy("ts")
        .collect()
    )
    assert [
        (row.long_flux, row.long_measured, row.short_flux) for row in cleaned_rows
    ] == [
        (1, False, None),
        (1, True, None),
        (2, False, None),
        (3, True, None),
        (3, False, None),
    ]


def test_multi_day_gap_is_interpolated_linearly(spark):
    rows = [
        (1, at(100), 100.0, 1.0),
        (1, at(3000), None, 1.0),
        (1, at(6000), 6000.0, 1.0),
    ]
    minutes_df = spark.createDataFrame(rows, MINUTES_SCHEMA)
    assert collect_in_time_order(
        cleaning.interpolate(minutes_df), "long_flux"
    ) == pytest.approx(list(range(100, 6001)))
    assert collect_in_time_order(
        cleaning.build_log_series(minutes_df, last_minutes=3), "log_long"
    ) == pytest.approx(np.log10([5998, 5999, 6000]))


def test_densify_aligns_grid_to_first_timestamp_and_drops_off_grid_rows(spark):
    rows = [
        (1, at(0, 30), 1.0, 1.0),
        (1, at(2), 2.0, 2.0),
        (1, at(3, 30), 3.0, 3.0),
        (1, at(3, 30), 5.0, None),
    ]
    assert collect_in_time_order(
        cleaning.densify(spark.createDataFrame(rows, MINUTES_SCHEMA)), "long_flux"
    ) == [1, None, None, 4]


@pytest.mark.parametrize("segment_minutes", [1, 4, 1440])
def test_samples_are_independent_of_segment_boundaries(spark, segment_minutes):
    samples_df = expand_samples(
        make_segments(spark, [12, 13, 57], segment_minutes), SMALL_SHAPE
    )
    assert_same_rows(
        samples_df, expected_samples(1, [7]) + expected_samples(2, range(7, 52))
    )


def test_segment_size_is_bounded_for_long_series(spark):
    segment_stats = (
        make_segments(spark, [4000], segment_minutes=100)
        .agg(F.count("*"), F.max(F.size("values")))
        .first()
    )
    assert tuple(segment_stats) == (40, 2 * (7 + 100 + 5))


def test_time_filter_keeps_exactly_the_samples_in_range(spark):
    start, end = (
        to_second(timestamp_literal(at(1430 + offset))) for offset in (13, 22)
    )
    filtered_df = filter_samples_by_time(make_segments(spark, [13, 57]), start, end)
    assert_same_rows(
        expand_samples(filtered_df, SMALL_SHAPE), expected_samples(1, range(13, 22))
    )


def test_holds_out_latest_20_percent_per_sensor(spark):
    train_df, holdout_df = (
        expand_samples(split, SMALL_SHAPE)
        for split in hold_out_latest(make_segments(spark, [16, 26]))
    )
    assert_same_rows(
        train_df, expected_samples(0, range(7, 11)) + expected_samples(1, range(7, 19))
    )
    assert_same_rows(holdout_df, expected_samples(1, [19, 20]))


@pytest.mark.parametrize("lengths", [[13], [13, 14, 57]])
def test_scalers_use_population_moments_and_unit_scale_for_constant_features(
    spark, lengths
):
    samples = [
        sample
        for sensor_id, n in enumerate(lengths)
        for sample in expected_samples(sensor_id, range(7, n - 5))
    ]
    training_set = scaling.build_training_set(
        make_segments(spark, lengths), SMALL_SHAPE
    )
    assert training_set.n_samples == len(samples)
    for scaler, column in (
        (training_set.inputs, "inputs"),
        (training_set.targets, "targets"),
    ):
        values = np.array([sample[column] for sample in samples])
        assert scaler.means == pytest.approx(values.mean(axis=0), rel=1e-12)
        assert scaler.scales == pytest.approx(
            np.where(np.ptp(values, axis=0) == 0, 1, values.std(axis=0)), rel=1e-12
        )


def test_episodes_span_day_boundaries_and_split_on_missing_minutes(spark):
    flare_minutes = [*range(1400, 4330), 4331, *range(5750, 5760), *range(5761, 5770)]
    rows = [
        (1, at(minute), 3e-4 if minute in (2000, 3000) else 1e-5, None)
        for minute in flare_minutes
    ]
    episodes = (
        history.find_episodes(spark.createDataFrame(rows, MINUTES_SCHEMA))
        .orderBy("start_ts")
        .collect()
    )
    assert [
        (row.start_ts, row.n_minutes, row.peak_ts, row.peak_class) for row in episodes
    ] == [
        (at(1400), 2930, at(2000), "X"),
        (at(4331), 1, at(4331), "M"),
        (at(5750), 10, at(5750), "M"),
        (at(5761), 9, at(5761), "M"),
    ]


def test_with_preceding_max_computes_running_max_across_days(spark):
    rng = Random(1)
    rows = [
        (key, at(minute), rng.choice([None, rng.random()]))
        for key in (1, 2)
        for minute in range(0, 9000, 500)
    ]
    expected = [
        {
            "key": key,
            "ts": ts,
            "value": value,
            "before": max(
                (v for k, t, v in rows if k == key and t < ts and v is not None),
                default=None,
            ),
        }
        for key, ts, value in rows
    ]
    df = spark.createDataFrame(rows, "key bigint, ts timestamp_ntz, value double")
    assert_same_rows(with_preceding_max(df, "key", ["ts"], "value", "before"), expected)


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = {"none": 0, "one": 1, "portion": 10_000, "many": 250_001}
    repeated_df = repeat_rows(
        spark.createDataFrame(counts.items(), "name string, copies bigint"), "copies"
    )
    grouped = repeated_df.withColumn("task", F.spark_partition_id()).groupBy("name")
    actual = {
        row[0]: row[1:]
        for row in grouped.agg(F.count("*"), F.count_distinct("task") > 1).collect()
    }
    assert actual == {
        "one": (1, False),
        "portion": (10_000, False),
        "many": (250_001, True),
    }
