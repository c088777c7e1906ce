"""Tests that streaming output is independent of input order, batching and restarts."""

import time
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fluxloom.plans.feed_sql import CURRENT_PAIRS_SQL
from fluxloom.streaming import live, monitoring, monitoring_sql
from tests.compare import assert_matches_sql
from tests.made_up import LONG, SHORT, add_file, at, format_time_tag
from tests.outputs import list_data_files


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


@pytest.mark.parametrize("job", [live.stream_seed_buffers])
def test_single_late_record_does_not_rewrite_day_partition(
    spark, tmp_path, output, job
):
    add_file(tmp_path, "feed_records", make_fleet_day_records())
    job(spark, str(tmp_path), output)
    files_before = list_data_files(output)
    add_file(
        tmp_path,
        "feed_records",
        [(2, 7, at(5000), format_time_tag(at(120)), LONG, 1e-4)],
    )
    assert job(spark, str(tmp_path), output).count() == 20 * 12
    assert files_before < list_data_files(output)
    assert {
        pq.read_metadata(f"{output}/{name}").num_rows
        for name in list_data_files(output) - files_before
    } == {1}


def make_fleet_day_records():
    keys = product(range(20), range(0, 1440, 120), (LONG, SHORT))
    return [
        (1, sensor, at(minute), format_time_tag(at(minute)), energy, 1e-6)
        for sensor, minute, energy in keys
    ]


@pytest.mark.parametrize(
    ("fetched", "n_judged", "late"),
    [(1400, 1, []), (1200, 2, [1320]), (1000, 4, [1080, 1200, 1320])],
)
def test_new_delivery_rewrites_only_later_deliveries_for_same_sensor(
    spark, tmp_path, output, fetched, n_judged, late
):
    add_file(tmp_path, "feed_records", make_fleet_day_records())
    monitoring.stream_late_records(spark, str(tmp_path), output)
    files_before = list_data_files(output)
    add_file(
        tmp_path,
        "feed_records",
        [(2, 7, at(fetched), format_time_tag(at(1400)), LONG, 1e-6)],
    )
    assert_matches_sql(
        monitoring.stream_late_records(spark, str(tmp_path), output),
        monitoring_sql.LATE_DELIVERIES_SQL,
        str(tmp_path),
    )
    assert files_before < list_data_files(output)
    assert (
        pq.read_table(f"{output}/deliveries/rows/day=2024-03-07/load=1")[
            "sensor_id"
        ].to_pylist()
        == [7] * n_judged
    )
    late_records = pq.read_table(f"{output}/late_records/rows").to_pylist()
    assert sorted(row["ts"] for row in late_records) == [
        at(minute) for minute in late for _ in (LONG, SHORT)
    ]


def test_seed_buffer_evicts_state_older_than_window(spark, tmp_path, output):
    def process_batch(*readings):
        records = [
            (1, 1, at(50), format_time_tag(at(minute)), energy, 1e-6)
            for minute, energy in readings
        ]
        add_file(tmp_path, "feed_records", records)
        buffer_df = live.stream_seed_buffers(spark, str(tmp_path), output, window=2)
        return [row.ts for row in buffer_df.orderBy("age_rank").collect()]

    paired_readings = [
        (minute, energy) for minute in (1, 3, 5) for energy in (LONG, SHORT)
    ]
    assert process_batch(*paired_readings, (2, LONG), (4, LONG)) == [at(5), at(3)]
    assert sorted(pq.read_table(f"{output}/buffers/rows")["ts"].to_pylist()) == [
        at(3),
        at(4),
        at(5),
    ]
    assert process_batch((2, SHORT), (4, SHORT)) == [at(5), at(4)]
