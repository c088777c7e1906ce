"""Tests for batch job outputs, metrics and rerun behaviour."""

from pathlib import Path

import pyarrow.parquet as pq

from fluxloom.models.shapes import BLOCK, ONE_STEP
from fluxloom.plans import evaluation, feed, publishing, samples, series
from fluxloom.sources.model_store import load_model
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import at, write_tables
from tests.outputs import read_csv_rows, list_data_files, read_metrics, read_json_lines


def test_hourly_files_are_sorted_by_time_and_row_counts_are_reported(
    spark, odd_tables, output
):
    hourly_rows = collect_sorted_rows(
        publishing.hourly_forecast_files(spark, odd_tables, output)
    )
    written_hours = [
        row["hour_start"] for row in read_csv_rows(f"{output}/hourly/run_id=3")
    ]
    assert written_hours == sorted(
        str(row["hour_start"]) for row in hourly_rows if row["run_id"] == 3
    )
    assert "2024-03-10 02:00:00" in written_hours
    n_read = pq.read_table(f"{odd_tables}/forecast_rows.parquet").num_rows
    assert read_metrics(output, "hourly_forecasts") == {
        "minute_rows_read": n_read,
        "hourly_rows_written": len(hourly_rows),
    }


def test_passed_and_quarantined_counts_sum_to_input_count(spark, odd_tables, output):
    reasons = [
        row["reason"]
        for row in collect_sorted_rows(
            feed.quarantine_feed_records(spark, odd_tables, output)
        )
    ]
    n_passed = pq.read_table(f"{output}/records/table=passed").num_rows
    assert (
        n_passed + len(reasons)
        == pq.read_table(f"{odd_tables}/feed_records.parquet").num_rows
    )
    assert read_metrics(output, "feed_records") == {
        "passed": n_passed,
        **{reason: reasons.count(reason) for reason in reasons},
    }


def test_minute_csv_is_usable_as_input_table_and_malformed_values_are_counted(
    spark, odd_tables, output
):
    parsed_rows = collect_sorted_rows(series.read_minute_csv(spark, odd_tables, output))
    null_counts = read_metrics(output, "null_cells")
    assert {column: counts["null"] for column, counts in null_counts.items()} == {
        column: sum(row[column] is None for row in parsed_rows)
        for column in ("ts", "long_flux", "short_flux", "goes_class")
    }
    assert 0 < null_counts["ts"]["became_null"] < null_counts["ts"]["null"]
    assert_same_rows(
        series.gap_report(spark, output),
        collect_sorted_rows(series.gap_report(spark, odd_tables)),
    )


def test_scoring_accepts_separate_actuals_path_and_reports_runs_without_actuals(
    spark, tmp_path, output
):
    runs = [(1, 1, "block", at(0)), (2, 2, "block", at(0))]
    predicted_rows = [(run_id, at(0), 1e-6, "C") for run_id in (1, 1, 2)] + [
        (1, at(1), None, "")
    ]
    measured_rows = [(1, str(at(0)), "", "", label) for label in ("C", "c", None)] + [
        (1, str(at(1)), "", "", "")
    ]
    tables = write_tables(
        tmp_path / "runs", forecast_runs=runs, forecast_rows=predicted_rows
    )
    actuals_dir = write_tables(tmp_path / "actuals", minute_rows=measured_rows)
    scores = collect_sorted_rows(
        evaluation.score_forecast_accuracy(spark, tables, output, actuals_dir)
    )
    assert {row["run_id"]: (row["n_compared"], row["n_matched"]) for row in scores} == {
        1: (7, 3),
        2: (0, 0),
    }
    assert [
        row["run_id"]
        for row in read_json_lines(f"{output}/reports/runs_without_actuals")
    ] == [2]


def test_publishing_keeps_latest_run_per_output_name_and_preserves_other_outputs(
    spark, tmp_path, output
):
    def publish(run_id, issued_minute, minutes):
        tables = write_tables(
            tmp_path / f"run-{run_id}",
            forecast_runs=[(run_id, 1, "block", at(issued_minute))],
            forecast_rows=[(run_id, at(minute), 1e-6, "C") for minute in minutes],
        )
        published_rows = collect_sorted_rows(
            publishing.publish_forecasts(spark, tables, output)
        )
        return {
            row["output_name"][-2:]: (row["run_id"], row["n_rows"])
            for row in published_rows
        }

    publish(1, issued_minute=0, minutes=[1440])
    other_output_files = list_data_files(output)
    assert publish(2, issued_minute=5, minutes=[0, 1, 2]) == {
        "07": (2, 3),
        "08": (1, 1),
    }
    assert publish(3, issued_minute=9, minutes=[7]) == {"07": (3, 1), "08": (1, 1)}
    assert publish(4, issued_minute=8, minutes=[0, 1]) == {"07": (3, 1), "08": (1, 1)}
    assert other_output_files < list_data_files(output)


def test_stored_samples_contain_all_inputs_and_targets(spark, sample_tables, output):
    _, inputs, targets = brute_force.build_samples(sample_tables, 1440, range(60), 60)
    samples.block_samples(spark, sample_tables, output)
    stored_samples = pq.read_table(f"{output}/block_samples").sort_by(
        [("sensor_id", "ascending"), ("ts", "ascending")]
    )
    for column, expected in (("inputs", inputs), ("targets", targets)):
        assert (
            abs(
                stored_samples[column].combine_chunks().flatten().to_numpy()
                - expected.ravel()
            ).max()
            < 1e-12
        )


def test_scaler_jobs_save_all_four_scalers_for_forecasting(
    spark, sample_tables, output
):
    jobs = (
        samples.fit_lag_scaler,
        samples.fit_channel_scaler,
        samples.fit_target_scalers,
    )
    lag_rows, channel_rows, target_rows = (
        sorted(job(spark, sample_tables, output).collect()) for job in jobs
    )
    one_step, block = (
        load_model(spark, f"{output},{sample_tables}", shape)
        for shape in (ONE_STEP, BLOCK)
    )
    loaded_scalers = (one_step.inputs, block.inputs, block.targets, one_step.targets)
    assert [
        pair for scaler in loaded_scalers for pair in zip(scaler.means, scaler.scales)
    ] == [
        (row.mean_value, row.scale_value)
        for row in lag_rows + channel_rows + target_rows
    ]
