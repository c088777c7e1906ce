"""Edge-case tests for each job, using small synthetic datasets and hand-calculated expected results."""

from datetime import date
from math import e, sqrt

import pytest

from fluxloom.plans import evaluation, feed, forecasts, publishing, samples, series
from tests.compare import assert_same_rows
from tests.made_up import LONG, NAN, SHORT, at, format_time_tag, write_tables

DAY, WEEK = 1440, 7 * 1440
MARCH_7 = date(2024, 3, 7)
MARCH_8 = date(2024, 3, 8)


def assert_rows(actual_df, *expected):
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, row, strict=True)) for row in expected]
    )


def make_minute_row(sensor_id, minute, long_flux, short_flux="1e-7", label="C"):
    return sensor_id, str(at(minute)), long_flux, short_flux, label


def make_hourly_entries(*entries):
    return [
        dict(zip(("hour_of_day", "long_flux", "goes_class"), entry))
        for entry in entries
    ]


class TestFeed:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        records = [
            # 00:00:30 has two records per channel in download 1, a duplicate in download 2 and a revision in download 4.
            (1, 1, at(10), format_time_tag(at(0, 30)), LONG, 1e-5),
            (1, 1, at(10), format_time_tag(at(0, 30)), LONG, NAN),
            *[(1, 1, at(10), format_time_tag(at(0, 30)), SHORT, 1e-7)] * 2,
            (2, 1, at(20), format_time_tag(at(0, 30)), LONG, 1e-5),
            (3, 1, at(30), format_time_tag(at(0, 30)), SHORT, 2e-7),
            (4, 1, at(40), format_time_tag(at(0, 30)), LONG, 9e-6),
            # 23:59:59 uses a different UTC offset per channel; 23:59:59.5 falls outside every day's time range.
            (5, 1, at(DAY), "2024-03-07T23:59:59Z", LONG, 1e-4),
            (5, 1, at(DAY), "2024-03-08T01:59:59+02:00", SHORT, 3e-7),
            *(
                (5, 1, at(DAY), "2024-03-07T23:59:59.5Z", energy, 0.0)
                for energy in (LONG, SHORT)
            ),
            # 00:05 has no valid short-channel record in any download.
            *(
                (
                    download_id,
                    1,
                    at(10 * download_id),
                    format_time_tag(at(5)),
                    LONG,
                    None,
                )
                for download_id in (2, 2, 3)
            ),
            (2, 1, at(20), format_time_tag(at(5)), SHORT.upper(), 1e-7),
        ]
        requests = [
            (1, 1, "2024-03-07"),
            (2, 1, "2024-03-08"),
            (3, 1, "2024-03-08"),
            (4, 1, "2024-3-7"),
        ]
        return write_tables(
            tmp_path_factory.mktemp("feed"),
            feed_records=records,
            report_requests=requests,
        )

    def test_channels_join_on_download_and_raw_time_tag_and_duplicates_fan_out(
        self, spark, folder
    ):
        assert_rows(
            feed.align_feed_channels(spark, folder),
            *[(1, 1, at(0), 1e-5, 1e-7, "M"), (1, 1, at(0), None, 1e-7, "A")] * 2,
            (5, 1, at(DAY - 1), 0.0, 0.0, "A"),
        )

    def test_unpaired_check_spans_all_downloads_and_timestamp_formats(
        self, spark, folder
    ):
        assert_rows(
            feed.unpaired_feed_instants(spark, folder), (1, at(5), "short", 2, at(20))
        )

    def test_revision_is_compared_with_previous_fetch(self, spark, folder):
        assert_rows(
            feed.feed_revisions(spark, folder),
            (1, at(0, 30), "long", at(40), 9e-6, at(20), 1e-5, True),
            (1, at(0, 30), "short", at(30), 2e-7, at(10), 1e-7, None),
        )

    def test_day_slice_ends_at_last_whole_second_and_seeds_next_day(
        self, spark, folder
    ):
        pairs = [(at(0, 30), 9e-6, 2e-7, "C"), (at(DAY, -1), 1e-4, 3e-7, "X")]
        slices = [(MARCH_7, "actual"), (MARCH_8, "seed")]
        expected = [
            (1, day, ts, name, *values) for day, name in slices for ts, *values in pairs
        ]
        assert_rows(forecasts.feed_day_slices(spark, folder), *expected)


class TestShortSeries:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        rows = [
            make_minute_row(1, 0, "inf", ""),
            make_minute_row(1, 1, " 1e-6 ", "nan"),
            make_minute_row(1, 1, "1.9e-5", None, "m"),
            make_minute_row(1, 2.5, "1", "1", "X"),
            make_minute_row(1, 4, "0", "1,5", "A"),
            make_minute_row(1, 5, "", ""),
            (1, "2024-03-07T00:06:00", "1", "1", "X"),
            make_minute_row(2, 0, "1e-6"),
        ]
        scalers = [("block_x", [-6.0, -8.0], [2.0, 0.5])]
        return write_tables(
            tmp_path_factory.mktemp("short"), minute_rows=rows, model_scalers=scalers
        )

    def test_validation_counts_each_error_type(self, spark, folder):
        audit_df = series.validate_minute_files(spark, folder)
        assert_rows(
            audit_df, (1, 7, 1, 1, 1, 2, 5, 1, False), (2, 1, 0, 0, 0, 0, 0, 0, True)
        )

    def test_only_leading_gaps_are_backward_filled(self, spark, folder):
        filled = [(1e-5, -1), (1e-5, 0), (1e-5, 1), (1e-5, 2), (0.0, 0), (0.0, 1)]
        assert_rows(
            series.carry_fill_series(spark, folder),
            *(
                (1, at(minute), flux, None, age, None)
                for minute, (flux, age) in enumerate(filled)
            ),
            (2, at(0), 1e-6, 1e-7, 0, 0),
        )

    def test_reports_all_four_gap_types(self, spark, folder):
        assert_rows(
            series.gap_report(spark, folder),
            (1, "long", at(0), at(0), 1, "leading"),
            (1, "long", at(2), at(3), 2, "interior"),
            (1, "long", at(5), at(5), 1, "trailing"),
            (1, "short", at(0), at(5), 6, "whole"),
        )

    def test_standardization_round_trip_clips_zero_to_floor_and_preserves_nulls(
        self, spark, folder
    ):
        standardized_df = series.standardize_series(spark, folder)
        assert_rows(
            standardized_df.filter("minute(ts) IN (0, 4)"),
            (1, at(0), 0.5, None, 1e-5, None),
            (1, at(4), -3.0, None, 1e-12, None),
            (2, at(0), 0.0, 2.0, 1e-6, 1e-7),
        )


class TestLongSeries:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        rows = [
            *(make_minute_row(1, minute, "1e-6") for minute in (0, 718)),
            *(make_minute_row(2, minute, "-1") for minute in (0, 719)),
            *(make_minute_row(3, minute, "1e-6", "") for minute in (0, 1439)),
            *(
                make_minute_row(4, minute, flux)
                for minute, flux in ((0, "0"), (2, "2e-5"), (720, "1e-3"))
            ),
            (5, "soon", "1", "1", "X"),
        ]
        return write_tables(tmp_path_factory.mktemp("long"), minute_rows=rows)

    def test_seed_requires_full_window_and_both_channels(self, spark, folder):
        assert_rows(
            series.seed_readiness(spark, folder).filter("sensor_id != 4"),
            *(
                (1, model, "too_short", 719, at(0), at(718), None, None)
                for model in ("one_step", "block")
            ),
            (2, "one_step", "ready", 720, at(0), at(719), at(720), at(719 + DAY)),
            (2, "block", "too_short", 720, at(0), at(719), None, None),
            *(
                (3, model, "no_channel", 1440, at(0), at(1439), None, None)
                for model in ("one_step", "block")
            ),
            *(
                (5, model, "too_short", 0, None, None, None, None)
                for model in ("one_step", "block")
            ),
        )

    def test_seed_is_interpolated_using_earlier_rows_before_log_transform(
        self, spark, folder
    ):
        assert_rows(
            series.seed_windows(spark, folder).filter("slot NOT BETWEEN 1 AND 718"),
            *((2, slot, at(slot), -12.0, -7.0) for slot in (0, 719)),
            (4, 0, at(1), -5.0, -7.0),
            (4, 719, at(720), -3.0, -7.0),
        )

    def test_scaler_counts_each_minute_once_per_input_window(self, spark, tmp_path):
        # Only the first of the two input windows includes minute 0, and neither extends beyond minute 1,440.
        rows = [
            make_minute_row(1, minute, flux)
            for minute, flux in ((0, "1e-5"), (1, "1e-6"), (1440, "1e-6"), (1501, "1"))
        ]
        assert_rows(
            samples.fit_channel_scaler(spark, write_tables(tmp_path, minute_rows=rows)),
            ("long", 2880, -6 + 1 / 2880, sqrt(2879) / 2880),
            ("short", 2880, -7.0, 1.0),
        )


class TestPublishing:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        predicted = [(60, 0.5e-5), (60, 1.5e-5), (180, 0.0), (DAY, NAN)]
        return write_tables(
            tmp_path_factory.mktemp("publishing"),
            forecast_runs=[(1, 1, "block", at(0)), (2, 1, "block", at(0))],
            forecast_rows=[
                *((1, at(minute), flux, "X") for minute, flux in predicted),
                (2, None, 1.0, "X"),
            ],
            minute_rows=[
                make_minute_row(1, 59, "2e-6"),
                make_minute_row(1, 61, "1e-14"),
                make_minute_row(1, 62, "bad"),
            ],
        )

    def test_overlay_preserves_series_timestamps_and_does_not_clip_flux(
        self, spark, folder
    ):
        assert_rows(
            publishing.forecast_overlay(spark, folder),
            (1, "forecast", at(60), 1e-5, -5.0),
            (1, "forecast", at(180), 0.0, None),
            (1, "forecast", at(DAY), None, None),
            (1, "actual", at(61), 1e-14, -14.0),
            (1, "actual", at(62), None, None),
        )

    def test_day_reports_include_interior_empty_hours_and_default_to_empty_lists(
        self, spark, folder
    ):
        actual = make_hourly_entries((0, 2e-6, "C"), (1, 1e-14, "A"))
        predicted = make_hourly_entries((1, 1e-5, "M"), (2, None, "A"), (3, 0.0, "A"))
        assert_rows(
            publishing.day_report_documents(spark, folder),
            (1, MARCH_7, 1, actual, predicted),
            (1, MARCH_8, 1, [], make_hourly_entries((0, None, "A"))),
        )

    def test_dashboard_uses_latest_run_covering_full_day(self, spark, tmp_path):
        runs = [
            (1, 1, "block", at(5)),
            (2, 1, "block", at(5)),
            (3, 1, "block", at(6)),
            (4, 1, "block", at(4)),
        ]
        ends = {1: 1380, 2: 1380, 3: 1379, 4: 1380}
        rows = [
            (run, at(minute), flux, "?")
            for run, end in ends.items()
            for minute, flux in ((0, 1e-5), (end, 1e-4))
        ]
        hourly_df = publishing.dashboard_hours(
            spark, write_tables(tmp_path, forecast_runs=runs, forecast_rows=rows)
        )
        assert_rows(
            hourly_df.filter("hour_of_day IN (0, 11, 12, 23)"),
            (1, MARCH_7, 0, 2, "12AM", "M-Class", 3, "M-Class"),
            (1, MARCH_7, 11, 2, "11AM", "A-Class", 0, "M-Class"),
            (1, MARCH_7, 12, 2, "12PM", "A-Class", 0, "M-Class"),
            (1, MARCH_7, 23, 2, "11PM", "X-Class", 4, "M-Class"),
        )


class TestScoring:
    """Tests for evaluation metrics on the following scored points, shown as log flux:

    minute      59  60  6 days  7 days
    actual      -6  -5  -6      -6
    one_step 1  -6  -7                  (starts at minute 0, which is not scored)
    block 2     -4  -5
    block 3         -6                  (same issue time as run 2; the higher run ID counts as latest)
    block 4             -6      -6
    """

    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        predicted = {
            1: {0: None, 59: 1e-6, 60: 1e-7},
            2: {59: 1e-4, 60: 1e-5},
            3: {60: 1e-6},
            9: {60: 1e-5},
        }
        predicted[4] = {6 * DAY: 1e-6, WEEK: 1e-6}
        actual = [
            (-DAY, "1e-4"),
            (-1, "bad"),
            (0, "1e-4"),
            (59, "1e-6"),
            (59, "1e-6"),
            (60, "1e-5"),
        ]
        actual += [(5 * DAY, "1e-6"), (6 * DAY, "1e-6"), (WEEK, "1e-6")]
        return write_tables(
            tmp_path_factory.mktemp("scoring"),
            forecast_runs=[
                (1, 1, "one_step", at(0)),
                *((run, 1, "block", at(0)) for run in (2, 3, 4, 5)),
            ],
            forecast_rows=[
                (run, at(minute), flux, "A")
                for run, points in predicted.items()
                for minute, flux in points.items()
            ],
            minute_rows=[
                make_minute_row(1, minute, flux, label="A") for minute, flux in actual
            ],
            model_scalers=[("block_y", [-6.0] * 60, [1.0] + [2.0] * 59)],
        )

    def test_hourly_actuals_include_minutes_without_forecasts(self, spark, folder):
        assert_rows(
            evaluation.score_hourly_accuracy(spark, folder),
            (1, "one_step", 2, 0, 0.0),
            (2, "block", 2, 1, 0.5),
            (3, "block", 1, 0, 0.0),
            (4, "block", 2, 2, 1.0),
            (5, "block", 0, 0, None),
        )

    def test_weighted_loss_is_scaled_by_position_and_divided_by_point_count(
        self, spark, folder
    ):
        assert_rows(
            evaluation.weighted_forecast_loss(spark, folder),
            (1, "one_step", 2, 2 * e, 2.0),
            (2, "block", 2, 2.0, 2.0),
            (3, "block", 1, e, 1.0),
            (4, "block", 2, 0.0, 0.0),
        )

    def test_confusion_matrix_includes_zero_count_cells(self, spark, folder):
        matrix_df = evaluation.class_confusion_matrix(spark, folder)
        assert matrix_df.count() == 50
        assert_rows(
            matrix_df.filter(
                "model_name = 'block' AND (n_points > 0 OR concat(actual_class, predicted_class) IN ('AC', 'CA'))"
            ),
            ("block", "A", "C", 0, None, 0.0),
            ("block", "C", "A", 0, 0.0, None),
            ("block", "C", "C", 2, 2 / 3, 2 / 3),
            ("block", "C", "X", 1, 1 / 3, 1.0),
            ("block", "M", "C", 1, 0.5, 1 / 3),
            ("block", "M", "M", 1, 0.5, 1.0),
        )

    def test_lead_hours_are_measured_from_run_start_even_if_unscored(
        self, spark, folder
    ):
        assert_rows(
            evaluation.error_by_lead_hour(spark, folder),
            ("one_step", 0, 1, 0.0, 0.0, 0.0, 1.0),
            ("one_step", 1, 1, -2.0, 2.0, 2.0, 0.0),
            ("block", 0, 4, 0.25, 0.75, sqrt(5 / 4), 0.5),
            ("block", 24, 1, 0.0, 0.0, 0.0, 1.0),
        )

    def test_model_comparison_uses_latest_run_per_timestamp(self, spark, folder):
        assert_rows(
            evaluation.compare_models(spark, folder),
            (1, MARCH_7, 2, 1.0, 1.5, 1, 0, "one_step"),
        )

    def test_persistence_baseline_is_last_valid_value_strictly_before_run_start(
        self, spark, folder
    ):
        assert_rows(
            evaluation.persistence_skill(spark, folder),
            (1, "one_step", 2, at(-DAY), 1e-4, 2.0, 2.5, 0.2),
            (2, "block", 2, at(0), 1e-4, 2.0, 2.5, 0.2),
            (3, "block", 1, at(59), 1e-6, 1.0, 1.0, 0.0),
            (4, "block", 2, at(5 * DAY), 1e-6, 0.0, 0.0, None),
        )

    def test_flare_warnings_are_counted_per_run_and_hour_with_inclusive_threshold(
        self, spark, folder
    ):
        assert_rows(
            evaluation.flare_warning_skill(spark, folder),
            ("one_step", "C", 1, 1, 0, 0, 0.5, 0.0),
            ("one_step", "M", 0, 1, 0, 1, 0.0, None),
            ("one_step", "X", 0, 0, 0, 2, None, None),
            ("block", "C", 5, 0, 0, 0, 1.0, 0.0),
            ("block", "M", 1, 1, 1, 2, 0.5, 0.5),
            ("block", "X", 0, 0, 1, 4, None, 1.0),
        )

    def test_rolling_accuracy_window_spans_seven_calendar_days(self, spark, folder):
        assert_rows(
            evaluation.accuracy_trend(spark, folder),
            ("one_step", MARCH_7, 2, 0.5, 2, 0.5),
            ("block", MARCH_7, 3, 1 / 3, 3, 1 / 3),
            ("block", date(2024, 3, 13), 1, 1.0, 4, 0.5),
            ("block", date(2024, 3, 14), 1, 1.0, 2, 1.0),
        )
