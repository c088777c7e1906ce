"""Edge case tests for column expressions. The malformed strings are synthetic test data."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fluxloom.functions import clock, flux, text
from tests.made_up import INF, NAN


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = spark.createDataFrame(
            pa.table({"value": list(values)}), f"value {data_type}"
        )
        return df.select(expression(F.col("value"))).toArrow()[0].to_pylist()

    return evaluate_expression


def test_flare_class_lower_bounds_are_inclusive_and_missing_flux_is_class_a(evaluate):
    values = [1e-4, 9.99e-5, 1e-5, 1e-6, 1e-7, 9e-8, 0.0, -1.0, NAN, INF, None]
    assert (
        "".join(
            evaluate(
                lambda value: flux.flare_class(flux.finite_or_null(value)),
                "double",
                values,
            )
        )
        == "XMMCBAAAAAA"
    )


def test_log_flux_clips_to_lower_bound_and_preserves_nulls(evaluate):
    assert evaluate(flux.log_flux, "double", [None, 0.0, -1.0, 1e-12, 1e-6]) == [
        None,
        -12,
        -12,
        -12,
        -6,
    ]


def test_parse_flux_accepts_only_finite_decimal_numbers(evaluate):
    valid = {"1e-6": 1e-6, "  +2.5E-7 ": 2.5e-7, "-.5": -0.5, "3.": 3.0, "0": 0.0}
    invalid = [
        "",
        ".",
        "1e",
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        "nan",
        "Infinity",
        "1e999",
        "1 2",
        "\t1",
        "1\n",
        "１",
        None,
    ]
    assert evaluate(text.parse_flux, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_time_tag_converts_to_utc_and_rejects_invalid_tags(evaluate):
    valid = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.5Z": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2024-02-29T23:00:00.000001-05:30": datetime(2024, 3, 1, 4, 30, 0, 1),
        "2024-03-01T00:10:00+00:30": datetime(2024, 2, 29, 23, 40),
    }
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T00:00:60Z",
        "2024-03-01T00:00:00",
        "2024-03-01T00:00:00z",
        "2024-03-01T00:00:00.1234567Z",
        "2024-03-01T00:00:00+0530",
        "2024-03-01T00:00:00+05:60",
        "2024-03-01T00:00:00Z\n",
    ]
    parsed = evaluate(text.parse_time_tag, "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_date_requires_valid_date_in_exact_format(evaluate):
    values = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29T00:00:00",
        "20240229",
        "0000-01-01",
    ]
    assert evaluate(text.parse_date, "string", values) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_floor_timestamp_ignores_session_time_zone_and_rounds_down_before_epoch(
    evaluate,
):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    floored = evaluate(
        lambda ts: clock.floor_timestamp(ts, clock.MINUTE), "timestamp_ntz", timestamps
    )
    assert floored == [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59)]


def test_twelve_hour_labels(evaluate):
    assert (
        evaluate(clock.twelve_hour_label, "bigint", [0, 1, 11, 12, 13, 23])
        == "12AM 1AM 11AM 12PM 1PM 11PM".split()
    )
