"""Query plan tests for performance problems that would not show up on small tables."""

import re

import pytest
from pyspark.sql import DataFrame

from fluxloom.models.shapes import ONE_STEP
from fluxloom.operators import rows as row_operators
from fluxloom.operators.forecasting import build_seeds_from_pairs
from fluxloom.plans import feed, forecasts, samples, series
from fluxloom.plans.inputs import read_latest_seeds, read_pairs, read_samples
from fluxloom.session import get_parallelism
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.stops import InjectedFailure


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_feed_pairing_uses_one_scan_one_parse_and_one_shuffle(
    spark, odd_tables, plan_of
):
    plan = plan_of(feed.current_feed_pairs(spark, odd_tables))
    assert (
        plan.count("ReadSchema"),
        plan.count("RLIKE"),
        plan.count("hashpartitioning"),
    ) == (1, 1, 1)
    assert "download_id" not in plan


def get_pre_aggregation_steps(df, column):
    """Return the physical plan text from the scan that reads `column` up to the first aggregate or shuffle."""

    def find_path_to_scan(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        if not children:
            return (
                [node.metadata().apply("PushedFilters")]
                if column in node.schema().fieldNames()
                else None
            )
        child_path = next(filter(None, map(find_path_to_scan, children)), None)
        return child_path and [*child_path, node.simpleString(100)]

    steps = "\n".join(find_path_to_scan(df._jdf.queryExecution().sparkPlan()))
    return re.split("Aggregate|Exchange|SortMergeJoin", steps)[0]


@pytest.mark.parametrize(
    ("job", "owner", "step", "column", "bounded"),
    [
        (
            forecasts.day_report,
            forecasts,
            "checkpoint",
            "energy",
            ("sensor_id", "time_tag"),
        ),
        (
            forecasts.feed_day_slices,
            forecasts.day_reports,
            "day_slices",
            "energy",
            ("sensor_id", "time_tag"),
        ),
        (
            forecasts.validate_report_requests,
            forecasts.day_reports,
            "check_requests",
            "energy",
            ("time_tag",),
        ),
    ],
)
def test_request_filters_are_pushed_below_aggregation(
    spark, odd_tables, monkeypatch, job, owner, step, column, bounded
):
    def raise_with_last_df(*args):
        raise InjectedFailure([arg for arg in args if isinstance(arg, DataFrame)][-1])

    monkeypatch.setattr(owner, step, raise_with_last_df)
    with pytest.raises(InjectedFailure) as exc_info:
        job(spark, odd_tables)
    steps = get_pre_aggregation_steps(exc_info.value.args[0], column)
    assert "LeftSemi" in steps and all(
        f"GreaterThanOrEqual({name}," in steps for name in bounded
    )


def test_results_are_unchanged_when_keys_exceed_broadcast_threshold(
    spark, odd_tables, monkeypatch
):
    expected = collect_sorted_rows(forecasts.feed_day_slices(spark, odd_tables))
    monkeypatch.setattr(row_operators, "_BROADCAST_KEYS", 0)
    assert_same_rows(forecasts.feed_day_slices(spark, odd_tables), expected)


def test_cleaning_scans_minute_files_once(spark, odd_tables, plan_of):
    cleaned_df = series.clean_minute_series(spark, odd_tables)
    cleaned_df.collect()
    assert (
        plan_of(cleaned_df).partition("== Initial Plan ==")[0].count("Scan parquet")
        == 1
    )


@pytest.mark.parametrize(
    "job", [forecasts.score_one_step_samples, forecasts.backtest_blocks_daily]
)
def test_optimiser_does_not_duplicate_model_udf(spark, odd_tables, plan_of, job):
    assert plan_of(job(spark, odd_tables)).count(") ArrowEvalPython") == 1


def test_small_compute_heavy_model_inputs_are_partitioned_across_all_cores(
    spark, odd_tables
):
    input_dfs = [
        build_seeds_from_pairs(read_pairs(spark, odd_tables), ["sensor_id"], 720),
        read_latest_seeds(spark, odd_tables, 720),
        read_samples(spark, odd_tables, ONE_STEP),
    ]
    assert [df.rdd.getNumPartitions() for df in input_dfs] == [
        get_parallelism(spark)
    ] * 3


def test_stored_samples_are_summarised_without_shuffle_or_explode(
    spark, odd_tables, plan_of
):
    plan = plan_of(samples.one_step_samples(spark, odd_tables))
    assert "Exchange" not in plan and "Generate" not in plan
