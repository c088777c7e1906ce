"""Jobs that serve requests from the stored minute table without rerunning collection."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.operators import serving
from fluxloom.plans.collection import build_minute_table
from fluxloom.session import checkpoint, new_scratch_path
from fluxloom.sources.folders import exists
from fluxloom.sources.kept_tables import PartitionedTable, partition_by_day
from fluxloom.sources.sinks import report_rows, write_table
from fluxloom.sources.tables import has_table, read_table

_MINUTES_SCHEMA = "sensor_id bigint, ts timestamp_ntz, long_flux double, short_flux double, goes_class string"


def _read_requests(spark: SparkSession, tables: str) -> DataFrame:
    span_builders = {
        "collect_requests": serving.range_spans,
        "report_requests": serving.day_spans,
    }
    request_dfs = [
        build_spans(read_table(spark, tables, name))
        for name, build_spans in span_builders.items()
        if has_table(spark, tables, name)
    ]
    if not request_dfs:
        raise FileNotFoundError(f"no table {' or '.join(span_builders)} in {tables}")
    return reduce(DataFrame.unionByName, request_dfs)


def serve_requests(
    spark: SparkSession, tables: str, store: str, output: str | None = None
) -> DataFrame:
    """Serve range and day requests from the minute table that `build_minute_table` wrote to the `store` directory.

    `tables` must contain `collect_requests`, `report_requests` or both. Partition pruning limits file listing and
    reads to the requested days, even when they are far apart. Identical spans are deduplicated per sensor. Writes
    `served_minutes`, and reports each request that is rejected or matches no minute rows, with the reason.
    """
    output = output or new_scratch_path(spark, "served")
    table = PartitionedTable(
        spark, store, _MINUTES_SCHEMA, partition_by_day("day"), f"{store}/minute_table"
    )
    if not exists(spark, table.path):
        raise FileNotFoundError(f"no minute table in {store}")
    stored_days = [
        date.fromisoformat(partition.removeprefix("day="))
        for partition in table.partitions()
    ]
    requests = checkpoint(_read_requests(spark, tables))
    spans = serving.clip_spans(
        requests, min(stored_days, default=date.max), max(stored_days, default=date.min)
    )
    requested_days = serving.get_span_days(spans)
    minutes = table.read(table.partitions_of(requested_days.keys))
    served_minutes = write_table(
        serving.join_minutes_to_spans(minutes, spans, requested_days),
        f"{output}/served_minutes",
    )

    has_no_minutes = F.col("reason") == "no_minutes"
    metrics = {
        "rejected": F.count_if(~has_no_minutes),
        "no_minutes": F.count_if(has_no_minutes),
    }
    report_rows(
        serving.find_unserved_requests(requests, served_minutes),
        output,
        "unanswered_requests",
        **metrics,
    )
    return served_minutes


def serve_stored_minutes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the minute table from the archive and feed, then serve all range and day requests from that table only."""
    output = output or new_scratch_path(spark, "served")
    build_minute_table(spark, tables, output)
    return serve_requests(spark, tables, output, output)
