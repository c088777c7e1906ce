"""Jobs that process the live feed's raw downloads, records and current values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.functions.clock import MINUTE, floor_timestamp, timestamp_literal
from fluxloom.functions.flux import flare_class
from fluxloom.operators import feed
from fluxloom.operators.loads import LOADS_SCHEMA, last_action, load_range, with_load
from fluxloom.plans.inputs import read_feed, read_pairs
from fluxloom.session import new_scratch_path
from fluxloom.sources import payloads
from fluxloom.sources.kept_tables import (
    MergedTable,
    partition_by_day,
    new_load_id,
    merge_by_aggregation,
)
from fluxloom.sources.sinks import observe_metrics, report_metrics, write_split
from fluxloom.sources.tables import read_table


def read_feed_payloads(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse JSON payloads into typed feed records, and quarantine failed or malformed downloads.

    Writes `payloads/table=records` and `payloads/table=quarantine`, which holds each rejected body and its reason.
    """
    output = output or new_scratch_path(spark, "payloads")
    parsed = payloads.unpack_payloads(
        read_table(spark, tables, "feed_payloads")
    ).filter(F.col("status") != "empty")
    splits = write_split(
        parsed, f"{output}/payloads", F.col("status") == "ok", "records", "quarantine"
    )
    return payloads.payload_records(splits["records"])


def feed_download_status(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each download's status (failed, malformed, empty or ok) and the time range it covers."""
    return payloads.download_summaries(
        payloads.unpack_payloads(read_table(spark, tables, "feed_payloads"))
    )


def quarantine_feed_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid feed records with their rejection reasons.

    Writes `records/table=passed` and `records/table=quarantine`, and reports the count per reason.
    """
    output = output or new_scratch_path(spark, "quarantine")
    reason = F.col("reason")
    validated, observation = observe_metrics(
        feed.add_rejection_reason(read_table(spark, tables, "feed_records")),
        passed=F.count_if(reason.isNull()),
        **{name: F.count_if(reason == name) for name in feed.REJECTION_REASONS},
    )
    splits = write_split(
        validated, f"{output}/records", reason.isNull(), "passed", "quarantine"
    )
    report_metrics(spark, output, "feed_records", observation.get)
    return splits["quarantine"].drop("flux")


def align_feed_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Pair long and short flux readings within each download, without merging across downloads."""
    return feed.pair_within_downloads(read_feed(spark, tables)).withColumns(
        {
            "ts": floor_timestamp(F.col("ts"), MINUTE),
            "goes_class": flare_class(F.col("long_flux")),
        }
    )


def current_feed_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate overlapping downloads to the latest long/short pair and its flare class per sensor and timestamp."""
    return read_pairs(spark, tables)


def unpaired_feed_instants(spark: SparkSession, tables: str) -> DataFrame:
    """Find the timestamps dropped during pairing because only one channel was ever received."""
    return feed.find_unpaired_instants(read_feed(spark, tables))


def feed_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """List the readings revised by a later download, and flag whether the flare class changed."""
    return feed.find_revisions(read_feed(spark, tables))


def upsert_feed_load(records: DataFrame, table_path: str, load_no: int) -> DataFrame:
    """Upsert one numbered load of valid records into the day-partitioned table of current values at `table_path`.

    Keeps the latest version of each reading, so the upsert is idempotent.
    """
    table = MergedTable(
        records.sparkSession,
        table_path,
        f"{feed.VALUES_SCHEMA}, {LOADS_SCHEMA}",
        partition_by_day("ts"),
    )
    changes = with_load(feed.current_values(records), load_no)
    table.merge(
        new_load_id(), changes, merge_by_aggregation(feed.current_values, *load_range())
    )
    return table.read()


def upsert_feed_table(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    second_load_from: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Load the current feed values fetched before `second_load_from`, then upsert the remaining downloads.

    Writes the `feed_values` table. `last_action` shows whether the second load inserted, updated or kept each row.
    """
    table_path = f"{output or new_scratch_path(spark, 'feed-values')}/feed_values"
    records = read_feed(spark, tables)
    is_first_load = F.col("fetched_at") < timestamp_literal(second_load_from)
    upsert_feed_load(records.filter(is_first_load), table_path, load_no=1)
    merged = upsert_feed_load(records.filter(~is_first_load), table_path, load_no=2)
    return merged.select(
        *feed.READING_KEY, "flux", "fetched_at", last_action(load_no=2)
    )
