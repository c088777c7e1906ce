"""Parse and deduplicate long-format live feed records from overlapping downloads into one reading per timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluxloom.functions.clock import HOUR, day_of, floor_timestamp
from fluxloom.functions.flux import CHANNELS, flare_class, is_same_class, finite_or_null
from fluxloom.functions.text import parse_channel, parse_time_tag
from fluxloom.operators.rows import KeySet, repeat_rows, with_parsed
from fluxloom.session import repartition_by_input_size

READING_KEY = ["sensor_id", "ts", "channel"]
REJECTION_REASONS = ("bad_time", "unknown_energy", "missing_flux")

READINGS_SCHEMA = "sensor_id bigint, ts timestamp_ntz, channel string, flux double"
VALUES_SCHEMA = f"{READINGS_SCHEMA}, fetched_at timestamp_ntz"
_VERSION_TYPE = "struct<fetched_at:timestamp_ntz, flux:double>"
INSTANTS_SCHEMA = (
    f"sensor_id bigint, ts timestamp_ntz, long {_VERSION_TYPE}, short {_VERSION_TYPE}, long_since timestamp_ntz,"
    " short_since timestamp_ntz"
)


def _version_struct() -> Column:
    """Return the sort key for a reading's versions: latest fetch first, then highest flux, with nulls last."""
    return F.struct("fetched_at", "flux")


def _value_for_channel(channel: str, value: Column) -> Column:
    return F.when(F.col("channel") == channel, value)


def _is_paired() -> Column:
    return F.col("long").isNotNull() & F.col("short").isNotNull()


def add_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a `reason` column with the first of `REJECTION_REASONS` that applies, or null for a valid record."""
    bad_time, unknown_energy, missing_flux = REJECTION_REASONS
    return with_parsed(
        records,
        "reason",
        F.when(parse_time_tag(F.col("time_tag")).isNull(), bad_time)
        .when(parse_channel(F.col("energy")).isNull(), unknown_energy)
        .when(finite_or_null(F.col("flux")).isNull(), missing_flux),
    )


def parse_valid_records(records: DataFrame) -> DataFrame:
    """Parse records with a valid time tag and a known energy into UTC `ts`, `channel` and finite or null `flux`."""
    return (
        records.withColumns(
            {
                "channel": parse_channel(F.col("energy")),
                "flux": finite_or_null(F.col("flux")),
            }
        )
        .filter(F.col("channel").isNotNull())
        .transform(with_parsed, "ts", parse_time_tag(F.col("time_tag")))
        .filter(F.col("ts").isNotNull())
    )


def parse_valid_records_for_days(records: DataFrame, sensor_days: KeySet) -> DataFrame:
    """Apply `parse_valid_records`, keeping only the given (sensor_id, day) keys.

    A valid tag starts with a date within one day of its UTC date, so a string range filter can be pushed to the scan.
    """
    min_day, max_day = sensor_days.bounds("day")
    upper_date = F.least(F.date_add(max_day, 1), F.expr("DATE '9999-12-31'")).cast(
        "string"
    )
    in_range = F.col("time_tag").between(
        F.date_sub(min_day, 1).cast("string"), F.concat(upper_date, F.lit("T24"))
    )
    return sensor_days.restrict(
        parse_valid_records(records.filter(in_range)), day=day_of(F.col("ts"))
    )


def current_values(records: DataFrame, *also: Column) -> DataFrame:
    """Return each reading's latest version, plus any aggregates in `also`. The output can be re-aggregated."""
    return (
        records.groupBy(*READING_KEY)
        .agg(F.max(_version_struct()).alias("current"), *also)
        .withColumns(
            {"flux": F.col("current.flux"), "fetched_at": F.col("current.fetched_at")}
        )
        .drop("current")
    )


def merge_instants(instants: DataFrame) -> DataFrame:
    """Merge `aggregate_instants` rows that share a sensor and timestamp."""
    return instants.groupBy("sensor_id", "ts").agg(
        *(F.max(channel).alias(channel) for channel in CHANNELS),
        *(F.min(f"{channel}_since").alias(f"{channel}_since") for channel in CHANNELS),
    )


def aggregate_instants(records: DataFrame) -> DataFrame:
    """Return one row per sensor and timestamp with each channel's latest version and first fetch time.

    Both channels are pivoted in a single aggregation, so pairing them needs no join.
    """
    return merge_instants(
        records.select(
            "sensor_id",
            "ts",
            *(
                _value_for_channel(channel, _version_struct()).alias(channel)
                for channel in CHANNELS
            ),
            *(
                _value_for_channel(channel, F.col("fetched_at")).alias(
                    f"{channel}_since"
                )
                for channel in CHANNELS
            ),
        )
    )


def build_pairs(instants: DataFrame) -> DataFrame:
    """Return the instants that have both channels, with their flare class and the later channel's arrival time."""
    return instants.filter(_is_paired()).select(
        "sensor_id",
        "ts",
        F.col("long.flux").alias("long_flux"),
        F.col("short.flux").alias("short_flux"),
        flare_class(F.col("long.flux")).alias("goes_class"),
        F.greatest("long_since", "short_since").alias("paired_at"),
    )


def prune_instants(instants: DataFrame, n_pairs: int) -> DataFrame:
    """Drop the instants that can no longer be among a sensor's latest `n_pairs` pairs.

    Unpaired instants are retained while a late-arriving channel could still qualify them. Whole hours are pruned
    by pair count first, so only the rows in a sensor's most recent hours are sorted together.
    """

    def count_newer_pairs(time_col: str) -> Column:
        newer_rows = (
            Window.partitionBy("sensor_id")
            .orderBy(F.desc(time_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("pairs").over(newer_rows), F.lit(0))

    within_limit = F.col("pairs_after") < n_pairs
    flagged = instants.withColumns(
        {"hour": floor_timestamp(F.col("ts"), HOUR), "pairs": _is_paired().cast("int")}
    )
    hourly_counts = flagged.groupBy("sensor_id", "hour").agg(
        F.sum("pairs").alias("pairs")
    )
    recent_hours = hourly_counts.withColumn(
        "pairs_after", count_newer_pairs("hour")
    ).filter(within_limit)
    return (
        flagged.join(recent_hours, ["sensor_id", "hour"], "left_semi")
        .withColumn("pairs_after", count_newer_pairs("ts"))
        .filter(within_limit)
        .select(instants.columns)
    )


def get_current_pairs(records: DataFrame) -> DataFrame:
    """Return the latest long and short flux, with the flare class, for each sensor and timestamp."""
    return build_pairs(
        aggregate_instants(repartition_by_input_size(records, "sensor_id", "ts"))
    ).drop("paired_at")


def find_unpaired_instants(records: DataFrame) -> DataFrame:
    """Return the instants for which only one channel was received."""
    return (
        records.groupBy("sensor_id", "ts")
        .agg(
            *(
                F.bool_or(F.col("channel") == channel).alias(f"has_{channel}")
                for channel in CHANNELS
            ),
            F.count_distinct("download_id").alias("n_downloads"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .filter(F.col("has_long") != F.col("has_short"))
        .select(
            "sensor_id",
            "ts",
            F.when(F.col("has_long"), "short")
            .otherwise("long")
            .alias("absent_channel"),
            "n_downloads",
            "first_fetched_at",
        )
    )


def pair_within_downloads(records: DataFrame) -> DataFrame:
    """Join long to short records on download, sensor and the raw time tag; duplicate records fan out.

    Duplicates are collapsed to counts before the join and expanded again after it, across many tasks.
    """
    join_keys = ["download_id", "sensor_id", "time_tag", "ts"]
    long_counts, short_counts = (
        records.filter(F.col("channel") == channel)
        .groupBy(*join_keys, F.col("flux").alias(f"{channel}_flux"))
        .agg(F.count("*").alias(f"n_{channel}"))
        for channel in CHANNELS
    )
    pair_counts = long_counts.join(short_counts, join_keys).withColumn(
        "copies", F.col("n_long") * F.col("n_short")
    )
    return repeat_rows(pair_counts.drop("time_tag", "n_long", "n_short"), "copies")


def find_revisions(records: DataFrame) -> DataFrame:
    """Return the fetches that changed a reading's non-null flux, flagging class changes on the long channel."""
    fetch_window = Window.partitionBy(*READING_KEY).orderBy("fetched_at")
    flux = F.col("flux")
    previous_flux = F.col("previous_flux")
    return (
        records.filter(flux.isNotNull())
        .groupBy(*READING_KEY, "fetched_at")
        .agg(F.max(flux).alias("flux"))
        .withColumns(
            {
                "previous_fetched_at": F.lag("fetched_at").over(fetch_window),
                "previous_flux": F.lag(flux).over(fetch_window),
            }
        )
        .filter(flux != previous_flux)
        .withColumn(
            "class_changed",
            _value_for_channel("long", ~is_same_class(flux, previous_flux)),
        )
    )
