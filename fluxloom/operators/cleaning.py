"""Resample each sensor's readings to a dense one-minute grid and fill missing values.

Gap filling needs the nearest measurement on either side of a minute, at any distance. A window partitioned
only by sensor would process its whole series in one task, so the series is split into *tiles*: up to 1,440
timestamps sharing a day and a second of the minute. The per-sensor window reads just one summary row per tile
to find the nearest measurements outside each tile. The minutes are then filled within each tile.

Input rows have `sensor_id`, `ts` (whole seconds) and valid or null `long_flux` and `short_flux`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fluxloom.functions.clock import DAY, MINUTE, from_second, to_second
from fluxloom.functions.flux import CHANNELS, log_flux

_TILE_KEY = ["sensor_id", "tile"]


def _tile_start(second: Column) -> Column:
    """Return the start time that identifies a tile: midnight of its day plus the second of the minute."""
    return second - second % DAY + second % MINUTE


def _minutes_between(start: Column, end: Column) -> Column:
    return F.floor((end - start) / MINUTE)


def _measurement(second: Column, flux: Column) -> Column:
    return F.when(
        flux.isNotNull(), F.struct(second.alias("second"), flux.alias("flux"))
    )


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return F.expr(f"lag({column}) IGNORE NULLS").over(window)


def _next_non_null(column: str, window: WindowSpec) -> Column:
    return F.expr(f"lead({column}) IGNORE NULLS").over(window)


def _aggregate_points(minutes: DataFrame) -> DataFrame:
    """Aggregate to one row per sensor and timestamp, so duplicates are merged before the shuffle."""
    return (
        minutes.filter(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("sensor_id", "ts")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.avg(f"{channel}_flux").alias(channel) for channel in CHANNELS),
        )
        .withColumn("second", to_second(F.col("ts")))
        # A non-nullable join key gets no inferred null filter, so both consumers reuse the same shuffle.
        .withColumn("tile", F.coalesce(_tile_start(F.col("second")), F.lit(0)))
        .drop("ts")
    )


def _summarise_tiles(points: DataFrame) -> DataFrame:
    """Summarise each grid-aligned tile with its first and last measurement per channel and the grid bounds."""
    boundary_aggs = []
    for channel in CHANNELS:
        measured_at = F.when(F.col(channel).isNotNull(), F.col("second"))
        boundary_aggs.append(
            _measurement(F.min(measured_at), F.min_by(channel, measured_at)).alias(
                f"{channel}_first"
            )
        )
        boundary_aggs.append(
            _measurement(F.max(measured_at), F.max_by(channel, measured_at)).alias(
                f"{channel}_last"
            )
        )
    window = Window.partitionBy("sensor_id")
    first = F.col("first_second")
    last = F.col("last_second")
    return (
        points.groupBy(*_TILE_KEY)
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            *boundary_aggs,
        )
        .withColumns(
            {
                "first_second": F.min(first).over(window),
                "last_second": F.max(last).over(window),
            }
        )
        .withColumn("last_second", last - (last - first) % MINUTE)
        .filter(F.col("tile") % MINUTE == first % MINUTE)
    )


def _build_grid_tiles(points: DataFrame) -> DataFrame:
    """Build all grid tiles, including empty ones, with the nearest measurements before and after each tile."""
    window = Window.partitionBy("sensor_id").orderBy("tile")
    with_neighbours = _summarise_tiles(points).select(
        "*",
        F.coalesce(
            F.lead("tile").over(window) - DAY, _tile_start(F.col("last_second"))
        ).alias("empty_until"),
        *(
            _previous_non_null(f"{channel}_last", window).alias(f"{channel}_before")
            for channel in CHANNELS
        ),
        *(
            _next_non_null(f"{channel}_first", window).alias(f"{channel}_after")
            for channel in CHANNELS
        ),
    )
    is_empty = F.col("grid_tile") > F.col("tile")
    return with_neighbours.withColumn(
        "grid_tile", F.explode(F.sequence("tile", "empty_until", F.lit(DAY)))
    ).select(
        "sensor_id",
        F.col("grid_tile").alias("tile"),
        "first_second",
        "last_second",
        *(
            F.coalesce(
                F.when(is_empty, F.col(f"{channel}_last")), f"{channel}_before"
            ).alias(f"{channel}_before")
            for channel in CHANNELS
        ),
        *(f"{channel}_after" for channel in CHANNELS),
    )


def build_minute_grid(minutes: DataFrame, last_minutes: int | None = None) -> DataFrame:
    """Return one row per sensor and grid timestamp, with each channel's nearest measurements.

    The grid starts at the sensor's earliest timestamp, including its seconds, and off-grid readings are
    dropped. `second`, `first_second` and `last_second` give the row's time and the grid bounds in seconds, and
    `n_rows` counts the readings at that time. `long_before` and `long_after` (likewise `short_`) are the
    nearest (second, flux) at or before and at or after it. `last_minutes` limits the output to that many of
    each sensor's latest grid timestamps; their nearest measurements may still be older.
    """
    points = _aggregate_points(minutes)
    output_start = F.col("first_second")
    if last_minutes is not None:
        output_start = F.greatest(
            output_start, F.col("last_second") - (last_minutes - 1) * MINUTE
        )
    tile_from = F.greatest("tile", "first_second")
    tile_to = F.least(F.col("tile") + (DAY - MINUTE), "last_second")
    tiles = _build_grid_tiles(points).filter(tile_to >= output_start)

    # Each point covers the grid timestamps since the previous point. The last point also covers the rest of its tile.
    point_second = F.col("second")
    window = Window.partitionBy(*_TILE_KEY).orderBy("second")
    intervals = (
        tiles.hint("shuffle_hash")
        .join(points, _TILE_KEY, "left")
        .withColumns(
            {
                channel: _measurement(point_second, F.col(channel))
                for channel in CHANNELS
            }
        )
        .withColumns(
            {
                "stretch_from": F.coalesce(
                    F.lag(point_second).over(window) + MINUTE, tile_from
                ),
                "stretch_to": F.when(
                    F.lead(point_second).over(window).isNull(), tile_to
                ).otherwise(point_second),
                **{
                    f"{c}_before": F.coalesce(
                        _previous_non_null(c, window), f"{c}_before"
                    )
                    for c in CHANNELS
                },
                **{
                    f"{c}_after": F.coalesce(_next_non_null(c, window), f"{c}_after")
                    for c in CHANNELS
                },
            }
        )
    )
    slot = F.col("slot")
    return (
        intervals.withColumn(
            "slot", F.explode(F.sequence("stretch_from", "stretch_to", F.lit(MINUTE)))
        )
        .filter(slot >= output_start)
        .select(
            "sensor_id",
            from_second(slot).alias("ts"),
            slot.alias("second"),
            "first_second",
            "last_second",
            F.when(slot == point_second, F.col("n_rows")).otherwise(0).alias("n_rows"),
            *(
                F.coalesce(
                    F.when(use_point, F.col(channel)), f"{channel}_{side}"
                ).alias(f"{channel}_{side}")
                for side, use_point in (
                    ("before", point_second <= slot),
                    ("after", point_second >= slot),
                )
                for channel in CHANNELS
            ),
        )
    )


def _measured_flux(channel: str) -> Column:
    return F.when(
        F.col(f"{channel}_before.second") == F.col("second"),
        F.col(f"{channel}_before.flux"),
    )


def _interpolated_flux(channel: str) -> Column:
    prev_second = F.col(f"{channel}_before.second")
    next_second = F.col(f"{channel}_after.second")
    prev_flux = F.col(f"{channel}_before.flux")
    next_flux = F.col(f"{channel}_after.flux")
    fraction = F.try_divide(F.col("second") - prev_second, next_second - prev_second)
    return F.coalesce(
        prev_flux + (next_flux - prev_flux) * fraction, prev_flux, next_flux
    )


def densify(minutes: DataFrame) -> DataFrame:
    """Resample to the minute grid, averaging the readings at each timestamp and leaving gaps null."""
    return build_minute_grid(minutes).select(
        "sensor_id",
        "ts",
        _minutes_between(F.col("first_second"), F.col("second")).alias("row_no"),
        "n_rows",
        *(_measured_flux(channel).alias(f"{channel}_flux") for channel in CHANNELS),
    )


def interpolate(minutes: DataFrame) -> DataFrame:
    """Linearly interpolate gaps in the grid. Leading and trailing gaps take the nearest measurement."""
    return build_minute_grid(minutes).select(
        "sensor_id",
        "ts",
        *(_interpolated_flux(channel).alias(f"{channel}_flux") for channel in CHANNELS),
        *(
            _measured_flux(channel).isNotNull().alias(f"{channel}_measured")
            for channel in CHANNELS
        ),
    )


def forward_fill(minutes: DataFrame) -> DataFrame:
    """Forward-fill the grid, back-fill leading gaps and add each value's age in minutes."""
    nearest = {
        channel: F.coalesce(f"{channel}_before", f"{channel}_after")
        for channel in CHANNELS
    }
    return build_minute_grid(minutes).select(
        "sensor_id",
        "ts",
        *(nearest[channel]["flux"].alias(f"{channel}_flux") for channel in CHANNELS),
        *(
            _minutes_between(nearest[channel]["second"], F.col("second")).alias(
                f"{channel}_age"
            )
            for channel in CHANNELS
        ),
    )


def find_gaps(minutes: DataFrame) -> DataFrame:
    """Return one row per sensor, channel and run of consecutive grid timestamps without a measurement."""
    channel_neighbours = [
        F.struct(
            F.lit(channel).alias("channel"),
            F.col(f"{channel}_before.second").alias("before"),
            F.col(f"{channel}_after.second").alias("after"),
        )
        for channel in CHANNELS
    ]
    before, after = F.col("before"), F.col("after")
    start = F.coalesce(before + MINUTE, "first_second")
    end = F.coalesce(after - MINUTE, "last_second")
    kind = (
        F.when(before.isNull() & after.isNull(), "whole")
        .when(before.isNull(), "leading")
        .when(after.isNull(), "trailing")
        .otherwise("interior")
    )
    return (
        build_minute_grid(minutes)
        .select(
            "sensor_id",
            "second",
            "first_second",
            "last_second",
            F.inline(F.array(*channel_neighbours)),
        )
        .filter(F.col("second") == start)
        .select(
            "sensor_id",
            "channel",
            from_second(start).alias("gap_start"),
            from_second(end).alias("gap_end"),
            (_minutes_between(start, end) + 1).alias("n_minutes"),
            kind.alias("kind"),
        )
    )


def build_log_series(minutes: DataFrame, last_minutes: int | None = None) -> DataFrame:
    """Build the model input series: interpolated log flux for sensors that have both channels.

    `measured` holds the raw long flux for scoring, and is null where the value was filled.
    """
    has_long, has_short = (
        F.coalesce(f"{channel}_before", f"{channel}_after").isNotNull()
        for channel in CHANNELS
    )
    return (
        build_minute_grid(minutes, last_minutes)
        .filter(has_long & has_short)
        .select(
            "sensor_id",
            "ts",
            "second",
            "first_second",
            "last_second",
            *(
                log_flux(_interpolated_flux(channel)).alias(f"log_{channel}")
                for channel in CHANNELS
            ),
            _measured_flux("long").alias("measured"),
        )
    )


def compute_series_extents(minutes: DataFrame) -> DataFrame:
    """Compute each sensor's grid length, bounds and whether it has both channels, without building the grid."""
    has_both_channels = (F.count("long_flux") > 0) & (F.count("short_flux") > 0)
    first = F.col("first_second")
    last = F.col("last_second")
    return (
        minutes.groupBy("sensor_id", F.second("ts"))
        .agg(
            to_second(F.min("ts")).alias("first_second"),
            to_second(F.max("ts")).alias("last_second"),
            has_both_channels.alias("has_channels"),
        )
        .groupBy("sensor_id")
        .agg(
            F.min(first).alias("first_second"),
            F.max(last).alias("last_second"),
            F.min_by("has_channels", first).alias("has_channels"),
        )
        .select(
            "sensor_id",
            F.coalesce(_minutes_between(first, last) + 1, F.lit(0)).alias("n_minutes"),
            from_second(first).alias("first_ts"),
            from_second(last - (last - first) % MINUTE).alias("last_ts"),
            "has_channels",
        )
    )
