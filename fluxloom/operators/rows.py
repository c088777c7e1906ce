"""General row operations, written so that a heavily skewed key does not end up in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fluxloom.functions.clock import HOUR, HOURS_PER_DAY, day_of, to_second
from fluxloom.session import repartition_across_cores

_COPIES_PER_ROW = 10_000
_NUM_SALT_BUCKETS = 16
_BROADCAST_KEYS = 1_000_000


def with_parsed(rows: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add or replace a column, evaluating its expensive expression only once per row.

    After a plain `withColumn`, the optimiser inlines the expression into every filter on that column.
    Wrapping it in a generator blocks that predicate pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(parsed)))


def salted_join(
    rows: DataFrame,
    aggregated: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed rows to an aggregate with one row per key.

    The salt, a hash of `salt_by`, spreads a hot key across partitions. It also forces a separate shuffle of the
    aggregate, without which adaptive query execution cannot split a partition that is still skewed.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALT_BUCKETS)))
    replicated = aggregated.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    # Force a sort-merge join: the planner's size estimate ignores the replication, so a broadcast is unsafe.
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True, eq=False)
class KeySet:
    """The ids, days or hours that a job needs, used to filter a large table before aggregation."""

    keys: DataFrame
    summary: Row

    @classmethod
    def of(cls, rows: DataFrame) -> KeySet:
        """Build a key set from the distinct rows that contain no nulls. Columns must have fixed-width types."""
        keys = rows.dropna().distinct()
        ranges = (
            F.array(F.min(name), F.max(name)).cast("array<string>").alias(name)
            for name in keys.columns
        )
        return cls(keys, keys.agg(F.count("*").alias("n_keys"), *ranges).first())

    def bounds(self, name: str) -> list[Column]:
        """Return a key column's minimum and maximum as literals."""
        return [
            F.lit(value).cast(self.keys.schema[name].dataType)
            for value in self.summary[name]
        ]

    def restrict(self, rows: DataFrame, **derived_cols: Column) -> DataFrame:
        """Keep the rows that match a key. `derived_cols` supplies any key columns missing from `rows`.

        The keys' bounds are pushed down to the scan. Up to a million keys are broadcast; larger sets use a salted join.
        """
        key_cols = self.keys.columns
        keyed = rows.withColumns(derived_cols)
        for name in key_cols:
            keyed = keyed.filter(F.col(name).between(*self.bounds(name)))
        if self.summary.n_keys <= _BROADCAST_KEYS:
            return keyed.join(F.broadcast(self.keys), key_cols, "left_semi").select(
                rows.columns
            )
        return salted_join(
            keyed, self.keys, key_cols, F.struct(*rows.columns), "left_semi"
        ).select(rows.columns)


def with_hour(rows: DataFrame) -> DataFrame:
    """Add the `_hour` join key for `join_ranges`. Rows partitioned by their key and `_hour` are not reshuffled."""
    return rows.withColumn("_hour", F.floor(to_second(F.col("ts")) / HOUR))


def join_ranges(
    rows: DataFrame, ranges: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Join each row to the inclusive time ranges that share its key and contain its `ts`.

    Each range is exploded into the hourly buckets that it overlaps. This turns the range join into an equi-join
    and spreads a key with many rows or many ranges across buckets.
    """
    if "_hour" not in rows.columns:
        return join_ranges(with_hour(rows), ranges, key, start_col, end_col).drop(
            "_hour"
        )
    first_hour, last_hour = (
        F.floor(to_second(F.col(ts_col)) / HOUR) for ts_col in (start_col, end_col)
    )
    range_hours = (
        ranges.filter(F.col(start_col) <= F.col(end_col))
        .withColumn(
            "_hour", F.explode(F.sequence(first_hour, last_hour, F.lit(HOURS_PER_DAY)))
        )
        .withColumn(
            "_hour",
            F.explode(
                F.sequence(
                    "_hour", F.least(F.col("_hour") + (HOURS_PER_DAY - 1), last_hour)
                )
            ),
        )
    )
    # Force a sort-merge join: the planner's size estimate ignores the explode, so a broadcast is unsafe.
    joined = rows.join(range_hours.hint("merge"), [key, "_hour"])
    return joined.filter(F.col("ts").between(F.col(start_col), F.col(end_col)))


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest `limit` rows per key by `order`, with `age_rank` 0 for the most recent.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark also applies the limit
    map-side, so only candidate rows are shuffled.
    """
    newest_first = Window.partitionBy(*keys).orderBy(
        *(F.desc(column) for column in order)
    )
    return (
        rows.withColumn("age_rank", F.row_number().over(newest_first))
        .filter(F.col("age_rank") <= limit)
        .withColumn("age_rank", F.col("age_rank") - 1)
    )


def with_preceding_max(
    rows: DataFrame, key: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column `name`, the maximum `value` over the key's preceding rows. `order` must start with a timestamp.

    One running maximum is computed within each day and another over the daily maxima, which avoids sorting
    a key's full history in one partition.
    """
    dated = rows.withColumn("_day", day_of(F.col(order[0])))
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_window = (
        Window.partitionBy(key, "_day")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_max = (
        dated.groupBy(key, "_day")
        .agg(F.max(value).alias("_of_day"))
        .select(key, "_day", F.max("_of_day").over(prior_days_window).alias("_carried"))
    )
    return (
        dated.withColumn(name, F.max(value).over(intraday_window))
        .join(prior_days_max, [key, "_day"])
        .withColumn(name, F.greatest(name, "_carried"))
        .drop("_day", "_carried")
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, splitting large counts across tasks."""
    total = F.col(count_col)
    chunks = rows.filter(total > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), total, F.lit(_COPIES_PER_ROW)))
    )
    copy_indices = F.sequence(
        "_from", F.least(F.col("_from") + (_COPIES_PER_ROW - 1), total)
    )
    return (
        repartition_across_cores(chunks, *chunks.columns)
        .withColumn("_from", F.explode(copy_indices))
        .drop("_from", count_col)
    )
