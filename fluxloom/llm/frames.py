"""DataFrame helpers for passing input columns through an operator and for joining on skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"
NUM_SALTS = 256
BROADCAST_BYTES = 16 * 2**20


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each input row into a struct to avoid name collisions, and add the given columns alongside it."""
    return df.select(
        F.struct("*").alias(ROW),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(df: DataFrame, *results: str) -> DataFrame:
    """Reverse `pack_rows` and keep the `results` columns, which replace input columns of the same name."""
    columns = {
        name.lower(): F.col(ROW)[name].alias(name)
        for name in df.schema[ROW].dataType.names
    }
    return df.select(*(columns | {name: F.col(name) for name in results}).values())


def document_key() -> Column:
    """Build a key that identifies documents even if `doc_id` is null or duplicated; equal id and text give equal keys."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join `lookup_df` to `df`, salting the join key with a hash of `salt_by` to handle skew in `df`.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)))
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], how).drop("salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the JSON-serialized size of `df` is at most `BROADCAST_BYTES`."""
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Broadcast `lookup_df` if it is small enough, to avoid shuffling `df`; otherwise fall back to `salted_join`.

    `lookup_df` is evaluated twice, so it should be checkpointed or cheap to derive from a checkpoint.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, salt_by, how)


def top_n_count_threshold(df: DataFrame, count_col: str, max_rows: int) -> int:
    """Return the lowest `count_col` threshold that at most `max_rows` rows meet, or 0 if all rows fit that limit.

    Only a histogram of the counts is collected, and counts that sum to n have fewer than √(2n) distinct values.
    """
    n_rows = 0
    for value, frequency in sorted(
        df.groupBy(count_col).agg(F.count("*")).collect(), reverse=True
    ):
        if (n_rows := n_rows + frequency) > max_rows:
            return value + 1
    return 0
