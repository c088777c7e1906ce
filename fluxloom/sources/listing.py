"""File listings as DataFrames, for sources that must account for every file under a folder.

Spark's readers skip empty files, so those appear only in the listing. As in Spark, names starting with `_` or `.`
are excluded, since writers use those prefixes to hide in-progress files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.functions.clock import from_instant
from fluxloom.session import get_parallelism
from fluxloom.sources.folders import absolute_path

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to `get_parallelism` tasks, unless the session already configures a limit.

    By default Spark launches one task per folder, up to 10,000, which takes far longer than the listing itself.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None):
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, get_parallelism(spark))
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def uri_to_path(uri: Column) -> Column:
    """Convert a file URI to an absolute, URL-decoded path without the scheme or authority."""
    encoded_path = F.regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def file_path() -> Column:
    """Return the decoded path of each row's source file, aliased as `path`."""
    return uri_to_path(F.col("_metadata.file_path")).alias("path")


def file_modification_time() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    return from_instant(F.col("_metadata.file_modification_time"))


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the `path` of every input file, reusing the scan's file index to avoid listing the folder again."""
    uris = pa.table({"uri": pa.array(scan_df.inputFiles(), pa.string())})
    return scan_df.sparkSession.createDataFrame(uris).select(
        uri_to_path(F.col("uri")).alias("path")
    )


def path_relative_to(spark: SparkSession, folder: str) -> Column:
    """Return the `path` column relative to `folder`."""
    return F.substr("path", F.lit(len(absolute_path(spark, folder).rstrip("/")) + 2))
