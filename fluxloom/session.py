"""Spark session setup, shared scratch storage, and partitioning and concurrency helpers."""

from __future__ import annotations

import atexit
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_MODEL_BYTES_KEY = "spark.fluxloom.maxModelBytes"

# Compressed input bytes per partition. Kept small because readings expand ~30x in a task's hash table or sort buffer.
TARGET_PARTITION_BYTES = 4 * 2**20

Result = TypeVar("Result")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also work with any other session, in any time zone."""
    builder = SparkSession.builder.appName("fluxloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local sessions fall back to a temporary folder deleted on exit."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fluxloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared folder for DataFrame and MLlib checkpoints, unless a checkpoint directory is already set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, used by jobs that are given no output location."""
    return f"{get_shared_folder(spark)}/fluxloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def model_size_limit(spark: SparkSession) -> int:
    """Return the maximum model size in bytes, on disk or in memory, from `MAX_MODEL_BYTES_KEY` (default 256 MiB)."""
    return int(spark.conf.get(MAX_MODEL_BYTES_KEY, None) or 256 * 2**20)


def broadcast_model(model: Result) -> Callable[[], Result]:
    """Broadcast a model, enforcing `model_size_limit`, and return a function that tasks call to deserialize it."""
    spark = SparkSession.active()
    serialized = cloudpickle.dumps(model)
    if len(serialized) > model_size_limit(spark):
        raise ValueError(
            f"a model of {len(serialized)} bytes is larger than {MAX_MODEL_BYTES_KEY} allows"
        )
    broadcast = spark.sparkContext.broadcast(serialized)
    return lambda: pickle.loads(broadcast.value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the explicitly configured shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores.

    Adaptive query execution sizes partitions by bytes, so it would coalesce a few megabytes of forecast seeds
    (minutes of work) into a single task. It respects an explicit partition count, unless the data is already
    partitioned by exactly these keys.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from the total size of the input files. A file is counted once per scan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    relations = (
        scan.relation()
        for scan in scans
        if scan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
    return ceil(
        sum(relation.sizeInBytes() for relation in relations) / TARGET_PARTITION_BYTES
    )


def repartition_by_input_size(
    df: DataFrame, *keys: str, n_portions: int | None = None
) -> DataFrame:
    """Repartition a large input by size before a high-cardinality aggregation (nearly one group per row).

    Spark would size the aggregation's tasks by compressed bytes, leaving gigabytes of groups in each. Inputs that need
    at most one partition per core are returned unchanged. `n_portions` overrides the estimated partition count, for
    data that is not read directly from files.
    """
    n_portions = n_portions or estimate_partition_count(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if n_portions <= n_cores
        else df.repartition(ceil(n_portions / n_cores) * n_cores, *keys)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], max_workers: int = 6
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
