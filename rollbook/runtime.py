"""Spark session utilities for jobs: shared scratch space, checkpoints and concurrent actions."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import reduce
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.functions.sql import exprs, to_naive_utc
from rollbook.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2000 partitions Spark reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Keep the last value of a duplicate JSON key instead of treating the payload as invalid.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Jobs reuse a few hundred plan fragments, so the default of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The default state store keeps all streaming state on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Spark's minimum file split size. Parsing even this much JSON takes seconds.
_MIN_SPLIT_BYTES = 4 << 20
_PARSE_TASK_BYTES = 128 << 10
_HEAVY_TASK_BYTES = 64 << 20

# Spark's estimate for a source of unknown size exceeds this threshold.
_UNKNOWN_SIZE = 1 << 49

_setup_lock = threading.RLock()
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def build_session(
    app_name: str = "rollbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(UTC))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, defaulting to zstd, which compresses JSON much better than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def _checkpoint_folder(spark: SparkSession) -> str:
    """The application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    context = spark.sparkContext
    with _setup_lock:
        if context.getCheckpointDir() is None:
            checkpoint_root = spark.conf.get(CHECKPOINT_SETTING, None) or _local_folder(
                context.master
            )
            context.setCheckpointDir(checkpoint_root)
        return context.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="rollbook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = f"{_checkpoint_folder(spark)}/scratch-{uuid.uuid4().hex}"
    FileSystem(spark, folder).make_temporary(folder)
    return folder


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    context = spark.sparkContext
    with _setup_lock:
        if context in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = (
            f"{create_scratch_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        FileSystem(spark, path).write_bytes(path, buffer.getvalue())
        context.addPyFile(path)
        _contexts_with_library.add(context)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder so it survives executor loss."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute named aggregates over it in the same pass.

    The aggregates are observed in the job's final stage, where retried tasks are not double-counted.
    """
    observation = Observation()
    return checkpoint(df.observe(observation, *exprs(*aggregates))), observation.get


def collect_metrics(df: DataFrame, *aggregates: str) -> dict[str, Any]:
    """Compute named aggregates of bounded size over `df` in one job, without a shuffle."""
    observation = Observation()
    df.observe(observation, *exprs(*aggregates)).write.format("noop").mode(
        "append"
    ).save()
    return observation.get


def write_with_metrics(
    df: DataFrame, folder: str, *aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint_with_metrics`, but materialize `df` as Parquet in a new subfolder of `folder`.

    Use this in loops. A checkpoint inherits the size estimate of its source plan, which every
    join inflates further, whereas a Parquet table's size is known.
    """
    observation = Observation()
    path = f"{folder}/{uuid.uuid4().hex}"
    df.observe(observation, *exprs(*aggregates)).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get


def stage_with_metrics(
    df: DataFrame, *aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `df` in a scratch folder using `write_with_metrics`, adding a row count metric named `rows`.

    Unlike a checkpoint, the staged table supports column pruning.
    """
    return write_with_metrics(
        df, create_scratch_folder(df.sparkSession), "count(*) AS rows", *aggregates
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is greatly inflated after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to use idle cores for expensive per-row work.

    Streams and inputs that already have enough parallelism are returned without a shuffle.
    """
    if df.isStreaming:
        return df
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _PARSE_TASK_BYTES
    )
    if (
        size_bytes // _MIN_SPLIT_BYTES < num_partitions // 2
        and 0 < len(df.inputFiles()) <= num_partitions // 2
    ):
        return df.repartition(num_partitions)
    return df


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition before work that costs far more than the shuffle, such as parsing whole schemas.

    Spark sizes partitions by compressed bytes, which would limit such work to a few cores. The partition count
    scales with the size of the source tables, and is at least the number of cores.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    num_partitions = (
        sum(size for size in sizes if size < _UNKNOWN_SIZE) // _HEAVY_TASK_BYTES
    )
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *key
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results.

    All steps finish before the first error is raised, so no step writes after a failure is reported.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
