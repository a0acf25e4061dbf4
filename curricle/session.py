"""Spark session setup, shared scratch storage and parallel execution helpers."""

import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import curricle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(curricle)

# Planner settings that the warehouse queries rely on in any session.
PLANNER_CONFIG = {
    # Optimize skewed joins even when this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed JSON expands many times over when flattened, so file size is a poor estimate of join input
    # size. Broadcast only based on runtime shuffle statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # Parsing 1 MB of compressed JSON takes about a second, so spread even small inputs across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "256k",
}
SESSION_CONFIG = {
    **PLANNER_CONFIG,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A run consists of many short stages; these three settings reduce the overhead between them.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the warehouse. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("curricle").config(
        map={**SESSION_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_planner_defaults(spark: SparkSession) -> None:
    """Apply `PLANNER_CONFIG` to an externally created session without overriding explicit settings.

    If a broadcast threshold is already set, assume the caller has tuned the planner and change nothing.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        for name, value in PLANNER_CONFIG.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, executing tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The session's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a one-process session may leave the setting out; it is given a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="curricle-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str = "rows") -> DataFrame:
    """Write `rows` as Parquet to the shared directory and read them back.

    Unlike a checkpoint, the output is compressed and supports column pruning, which suits wide or large tables.
    Shuffle files are cleaned up immediately, so a multi-step job only needs disk space for its largest step.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with settings_changed(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings within a `with` block.

    Each setting is read only once, so a concurrent block's identical override is never saved as the original value.
    """
    original_settings = {
        name: old_value
        for name, value in settings.items()
        if (old_value := spark.conf.get(name)) != value
    }
    try:
        for name in original_settings:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value`, pickling this package's classes by value as task serialization does."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


def in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order.

    All steps finish before the first exception is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def once(step: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that runs `step` on the first call and caches its result or exception."""
    lock, future = threading.Lock(), Future()

    def run_once() -> Any:
        with lock:
            if not future.done():
                try:
                    future.set_result(step())
                except Exception as exc:
                    future.set_exception(exc)
        return future.result()

    return run_once


class _PickleByValueWrapper:
    """Wrapper that serializes with cloudpickle and unpickles as the wrapped value.

    Spark uses plain pickle for broadcasts, which would serialize classes by reference only.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
