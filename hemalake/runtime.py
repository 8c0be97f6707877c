"""Spark runtime utilities: shared scratch space, checkpointing and concurrent actions."""

from __future__ import annotations

import atexit
import contextvars
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")

_shared_dir_lock = threading.Lock()
_temporary_checkpoints: contextvars.ContextVar[list[str]] = contextvars.ContextVar(
    "passing_checkpoints"
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch output, which every executor must be able to access.

    Only a local session may leave it unconfigured, in which case a temporary directory is created and deleted on exit.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="hemalake-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it is computed once and survives executor loss."""
    get_shared_dir(table.sparkSession)
    checkpointed_df = table.checkpoint()
    if (checkpoint_paths := _temporary_checkpoints.get(None)) is not None:
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def settle(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and clean up its upstream shuffle files, which retries no longer need.

    Call this on an aggregate before joining it back to its input rows. Otherwise the join would reuse the
    aggregate's partitioning, and Spark could not split a skewed key across multiple tasks.
    """
    checkpointed_df = materialize(table)
    table.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints created in this context, including those created by concurrent actions."""
    checkpoint_paths: list[str] = []
    token = _temporary_checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), checkpoint_paths
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame to one partition per core if it would use at most half of the cores.

    Use this before expensive per-row work. Large tables already have enough partitions and are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    n_threads: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run an independent Spark action for each item concurrently, to use cores that would otherwise be idle.

    Results are returned in the order of ``items``. The actions inherit the caller's job group.
    """
    with ThreadPoolExecutor(n_threads) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(func),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run unrelated zero-argument actions concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a model summary. Uses Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
