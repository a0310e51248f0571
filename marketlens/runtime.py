"""Cluster runtime utilities: shared scratch space, checkpointing and concurrent Spark actions."""

import atexit
import functools
import operator
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_ACTIONS = 8

_checkpoint_setup_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder of its own.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_temp_dir()


@functools.cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="marketlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, so readers see the same rows even if executors are lost."""
    sc = frame.sparkSession.sparkContext
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_shared_dir(frame.sparkSession))
    return frame.checkpoint()


def parallel_map(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently in the caller's job group and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently using `parallel_map`."""
    return parallel_map(spark, operator.call, actions)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so Spark knows its size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
