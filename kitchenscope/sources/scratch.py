"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

A DataFrame used in several passes is written once as Parquet. Unlike a cache, it survives executor
loss, and later passes read only the columns they need.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kitchenscope.errors import InputError
from kitchenscope.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary one in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise InputError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kitchenscope-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared directory, deleted when its `scratch_scope` or the application exits."""
    folder = f"{shared_folder(spark)}/kitchenscope-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    scratch_dirs = _scoped_scratch_dirs.get()
    if scratch_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_dirs.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch directories on exit, so streaming jobs do not accumulate them."""
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for folder in scratch_dirs:
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def materialize(
    df: DataFrame, target_session: SparkSession | None = None, folder: str | None = None
) -> DataFrame:
    """Write `df` and read it back without lineage, in its own session or in `target_session`.

    Data is written to a new scratch directory, or to an unused `folder` from an outer scope.
    """
    spark = target_session or df.sparkSession
    path = f"{folder or create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_measuring(
    df: DataFrame, folder: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(df.observe(observation, *metric_columns), folder=folder),
        observation.get,
    )
