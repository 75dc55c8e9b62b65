"""Execution helpers: durable intermediate tables, size-checked broadcasts, concurrent actions."""

from __future__ import annotations

import contextvars
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortloom.sources.storage import get_file_system

T = TypeVar("T")

BROADCAST_ROWS = 200_000
MAX_CONCURRENT_ACTIONS = 8
GROUPS_PER_TASK = 64

_scratch_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may lack that setting. It then uses a folder in its SQL warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/_cohortloom"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    DataFrames built on them must not be used afterwards. Tables created outside any scope last
    until the application exits.
    """
    folder = make_unique_path(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs, path = get_file_system(spark, folder)
        fs.delete(path, True)


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted on scope exit, or on application exit if unscoped."""
    scope_folder = _scratch_folder.get()
    folder = (
        f"{scope_folder}/{uuid.uuid4().hex}"
        if scope_folder
        else make_unique_path(spark, "scratch")
    )
    fs, path = get_file_system(spark, folder)
    fs.mkdirs(path)
    if not scope_folder:
        fs.deleteOnExit(path)
    return folder


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``frame`` to a Parquet table in the shared folder and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, a Parquet table
    is compressed, supports column pruning and gives the optimizer accurate size statistics. The
    ``partition_by`` column becomes the last column.
    """
    spark = frame.sparkSession
    folder = scratch_folder(spark)
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(folder, "append", partition_by)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    outer_context = contextvars.copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build())


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and evaluate whole-table aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(frame, nb_rows=F.count("*"))
    return materialized_df, metrics["nb_rows"]


def is_small(nb_rows: int) -> bool:
    """Return whether a narrow table with this row count is small enough to broadcast."""
    return nb_rows <= BROADCAST_ROWS


def broadcast_if_small(frame: DataFrame, nb_rows: int) -> DataFrame:
    """Add a broadcast hint to a small, narrow table. Larger tables are left to a shuffle join."""
    return F.broadcast(frame) if is_small(nb_rows) else frame


def task_count(
    spark: SparkSession, nb_groups: int, groups_per_task: int = GROUPS_PER_TASK
) -> int:
    """Return the task count for a CPU-heavy stage, which AQE would otherwise size by bytes."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(nb_groups / (groups_per_task * cores))
    return max(1, min(nb_groups, waves * cores))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
