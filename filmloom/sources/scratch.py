"""Intermediate tables stored in the directory configured by ``spark.checkpoint.dir``.

A scratch table is deleted when its :func:`scratch_scope` exits, or on application exit if it has
no scope. These tables are the only files that the library ever deletes.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from filmloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_tables_in_scope: ContextVar[list | None] = ContextVar("tables_in_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    In local mode, fall back to a temporary directory if none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/filmloom-{app_id}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Publish results before it exits."""
    tables = []
    token = _tables_in_scope.set(tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for file_system, table_path in tables:
            file_system.delete(table_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. It also gives the planner the table's
    actual size, so that it is broadcast only if it is small and is shuffled otherwise.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    file_system, table_path = files.resolve_hadoop_path(spark, path)
    if (scope := _tables_in_scope.get()) is None:
        file_system.deleteOnExit(table_path)
    else:
        scope.append((file_system, table_path))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Materialize the DataFrame and return it with its row count and a count per condition.

    The counts are collected during the write.
    """
    observation = Observation()
    condition_counts = (
        F.count_if(condition).alias(f"met_{n}")
        for n, condition in enumerate(conditions)
    )
    return (
        materialize(rows.observe(observation, F.count("*"), *condition_counts)),
        *observation.get.values(),
    )


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and immediately delete its intermediate tables."""
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(materialize, compute())
