"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from trackterm import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MOUNT_SETTING = "spark.trackterm.sharedMount"

_tables_in_scope: ContextVar[list[str] | None] = ContextVar(
    "tables_in_scope", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary folder.

    On a cluster a ``file:`` folder is refused, unless ``spark.trackterm.sharedMount`` declares that every machine has
    mounted it, or an executor proves able to read what the driver writes there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    is_local = sc.master.startswith("local")
    if not folder:
        if not is_local:
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="trackterm-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        folder = sc.getCheckpointDir()
    folder = folder.rstrip("/")
    if (
        not is_local
        and urlparse(folder).scheme in ("", "file")
        and spark.conf.get(MOUNT_SETTING, "") != "true"
    ):
        _verify_shared_mount(spark, folder)
    return folder


def _verify_shared_mount(spark: SparkSession, folder: str) -> None:
    probe_path = f"{folder}/trackterm/{spark.sparkContext.applicationId}/probe-{uuid.uuid4().hex}"
    filesystem.publish_text(spark, probe_path, "written by the driver")
    try:
        is_visible = (
            spark.read.option("ignoreMissingFiles", "true").text(probe_path).count() > 0
        )
    finally:
        filesystem.remove(spark, probe_path)
    if not is_visible:
        raise RuntimeError(
            f"executors cannot see {folder}; set {CHECKPOINT_SETTING} to a folder that they all share"
        )
    spark.conf.set(MOUNT_SETTING, "true")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, grouped by application ID to simplify cleanup."""
    return f"{get_shared_folder(spark)}/trackterm/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and return a DataFrame that reads it back.

    This truncates the lineage and gives the optimizer the actual size instead of an estimate. ``read_as`` overrides
    the read schema for types that are stored as plain structs, such as MLlib vectors.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    if (scoped_paths := _tables_in_scope.get()) is not None:
        scoped_paths.append(path)
    table = spark.read.schema(read_as or rows.schema).parquet(path)
    _materialized_paths[table] = path
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by :func:`materialize`. The tables must no longer be in use."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            filesystem.remove(table.sparkSession, path)


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and return the table with the aggregate metrics observed during the write."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return table, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables that :func:`materialize` creates within the block and delete only those on exit.

    DataFrames that depend on those tables must not be used afterwards. Yields a function that materializes a
    DataFrame in the enclosing scope, so that it outlives the block.
    """
    scoped_paths: list[str] = []
    outer_paths = _tables_in_scope.get()

    def materialize_in_outer_scope(rows: DataFrame) -> DataFrame:
        restore_token = _tables_in_scope.set(outer_paths)
        try:
            return materialize(rows)
        finally:
            _tables_in_scope.reset(restore_token)

    token = _tables_in_scope.set(scoped_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _tables_in_scope.reset(token)
        for path in scoped_paths:
            filesystem.remove(spark, path)


def repartition_for_parallelism(table: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a materialized table across all cores if it has fewer files than cores.

    Use this before work that is far more expensive than reading the table.
    """
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(parallelism, partition_key)
        if len(table.inputFiles()) < parallelism
        else table
    )
