"""Intermediate results on shared storage, readable by all executors and safe from executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barrelbook.storage.files import FileSystem

_RUN_FOLDER = f"barrelbook-{uuid4().hex}"
# Delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class ScratchTable:
    """A materialized table: its ``rows``, row ``count`` and ``totals`` observed while writing."""

    rows: DataFrame
    count: int
    totals: dict[str, Any]
    _path: str

    def size_in_bytes(self) -> int:
        """Return the total size of the table's files."""
        return FileSystem(self.rows.sparkSession, self._path).size_in_bytes(self._path)

    def release(self) -> None:
        """Delete the table's files. The table must not be read afterwards."""
        FileSystem(self.rows.sparkSession, self._path).discard(self._path)


_scratch_scope: ContextVar[list[ScratchTable] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barrelbook-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return True if the session runs in local (single-process) mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's checkpoint subdirectory, deleted when Spark exits."""
    run_dir = f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    FileSystem(spark, run_dir).make_temporary_folder(run_dir)
    return f"{run_dir}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table once and return a DataFrame that reads it.

    This truncates the lineage and gives the planner the actual size instead of an estimate.
    """
    return write_scratch_table(df).rows


def write_scratch_table(df: DataFrame, *totals: Column, **options: str) -> ScratchTable:
    """Like :func:`materialize`, but also collect the row count and named aggregates on write.

    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    observation = Observation()
    with settings_changed(spark, SHUFFLE_CLEANUP_SETTINGS):
        observed_df = df.observe(observation, F.count("*").alias("count"), *totals)
        observed_df.write.options(**options).parquet(path)
    metrics = observation.get
    table = ScratchTable(
        spark.read.schema(df.schema).parquet(path), metrics.pop("count"), metrics, path
    )
    if (scope := _scratch_scope.get()) is not None:
        scope.append(table)
    return table


@contextmanager
def scratch_scope() -> Iterator[Callable[[ScratchTable], ScratchTable]]:
    """Release the scratch tables created in the ``with`` block on exit.

    Yields a function that retains a table beyond the block, moving it to the outer scope if any.
    """
    scoped_tables: list[ScratchTable] = []
    outer_scope = _scratch_scope.get()

    def retain(table: ScratchTable) -> ScratchTable:
        scoped_tables.remove(table)
        if outer_scope is not None:
            outer_scope.append(table)
        return table

    _scratch_scope.set(scoped_tables)
    try:
        yield retain
    finally:
        _scratch_scope.set(outer_scope)
        for table in scoped_tables:
            table.release()


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key in settings if original_settings[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_settings[key])
