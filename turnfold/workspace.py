"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from turnfold.sources.folders import HadoopFolder

SHARED_ROOT_SETTING = "spark.checkpoint.dir"

_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared working folder, which must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_ROOT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_ROOT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnfold-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a new shared folder that is removed when the application ends."""
    folder = _new_folder(spark, prefix)
    folder.create_until_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics. The upstream
    shuffle files are never needed again, so Spark is configured to clean them up immediately.
    """
    return _write_and_read_parquet(rows, _new_step_path(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate results it materialized."""
    path = _new_step_path(spark)
    with short_lived_steps(spark):
        return _write_and_read_parquet(build_df(), path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block and delete the files on success."""
    with _new_folder(rows.sparkSession, "step").kept_on_failure() as folder:
        yield _write_and_read_parquet(rows, f"{folder.path}/rows")


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on success, so long-running jobs do not accumulate scratch files."""
    with _new_folder(spark, "steps").kept_on_failure() as folder:
        token = _steps_folder.set(folder.path)
        try:
            yield
        finally:
            _steps_folder.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the writes inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _new_step_path(spark: SparkSession) -> str:
    return f"{_steps_folder.get() or create_scratch_folder(spark, 'step')}/{uuid.uuid4().hex}"


def _write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _new_folder(spark: SparkSession, prefix: str) -> HadoopFolder:
    return HadoopFolder(
        spark,
        f"{get_shared_root(spark).rstrip('/')}/turnfold/{prefix}-{uuid.uuid4().hex}",
    )
