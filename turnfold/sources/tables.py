"""Table abstractions for job input and output: file-based and catalog tables, optionally partitioned by date.

Writes return the number of rows written, collected with an ``Observation`` to avoid a second pass over the data.
"""

import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count, isnull, lit
from pyspark.sql.types import StructType

from turnfold.functions.columns import quoted
from turnfold.operators.skew import fits_one_task
from turnfold.sources.folders import HadoopFolder
from turnfold.sources.small_tables import create_empty_df
from turnfold.workspace import setting, get_shared_root

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The partition overwrite mode is a session-level config, so other threads must not reset it during an insert.
_OVERWRITE_LOCK = threading.Lock()

PartitionValue = date | int | None


class Table(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows of the table."""

    def append(self, df: DataFrame) -> int:
        """Append rows, matching columns by name."""


@dataclass(frozen=True)
class FileTable:
    """A file-based table in any format supported by a Spark data source."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, self.format, self.schema, **self.options)

    def append(self, df: DataFrame) -> int:
        df = _select_schema_columns(df, self.schema) if self.schema else df
        return _write_and_count(
            df,
            lambda writer: writer.save(
                self.path, self.format, "append", **self.options
            ),
        )

    def read_or_empty(self, spark: SparkSession) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet. Requires a declared schema."""
        return (
            self.read(spark)
            if HadoopFolder(spark, self.path).exists()
            else create_empty_df(spark, self.schema)
        )


@dataclass(frozen=True)
class CatalogTable:
    """A table registered in the session catalog, backed by any connector."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def append(self, df: DataFrame) -> int:
        df = _select_schema_columns(df, self.read(df.sparkSession).schema)
        return _write_and_count(df, lambda writer: writer.insertInto(self.name))


class BasePartitionedTable(ABC):
    """A table partitioned by date or integer, so jobs access only the partitions they need. Single writer only."""

    schema: StructType
    by: str

    @abstractmethod
    def read(
        self, spark: SparkSession, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the whole table or only the given partitions. Files in pruned partitions are not listed."""

    def append(self, df: DataFrame) -> int:
        self.recover(df.sparkSession)
        return self._write(self._spread(df), overwrite=False)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df``. Nothing is committed unless every task succeeds."""
        self.recover(df.sparkSession)
        return self._overwrite(df)

    def rewrite(self, df: DataFrame) -> None:
        """Like ``replace``, for rows derived from this table, which a rerun could not rebuild after a partial write.

        The rows are staged first. If the overwrite is interrupted, ``recover`` retries it from the staged copy,
        so call ``recover`` before reading the rows to rewrite.
        """
        with (
            self._pending(df.sparkSession) / generate_run_name()
        ).kept_on_failure() as staging_dir:
            _select_schema_columns(df, self.schema).write.mode("append").parquet(
                staging_dir.path
            )
            staging_dir.mark("_SAVED")
            self._swap_in(staging_dir)

    def recover(self, spark: SparkSession) -> None:
        """Complete any ``rewrite`` that was interrupted after staging its rows."""
        pending_dir = self._pending(spark)
        for name in pending_dir.names():
            staging_dir = pending_dir / name
            if (staging_dir / "_SAVED").exists() and not (
                staging_dir / "_SWAPPED"
            ).exists():
                self._swap_in(staging_dir)

    @abstractmethod
    def _write(self, df: DataFrame, overwrite: bool) -> int:
        """Append the rows, or overwrite the partitions they belong to."""

    @abstractmethod
    def _pending(self, spark: SparkSession) -> HadoopFolder:
        """Return the directory where ``rewrite`` stages its rows."""

    def _swap_in(self, staging_dir: HadoopFolder) -> None:
        self._overwrite(
            staging_dir.spark.read.schema(self.schema).parquet(staging_dir.path)
        )
        staging_dir.mark("_SWAPPED")

    def _overwrite(self, df: DataFrame) -> int:
        return self._write(self._spread(df), overwrite=True)

    def _spread(self, df: DataFrame) -> DataFrame:
        df = _select_schema_columns(df, self.schema)
        if fits_one_task(df):
            # File creation dominates the cost of a small write, so parallelize it across tasks.
            return df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, self.by
            )
        # Rebalancing splits a large partition across tasks and coalesces a small one into a single file.
        return df.hint("rebalance", self.by)


@dataclass(frozen=True)
class PartitionedTable(BasePartitionedTable):
    """A path-based Parquet table with one directory per partition."""

    path: str
    schema: StructType
    by: str = "load_date"

    def read(
        self, spark: SparkSession, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        folders = [
            name
            for name in HadoopFolder(spark, self.path).names()
            if name.startswith(f"{self.by}=")
        ]
        if partitions is not None:
            requested = {
                f"{self.by}={_NULL_PARTITION if value is None else value}"
                for value in partitions
            }
            folders = [name for name in folders if name in requested]
        if not folders:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return _select_schema_columns(
            reader.parquet(*[f"{self.path}/{name}" for name in folders]), self.schema
        )

    def _write(self, df: DataFrame, overwrite: bool) -> int:
        options = (
            {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}
            if overwrite
            else {"mode": "append"}
        )
        return _write_and_count(
            df,
            lambda writer: writer.save(
                self.path, "parquet", partitionBy=self.by, **options
            ),
        )

    def _pending(self, spark: SparkSession) -> HadoopFolder:
        return HadoopFolder(spark, f"{self.path}/_pending")


@dataclass(frozen=True)
class PartitionedCatalogTable(BasePartitionedTable):
    """A partitioned catalog table, created as Parquet if missing. Writes fail if its partitioning does not match."""

    name: str
    schema: StructType
    by: str = "load_date"

    def read(
        self, spark: SparkSession, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        df = _select_schema_columns(self._open(spark), self.schema)
        if partitions is None:
            return df
        requested = list(partitions)
        return df.where(
            col(self.by).isin(requested) | isnull(self.by) & lit(None in requested)
        )

    def _write(self, df: DataFrame, overwrite: bool) -> int:
        spark = df.sparkSession
        df = _select_schema_columns(df, self._open(spark).schema)
        with _OVERWRITE_LOCK, setting(
            spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            if [
                column.name
                for column in spark.catalog.listColumns(self.name)
                if column.isPartition
            ] != [self.by]:
                raise ValueError(
                    f"{self.name} is not partitioned by {self.by}, so its other rows would be lost"
                )
            return _write_and_count(
                df, lambda writer: writer.insertInto(self.name, overwrite)
            )

    def _open(self, spark: SparkSession) -> DataFrame:
        table_ddl = f"({self.schema.toNullable().toDDL()}) USING parquet PARTITIONED BY ({quoted(self.by)})"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {table_ddl}",
            {"name": self.name},
        )
        # Streaming queries write through their own session, so this session's cached file listing may be stale.
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def _pending(self, spark: SparkSession) -> HadoopFolder:
        self._open(spark)
        table = spark.catalog.getTable(self.name)
        full_name = ".".join([table.catalog, *table.namespace, table.name])
        return HadoopFolder(
            spark, f"{get_shared_root(spark)}/turnfold/pending/{full_name}"
        )


def collect_load_dates(df: DataFrame) -> list[date]:
    """Collect the sorted, distinct ``load_date`` values. The result is bounded by the number of days, not rows."""
    return sorted(
        row.load_date for row in df.select("load_date").dropna().distinct().collect()
    )


def generate_run_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    observation = Observation()
    # Hadoop commits everything in the attempt directory, so use a unique id to exclude files left by a crashed write.
    attempt_options = {"mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31}
    write_fn(
        df.observe(observation, count("*").alias("rows")).write.options(
            **attempt_options
        )
    )
    return observation.get["rows"]


def _select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(*[quoted(name) for name in schema.names])
