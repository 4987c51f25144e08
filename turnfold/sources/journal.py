"""Persistent state for streaming jobs: partitioned rows tagged with their micro-batch id (``delivery``)."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from turnfold.schema import BIGINT, build_schema
from turnfold.sources.tables import PartitionValue, PartitionedTable


@dataclass(frozen=True)
class Journal:
    """A single-writer state table. Batch ids come from the job's checkpoint and do not depend on wall-clock time."""

    path: str
    schema: StructType
    by: str = "load_date"

    def add(
        self,
        rows: DataFrame,
        delivery: int,
        partitions: Iterable[PartitionValue] | None = None,
    ) -> None:
        """Append a micro-batch's rows, which must fall within ``partitions``. A replay appends only missing rows."""
        rows = rows.select(
            *self.schema.names, lit(delivery).cast("long").alias("delivery")
        )
        existing_rows = self.read(rows.sparkSession, partitions).where(
            col("delivery") >= delivery
        )
        latest_batch_id = existing_rows.agg(F.max("delivery")).first()[0]
        if latest_batch_id not in (None, delivery):
            raise ValueError(
                f"{self.path} holds delivery {latest_batch_id}, so it was written under another checkpoint"
            )
        self._table().append(
            rows if latest_batch_id is None else rows.subtract(existing_rows)
        )

    def read(
        self, spark: SparkSession, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the stored rows, including the ``delivery`` column."""
        return self._table().read(spark, partitions)

    def compact(
        self,
        spark: SparkSession,
        delivery: int,
        compact_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact every partition that contains rows from multiple micro-batches, regardless of its age."""
        self._table().recover(spark)
        multi_batch_partitions = (
            self.read(spark)
            .groupBy(self.by)
            .agg(expr("min(delivery) < max(delivery) AS mixed"))
            .where("mixed")
        )
        if partitions := [row[self.by] for row in multi_batch_partitions.collect()]:
            compacted_rows = compact_fn(self.read(spark, partitions))
            self._table().rewrite(
                compacted_rows.withColumn("delivery", lit(delivery).cast("long"))
            )

    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.path, build_schema(*self.schema, delivery=BIGINT), self.by
        )


def without_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows across micro-batches, to compact a journal in which duplicates carry no meaning."""
    return rows.drop("delivery").distinct()
