"""A table whose upsert cost scales with the number of changed rows rather than the table size."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from turnfold.operators.ranking import top_n_per_group
from turnfold.sources.journal import Journal
from turnfold.sources.tables import PartitionValue


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table backed by a journal. Each key resolves to its row from the latest micro-batch."""

    path: str
    schema: StructType
    keys: Sequence[str]
    by: str = "load_date"

    def upsert(
        self,
        rows: DataFrame,
        delivery: int,
        partitions: Iterable[PartitionValue] | None = None,
    ) -> None:
        """Upsert rows, superseding rows with the same keys from earlier micro-batches."""
        self._versions().add(rows, delivery, partitions)

    def read(
        self, spark: SparkSession, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._versions().read(spark, partitions))

    def compact(self, spark: SparkSession, delivery: int) -> None:
        """Remove all rows superseded as of this micro-batch to keep reads cheap."""
        self._versions().compact(spark, delivery, self._newest)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return top_n_per_group(versions, self.keys, [desc("delivery")], 1).select(
            *self.schema.names
        )

    def _versions(self) -> Journal:
        return Journal(self.path, self.schema, self.by)
