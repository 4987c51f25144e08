"""A streaming file source and the checkpoint that tracks a job's progress through it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error
from pyspark.sql.types import DataType, IntegralType, StructType

from turnfold.operators.nested import find_field
from turnfold.schema import BIGINT, LOG_SCHEMA, build_schema
from turnfold.sources.log_lines import select_raw_lines
from turnfold.sources.logs import content_hash_id
from turnfold.workspace import short_lived_steps


@dataclass(frozen=True)
class Feed:
    """A streaming file source. Each job needs its own checkpoint. A failed micro-batch is replayed on restart."""

    source: str
    checkpoint: str
    format: str = "parquet"
    interval: str | None = None
    """Trigger interval, such as ``5 minutes``. If unset, the job processes the available files and stops."""
    max_delivery_bytes: int = 1 << 40
    """Maximum micro-batch size in bytes. A larger backlog is split across micro-batches."""
    compact_every: int = 50
    """Number of micro-batches between live table compactions, which drop outdated rows and merge small files."""

    @property
    def has_raw_lines(self) -> bool:
        """Whether the source files are newline-delimited JSON."""
        return self.format in ("text", "json")

    def read(self, spark: SparkSession, with_file_name: bool = False) -> DataFrame:
        """Stream log rows using the declared schema, reconciled with the schema of the oldest file.

        That file may have extra fields or different types, such as timestamps or structs stored as strings. If it has
        no integer ``row_id`` column, entries without a numeric id are identified by a content hash.
        """
        file_schema = self._oldest_schema(spark)
        declared_schema = build_schema(*LOG_SCHEMA, "insertId")
        schema = _widen_type(declared_schema, file_schema)[: len(declared_schema)]
        df = self._load(spark, "json" if self.has_raw_lines else self.format, schema)
        if with_file_name:
            df = df.withColumn("file_name", col("_metadata.file_path"))
        if isinstance(_get_field_type(file_schema, "row_id"), IntegralType):
            return _validate_row_id(df)
        return df.withColumn(
            "row_id", coalesce(col("row_id").try_cast("long"), content_hash_id(df))
        )

    def read_rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream rows with the given schema, whose first column must be a non-null id."""
        return _validate_row_id(self._load(spark, self.format, schema))

    def read_raw_lines(self, spark: SparkSession) -> DataFrame:
        """Stream the source files as text and apply ``select_raw_lines``."""
        return select_raw_lines(self._load(spark, "text", build_schema("value")))

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its id, resuming from the checkpoint. Errors propagate."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_steps(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        writer.foreachBatch(process_batch_with_cleanup).trigger(
            **trigger
        ).start().awaitTermination()

    def is_compaction_due(self, batch_id: int) -> bool:
        return (batch_id + 1) % self.compact_every == 0

    def _load(
        self, spark: SparkSession, file_format: str, schema: StructType
    ) -> DataFrame:
        # Raise maxFileAge so Spark does not skip late-arriving files with an old modification time.
        options = {
            "maxFileAge": "36500d",
            "maxBytesPerTrigger": self.max_delivery_bytes,
            "recursiveFileLookup": True,
        }
        return spark.readStream.load(self.source, file_format, schema, **options)

    def _oldest_schema(self, spark: SparkSession) -> StructType:
        if self.has_raw_lines:
            return StructType()
        files_df = spark.read.load(self.source, "binaryFile", recursiveFileLookup=True)
        oldest_file = (
            files_df.orderBy("modificationTime", "path").select("path").first()
        )
        return (
            spark.read.load(oldest_file.path, self.format).schema
            if oldest_file
            else StructType()
        )


def _widen_type(declared: DataType, stored: DataType | None) -> DataType:
    """Widen the stored type by adding missing declared fields and promoting integers that are declared as BIGINT."""
    if not (isinstance(declared, StructType) and isinstance(stored, StructType)):
        return (
            declared
            if stored is None or declared == BIGINT and isinstance(stored, IntegralType)
            else stored
        )
    widened = {
        field.name: _widen_type(field.dataType, _get_field_type(stored, field.name))
        for field in declared
    }
    return build_schema(
        *build_schema(**widened),
        *[field for field in stored if not find_field(declared, field.name)],
    )


def _get_field_type(schema: StructType, name: str) -> DataType | None:
    field = find_field(schema, name)
    return field and field.dataType


def _validate_row_id(df: DataFrame) -> DataFrame:
    """Fail the query if the id in the first column is null, since such rows cannot be deduplicated."""
    id_column = df.columns[0]
    return df.withColumn(
        id_column,
        coalesce(id_column, raise_error(f"A row arrived without a {id_column}")),
    )
