"""Helpers for the target table, which stores session rows as string columns for dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import month, year
from pyspark.sql.types import StructType

from turnfold.functions.times import parse_date_prefix
from turnfold.schema import DATED_TARGET_SCHEMA, SESSION_KEYS
from turnfold.sources.tables import (
    BasePartitionedTable,
    PartitionedCatalogTable,
    PartitionedTable,
)

CATALOG_PREFIX = "table:"


def dated_target(
    location: str, schema: StructType = DATED_TARGET_SCHEMA
) -> BasePartitionedTable:
    """Return a date-partitioned target for jobs that overwrite partitions. ``location`` is a path or ``table:NAME``."""
    if location.startswith(CATALOG_PREFIX):
        return PartitionedCatalogTable(location.removeprefix(CATALOG_PREFIX), schema)
    return PartitionedTable(location, schema)


def with_load_date(target_df: DataFrame) -> DataFrame:
    """Add the session start date as ``load_date``, which is null if the timestamp is missing or malformed."""
    return target_df.withColumn("load_date", parse_date_prefix("timestamp"))


def get_session_rows(target_df: DataFrame) -> DataFrame:
    """Add ``load_date`` and drop rows with a null session key. A session may have multiple rows."""
    return with_load_date(target_df).dropna(subset=list(SESSION_KEYS))


def period_columns() -> dict[str, Column]:
    """Return unpadded ``year`` and ``month`` string columns derived from ``load_date``."""
    return {
        "year": year("load_date").cast("string"),
        "month": month("load_date").cast("string"),
    }
