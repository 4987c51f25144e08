"""Helpers for the data folder, which stores each input table of the ``queries`` modules as ``<name>.parquet``.

Queries treat the data folder as read-only and write to scratch tables in the shared working folder.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnfold.functions.columns import literal
from turnfold.sources.logs import extract_log_entries, extract_turns
from turnfold.sources.tables import FileTable
from turnfold.sources.target import CATALOG_PREFIX
from turnfold.workspace import create_scratch_folder

# Default date for single-day queries.
EXAMPLE_DAY = date(2024, 1, 15)


def input_table(data_dir: str, name: str) -> FileTable:
    return FileTable(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return input_table(data_dir, name).read(spark)


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_log_entries(read_table(spark, data_dir, "bot_logs"))


def read_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_turns(read_table(spark, data_dir, "bot_logs"))


def create_scratch_table(
    spark: SparkSession, label: str, schema: StructType | None = None
) -> FileTable:
    """Create an empty Parquet table that is deleted when the application exits."""
    return FileTable(create_scratch_folder(spark, label), schema=schema)


def create_scratch_catalog_table(
    spark: SparkSession, label: str, schema: StructType
) -> str:
    """Create an empty catalog table partitioned by day and return ``table:NAME``. Its files are deleted on exit."""
    name = f"{label}_{uuid.uuid4().hex}"
    location = literal(create_scratch_folder(spark, label))
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet PARTITIONED BY (load_date) LOCATION {location}"
    )
    return CATALOG_PREFIX + name


def write_and_read_back(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new scratch table and read it back."""
    table = create_scratch_table(df.sparkSession, label, df.schema)
    table.append(df)
    return table.read(df.sparkSession)
