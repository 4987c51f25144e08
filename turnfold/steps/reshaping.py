"""Steps that flatten nested log records and rename the resulting columns."""

from pyspark.sql import DataFrame, SparkSession

from turnfold.operators.nested import (
    flatten,
    parse_json_columns,
    rename_existing_columns,
    select_or_null,
    select_existing_columns,
    strip_from_column_names,
)
from turnfold.schema import LOG_RECORD_SCHEMA, PAYLOAD_PREFIX
from turnfold.sources.data_folder import read_entries, read_table
from turnfold.sources.logs import LOG_FIELDS, flat_name


def scan_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logs in the format all jobs use: one row per received entry, with all known fields."""
    return read_entries(spark, data_dir)


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every leaf field into a column named by its full path, parsing records stored as JSON strings first."""
    return flatten(
        parse_json_columns(
            read_table(spark, data_dir, "bot_logs"), LOG_RECORD_SCHEMA.names
        ),
        name="__".join,
    )


def strip_column_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``jsonPayload`` and strip the payload prefix from the column names."""
    payload_df = read_table(spark, data_dir, "bot_logs").select("row_id", "jsonPayload")
    return strip_from_column_names(
        flatten(payload_df, name="__".join), PAYLOAD_PREFIX.replace(".", "__")
    )


def map_resource_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``resource`` and map its fields to their flat column names."""
    return _with_flat_names(
        read_table(spark, data_dir, "bot_logs").select("row_id", "resource")
    )


def map_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``jsonPayload`` and map its fields to their flat column names."""
    return _with_flat_names(
        read_table(spark, data_dir, "bot_logs").select("row_id", "jsonPayload")
    )


def attach_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``resource`` and ``jsonPayload`` structs with their leaf fields, without a join."""
    return flatten(
        read_table(spark, data_dir, "bot_logs"), ["resource", "jsonPayload"], flat_name
    )


def select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the known fields that exist in the legacy logs, in ``LOG_FIELDS`` order."""
    return select_existing_columns(
        _with_flat_names(read_table(spark, data_dir, "legacy_logs")),
        ["row_id", *LOG_FIELDS],
    )


def alias_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all known fields from the legacy logs, using null for missing fields."""
    return select_or_null(
        read_table(spark, data_dir, "legacy_logs"), LOG_FIELDS, keep=["row_id"]
    )


def _with_flat_names(logs_df: DataFrame) -> DataFrame:
    return rename_existing_columns(
        flatten(logs_df), {".".join(path): name for name, path in LOG_FIELDS.items()}
    )
