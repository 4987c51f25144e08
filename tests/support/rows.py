"""Build nested log DataFrames from flat field values."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from turnfold.schema import LOG_SCHEMA
from turnfold.sources.logs import LOG_FIELDS


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. Time-only values default to 2024-01-15."""
    return datetime.fromisoformat(f"{text}Z" if "T" in text else f"2024-01-15T{text}Z")


def make_nested_entry(
    row_id: int,
    timestamp: datetime,
    received_at: datetime | None = None,
    **fields: str | None,
) -> dict:
    """Build a log entry, mapping each flat field to its nested path."""
    entry = {
        "row_id": row_id,
        "timestamp": timestamp,
        "received_at": received_at or timestamp,
    }
    for name, value in fields.items():
        *parents, leaf = LOG_FIELDS[name]
        record = entry
        for parent in parents:
            record = record.setdefault(parent, {})
        record[leaf] = value
    return entry


def turn(
    row_id: int, time: str, sessionid: str | None = "s", **fields: str | datetime | None
) -> dict:
    return make_nested_entry(row_id, at(time), sessionid=sessionid, **fields)


def create_logs_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(entries, to_arrow_schema(LOG_SCHEMA)), LOG_SCHEMA
    )


def records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, with timestamps in UTC."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]
