"""Flatten nested bot logs of any schema version into a single table of entries."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import DoubleType, IntegralType, StructType, TimestampNTZType

from turnfold.functions.json_values import with_json_record
from turnfold.functions.times import to_instant, utc_day_start, utc_day
from turnfold.operators.nested import (
    FieldPath,
    field_or_null,
    find_field,
    leaf_paths,
    nest,
    resolve_field_path,
)
from turnfold.schema import FLAT_NAMES, LOG_RECORD_SCHEMA, PAYLOAD, PAYLOAD_PREFIX, TEXT

REQUIRED_COLUMNS = ("timestamp", "resource", PAYLOAD)

# Only some deployments log the intent confidence score.
_CONFIDENCE = ("jsonPayload", "intent_information", "confidence")
_FLAT_NAMES_BY_LOWERCASE_PATH = {
    path.lower(): name for path, name in FLAT_NAMES.items()
}


def flat_name(path: FieldPath) -> str:
    return _FLAT_NAMES_BY_LOWERCASE_PATH.get(".".join(path).lower(), path[-1])


LOG_FIELDS = {flat_name(path): path for path in leaf_paths(LOG_RECORD_SCHEMA)}


def extract_log_entries(
    logs: DataFrame, strip_prefix: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten each log row into its id, timestamps, UTC day (``load_date``) and all known fields.

    Names are matched case-insensitively, missing fields are null, unknown fields are ignored and arrays become JSON
    strings. Input records may also be JSON strings. Invalid timestamps become null. Logs without a numeric ``row_id``
    get a content hash, which keeps tie-breaking deterministic. Spark prunes the fields that a job does not use.
    With ``strip_prefix``, payload fields also match dotted keys and keys prefixed with the payload name.
    Columns listed in ``keep`` are passed through.
    """
    _validate_required_fields(logs, [(name,) for name in REQUIRED_COLUMNS])
    logs = _normalize_records(logs, strip_prefix)
    candidate_paths = {
        name: _candidate_field_paths(logs, path) if strip_prefix else [path]
        for name, path in LOG_FIELDS.items()
    }
    _validate_required_fields(logs, candidate_paths["sessionid"][-1:])
    candidate_exprs = {
        name: ", ".join(field_or_null(logs.schema, path) for path in paths)
        for name, paths in candidate_paths.items()
    }
    field_exprs = {
        name: f"coalesce({sql})" if strip_prefix else sql
        for name, sql in candidate_exprs.items()
    }
    timestamp_columns = {
        name: parse_log_timestamp(logs, name) for name in ("timestamp", "received_at")
    }
    entries = logs.withColumns(
        {"row_id": _entry_id(logs), **timestamp_columns}
    ).selectExpr(
        "row_id",
        *timestamp_columns,
        *[f"{sql} AS {name}" for name, sql in field_exprs.items()],
        f"{field_or_null(logs.schema, _CONFIDENCE, DoubleType())} AS confidence",
        *keep,
    )
    return entries.withColumn("load_date", utc_day("timestamp"))


def extract_turns(logs: DataFrame, strip_prefix: bool = False) -> DataFrame:
    """Return the log entries that have a non-null session id (``''`` is allowed) and a valid timestamp."""
    return extract_log_entries(logs, strip_prefix).where(
        "sessionid IS NOT NULL AND timestamp IS NOT NULL"
    )


def filter_undated_logs(logs: DataFrame) -> DataFrame:
    """Return the raw rows that cannot be assigned to a day because their timestamp is missing or invalid."""
    return logs.where(parse_log_timestamp(logs).isNull())


def filter_logs_by_date_range(
    logs: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the raw rows whose timestamp falls within an inclusive range of UTC days.

    The filter is pushed down as a range predicate, and prunes partitions if the logs are partitioned by ``load_date``.
    """
    _validate_required_fields(logs, [(name,) for name in REQUIRED_COLUMNS])
    if first_day > last_day:
        raise ValueError(
            f"The first day, {first_day}, lies after the last day, {last_day}"
        )
    date_bounds = (first_day, last_day + timedelta(days=1))
    field = find_field(logs.schema, "timestamp")
    if isinstance(field.dataType, TimestampNTZType):
        timestamp, (start, end) = col(field.name), (
            lit(day).cast("timestamp_ntz") for day in date_bounds
        )
    else:
        timestamp, (start, end) = parse_log_timestamp(logs), (
            utc_day_start(day) for day in date_bounds
        )
    if find_field(logs.schema, "load_date"):
        logs = logs.where(col("load_date").between(first_day, last_day))
    return logs.where((timestamp >= start) & (timestamp < end))


def prune_log_fields(logs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select only the id, timestamps and given fields (by flat name), preserving the nested layout."""
    leaves = {path: col(name) for name, path in LOG_FIELDS.items() if name in fields}
    return extract_log_entries(logs).select(
        "row_id", "timestamp", "received_at", *nest(leaves)
    )


def parse_log_timestamp(logs: DataFrame, name: str = "timestamp") -> Column:
    """Convert a time column of any type to a timestamp, or null if it is missing or invalid."""
    field = find_field(logs.schema, name)
    return (
        to_instant(col(field.name), field.dataType)
        if field
        else lit(None).cast("timestamp")
    )


def content_hash_id(logs: DataFrame) -> Column:
    """Build a surrogate id for entries without one by hashing the timestamp, source ids and both nested records."""
    field_exprs = [
        field_or_null(logs.schema, (name,))
        for name in ("row_id", "insertId", *LOG_RECORD_SCHEMA.names)
    ]
    return xxhash64(
        parse_log_timestamp(logs), expr(f"to_json(array({', '.join(field_exprs)}))")
    )


def _validate_required_fields(logs: DataFrame, paths: Sequence[FieldPath]) -> None:
    for path in paths:
        if resolve_field_path(logs.schema, path) is None:
            raise ValueError(f"The logs lack the required field {'.'.join(path)}")


def _normalize_records(logs: DataFrame, strip_prefix: bool) -> DataFrame:
    for expected_field in LOG_RECORD_SCHEMA:
        if (field := find_field(logs.schema, expected_field.name)).dataType == TEXT:
            ignored_prefix = (
                PAYLOAD if strip_prefix and expected_field.name == PAYLOAD else None
            )
            logs = with_json_record(
                logs, field.name, expected_field.dataType, field.name, ignored_prefix
            )
    return logs


def _candidate_field_paths(logs: DataFrame, path: FieldPath) -> list[FieldPath]:
    """Return the field's path, followed by the payload paths that match it after stripping the payload prefix."""

    def normalize_path(keys: FieldPath) -> str:
        return ".".join(keys[1:]).replace(PAYLOAD_PREFIX, "").lower()

    leaves = (
        leaf_paths(StructType([find_field(logs.schema, PAYLOAD)]))
        if path[0] == PAYLOAD
        else ()
    )
    return [
        path,
        *[leaf for leaf in leaves if normalize_path(leaf) == normalize_path(path)],
    ]


def _entry_id(logs: DataFrame) -> Column:
    field = find_field(logs.schema, "row_id")
    is_numeric = field and isinstance(field.dataType, IntegralType)
    return col(field.name).cast("long") if is_numeric else content_hash_id(logs)
