"""Flatten nested log tables for tools that cannot read structs or mixed timestamp formats."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from turnfold.functions.times import utc_day, to_utc_ntz
from turnfold.operators.nested import find_field, flatten
from turnfold.sources.logs import flat_name, extract_log_entries, parse_log_timestamp

HISTORY_FIELDS = (
    "sessionid",
    "configuration_name",
    "intent_name",
    "knowledge_domain",
    "confidence",
    "slot_type",
    "inputTranscript",
    "final_response",
    "correoElectronico",
    "phoneNumber",
    "telefonos",
)


def flatten_logs(logs: DataFrame) -> DataFrame:
    """Flatten every leaf field, known or not, into its own column and convert log times to UTC ``timestamp_ntz``."""
    timestamp_cols = [
        name for name in ("timestamp", "received_at") if find_field(logs.schema, name)
    ]
    return flatten(
        logs.withColumns(
            {
                name: to_utc_ntz(parse_log_timestamp(logs, name))
                for name in timestamp_cols
            }
        ),
        name=flat_name,
    )


def normalize_log_timestamps(logs: DataFrame) -> DataFrame:
    """Return the raw and UTC timestamps of each distinct entry. The UTC value is null if parsing fails."""
    raw_df = logs.select("row_id", "timestamp").distinct()
    parsed_df = raw_df.select(
        "row_id",
        col("timestamp").alias("raw_time"),
        parse_log_timestamp(raw_df).alias("at"),
    )
    return parsed_df.select(
        "row_id",
        "raw_time",
        to_utc_ntz("at").alias("timestamp"),
        utc_day("at").alias("load_date"),
    )


def build_unified_history(
    sources: Mapping[str, DataFrame], fields: Sequence[str] = HISTORY_FIELDS
) -> DataFrame:
    """Union the distinct entries of each log table into one flat table, tagging each row with its ``source``."""
    source_dfs = [
        extract_log_entries(logs).select(
            lit(name).alias("source"), "row_id", "timestamp", *fields
        )
        for name, logs in sources.items()
    ]
    return (
        reduce(DataFrame.unionByName, source_dfs)
        .distinct()
        .withColumn("timestamp", to_utc_ntz("timestamp"))
    )
