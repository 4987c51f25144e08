"""Transformations applied to each log entry or turn before aggregating by session."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from turnfold.functions import text
from turnfold.functions.labels import derive_channel, fallback_flag, transfer_flag
from turnfold.functions.times import to_utc_ntz
from turnfold.sessions.turns import (
    TOPIC_FIELDS,
    fill_missing_values,
    number_turns,
    with_transcript,
)
from turnfold.sources.data_folder import (
    EXAMPLE_DAY,
    read_entries,
    read_table,
    read_turns,
)
from turnfold.sources.logs import extract_log_entries, filter_logs_by_date_range


def filter_day(
    spark: SparkSession, data_dir: str, day: date = EXAMPLE_DAY
) -> DataFrame:
    """Return the log entries that the daily load reads for ``day``."""
    return extract_log_entries(
        filter_logs_by_date_range(read_table(spark, data_dir, "bot_logs"), day, day)
    )


def filter_has_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries with a non-null session id. Empty strings are kept."""
    return read_turns(spark, data_dir)


def normalize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each entry's timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return read_entries(spark, data_dir).select(
        "row_id", to_utc_ntz("timestamp").alias("timestamp")
    )


def classify_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each turn's channel from its session id."""
    return read_turns(spark, data_dir).select(
        "row_id", "sessionid", derive_channel().alias("canal")
    )


def build_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each turn's transcript from the conversation history and the current exchange."""
    return with_transcript(read_turns(spark, data_dir)).select("row_id", "transcript")


def transcript_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each turn's transcript in code points."""
    return with_transcript(read_turns(spark, data_dir)).select(
        "row_id", "transcript_length"
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in each turn's intent and knowledge domain."""
    topic_columns = [text.empty_to_null(name).alias(name) for name in TOPIC_FIELDS]
    return read_turns(spark, data_dir).select("row_id", *topic_columns)


def order_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct turns within each session."""
    return number_turns(read_turns(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the intent and knowledge domain across each session's distinct turns."""
    filled_df = fill_missing_values(read_turns(spark, data_dir), *TOPIC_FIELDS)
    return filled_df.select("row_id", *[f"{name}_forward" for name in TOPIC_FIELDS])


def fill_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill each session's leading nulls with its first non-null value."""
    filled_df = fill_missing_values(read_turns(spark, data_dir), *TOPIC_FIELDS)
    return filled_df.select("row_id", *[f"{name}_filled" for name in TOPIC_FIELDS])


def has_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each distinct turn with 1 if it has an intent after filling missing values, otherwise 0."""
    filled_df = fill_missing_values(read_turns(spark, data_dir), "intent_name")
    return filled_df.select(
        "row_id", isnotnull("intent_name_filled").cast("int").alias("has_intent")
    )


def flag_agent_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each turn's agent transfer flag from the original, unfilled intent."""
    return read_turns(spark, data_dir).select(
        "row_id", transfer_flag("intent_name").alias("transferenciaasesor")
    )


def flag_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each distinct turn's fallback flag from the filled intent."""
    filled_df = fill_missing_values(read_turns(spark, data_dir), "intent_name")
    return filled_df.select(
        "row_id", fallback_flag("intent_name_filled").alias("fallbackmessage")
    )
