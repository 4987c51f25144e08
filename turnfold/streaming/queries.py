"""Run the streaming jobs by replaying a table from a data folder, with restarts. Each query returns its final table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from turnfold.sources.data_folder import read_table
from turnfold.sources.logs import prune_log_fields
from turnfold.sources.target import dated_target
from turnfold.streaming import loads, profiles, warehouse
from turnfold.streaming.live_tables import (
    FallbackAlerts,
    HourlyTraffic,
    LiveTable,
    SessionState,
    TransferContext,
)
from turnfold.streaming.replay import StreamJob, replay
from turnfold.workspace import create_scratch_folder


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table, loaded incrementally by upserting the sessions in each micro-batch."""
    return dated_target(_replay_logs(spark, data_dir, warehouse.incremental_load)).read(
        spark
    )


def stream_unique_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flat table of deduplicated entries from the at-least-once log stream."""
    output_path = _replay_logs(
        spark, data_dir, loads.keep_unique_entries, loads.ENTRY_FIELDS
    )
    return loads.unique_entries_table(output_path).read(spark)


def stream_ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of JSON files whose lines were ingested or quarantined on arrival."""
    output_path = create_scratch_folder(spark, "live")
    replay(
        read_table(spark, data_dir, "log_lines"),
        "file_name",
        "line_id",
        loads.ingest_log_files,
        output_path,
    )
    return loads.file_manifest(spark, output_path)


def stream_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live session table, updated as turns arrive."""
    return _replay_into(spark, data_dir, SessionState())


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live counts of turns, active sessions, fallbacks and transfers per hour and channel."""
    return _replay_into(spark, data_dir, HourlyTraffic())


def stream_fallback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for one-hour sliding windows in which a bot's fallback rate is high."""
    return _replay_into(spark, data_dir, FallbackAlerts())


def stream_transfer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer to a human agent with the fallbacks from the preceding ten minutes."""
    return _replay_into(spark, data_dir, TransferContext())


def stream_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current profile for each customer."""
    output_path = _replay_logs(
        spark,
        data_dir,
        profiles.maintain_profiles,
        ("clavecliente", *profiles.PROFILE_FIELDS),
    )
    return profiles.read_profiles(spark, output_path)


def _replay_into(spark: SparkSession, data_dir: str, table: LiveTable) -> DataFrame:
    return table.read(
        spark, _replay_logs(spark, data_dir, table.maintain, table.fields)
    )


def _replay_logs(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    fields: Sequence[str] | None = None,
) -> str:
    """Replay all log rows in arrival order, pruned to ``fields`` if given, and return the job's output path."""
    logs_df = read_table(spark, data_dir, "bot_logs")
    output_path = create_scratch_folder(spark, "live")
    replay(
        prune_log_fields(logs_df, fields) if fields else logs_df,
        unix_micros("received_at"),
        "row_id",
        job,
        output_path,
    )
    return output_path
