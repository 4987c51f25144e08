"""Run the load plans against a scratch copy of a data folder's target. Each reads back and returns its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from turnfold.plans import history, loads, recovery, upkeep
from turnfold.plans.backfill import backfill
from turnfold.schema import REPORT_SCHEMA, TARGET_SCHEMA
from turnfold.sessions.report import report_rows
from turnfold.sources.data_folder import (
    EXAMPLE_DAY,
    input_table,
    read_table,
    read_turns,
    create_scratch_catalog_table,
    create_scratch_table,
    write_and_read_back,
)
from turnfold.sources.small_tables import create_empty_df
from turnfold.sources.staging import stage_batch, staging_table
from turnfold.sources.tables import FileTable, BasePartitionedTable
from turnfold.sources.target import dated_target, with_load_date
from turnfold.workspace import create_scratch_folder


def daily_load(
    spark: SparkSession, data_dir: str, day: date = EXAMPLE_DAY
) -> DataFrame:
    """Stage one day's report as CSV, append it and return the target."""
    target = _copy(spark, data_dir)
    loads.daily_load(
        spark,
        input_table(data_dir, "bot_logs"),
        create_scratch_folder(spark, "staging"),
        target,
        day,
    )
    return target.read(spark)


def stage_report_csv(
    spark: SparkSession, data_dir: str, day: date = EXAMPLE_DAY
) -> DataFrame:
    """Stage one day's report and then the whole report under one root, and read only the second batch back."""
    staging_root = create_scratch_folder(spark, "staging")
    stage_batch(
        loads.build_report_between(
            read_table(spark, data_dir, "bot_logs"), day, day
        ).drop("load_date"),
        staging_root,
    )
    batch_path = stage_batch(
        report_rows(read_turns(spark, data_dir)).drop("load_date"), staging_root
    )
    if batch_path is None:
        return create_empty_df(spark, REPORT_SCHEMA)
    with staging_table(spark, batch_path, REPORT_SCHEMA) as table_name:
        return spark.table(table_name)


def reload_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 8),
    last_day: date = date(2024, 1, 25),
    runs: int = 2,
) -> DataFrame:
    """Reload a date range and return the target. The reload is idempotent, so repeated runs change nothing."""
    target = _copy_to_partitioned_target(spark, data_dir)
    for _ in range(runs):
        loads.reload_days(
            spark, input_table(data_dir, "bot_logs"), first_day, last_day, target
        )
    return target.read(spark)


def upsert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all sessions from the logs and return the target with each row's merge action."""
    target = _copy_to_partitioned_target(spark, data_dir)
    return loads.upsert_sessions(
        report_rows(read_turns(spark, data_dir)), target
    ).marked(target.read(spark))


def resumable_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 30),
    last_day: date = date(2024, 2, 6),
) -> DataFrame:
    """Stop a backfill after its first step, resume it and return the ledger."""
    source = input_table(data_dir, "bot_logs")
    target = dated_target(create_scratch_folder(spark, "target"))
    ledger_path = f"{create_scratch_folder(spark, 'backfill')}/ledger"
    backfill(spark, source, first_day, last_day, target, ledger_path, max_steps=1)
    return backfill(spark, source, first_day, last_day, target, ledger_path)


def load_stranded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files of failed load requests and return the sessions added to the target."""
    records, calls = (
        read_table(spark, data_dir, name) for name in ("staged_records", "load_calls")
    )
    return recovery.load_stranded_files(
        records,
        calls,
        _copy(spark, data_dir),
        create_scratch_table(spark, "quarantine"),
    )


def compact_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target without the duplicates left by repeated appends."""
    compacted = dated_target(create_scratch_folder(spark, "target"))
    upkeep.compact_target(
        read_table(spark, data_dir, "loaded_sessions"),
        compacted,
        create_scratch_table(spark, "quarantine"),
    )
    return compacted.read(spark)


def repair_slipped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target with misaligned trailing columns repaired."""
    return write_and_read_back(
        upkeep.repair_slipped_columns(read_table(spark, data_dir, "loaded_sessions")),
        "target",
    )


def restore_target_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target with durations and end times restored from the logs that still exist."""
    restored_df = upkeep.restore_times(
        read_table(spark, data_dir, "loaded_sessions"), read_turns(spark, data_dir)
    )
    return write_and_read_back(restored_df, "target")


def rebuild_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog table of deduplicated sessions and their origins from the logs, staged files and old target."""
    table = dated_target(
        create_scratch_catalog_table(spark, "history", history.HISTORY_SCHEMA),
        history.HISTORY_SCHEMA,
    )
    logs = {
        name: read_table(spark, data_dir, name) for name in ("bot_logs", "legacy_logs")
    }
    records, old_target = (
        read_table(spark, data_dir, name)
        for name in ("staged_records", "loaded_sessions")
    )
    history.rebuild_history(
        logs, records, old_target, table, create_scratch_table(spark, "quarantine")
    )
    return table.read(spark)


def split_stored_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the target's transcripts into individual exchanges, to analyze sessions whose logs no longer exist."""
    return write_and_read_back(
        history.parse_stored_exchanges(read_table(spark, data_dir, "loaded_sessions")),
        "exchanges",
    )


def _copy(spark: SparkSession, data_dir: str) -> FileTable:
    target = create_scratch_table(spark, "target", TARGET_SCHEMA)
    target.append(read_table(spark, data_dir, "loaded_sessions"))
    return target


def _copy_to_partitioned_target(
    spark: SparkSession, data_dir: str
) -> BasePartitionedTable:
    target = dated_target(create_scratch_folder(spark, "target"))
    target.append(with_load_date(read_table(spark, data_dir, "loaded_sessions")))
    return target
