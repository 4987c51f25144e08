"""Steps that stage data and load it into the target table. Each query reads back and returns what it wrote."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from turnfold.plans.loads import append_staged
from turnfold.schema import REPORT_SCHEMA, TARGET_SCHEMA
from turnfold.sessions.turns import prepare_turns
from turnfold.sources import staging
from turnfold.sources.data_folder import (
    read_entries,
    read_table,
    read_turns,
    create_scratch_table,
)
from turnfold.steps.per_session import load_projection, report_projection
from turnfold.workspace import create_scratch_folder


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every turn and its transcript to CSV."""
    turns_df = prepare_turns(read_turns(spark, data_dir))
    return staging.read_csv(
        spark,
        staging.write_csv(turns_df, f"{create_scratch_folder(spark, 'csv')}/turns"),
        turns_df.schema,
    )


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the loaded sessions as a batch in a timestamped directory."""
    return _stage_and_read_back(read_table(spark, data_dir, "loaded_sessions"))[1]


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the entries in three batches, split by which fields are null. Empty batches create no directory."""
    entries_df = read_entries(spark, data_dir).select(
        "row_id", "timestamp", "sessionid"
    )
    batch_filters = {
        "turns": "timestamp IS NOT NULL AND sessionid IS NOT NULL",
        "no_session": "timestamp IS NOT NULL AND sessionid IS NULL",
        "no_time": "timestamp IS NULL",
    }
    results = []
    for name, condition in batch_filters.items():
        path, df = _stage_and_read_back(entries_df.where(condition))
        results.append(
            df.agg(lit(name), lit(path is not None), count("*")).toDF(
                "batch", "staged", "entries"
            )
        )
    return reduce(DataFrame.union, results)


def scan_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as backslash-escaped CSV, as used by many warehouses, and read it back with its schema."""
    path = f"{create_scratch_folder(spark, 'csv')}/report"
    staging.write_csv(report_projection(spark, data_dir), path, staging.BACKSLASH_CSV)
    return staging.read_csv(spark, path, REPORT_SCHEMA, staging.BACKSLASH_CSV)


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the full report to a copy of the target table, matching columns by name."""
    target = create_scratch_table(spark, "target", TARGET_SCHEMA)
    target.append(read_table(spark, data_dir, "loaded_sessions"))
    target.append(load_projection(spark, data_dir))
    return target.read(spark)


def drop_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new target through a staging table. The target keeps its rows after the staging table is dropped."""
    target = create_scratch_table(spark, "target", TARGET_SCHEMA)
    if batch_path := staging.stage_batch(
        report_projection(spark, data_dir), create_scratch_folder(spark, "staging")
    ):
        append_staged(spark, batch_path, target)
    return target.read(spark)


def _stage_and_read_back(df: DataFrame) -> tuple[str | None, DataFrame]:
    path = staging.stage_batch(df, create_scratch_folder(df.sparkSession, "staging"))
    return path, (
        staging.read_csv(df.sparkSession, path, df.schema) if path else df.limit(0)
    )
