"""Entry points for running the ingestion jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from turnfold.ingest import flat_logs, lines, payloads
from turnfold.ingest.staged_files import LOADED_RECORD_SCHEMA, load_staged_records
from turnfold.ingest.wide_table import WideTable
from turnfold.operators.batches import split_in_order
from turnfold.schema import LOG_SCHEMA, REPORT_SCHEMA
from turnfold.sources.data_folder import read_table, create_scratch_table
from turnfold.sources.log_lines import REJECTED_LINE_SCHEMA
from turnfold.workspace import create_scratch_folder


def flatten_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested logs into one wide table."""
    return flat_logs.flatten_logs(read_table(spark, data_dir, "bot_logs"))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the legacy logs' timestamp strings to UTC. Unparseable values become null."""
    return flat_logs.normalize_log_timestamps(
        read_table(spark, data_dir, "legacy_logs")
    )


def unify_log_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy logs into one flat history table."""
    return flat_logs.build_unified_history(
        {
            name: read_table(spark, data_dir, name)
            for name in ("bot_logs", "legacy_logs")
        }
    )


def ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid JSON lines as log entries, quarantine the rest and return the status of each line."""
    logs = create_scratch_table(spark, "logs", LOG_SCHEMA)
    quarantine = create_scratch_table(spark, "quarantine", REJECTED_LINE_SCHEMA)
    lines.ingest_lines(read_table(spark, data_dir, "log_lines"), logs, quarantine)
    return lines.get_line_outcomes(logs.read(spark), quarantine.read(spark))


def json_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the session report directly from JSON lines."""
    report = create_scratch_table(spark, "report", REPORT_SCHEMA)
    lines.write_report_from_lines(
        read_table(spark, data_dir, "log_lines"),
        report,
        create_scratch_table(spark, "quarantine"),
    )
    return report.read(spark)


def flatten_payload_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payload value with its dotted path, so that new fields can be queried immediately."""
    return payloads.flatten_payloads(read_table(spark, data_dir, "log_lines"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload schema drift: fields that appear, disappear, or change type or casing."""
    return payloads.detect_schema_drift(read_table(spark, data_dir, "log_lines"))


def evolving_flat_table(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Append the JSON files in batches, oldest first, to a table whose schema evolves as new fields appear."""
    table = WideTable(create_scratch_folder(spark, "wide"))
    quarantine = create_scratch_table(spark, "quarantine")
    for batch in split_in_order(
        read_table(spark, data_dir, "log_lines"), "file_name", "line_id", num_batches
    ):
        table.append(batch, quarantine)
    return table.read(spark)


def load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged CSV reports, mapping columns by header name, and quarantine malformed records."""
    target = create_scratch_table(spark, "target", LOADED_RECORD_SCHEMA)
    load_staged_records(
        read_table(spark, data_dir, "staged_records"),
        target,
        create_scratch_table(spark, "quarantine"),
    )
    return target.read(spark)
