"""Streaming ingestion jobs that handle duplicate and arbitrarily late entries.

A watermark would drop late entries, and without one the executors' state would grow unbounded. Instead, each
micro-batch is deduplicated against the stored table, reading only the date partitions present in the batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull

from turnfold.functions.times import utc_day
from turnfold.operators.figures import (
    Metric,
    summarize_blocks,
    entry_count,
    greatest,
    least,
    tally_summaries,
)
from turnfold.schema import BIGINT, DATE, INSTANT, LOG_SCHEMA, build_schema
from turnfold.sources.log_lines import (
    LINE_SCHEMA,
    REJECTED_LINE_SCHEMA,
    get_accepted_logs,
    assign_line_ids,
    parse_lines,
    get_rejected_lines,
)
from turnfold.sources.logs import extract_log_entries
from turnfold.sources.tables import FileTable, PartitionedTable, collect_load_dates
from turnfold.streaming.feed import Feed
from turnfold.workspace import materialize

ENTRY_FIELDS = ("sessionid", "configuration_name", "intent_name", "inputTranscript")


def unique_entries_table(path: str) -> PartitionedTable:
    return PartitionedTable(
        path,
        build_schema(
            *build_schema(row_id=BIGINT, load_date=DATE, timestamp=INSTANT),
            *ENTRY_FIELDS,
        ),
    )


def keep_unique_entries(spark: SparkSession, feed: Feed, output: str) -> None:
    """Append deduplicated entries to a flat table. Duplicates share a date, so only that partition is checked."""
    table = unique_entries_table(output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.append(
            _deduplicate_new_rows(
                batch_df, table.read(spark, collect_load_dates(batch_df)), "row_id"
            )
        )

    feed.run(
        extract_log_entries(feed.read(spark)).select(*table.schema.names), process_batch
    )


def ingested_logs_table(output: str) -> PartitionedTable:
    return PartitionedTable(f"{output}/logs", build_schema(*LOG_SCHEMA, load_date=DATE))


def quarantine_table(output: str) -> FileTable:
    return FileTable(f"{output}/quarantine", schema=REJECTED_LINE_SCHEMA)


def ingest_log_files(spark: SparkSession, feed: Feed, output: str) -> None:
    """Write each incoming JSON line exactly once to the log table or the quarantine table, and update the manifest.

    The feed supplies raw text files or, for other formats, rows of ``line_id``, ``file_name`` and ``json_text``.
    """
    logs = ingested_logs_table(output)
    quarantine = quarantine_table(output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = materialize(
            parse_lines(assign_line_ids(batch_df) if feed.has_raw_lines else batch_df)
        )
        agg_exprs = (
            collect_set(utc_day("timestamp")),
            F.min("line_id"),
            F.max("line_id"),
        )
        load_dates, min_line_id, max_line_id = parsed_df.agg(*agg_exprs).first()
        accepted_df = get_accepted_logs(parsed_df).withColumn(
            "load_date", utc_day("timestamp")
        )
        logs.append(
            _deduplicate_new_rows(accepted_df, logs.read(spark, load_dates), "row_id")
        )
        quarantined_df = quarantine.read_or_empty(spark).where(
            col("line_id").between(min_line_id, max_line_id)
        )
        quarantine.append(
            _deduplicate_new_rows(
                get_rejected_lines(parsed_df), quarantined_df, "line_id"
            )
        )
        _manifest_table(output).append(
            summarize_blocks(parsed_df, ["file_name"], **_manifest_metrics())
        )

    feed.run(
        (
            feed.read_raw_lines(spark)
            if feed.has_raw_lines
            else feed.read_rows(spark, LINE_SCHEMA)
        ),
        process_batch,
    )


def file_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Return line counts by outcome and the timestamp range for each file processed by ``ingest_log_files``."""
    return tally_summaries(
        _manifest_table(output).read(spark), ["file_name"], **_manifest_metrics()
    )


def _manifest_table(output: str) -> FileTable:
    return FileTable(f"{output}/manifest")


def _manifest_metrics() -> dict[str, Metric]:
    return {
        "lines": entry_count(),
        "malformed": entry_count(col("reason") == "malformed"),
        "bad_timestamp": entry_count(col("reason") == "bad_timestamp"),
        "accepted": entry_count(isnull("reason")),
        "first_entry": least("timestamp"),
        "last_entry": greatest("timestamp"),
    }


def _deduplicate_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``df`` on ``key`` and drop rows whose key is already in ``existing_df``."""
    return df.dropDuplicates([key]).join(existing_df.select(key), key, "anti")
