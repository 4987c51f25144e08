"""Load the target incrementally as logs arrive, at a cost that scales with the micro-batch.

A late-arriving turn can change a session's representative turn and the topic that turn inherits. The job's state
therefore holds a narrow row for every turn, but only one transcript per session and micro-batch, and no contacts. Only
sessions that appear in a micro-batch are re-aggregated. The state is stored alongside the checkpoint and does not grow
when a micro-batch is replayed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, isnull, lit, struct, to_json, when

from turnfold.operators.joins import salted_join
from turnfold.plans.loads import replace_sessions
from turnfold.schema import BIGINT, DATED_TARGET_SCHEMA, SESSION_KEYS, build_schema
from turnfold.sessions.report import (
    condense_turns,
    aggregate_condensed_turns,
    to_target_format,
)
from turnfold.sessions.turns import with_transcript
from turnfold.sources.journal import Journal
from turnfold.sources.log_lines import parse_raw_lines
from turnfold.sources.logs import extract_log_entries, extract_turns
from turnfold.sources.small_tables import create_local_df
from turnfold.sources.tables import BasePartitionedTable, PartitionedTable
from turnfold.sources.target import dated_target
from turnfold.streaming.feed import Feed
from turnfold.workspace import materialize

log = logging.getLogger(__name__)

WAREHOUSE_SCHEMA = build_schema(*DATED_TARGET_SCHEMA, turns=BIGINT)


def incremental_load(spark: SparkSession, feed: Feed, target: str) -> None:
    """Upsert the sessions of incoming log rows into ``target``, which is a path or ``table:NAME``."""

    def process_batch(logs_df: DataFrame, batch_id: int) -> None:
        session_count = _upsert_sessions(
            extract_turns(logs_df), batch_id, feed, dated_target(target)
        )
        log.info("Delivery %d: %d sessions written", batch_id, session_count)

    feed.run(feed.read(spark), process_batch)


def load_files(spark: SparkSession, feed: Feed, target: str) -> None:
    """Run the unattended load of raw JSON lines, or log rows of any schema version, into a target with a ``turns`` count.

    Identical lines are deduplicated across files, and ``insertId`` breaks timestamp ties. Two tables are stored
    alongside the checkpoint: ``rejects_table`` quarantines records that lack a valid timestamp or are not JSON objects,
    and ``delivery_report_table`` records the counts for each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = materialize(
            _entries_from_lines(batch_df)
            if feed.has_raw_lines
            else _entries_from_logs(batch_df)
        )
        tagged_df = entries_df.withColumn("delivery", lit(batch_id).cast("long"))
        rejected_count = rejects_table(feed).replace(
            tagged_df.where("reason IS NOT NULL")
        )
        turns_df = entries_df.where("reason IS NULL AND sessionid IS NOT NULL")
        metrics = (
            batch_id,
            entries_df.count(),
            rejected_count,
            _upsert_sessions(turns_df, batch_id, feed, warehouse_table(target)),
        )
        report_table = delivery_report_table(feed)
        report_table.replace(create_local_df(spark, [metrics], report_table.schema))
        log.info(
            "Delivery %d: %d lines read, %d rejected, %d sessions written", *metrics
        )

    feed.run(
        (
            feed.read_raw_lines(spark)
            if feed.has_raw_lines
            else feed.read(spark, with_file_name=True)
        ),
        process_batch,
    )


def warehouse_table(target: str) -> BasePartitionedTable:
    return dated_target(target, WAREHOUSE_SCHEMA)


def rejects_table(feed: Feed) -> PartitionedTable:
    schema = build_schema("file_name", "json_text", "reason", delivery=BIGINT)
    return PartitionedTable(f"{feed.checkpoint}/quarantine", schema, by="delivery")


def delivery_report_table(feed: Feed) -> PartitionedTable:
    column_types = dict.fromkeys(
        ["delivery", "lines_read", "lines_rejected", "sessions_written"], BIGINT
    )
    return PartitionedTable(
        f"{feed.checkpoint}/deliveries", build_schema(**column_types), by="delivery"
    )


def _entries_from_lines(lines_df: DataFrame) -> DataFrame:
    entries_df = extract_log_entries(
        parse_raw_lines(lines_df),
        keep=["entry_key", "file_name", "json_text", "reason"],
    )
    return entries_df.drop("row_id").withColumnRenamed("entry_key", "row_id")


def _entries_from_logs(logs_df: DataFrame) -> DataFrame:
    entries_df = extract_log_entries(
        logs_df.withColumn("row", struct(*logs_df.drop("file_name").columns)),
        True,
        ["file_name", "row"],
    )
    is_timestamp_null = isnull("timestamp")
    reject_cols = {
        "reason": when(is_timestamp_null, "bad_timestamp"),
        "json_text": when(is_timestamp_null, to_json("row")),
    }
    return entries_df.withColumns(reject_cols).drop("row")


def _upsert_sessions(
    turns_df: DataFrame, batch_id: int, feed: Feed, target: BasePartitionedTable
) -> int:
    """Add a micro-batch's turns to the journal, upsert their sessions into the target and return the session count."""
    spark = turns_df.sparkSession
    condensed_df = materialize(condense_turns(with_transcript(turns_df)))
    journal = Journal(f"{feed.checkpoint}/turns", condensed_df.schema)
    affected_keys_df = condensed_df.where("transcript_length IS NOT NULL").select(
        *SESSION_KEYS
    )
    sessions_per_date = dict(affected_keys_df.groupBy("load_date").count().collect())
    if load_dates := sorted(sessions_per_date):
        journal.add(condensed_df, batch_id, load_dates)
        history_df = salted_join(
            journal.read(spark, load_dates), affected_keys_df, SESSION_KEYS, "semi"
        )
        sessions_df = to_target_format(aggregate_condensed_turns(history_df))
        if "turns" in target.schema.names:
            turn_counts_df = history_df.groupBy(*SESSION_KEYS).agg(
                count_distinct("row_id").alias("turns")
            )
            sessions_df = sessions_df.join(turn_counts_df, list(SESSION_KEYS))
        replace_sessions(sessions_df, affected_keys_df, load_dates, target)
    if feed.is_compaction_due(batch_id):
        journal.compact(spark, batch_id, lambda df: condense_turns(df).distinct())
    return sum(sessions_per_date.values())
