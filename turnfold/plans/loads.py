"""Load session rows into the target by daily append, partition overwrite or upsert on the session key."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from turnfold.functions.times import today
from turnfold.operators.joins import salted_join
from turnfold.schema import REPORT_SCHEMA, SESSION_KEYS
from turnfold.sessions.report import report_rows, to_target_format
from turnfold.sources.logs import extract_turns, filter_logs_by_date_range
from turnfold.sources.staging import stage_batch, staging_table
from turnfold.sources.tables import BasePartitionedTable, Table, collect_load_dates
from turnfold.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of a daily load."""

    day: date
    staged_at: str | None
    sessions: int

    @property
    def status(self) -> str:
        return "loaded" if self.staged_at else "no rows"


@dataclass(frozen=True)
class MergeResult:
    """The result of an upsert. ``actions`` labels each upserted session as ``inserted`` or ``updated``."""

    inserted: int
    updated: int
    actions: DataFrame

    def marked(self, target_df: DataFrame) -> DataFrame:
        """Add an ``action`` column to the target rows, set to ``kept`` for rows that the upsert did not affect."""
        labeled_df = salted_join(target_df, self.actions, SESSION_KEYS).fillna(
            {"action": "kept"}
        )
        return labeled_df.select(*target_df.columns, "action")


def build_report_between(logs: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Build the report rows for a date range, including ``load_date``. Only logs in that range are read."""
    return report_rows(
        extract_turns(filter_logs_by_date_range(logs, first_day, last_day))
    )


def daily_load(
    spark: SparkSession,
    source: Table,
    staging_root: str,
    target: Table,
    day: date | None = None,
) -> LoadResult:
    """Stage one day's report (today's by default) as CSV and append it to the target.

    Every run appends, so a rerun duplicates the day's rows. Use ``reload_days`` for an idempotent load.
    """
    day = day or today()
    batch_path = stage_batch(
        build_report_between(source.read(spark), day, day).drop("load_date"),
        staging_root,
    )
    result = LoadResult(
        day, batch_path, append_staged(spark, batch_path, target) if batch_path else 0
    )
    log.info("Daily load of %s: %s, %d sessions", day, result.status, result.sessions)
    return result


def append_staged(spark: SparkSession, batch_path: str, target: Table) -> int:
    """Append one staged report to the target through a dedicated staging table, and return the row count."""
    with staging_table(spark, batch_path, REPORT_SCHEMA) as table_name:
        return target.append(to_target_format(spark.table(table_name)))


def reload_days(
    spark: SparkSession,
    source: Table,
    first_day: date,
    last_day: date,
    target: BasePartitionedTable,
) -> int:
    """Overwrite only the date partitions in the range that have sessions in the logs, and return the session count."""
    return target.replace(
        to_target_format(build_report_between(source.read(spark), first_day, last_day))
    )


def upsert_sessions(report: DataFrame, target: BasePartitionedTable) -> MergeResult:
    """Upsert report rows into the target, replacing all existing rows with the same session key.

    The report is computed once and only its partitions are rewritten. A failed upsert loses no rows and can be retried.
    """
    spark = report.sparkSession
    updates_df = materialize(to_target_format(report))
    keys_df = updates_df.select(*SESSION_KEYS)
    days = collect_load_dates(updates_df)
    target.recover(spark)
    existing_keys_df = (
        target.read(spark, days)
        .select(*SESSION_KEYS)
        .distinct()
        .withColumn("action", lit("updated"))
    )
    actions = materialize(
        keys_df.join(existing_keys_df, list(SESSION_KEYS), "left").fillna(
            {"action": "inserted"}
        )
    )
    replace_sessions(updates_df, keys_df, days, target)
    counts = actions.agg(
        *[count_if(col("action") == action) for action in ("inserted", "updated")]
    ).first()
    return MergeResult(*counts, actions)


def replace_sessions(
    updates_df: DataFrame,
    keys_df: DataFrame,
    days: Sequence[date],
    target: BasePartitionedTable,
) -> None:
    """Replace target sessions with ``updates_df``. ``keys_df`` and ``days`` must be its session keys and load dates."""
    target.recover(updates_df.sparkSession)
    unchanged_df = salted_join(
        target.read(updates_df.sparkSession, days), keys_df, SESSION_KEYS, "anti"
    )
    target.rewrite(updates_df.unionByName(unchanged_df))
