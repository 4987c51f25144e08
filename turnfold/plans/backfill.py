"""Backfill a long date range in batches, tracking progress in a ledger so that an interrupted run can resume."""

import logging
from datetime import date, timedelta
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when, zeroifnull

from turnfold.plans.loads import build_report_between
from turnfold.schema import BIGINT, DATE, TEXT, build_schema
from turnfold.sessions.report import to_target_format
from turnfold.sources.small_tables import create_local_df
from turnfold.sources.tables import (
    FileTable,
    BasePartitionedTable,
    Table,
    collect_load_dates,
)

log = logging.getLogger(__name__)

LEDGER_SCHEMA = build_schema(
    load_date=DATE, status=TEXT, sessions=BIGINT, transcript_chars=BIGINT
)


def backfill(
    spark: SparkSession,
    source: Table,
    first_day: date,
    last_day: date,
    target: BasePartitionedTable,
    ledger_path: str,
    days_per_step: int = 28,
    max_steps: int | None = None,
) -> DataFrame:
    """Load the days in the range that are not yet in the ledger, and return the ledger.

    Each step overwrites its target partitions before recording them. If a run stops in between, the next one
    overwrites the same partitions, so no rows are duplicated. ``max_steps`` ends a run early to fit a batch window.
    """
    if first_day > last_day:
        raise ValueError(
            f"The first day, {first_day}, lies after the last day, {last_day}"
        )
    ledger = FileTable(ledger_path, schema=LEDGER_SCHEMA)
    completed_days = set(collect_load_dates(ledger.read_or_empty(spark)))
    all_days = (
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    )
    for days in islice(
        batched((day for day in all_days if day not in completed_days), days_per_step),
        max_steps,
    ):
        report = build_report_between(source.read(spark), days[0], days[-1]).where(
            col("load_date").isin(*days)
        )
        target.replace(to_target_format(report))
        ledger.append(_build_ledger_rows(target.read(spark, days), days))
        log.info("Backfilled %s to %s", days[0], days[-1])
    return ledger.read_or_empty(spark)


def _build_ledger_rows(written_df: DataFrame, days: tuple[date, ...]) -> DataFrame:
    """Build one ledger row per day of a step, coalesced to a single file so that the step is recorded atomically."""
    dates_df = create_local_df(
        written_df.sparkSession, [(day,) for day in days], build_schema(load_date=DATE)
    )
    lengths_df = written_df.select("load_date", length("respuesta").alias("chars"))
    return (
        lengths_df.unionByName(dates_df, allowMissingColumns=True)
        .groupBy("load_date")
        .agg(
            count("chars").alias("sessions"),
            zeroifnull(F.sum("chars")).alias("transcript_chars"),
        )
        .withColumn("status", when(col("sessions") > 0, "loaded").otherwise("empty"))
        .coalesce(1)
    )
