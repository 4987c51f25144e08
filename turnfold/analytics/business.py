"""Volumes by line of business, reason and branch. Sessions and appointments are deduplicated before counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    struct,
    trunc,
)

from turnfold.functions.times import utc_day, week_start
from turnfold.operators.figures import least, summarize
from turnfold.operators.ranking import top_n_with_total
from turnfold.schema import SESSION_KEYS, TURN_ORDER
from turnfold.sources.target import get_session_rows


def compute_monthly_rollup(target_df: DataFrame) -> DataFrame:
    """Roll up session, transfer and fallback counts by month, line of business and channel.

    ``level`` is the number of dimensions in the row's grouping set.
    """
    dimensions = ["month_start", "lineanegocio", "canal"]
    session_rows = get_session_rows(target_df).withColumn(
        "month_start", trunc("load_date", "month")
    )
    grouping_sets = [
        [*SESSION_KEYS, *dimensions[:level]] for level in range(len(dimensions) + 1)
    ]
    sessions = session_rows.groupingSets(grouping_sets, *SESSION_KEYS, *dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("level"),
        bool_or(col("transferenciaasesor") == "Si").alias("transfer"),
        bool_or(col("fallbackmessage") == "Yes").alias("fallback"),
    )
    return sessions.groupBy("level", *dimensions).agg(
        count("*").alias("sessions"),
        count_if("transfer").alias("transfers"),
        count_if("fallback").alias("fallbacks"),
    )


def get_top_contact_reasons(target_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most common contact reasons per week and channel, with their share of all reasons."""
    sessions = (
        get_session_rows(target_df)
        .where("motivoinicial != ''")
        .select(*SESSION_KEYS, "canal", "motivoinicial")
    )
    reason_counts = (
        sessions.distinct()
        .groupBy(week_start("load_date").alias("week_start"), "canal", "motivoinicial")
        .agg(count("*").alias("sessions"))
    )
    group_cols = ["week_start", "canal"]
    order_by = [desc("sessions"), "motivoinicial"]
    top_reasons = top_n_with_total(
        reason_counts, group_cols, order_by, limit, F.sum("sessions").alias("total")
    )
    return top_reasons.selectExpr(
        *group_cols,
        "position",
        "motivoinicial",
        "sessions",
        "sessions / total AS share"
    )


def count_branch_appointments(entries: DataFrame) -> DataFrame:
    """Count appointments per branch and week, with a running total.

    Each appointment is attributed to the branch and week in which its ID first appears.
    """
    weekly_counts = (
        summarize(
            entries.where("foliocita != ''"),
            ["foliocita"],
            booking=least(struct(*TURN_ORDER, "sucursal")),
        )
        .groupBy(
            "booking.sucursal",
            week_start(utc_day("booking.timestamp")).alias("week_start"),
        )
        .agg(count("*").alias("appointments"))
    )
    cumulative_window = Window.partitionBy("sucursal").orderBy("week_start")
    return weekly_counts.withColumn(
        "running_total", F.sum("appointments").over(cumulative_window)
    )
