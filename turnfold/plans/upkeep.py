"""Repair data quality issues in a target table caused by append-only, positional loads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from turnfold.functions.text import null_to_empty
from turnfold.operators.figures import Metric, least, summarize
from turnfold.operators.joins import salted_join
from turnfold.schema import SESSION_KEYS, TARGET_COLUMNS
from turnfold.sessions.summaries import session_bounds, time_columns
from turnfold.sources.tables import BasePartitionedTable, Table
from turnfold.sources.target import period_columns, get_session_rows, with_load_date


def most_complete_row(*priority_columns: str) -> Metric:
    """Select the first target row ordered by ``priority_columns``, descending transcript length, then column values."""
    longest_first = -coalesce(length("respuesta"), lit(-1))
    return least(
        struct(*priority_columns, longest_first.alias("rank"), *TARGET_COLUMNS)
    )


def deduplicate_sessions(target_df: DataFrame) -> DataFrame:
    """Keep each session's row with the longest transcript. Ties are broken deterministically by lowest column values."""
    return (
        summarize(get_session_rows(target_df), SESSION_KEYS, row=most_complete_row())
        .select("row.*", "load_date")
        .drop("rank")
    )


def rejection_reason() -> Column:
    """Return the reason a target row's session key is invalid, or null if it is valid. Requires ``load_date``."""
    return when(isnull("load_date"), "bad_timestamp").when(
        isnull("sessionid"), "null_sessionid"
    )


def compact_target(
    target_df: DataFrame, compacted: BasePartitionedTable, quarantine: Table
) -> None:
    """Write one row per session, partitioned by day, and quarantine rows without a load date or session id."""
    quarantine.append(
        with_load_date(target_df)
        .withColumn("reason", rejection_reason())
        .where("reason IS NOT NULL")
    )
    compacted.replace(deduplicate_sessions(target_df))


def repair_slipped_columns(target_df: DataFrame) -> DataFrame:
    """Repair the last four columns where a positional load shifted them, and return all rows with a ``repaired`` flag.

    A shifted row has the index ``0`` in ``prestamoend`` and no year. Any phone number in its month is discarded.
    """
    is_shifted = (
        isnotnull("load_date")
        & col("prestamoend").eqNullSafe("0")
        & (null_to_empty("year") == "")
    )
    corrections = {"prestamoend": None, "flujoterminado": None, **period_columns()}
    return _update_where(
        with_load_date(target_df).withColumn("repaired", is_shifted),
        "repaired",
        corrections,
    )


def restore_times(target_df: DataFrame, turns: DataFrame) -> DataFrame:
    """Return all rows, restoring the duration and end time cleared by the load where logs still exist (``restored``)."""
    joined_df = salted_join(
        with_load_date(target_df), session_bounds(turns), SESSION_KEYS
    )
    return _update_where(
        joined_df.withColumn("restored", isnotnull("started_at")),
        "restored",
        time_columns(),
    )


def _update_where(
    df: DataFrame, flag_column: str, values: Mapping[str, Column | None]
) -> DataFrame:
    updates = {
        name: when(col(flag_column), value).otherwise(col(name))
        for name, value in values.items()
    }
    return df.withColumns(updates).select(*TARGET_COLUMNS, flag_column)
