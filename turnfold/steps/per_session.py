"""Session-level steps as standalone queries. The report computes them all in a single aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from turnfold.functions.times import seconds_between
from turnfold.operators.figures import summarize
from turnfold.operators.ranking import with_row_number
from turnfold.schema import CONTACT_COLUMNS, SESSION_KEYS
from turnfold.sessions import report, summaries
from turnfold.sessions.summaries import (
    contact_columns,
    contact_metrics,
    get_representative_turns,
    session_contacts,
    get_sessions_with_slot,
    time_columns,
)
from turnfold.sources.data_folder import read_turns


def distinct_slot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in which the bot prompted for a slot."""
    return get_sessions_with_slot(read_turns(spark, data_dir))


def representative_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the representative turn of each session."""
    return get_representative_turns(
        read_turns(spark, data_dir), "intent_name", "transcript"
    )


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start and end timestamps."""
    return summaries.session_bounds(read_turns(spark, data_dir))


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's duration in whole seconds."""
    seconds = seconds_between("started_at", "ended_at").alias("seconds")
    return session_bounds(spark, data_dir).select(*SESSION_KEYS, seconds)


def format_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each session's duration as ``HH:MM:SS``."""
    return (
        session_bounds(spark, data_dir)
        .withColumns(time_columns())
        .select(*SESSION_KEYS, "duracion")
    )


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of day at which each session ended."""
    return (
        session_bounds(spark, data_dir)
        .withColumns(time_columns())
        .select(*SESSION_KEYS, "horafinal")
    )


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month in which each session started."""
    return (
        session_bounds(spark, data_dir)
        .withColumns(report.period_columns())
        .select(*SESSION_KEYS, "year", "month")
    )


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first non-null national id (CURP)."""
    return _first_contacts(spark, data_dir).selectExpr(
        *SESSION_KEYS, "first_curp.value AS curp"
    )


def first_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first email and phone from the highest-priority field that has a value."""
    contact_exprs = ("first_email.value AS correo", "first_phone.value AS telefono")
    return _first_contacts(spark, data_dir).selectExpr(*SESSION_KEYS, *contact_exprs)


def phone_from_session_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's user-entered phone and its reported phone, which may be derived from a messaging id."""
    return _first_contacts(spark, data_dir).select(
        *SESSION_KEYS,
        col("first_phone.value").alias("typed"),
        contact_columns()["telefono"].alias("telefono")
    )


def join_session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each representative turn to its session's start and end timestamps."""
    turns_df = read_turns(spark, data_dir)
    return get_representative_turns(turns_df).join(
        summaries.session_bounds(turns_df), list(SESSION_KEYS), "left"
    )


def join_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each representative turn to its session's contact details."""
    turns_df = read_turns(spark, data_dir)
    contacts_df = session_contacts(turns_df).select(*SESSION_KEYS, *CONTACT_COLUMNS)
    return get_representative_turns(turns_df).join(
        contacts_df, list(SESSION_KEYS), "left"
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with the report's constant and placeholder columns."""
    return (
        read_turns(spark, data_dir)
        .select(*SESSION_KEYS)
        .distinct()
        .withColumns(report.constant_columns())
    )


def report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's 28 columns, before sorting."""
    return report.report_rows(read_turns(spark, data_dir)).drop("load_date")


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session its row number in the report, ordered by start time descending."""
    starts_df = session_bounds(spark, data_dir).select("started_at", "sessionid")
    return with_row_number(starts_df, [desc("started_at"), "sessionid"])


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every report column to string."""
    return report.cast_to_strings(report_projection(spark, data_dir))


def load_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the report to the target table's format."""
    return report.to_target_format(report_projection(spark, data_dir))


def _first_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(read_turns(spark, data_dir), SESSION_KEYS, **contact_metrics())
