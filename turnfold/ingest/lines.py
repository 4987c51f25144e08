"""Batch jobs for exported JSON lines. Invalid lines are quarantined with a reason instead of failing the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from turnfold.functions.text import digest
from turnfold.functions.times import to_utc_ntz
from turnfold.operators.joins import salted_join
from turnfold.operators.skew import materialize_if_large
from turnfold.sessions.report import report_rows
from turnfold.sources.log_lines import (
    get_accepted_logs,
    parse_lines,
    get_rejected_lines,
)
from turnfold.sources.logs import extract_log_entries, extract_turns
from turnfold.sources.tables import Table
from turnfold.workspace import materialize


def ingest_lines(lines: DataFrame, logs: Table, quarantine: Table) -> None:
    """Append lines that are valid turns to ``logs``. Quarantine invalid lines and duplicates of earlier lines."""
    extra_reject_reason = (
        when(isnull("jsonPayload"), "no_payload")
        .when(isnull("jsonPayload.session_attributes.sessionid"), "no_session")
        .when(col("line_id") > col("first_copy"), "repeat")
    )
    parsed_df = materialize(
        parse_lines(_with_first_occurrence_id(lines), extra_reject_reason)
    )
    logs.append(get_accepted_logs(parsed_df))
    quarantine.append(get_rejected_lines(parsed_df))


def get_line_outcomes(logs: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Return the status of each line processed by ``ingest_lines``, with the main fields of accepted lines."""
    accepted_df = extract_log_entries(logs).select(
        col("row_id").alias("line_id"),
        lit("ok").alias("status"),
        to_utc_ntz("timestamp").alias("timestamp"),
        "sessionid",
        "intent_name",
        "phoneNumber",
        "telefonos",
    )
    return accepted_df.unionByName(
        quarantined_df.selectExpr("line_id", "reason AS status"),
        allowMissingColumns=True,
    )


def write_report_from_lines(lines: DataFrame, report: Table, quarantine: Table) -> None:
    """Build the session report from JSON lines and append it to ``report``. Each line is parsed once."""
    parsed_df = materialize(parse_lines(lines))
    quarantine.append(get_rejected_lines(parsed_df))
    report.append(
        report_rows(extract_turns(get_accepted_logs(parsed_df))).drop("load_date")
    )


def _with_first_occurrence_id(lines: DataFrame) -> DataFrame:
    """Add the lowest ``line_id`` of each set of duplicates. Duplicate detection shuffles digests, not full lines."""
    hashed_df = lines.withColumn("_digest", digest("json_text"))
    counts_df = hashed_df.groupBy("_digest").agg(
        F.min("line_id").alias("first_copy"), count("*").alias("copies")
    )
    return salted_join(
        hashed_df,
        materialize_if_large(counts_df.where("copies > 1").drop("copies")),
        ["_digest"],
    ).drop("_digest")
