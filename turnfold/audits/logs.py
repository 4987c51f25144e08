"""Daily log table audits. They take the output of ``extract_log_entries``, including entries without a session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull

from turnfold.functions.columns import unpivot_row
from turnfold.functions.labels import is_late
from turnfold.functions.times import DAY, HOUR, MINUTE, micros_between
from turnfold.operators.figures import entry_count, greatest, row_count, tally
from turnfold.schema import SESSION_KEYS

# Log fields used to build the report.
REPORT_INPUTS = (
    "sessionid",
    "configuration_name",
    "intent_name",
    "knowledge_domain",
    "transactional_or_non_transactional",
    "slot_type",
    "conversation_log",
    "inputtranscript",
    "final_response",
)


def load_audit(entries: DataFrame) -> DataFrame:
    """Count input rows, duplicates, rows without a session id and output sessions per day."""
    metrics = {
        "entries": row_count(),
        "different": entry_count(),
        "without_session": row_count(isnull("sessionid")),
    }
    session_counts = (
        entries.select(*SESSION_KEYS)
        .distinct()
        .groupBy("load_date")
        .agg(count("sessionid").alias("sessions"))
    )
    daily_counts = tally(entries, ["load_date"], **metrics).join(
        session_counts, "load_date"
    )
    return daily_counts.selectExpr(
        "load_date",
        "entries",
        "entries - different AS repeated",
        "without_session",
        "sessions",
    )


def compute_field_completeness(
    entries: DataFrame, fields: Sequence[str] = REPORT_INPUTS
) -> DataFrame:
    """Count the distinct entries with a null, empty or populated value, per day and field."""
    metrics = {"entries": entry_count()}
    counts_by_field = {}
    for field in fields:
        metrics[f"null_{field}"] = entry_count(isnull(field))
        metrics[f"empty_{field}"] = entry_count(col(field) == "")
        counts_by_field[field] = {
            "null_entries": f"null_{field}",
            "empty_entries": f"empty_{field}",
            "filled_entries": expr(f"entries - null_{field} - empty_{field}"),
        }
    return tally(entries, ["load_date"], **metrics).select(
        "load_date", unpivot_row("field", counts_by_field)
    )


def profile_arrival_delays(entries: DataFrame) -> DataFrame:
    """Profile log arrival delays per day to determine how long to wait for late data."""
    delay = col("delay")
    return tally(
        entries.withColumn("delay", micros_between("timestamp", "received_at")),
        ["load_date"],
        entries=entry_count(),
        early=entry_count(delay < 0),
        over_minute=entry_count(delay > MINUTE),
        over_hour=entry_count(delay > HOUR),
        over_day=entry_count(delay > DAY),
        after_midnight=entry_count(is_late()),
        max_delay_us=greatest(delay),
    )
