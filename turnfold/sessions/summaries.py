"""Session-level jobs over the output of ``extract_turns``. A session is one session id on one UTC day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    get,
    isnotnull,
    struct,
    when,
)

from turnfold.functions.columns import string_array_literal
from turnfold.functions.contacts import phone_from_session_id
from turnfold.functions.labels import derive_channel, has_slot
from turnfold.functions.times import (
    format_duration,
    seconds_between,
    format_time_of_day,
    to_utc_ntz,
)
from turnfold.operators.figures import (
    Metric,
    earliest,
    earliest_by_priority,
    entry_count,
    greatest,
    least,
    summarize,
    tally,
)
from turnfold.operators.joins import salted_join
from turnfold.operators.ranking import top_n
from turnfold.operators.skew import materialize_if_large
from turnfold.schema import EMAIL_FIELDS, PHONE_FIELDS, SESSION_KEYS
from turnfold.sessions.turns import with_transcript


def representative(*fields: str | Column) -> Metric:
    """Select a session's representative turn as a struct of its ``timestamp``, ``row_id`` and the given fields.

    Transcripts are cumulative, so the longest is preferred. Ties are broken by latest turn, then by lowest id.
    """
    sort_keys = map(
        expr,
        (
            "-nvl(transcript_length, 0) AS longest_first",
            "-unix_micros(timestamp) AS latest_first",
        ),
    )
    return least(
        struct(*sort_keys, "row_id", "timestamp", "transcript_length", *fields)
    )


def time_bound_metrics() -> dict[str, Metric]:
    return {"started_at": least("timestamp"), "ended_at": greatest("timestamp")}


def contact_metrics() -> dict[str, Metric]:
    """Return the metrics required by ``contact_columns``."""
    return {
        "first_curp": earliest("curp"),
        "first_email": earliest_by_priority(EMAIL_FIELDS),
        "first_phone": earliest_by_priority(PHONE_FIELDS),
    }


def contact_columns() -> dict[str, Column]:
    """Return the report's contact columns."""
    phone = coalesce(_session_phone_number(), "first_phone.value")
    return {
        "curp": col("first_curp.value"),
        "correo": col("first_email.value"),
        "telefono": phone,
    }


def time_columns() -> dict[str, Column]:
    """Return the report's formatted duration and end-time columns, derived from ``started_at`` and ``ended_at``."""
    duration = format_duration(seconds_between("started_at", "ended_at"))
    return {
        "duracion": duration,
        "tiempo_por_sesion": duration,
        "horafinal": format_time_of_day("ended_at"),
    }


def session_bounds(turns: DataFrame) -> DataFrame:
    """Return the start and end timestamps of each session."""
    return summarize(turns, SESSION_KEYS, **time_bound_metrics())


def compute_session_metrics(turns: DataFrame, /, **extra_metrics: Metric) -> DataFrame:
    """Compute each session's channel, distinct ``turns`` count, time bounds, whole ``seconds`` and extra metrics."""
    sessions = tally(
        turns,
        SESSION_KEYS,
        turns=entry_count(),
        **time_bound_metrics(),
        **extra_metrics,
    )
    return sessions.withColumns(
        {
            "canal": derive_channel(),
            "seconds": seconds_between("started_at", "ended_at"),
        }
    )


def with_turn_counts(sessions: DataFrame, turns: DataFrame) -> DataFrame:
    """Add a distinct ``turns`` count to the given sessions, without counting the turns of other sessions."""
    matched_turns = salted_join(
        turns.select(*SESSION_KEYS, "row_id"),
        materialize_if_large(sessions),
        SESSION_KEYS,
        "inner",
    )
    return tally(matched_turns, sessions.columns, turns=entry_count())


def get_sessions_with_slot(turns: DataFrame) -> DataFrame:
    """Return the keys of sessions in which the bot requested a slot."""
    return turns.where(has_slot()).select(*SESSION_KEYS).distinct()


def get_representative_turns(turns: DataFrame, *fields: str) -> DataFrame:
    """Return the ``row_id`` and the given fields of each session's representative turn."""
    sessions = summarize(
        with_transcript(turns), SESSION_KEYS, turn=representative(*fields)
    )
    return sessions.select(
        *SESSION_KEYS, *[f"turn.{name}" for name in ("row_id", *fields)]
    )


def session_contacts(turns: DataFrame) -> DataFrame:
    """Return one raw national id, email and phone per session, with the source field of the email and phone."""
    phone_field = get(string_array_literal(PHONE_FIELDS), "first_phone.rank")
    source_columns = {
        "correo_source": get(string_array_literal(EMAIL_FIELDS), "first_email.rank"),
        "telefono_source": when(
            isnotnull(_session_phone_number()), "sessionid"
        ).otherwise(phone_field),
    }
    sessions = summarize(turns, SESSION_KEYS, **contact_metrics()).withColumns(
        contact_columns() | source_columns
    )
    return sessions.select(
        *SESSION_KEYS, "curp", "correo", "correo_source", "telefono", "telefono_source"
    )


def compute_session_times(turns: DataFrame) -> DataFrame:
    """Compute each session's channel, turn count, start, end and duration."""
    bounds = {
        "session_start": to_utc_ntz("started_at"),
        "session_end": to_utc_ntz("ended_at"),
    }
    sessions = compute_session_metrics(turns).withColumns(bounds | time_columns())
    return sessions.select(
        *SESSION_KEYS, "canal", "turns", *bounds, "seconds", "duracion", "horafinal"
    )


def get_latest_sessions(turns: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recently started sessions, newest first."""
    latest_sessions = top_n(
        session_bounds(turns), [desc("started_at"), "sessionid"], limit
    )
    return with_turn_counts(latest_sessions, turns).select(
        "position",
        to_utc_ntz("started_at").alias("timestamp"),
        "sessionid",
        derive_channel().alias("canal"),
        "turns",
    )


def _session_phone_number() -> Column:
    return phone_from_session_id("first_phone.value", "sessionid")
