"""Audits of the contact details that the bots collect. Results contain only counts, never contact values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, greatest

from turnfold.functions.columns import unpivot_row
from turnfold.functions.contacts import is_valid_curp, is_valid_email, is_valid_phone
from turnfold.functions.labels import derive_channel
from turnfold.functions.text import empty_to_null
from turnfold.operators.figures import earliest, summarize
from turnfold.schema import (
    CONTACT_COLUMNS,
    CONTACT_FIELDS,
    EMAIL_FIELDS,
    PHONE_FIELDS,
    SESSION_KEYS,
)
from turnfold.sessions.summaries import contact_columns, contact_metrics, representative
from turnfold.sessions.turns import with_transcript

_VALIDATORS = {
    "curp": is_valid_curp,
    **dict.fromkeys(EMAIL_FIELDS, is_valid_email),
    **dict.fromkeys(PHONE_FIELDS, is_valid_phone),
}


def audit_contact_quality(turns: DataFrame) -> DataFrame:
    """Count the sessions with each contact field, split by whether the first value is empty, valid or invalid."""
    with_contact = turns.dropna(how="all", subset=list(CONTACT_FIELDS))
    sessions = summarize(
        with_contact,
        SESSION_KEYS,
        **{field: earliest(field) for field in CONTACT_FIELDS},
    )
    first_values = sessions.selectExpr(
        *[f"{field}.value AS {field}" for field in CONTACT_FIELDS]
    )
    agg_exprs, counts_by_field = [], {}
    for field, is_valid in _VALIDATORS.items():
        agg_exprs += [
            expr(f"count({field}) AS all_{field}"),
            expr(f"count_if({field} = '') AS empty_{field}"),
            count_if(is_valid(field)).alias(f"valid_{field}"),
        ]
        counts_by_field[field] = {
            "sessions": f"all_{field}",
            "empty_values": f"empty_{field}",
            "valid_values": f"valid_{field}",
            "invalid_values": expr(f"all_{field} - empty_{field} - valid_{field}"),
        }
    return first_values.agg(*agg_exprs).select(unpivot_row("field", counts_by_field))


def audit_contact_exposure(turns: DataFrame) -> DataFrame:
    """Count sessions per day and channel whose transcript exposes PII from a contact column that the load drops."""
    sessions = summarize(
        with_transcript(turns),
        SESSION_KEYS,
        turn=representative("transcript"),
        **contact_metrics(),
    )
    contacts = contact_columns()
    exposure_flags = {
        f"{name}_exposed": col("turn.transcript").contains(
            empty_to_null(contacts[name])
        )
        for name in CONTACT_COLUMNS
    }
    return (
        sessions.withColumns(exposure_flags)
        .groupBy("load_date", derive_channel().alias("canal"))
        .agg(
            count("*").alias("sessions"),
            *[count_if(name).alias(name) for name in exposure_flags],
            count_if(greatest(*exposure_flags)).alias("any_exposed"),
        )
    )
