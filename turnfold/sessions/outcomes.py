"""Classify session outcomes using all turns, unlike the report, which describes only one representative turn."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from turnfold.functions.labels import is_fallback, is_transfer, is_understood
from turnfold.operators.figures import earliest, entry_count, greatest, latest
from turnfold.schema import SESSION_KEYS
from turnfold.sessions.summaries import compute_session_metrics


def session_outcomes(turns: DataFrame) -> DataFrame:
    """Return each session's first and last recognized intent, its fallback count and the first matching ``outcome``.

    The outcomes are ``transferred`` (any turn went to a human agent), ``not_understood`` (the last turn is a
    fallback), ``abandoned`` (the last turn still asks for a named slot) and ``answered``.
    """
    recognized_intent = when(is_understood(), col("intent_name"))
    turn_outcome = (
        when(is_fallback(), "not_understood")
        .when(col("slot_type") != "", "abandoned")
        .otherwise("answered")
    )
    sessions = compute_session_metrics(
        turns,
        fallbacks=entry_count(is_fallback()),
        first_intent=earliest(recognized_intent),
        last_intent=latest(recognized_intent),
        transferred=greatest(is_transfer()),
        ending=latest(turn_outcome),
    )
    return sessions.selectExpr(
        *SESSION_KEYS,
        "canal",
        "turns",
        "fallbacks",
        "first_intent.value AS first_intent",
        "last_intent.value AS last_intent",
        "if(transferred, 'transferred', ending.value) AS outcome",
    )
