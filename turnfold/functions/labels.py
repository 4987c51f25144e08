"""Column expressions that classify a turn or a session."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from turnfold.functions.columns import ColumnOrName, as_column
from turnfold.functions.times import utc_day
from turnfold.schema import FALLBACK_INTENT, TRANSFER_INTENT

# Session ID substrings and the channels they identify. The first match takes precedence.
MESSAGING_MARKER = "whatsapp:"
CHANNEL_MARKERS = ((MESSAGING_MARKER, "whatsapp"), ("us-east-1", "text"))
DEFAULT_CHANNEL = "speech"


def derive_channel(
    session_id: ColumnOrName = "sessionid",
    markers: Sequence[tuple[str, str]] = CHANNEL_MARKERS,
    default: str = DEFAULT_CHANNEL,
) -> Column:
    """Derive the channel from a session ID by case-sensitive substring matching."""
    session_id = as_column(session_id)
    return coalesce(
        *[when(session_id.contains(marker), channel) for marker, channel in markers],
        lit(default)
    )


def is_fallback(intent: ColumnOrName = "intent_name") -> Column:
    return as_column(intent).eqNullSafe(FALLBACK_INTENT)


def is_transfer(intent: ColumnOrName = "intent_name") -> Column:
    return as_column(intent).eqNullSafe(TRANSFER_INTENT)


def is_understood(intent: ColumnOrName = "intent_name") -> Column:
    """Return whether the bot logged a non-empty intent other than the fallback intent."""
    return (as_column(intent) != "").eqNullSafe(True) & ~is_fallback(intent)


def has_slot(slot: ColumnOrName = "slot_type") -> Column:
    """Return whether the bot is requesting a slot value, including for an unnamed (``''``) slot."""
    return as_column(slot).isNotNull()


def is_late() -> Column:
    """Return whether the entry arrived late, on a UTC day after its ``load_date``."""
    return utc_day("received_at") > col("load_date")


def transfer_flag(intent: ColumnOrName) -> Column:
    """Return the report's transfer flag: ``Si`` or ``''``."""
    return when(is_transfer(intent), "Si").otherwise("")


def fallback_flag(intent: ColumnOrName) -> Column:
    """Return the report's fallback flag: ``Yes`` or null."""
    return when(is_fallback(intent), "Yes")


def transaction_label(
    session_has_slot: ColumnOrName, logged_label: ColumnOrName
) -> Column:
    """Return ``transactional`` if the session has requested a slot, otherwise the turn's logged label."""
    return when(as_column(session_has_slot), "transactional").otherwise(
        as_column(logged_label)
    )
