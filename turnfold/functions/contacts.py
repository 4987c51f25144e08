"""Expressions for normalizing and validating user-entered national ids, emails and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

from turnfold.functions.columns import ColumnOrName, as_column
from turnfold.functions.labels import MESSAGING_MARKER
from turnfold.functions.text import empty_to_null


def phone_from_session_id(
    entered_phone: ColumnOrName, session_id: ColumnOrName
) -> Column:
    """Extract the phone number from a messaging session id if the user entered none; otherwise return null."""
    session_id = as_column(session_id)
    use_session_id = empty_to_null(entered_phone).isNull() & session_id.startswith(
        MESSAGING_MARKER
    )
    return when(use_session_id, replace(session_id, lit(MESSAGING_MARKER)))


def national_number(phone: ColumnOrName) -> Column:
    """Return the last ten digits, dropping the country code and punctuation, or null if there are fewer than ten."""
    digits = _extract_digits(phone)
    return when(length(digits) >= 10, substring(digits, -10, 10))


def canonical_email(email: ColumnOrName) -> Column:
    """Lowercase and trim an email address, or return null if it has no ``@``."""
    return when(as_column(email).contains("@"), trim(lower(email)))


def is_valid_curp(curp: ColumnOrName) -> Column:
    return as_column(curp).rlike(r"\A[A-Z0-9]{18}\z")


def is_valid_email(email: ColumnOrName) -> Column:
    return as_column(email).rlike(r"\A[^@\s]++@[^@\s]++\z")


def is_valid_phone(phone: ColumnOrName) -> Column:
    return length(_extract_digits(phone)).isin(10, 11, 12, 13)


def _extract_digits(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9]", "")
