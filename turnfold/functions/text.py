"""Column expressions for user utterances and bot responses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    translate,
    trim,
    unhex,
    when,
)

from turnfold.functions.columns import ColumnOrName, as_column

# Speaker prefixes used in transcripts.
USER_LABEL = "user_say: "
BOT_LABEL = "bot_say: "
USER_MARK = f", {USER_LABEL}"
BOT_MARK = f", {BOT_LABEL}"


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    text = as_column(text)
    return when(text != "", text)


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def format_turn(utterance: ColumnOrName, response: ColumnOrName) -> Column:
    """Format a turn as ``user_say: <utterance>, bot_say: <response>``."""
    return concat(
        lit(USER_LABEL),
        null_to_empty(utterance),
        lit(BOT_MARK),
        null_to_empty(response),
    )


def transcript(
    history: ColumnOrName, utterance: ColumnOrName, response: ColumnOrName
) -> Column:
    """Append the current turn to the conversation history. The result is never null."""
    return concat(null_to_empty(history), lit(", "), format_turn(utterance, response))


def phrase(utterance: ColumnOrName) -> Column:
    """Lowercase an utterance and normalize its whitespace. Return null if the result is empty."""
    return nullif(trim(regexp_replace(lower(utterance), r"\s+", " ")), lit(""))


def words(utterance: ColumnOrName) -> Column:
    """Tokenize an utterance after lowercasing it, stripping Spanish accents and replacing each digit with ``0``."""
    normalized = translate(
        regexp_replace(lower(utterance), r"\p{M}", ""),
        "áéíóúüñ123456789",
        "aeiouun000000000",
    )
    return regexp_extract_all(normalized, lit(r"\p{L}+|0+|@"), 0)


def digest(text: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest, so that long strings can be compared without shuffling them."""
    return unhex(sha2(text, 256))
