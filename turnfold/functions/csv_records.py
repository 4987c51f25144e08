"""Expressions for parsing individual CSV records with any number of fields.

Fields are comma-delimited and may be double-quoted. Embedded quotes are doubled, and backslashes are literal.
``from_csv`` is not used because it needs the field count in advance and tolerates unescaped quotes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from turnfold.functions.columns import ColumnOrName, as_column

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def is_well_quoted(record: ColumnOrName) -> Column:
    """Check that the record has no unclosed or unescaped quotes."""
    return as_column(record).rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(record: ColumnOrName) -> Column:
    """Split a correctly quoted record into fields, preserving their quotes."""
    return regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def unquote(field: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes and unescape any doubled quotes inside it."""
    field = as_column(field)
    content = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
