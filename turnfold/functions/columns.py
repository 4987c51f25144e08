"""Helpers for column names and expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, inline, lit, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(*path: str) -> str:
    """Return the quoted SQL identifier for a column or nested field whose names may contain dots or backticks."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def literal(text: str) -> str:
    """Return an escaped SQL string literal. Dollar signs are also escaped to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal in a single call to Spark."""
    return expr(f"CAST(array({', '.join(map(literal, values))}) AS array<string>)")


def unpivot_row(
    key_column: str, rows: Mapping[str, Mapping[str, ColumnOrName]]
) -> Column:
    """Return a generator expression that unpivots a wide row into one row per key, with the key in ``key_column``."""
    structs = [
        struct(
            lit(key).alias(key_column),
            *[as_column(value).alias(name) for name, value in values.items()],
        )
        for key, values in rows.items()
    ]
    return inline(array(*structs))
