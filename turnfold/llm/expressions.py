"""Column expressions over whole texts. Each runs in time linear in the text length."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    transform,
)

_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTES_PER_CODE_POINT = 4


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span of code points from ``start`` (inclusive) to ``end`` (exclusive).

    Each UTF-8 substring requires a scan from the start of the text, so spans are sliced from a fixed-width copy.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substring(
            encoded,
            span["start"] * _BYTES_PER_CODE_POINT + 1,
            (span["end"] - span["start"]) * _BYTES_PER_CODE_POINT,
        )
        return decode(concat(lit(BOM_UTF32_BE), span_bytes), _FIXED_WIDTH_ENCODING)

    return let(
        encode(text, _FIXED_WIDTH_ENCODING),
        lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
    )


def sha256_concat(parts: Column, separator: str = "") -> Column:
    """Return the SHA-256 digest of the joined parts as lowercase hex."""
    return sha2(array_join(parts, separator), 256)
