"""Parse JSON of unknown structure without altering its values, staying in the JVM where possible.

Spark's parsers match keys case-sensitively, convert long numbers through floats and limit nesting depth. Spark parses
each string by default, and only strings that it rejects or might misread fall back to ``exact_json``.
"""

import re
import uuid
from collections.abc import Iterator
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    flatten,
    from_json,
    get,
    isnull,
    left,
    lit,
    make_valid_utf8,
    map_contains_key,
    map_entries,
    schema_of_variant,
    schema_of_variant_agg,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from turnfold.functions.exact_json import exact_leaves, exact_record
from turnfold.schema import TEXT, build_schema

# Spark ignores trailing content after the first JSON value. To detect it, the input is wrapped in an array and followed
# by a random sentinel. The input is a single complete value only if the sentinel is the second element.
_SENTINEL_KEY = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}

_OBJECT_TYPE = "map<string, variant>"
_MAX_NATIVE_DEPTH = 5
_JSON_TYPE_NAMES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "BOO": "boolean",
    "ARR": "array",
    "VOI": "null",
}


def with_json_record(
    rows: DataFrame, text: str, schema: StructType, name: str, loose: str | None = None
) -> DataFrame:
    """Parse JSON column ``text`` into struct column ``name``, which is null unless the input is exactly one object.

    ``schema`` consists of struct and string fields, and keys are matched case-insensitively. A struct field is null
    unless its JSON value is an object. A string field stores non-string values as compact JSON.

    ``loose`` names a member whose fields are matched by dotted path, with that name removed from the path. The member
    may also be a JSON-encoded object. If ``schema`` has no such field, the root object is matched by path instead.
    """
    parsed = from_json(
        _wrap_with_sentinel(text),
        build_schema(
            "refused",
            **{_SENTINEL_KEY: ArrayType(build_schema(*schema, _SENTINEL_KEY))},
        ),
        _STRICT_JSON_OPTIONS,
    )
    elements = col(f"_parsed.{_SENTINEL_KEY}")
    is_single_value = (
        isnull("_parsed.refused") & get(elements, 1)[_SENTINEL_KEY].isNotNull()
    )
    fallback = exact_record(
        when(~is_single_value, make_valid_utf8(text)), schema, loose
    )
    return (
        rows.withColumn(
            "_parsed",
            when(~col(text).rlike(_build_fallback_pattern(schema, loose)), parsed),
        )
        .withColumn(
            name,
            when(is_single_value, elements[0].dropFields(_SENTINEL_KEY)).otherwise(
                fallback
            ),
        )
        .drop("_parsed")
    )


def with_json_leaves(
    rows: DataFrame, text: str, name: str, below: str | None = None
) -> DataFrame:
    """Add array column ``name`` with every leaf (non-object value) of a JSON object, or of its member ``below``.

    Each leaf has a case-preserving dotted ``path``, a JSON type ``kind`` and a ``value``. Strings are unchanged and
    other values become compact JSON. Arrays are not flattened, and duplicate keys keep their last value. The column
    is null unless the input is exactly one object.
    """
    elements = try_variant_get(
        try_parse_json(_wrap_with_sentinel(text)),
        f"$.{_SENTINEL_KEY}",
        f"array<{_OBJECT_TYPE}>",
    )
    is_single_value = map_contains_key(get("_listed", 1), _SENTINEL_KEY)
    root = (
        col("_listed")[0][below].try_cast(_OBJECT_TYPE) if below else col("_listed")[0]
    )

    def needs_fallback(leaf: Column) -> Column:
        return leaf["kind"].isNull() | (leaf["kind"] == "array") & leaf["value"].rlike(
            r"\{|\\u|[\[,]-?(\d+\.|Inf)"
        )

    fallback = exact_leaves(when(~col("_exact"), make_valid_utf8(text)), below)
    return (
        rows.withColumn("_listed", elements)
        .withColumn(
            "_leaves", when(is_single_value, _leaves(root, lit(""), _MAX_NATIVE_DEPTH))
        )
        .withColumn("_exact", exists("_leaves", needs_fallback).eqNullSafe(False))
        .withColumn(name, when(col("_exact"), col("_leaves")).otherwise(fallback))
        .drop("_listed", "_leaves", "_exact")
    )


def infer_json_schema(rows: DataFrame, text: str) -> StructType:
    """Infer a schema covering every field in a column of JSON objects, merging keys that differ only in case."""
    objects_df = rows.where(col(text).rlike(r"^\s*\{"))
    variant_schema = objects_df.agg(
        schema_of_variant_agg(try_parse_json(text))
    ).first()[0]
    ddl_types = {"OBJECT": "STRUCT", "VOID": "STRING"}
    ddl = re.sub(
        r"`[^`]*`|\b(OBJECT|VOID)\b(?!:)",
        lambda match: ddl_types.get(match[1], match[0]),
        variant_schema,
    )
    return _merge_case_variants([DataType.fromDDL(ddl)])


def _merge_case_variants(data_types: list[DataType]) -> StructType:
    fields_by_name: dict[str, list[StructField]] = {}
    for field in (
        field
        for data_type in data_types
        if isinstance(data_type, StructType)
        for field in data_type
    ):
        fields_by_name.setdefault(field.name.lower(), []).append(field)
    return build_schema(
        **{
            variants[-1].name: _merge_case_variants(
                [variant.dataType for variant in variants]
            )
            or TEXT
            for variants in fields_by_name.values()
        }
    )


def _wrap_with_sentinel(text: str) -> Column:
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )


def _build_fallback_pattern(schema: StructType, loose: str | None) -> str:
    """Build a regex that detects alternative spellings of schema keys and field values that Spark might reformat.

    The regex is tried at every quote, so cheap checks come first and only candidate keys are compared with the schema.
    """
    fields = list(_iter_nested_fields(schema))
    keys = "|".join(re.escape(field.name) for field in fields)
    string_keys = "|".join(
        re.escape(field.name) for field in fields if field.dataType == TEXT
    )
    lowercased_keys = "".join(
        f"|{re.escape(field.name.lower())}"
        for field in fields
        if not field.name.islower()
    )
    simple_key = f"(?>[{ascii_lowercase}{digits}_]*)"
    colon = r'"(?>\s*):(?>\s*)'
    lossy_value = r'(?:-?\d++[.eE]|-0|\{|\[(?!(?:[\s,\d]++|"[ !#-\[\]-~]*+")*+\]))'
    prefilter = rf'(?![,:}}])(?={simple_key}(?:{colon}[-\d{{\[]|(?>[^"\s]+)"\s*:){lowercased_keys})'
    fallback_patterns = [
        rf'(?!(?:{keys})")(?i:{keys})"',
        rf'[^"]*(?:\\u|[^\x00-\x7F]{r"|\." if loose else ""})',
        f"(?:{string_keys}){colon}{lossy_value}",
    ]
    if loose:
        fallback_patterns.append(
            f'{loose}"(?s:.*)"{loose}"' if loose in schema.names else f'{loose}"'
        )
    return f'"{prefilter}(?:{"|".join(fallback_patterns)})'


def _iter_nested_fields(schema: StructType) -> Iterator[StructField]:
    for field in schema:
        yield field
        if isinstance(field.dataType, StructType):
            yield from _iter_nested_fields(field.dataType)


def _leaves(members: Column, prefix: Column, max_depth: int) -> Column:
    """Return an object's leaves, or null for a non-object. ``kind`` is null if a leaf is too deep or read as a float."""

    def flatten_member(member: Column) -> Column:
        path = concat(prefix, member["key"])
        value = member["value"]
        type_names = create_map(
            *[lit(item) for pair in _JSON_TYPE_NAMES.items() for item in pair]
        )
        kind = type_names[left(schema_of_variant(value), lit(3))]
        leaf = array(
            struct(
                path.alias("path"),
                kind.alias("kind"),
                value.cast("string").alias("value"),
            )
        )
        if max_depth == 1:
            return leaf
        return coalesce(
            _leaves(
                value.try_cast(_OBJECT_TYPE), concat(path, lit(".")), max_depth - 1
            ),
            leaf,
        )

    return flatten(transform(map_entries(members), flatten_member))
