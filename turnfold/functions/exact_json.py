"""Fallback parser for JSON that Spark's parser would reject or alter. Only syntax errors count as malformed.

Numbers keep their original representation, and there is no limit on number length or nesting depth.
"""

import json
import sys
from collections.abc import Callable, Iterator
from json.scanner import py_make_scanner

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from turnfold.schema import build_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _RawToken(str):
    """A JSON number or punctuation token that is serialized verbatim."""


_JSON_TYPE_NAMES = {
    str: "string",
    _RawToken: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}


def exact_record(text: Column, schema: StructType, loose: str | None) -> Column:
    """Parse a JSON object into a struct with the given schema. See ``with_json_record`` for the matching rules."""
    field_index = _index_schema_fields(schema)
    if loose and loose not in schema.names:
        return _map_json_objects(
            text,
            lambda document: _conform_to_schema_by_path(
                document, field_index, f"{loose}."
            ),
            schema,
        )
    return _map_json_objects(
        text, lambda document: _conform_to_schema(document, field_index, loose), schema
    )


def exact_leaves(text: Column, below: str | None) -> Column:
    """Extract the leaf values of a JSON object. See ``with_json_leaves`` for the output format."""

    def extract_leaves(document: dict) -> list[tuple]:
        members = _walk(document.get(below) if below else document)
        return [
            (path, _JSON_TYPE_NAMES[type(value)], _serialize_value(value))
            for path, value in members
            if type(value) is not dict
        ]

    return _map_json_objects(
        text, extract_leaves, ArrayType(build_schema("path", "kind", "value"))
    )


def _map_json_objects(
    text: Column, convert: Callable[[dict], object], return_type: DataType
) -> Column:
    """Apply ``convert`` to each string that is a single JSON object, using an Arrow UDF. Nulls are skipped in bulk."""
    arrow_type = to_arrow_type(return_type)

    def parse_batch(batch: pa.Array) -> pa.Array:
        values = [
            None if document is None else convert(document)
            for document in map(_parse_object, batch.drop_null().to_pylist())
        ]
        try:
            converted = pa.array(values, arrow_type)
        except UnicodeEncodeError:
            converted = pa.array(_replace_lone_surrogates(values), arrow_type)
        not_null = np.asarray(batch.is_valid())
        return converted.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))

    # Mark the UDF nondeterministic so that the optimizer does not duplicate it into every filter on its result.
    return arrow_udf(parse_batch, return_type).asNondeterministic()(text)


def _parse_object(text: str) -> dict | None:
    decoder = json.JSONDecoder(
        parse_int=_RawToken,
        parse_float=_RawToken,
        parse_constant=_reject_nonstandard_constant,
    )
    original_limit = sys.getrecursionlimit()
    try:
        try:
            value = decoder.decode(text)
        except RecursionError:
            # The C scanner is limited by the native stack, the pure-Python scanner only by the recursion limit.
            decoder.scan_once = py_make_scanner(decoder)
            sys.setrecursionlimit(original_limit + 2 * len(text))
            value = decoder.decode(text)
    except json.JSONDecodeError:
        return None
    finally:
        sys.setrecursionlimit(original_limit)
    return value if type(value) is dict else None


def _reject_nonstandard_constant(constant: str) -> None:
    raise json.JSONDecodeError("Not standard JSON", constant, 0)


def _walk(document: object) -> Iterator[tuple[str, object]]:
    """Yield the dotted path and value of every object member, at any depth."""
    stack = [("", document)] if type(document) is dict else []
    while stack:
        prefix, parent = stack.pop()
        for key, value in parent.items():
            yield prefix + key, value
            if type(value) is dict:
                stack.append((f"{prefix}{key}.", value))


def _serialize_value(value: object) -> str | None:
    """Return strings and nulls unchanged, and serialize any other value as compact JSON."""
    if type(value) is str or value is None:
        return value
    tokens, stack = [], [value]
    while stack:
        item = stack.pop()
        if type(item) is dict:
            parts = [
                part
                for key, member in item.items()
                for part in (_RawToken(","), key, _RawToken(":"), member)
            ]
            stack += reversed([_RawToken("{"), *parts[1:], _RawToken("}")])
        elif type(item) is list:
            parts = [part for member in item for part in (_RawToken(","), member)]
            stack += reversed([_RawToken("["), *parts[1:], _RawToken("]")])
        else:
            tokens.append(
                item
                if type(item) is _RawToken
                else json.dumps(item, ensure_ascii=False)
            )
    return "".join(tokens)


def _index_schema_fields(data_type: DataType) -> dict | None:
    if not isinstance(data_type, StructType):
        return None
    return {
        field.name.lower(): (field.name, _index_schema_fields(field.dataType))
        for field in data_type
    }


def _conform_to_schema(
    value: object, field_index: dict, loose: str | None = None
) -> dict | None:
    if type(value) is not dict:
        return None
    record = {}
    for key, member in value.items():
        name, nested_fields = field_index.get(key.lower(), (None, None))
        if nested_fields and name == loose:
            record[name] = _conform_to_schema_by_path(
                _parse_object(member) if type(member) is str else member,
                nested_fields,
                f"{loose}.",
            )
        elif name:
            record[name] = (
                _conform_to_schema(member, nested_fields)
                if nested_fields
                else _serialize_value(member)
            )
    return record


def _conform_to_schema_by_path(
    value: object, field_index: dict, ignored_segment: str
) -> dict | None:
    record = {}
    for path, member in _walk(value):
        *parent_keys, leaf_key = path.replace(ignored_segment, "").lower().split(".")
        node, fields = record, field_index
        for key in parent_keys:
            name, fields = fields.get(key, (None, None))
            if not fields:
                break
            node = node.setdefault(name, {})
        else:
            if leaf_key in fields and not fields[leaf_key][1] and member is not None:
                node[fields[leaf_key][0]] = _serialize_value(member)
    return record if type(value) is dict else None


def _replace_lone_surrogates(value: object) -> object:
    """Replace lone surrogates with ``?``, because JSON escapes allow them but UTF-8 cannot encode them."""
    if type(value) is dict:
        return {key: _replace_lone_surrogates(member) for key, member in value.items()}
    if type(value) in (list, tuple):
        return type(value)(map(_replace_lone_surrogates, value))
    return value.encode(errors="replace").decode() if type(value) is str else value
