"""Flatten, rename and look up nested fields by inspecting the schema, so that schema drift needs no code changes."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from turnfold.functions.columns import literal, quoted
from turnfold.functions.json_values import infer_json_schema, with_json_record

FieldPath = tuple[str, ...]

_TEXT = StringType()


def leaf_paths(schema: StructType, parent: FieldPath = ()) -> Iterator[FieldPath]:
    """Yield the path of every non-struct field, in schema order. Arrays and maps are treated as leaves."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaf_paths(field.dataType, (*parent, field.name))
        else:
            yield (*parent, field.name)


def flatten(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    name: Callable[[FieldPath], str] = ".".join,
) -> DataFrame:
    """Replace struct columns (all by default) with their leaf fields, preserving column order.

    Leaves of a null struct are null. ``name`` maps a leaf's path to its column name. Duplicate names raise
    ``ValueError``.
    """
    paths: list[FieldPath] = []
    for field in df.schema:
        should_flatten = columns is None or field.name in columns
        paths += leaf_paths(StructType([field])) if should_flatten else [(field.name,)]
    return _with_column_names(
        df.selectExpr(*[quoted(*path) for path in paths]),
        [name(path) for path in paths],
    )


def parse_json_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse any of ``columns`` that hold JSON object strings into structs containing all observed fields."""
    for field in filter(None, (find_field(df.schema, name) for name in columns)):
        if field.dataType == _TEXT and (
            json_schema := infer_json_schema(df, field.name)
        ):
            df = with_json_record(df, field.name, json_schema, field.name)
    return df


def strip_from_column_names(df: DataFrame, substring: str) -> DataFrame:
    """Remove ``substring`` wherever it occurs in a column name."""
    return _with_column_names(df, [name.replace(substring, "") for name in df.columns])


def rename_existing_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, matching names case-insensitively and ignoring missing columns."""
    lowercase_renames = {old.lower(): new for old, new in renames.items()}
    return _with_column_names(
        df, [lowercase_renames.get(name.lower(), name) for name in df.columns]
    )


def select_existing_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the listed columns in the given order, skipping any that are missing."""
    return df.selectExpr(
        *[quoted(name) for name in names if find_field(df.schema, name)]
    )


def find_field(data_type: DataType, name: str) -> StructField | None:
    """Return the struct field that matches ``name`` case-insensitively, or ``None``."""
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return next((field for field in fields if field.name.lower() == name.lower()), None)


def resolve_field_path(
    schema: StructType, path: FieldPath
) -> tuple[str, DataType] | None:
    """Resolve a path through structs and string-keyed maps to a SQL expression and its data type.

    Return ``None`` if the path cannot exist in the schema.
    """
    sql, data_type = "", schema
    for name in path:
        if field := find_field(data_type, name):
            sql = f"{sql}.{quoted(field.name)}".removeprefix(".")
            data_type = field.dataType
        elif isinstance(data_type, MapType) and isinstance(
            data_type.keyType, StringType
        ):
            matches = f"map_filter({sql}, (key, value) -> lower(key) = {literal(name.lower())})"
            sql = f"get(map_values({matches}), 0)"
            data_type = data_type.valueType
        else:
            return None
    return sql, data_type


def field_or_null(
    schema: StructType, path: FieldPath, target_type: DataType = _TEXT
) -> str:
    """Return SQL for the value at ``path`` cast to ``target_type``, or for a typed null if the schema lacks the path.

    Arrays, maps and structs are serialized as compact JSON when the target type is string.
    """
    sql, source_type = resolve_field_path(schema, path) or ("NULL", None)
    if source_type == target_type:
        return sql
    if target_type == _TEXT and isinstance(
        source_type, ArrayType | MapType | StructType
    ):
        return f"to_json({sql})"
    return f"try_cast({sql} AS {target_type.simpleString()})"


def select_or_null(
    df: DataFrame, fields: Mapping[str, FieldPath], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then each path as an aliased string column. Missing paths produce nulls."""
    field_exprs = [
        f"{field_or_null(df.schema, path)} AS {quoted(name)}"
        for name, path in fields.items()
    ]
    return df.selectExpr(*[quoted(name) for name in keep], *field_exprs)


def nest(leaves: Mapping[FieldPath, Column]) -> list[Column]:
    """Build nested struct columns from leaf paths and their values. This is the inverse of ``flatten``."""
    columns = []
    for name in dict.fromkeys(path[0] for path in leaves):
        children = {
            path[1:]: value for path, value in leaves.items() if path[0] == name
        }
        columns.append(
            (children[()] if () in children else struct(*nest(children))).alias(name)
        )
    return columns


def _with_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    name_counts = Counter(name.lower() for name in names)
    if duplicates := sorted({name for name in names if name_counts[name.lower()] > 1}):
        raise ValueError(
            f"Several fields would get the same name: {', '.join(duplicates)}"
        )
    return df.toDF(*names)
