"""A flat table of JSON lines with schema evolution: each new field in a batch adds a typed column.

Paths that differ only in case share a column. A field whose JSON type changes gets an additional column, so existing
files never need rewriting. Numbers that no numeric type can represent exactly are stored as strings. If a field occurs
more than once in a line, the extra values are stored as JSON in ``other_fields``.
"""

import re
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    lower,
    replace,
    transform,
    when,
)
from pyspark.sql.types import DataType

from turnfold.functions.columns import literal, quoted
from turnfold.functions.json_values import with_json_leaves
from turnfold.schema import BIGINT, BOOLEAN, DOUBLE, PAYLOAD_PREFIX, TEXT, build_schema
from turnfold.sources.log_lines import LINE_SCHEMA
from turnfold.sources.small_tables import create_local_df
from turnfold.sources.tables import FileTable, Table
from turnfold.workspace import materialize

_FIXED_COLUMNS = build_schema(line_id=BIGINT, file_name=TEXT, other_fields=TEXT)
_CATALOG_SCHEMA = build_schema("field", "name")
_SPARK_TYPES = {
    "string": TEXT,
    "integer": BIGINT,
    "number": DOUBLE,
    "boolean": BOOLEAN,
    "array": TEXT,
}


@dataclass(frozen=True)
class WideTable:
    """A table stored as data files plus a column catalog. Fields are keyed by ``<kind>:<path>``."""

    path: str
    refuse_above: int = 100_000
    """Maximum field count. Exceeding it suggests data is being used as keys, so the batch fails without being written."""

    def append(self, lines: DataFrame, quarantine: Table) -> None:
        """Parse a batch once, add a column for each new field and append the rows."""
        parsed_df = materialize(
            with_json_leaves(lines, "json_text", "leaves")
            .withColumn(
                "leaves",
                expr("filter(nvl(leaves, array()), leaf -> leaf.kind != 'null')"),
            )
            .withColumn("fields", transform("leaves", _build_field_key))
            .withColumn("json_text", expr("if(size(leaves) = 0, json_text, NULL)"))
        )
        columns = self._columns_for(parsed_df)
        quarantine.append(
            parsed_df.where("size(fields) = 0").selectExpr(
                *LINE_SCHEMA.names, "'no_fields' AS reason"
            )
        )
        first_values_expr = "transform(array_distinct(fields), field -> (field, leaves[array_position(fields, field) - 1].value))"
        duplicates_expr = "filter(leaves, (leaf, place) -> array_position(fields, fields[place]) <= place)"
        column_exprs = [
            f"{_get_field_type(field).simpleString()}(cells[{literal(field)}]) AS {quoted(name)}"
            for field, name in columns
        ]
        valid_df = parsed_df.where("size(fields) > 0").withColumn(
            "cells", expr(f"map_from_entries({first_values_expr})")
        )
        other_fields_expr = f"if(size(cells) < size(fields), to_json({duplicates_expr}), NULL) AS other_fields"
        self._rows().append(
            valid_df.selectExpr(
                "line_id", "file_name", other_fields_expr, *column_exprs
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows with the current schema. Fields missing from a row are null."""
        column_types = {
            name: _get_field_type(field) for field, name in self.columns(spark).items()
        }
        return spark.read.schema(
            build_schema(*_FIXED_COLUMNS, **dict(sorted(column_types.items())))
        ).parquet(self._rows().path)

    def columns(self, spark: SparkSession) -> dict[str, str]:
        """Return the mapping from field key to column name."""
        return dict(self._catalog().read_or_empty(spark).collect())

    def _columns_for(self, parsed_df: DataFrame) -> list[tuple[str, str]]:
        """Register a batch's new fields in the catalog and return each of its field keys with its column name.

        If new fields collide on a column name, the most frequent field takes precedence.
        """
        field_counts_df = (
            parsed_df.select(explode("fields").alias("field")).groupBy("field").count()
        )
        fields = [
            field
            for field, _ in field_counts_df.orderBy(desc("count"), "field").take(
                self.refuse_above + 1
            )
        ]
        column_names = self.columns(parsed_df.sparkSession)
        new_fields = [field for field in fields if field not in column_names]
        if len(column_names) + len(new_fields) > self.refuse_above:
            raise ValueError(
                f"The table would get more than {self.refuse_above} columns, such as one for {new_fields[-1]}"
            )
        used_names = {*_FIXED_COLUMNS.names, *column_names.values()}
        for field in new_fields:
            column_names[field] = _make_unique_column_name(field, used_names)
            used_names.add(column_names[field])
        if new_fields:
            new_columns_df = create_local_df(
                parsed_df.sparkSession,
                [(field, column_names[field]) for field in new_fields],
                _CATALOG_SCHEMA,
            )
            self._catalog().append(new_columns_df.coalesce(1))
        return [(field, column_names[field]) for field in fields]

    def _rows(self) -> FileTable:
        return FileTable(f"{self.path}/rows")

    def _catalog(self) -> FileTable:
        return FileTable(f"{self.path}/columns", schema=_CATALOG_SCHEMA)


def _build_field_key(leaf: Column) -> Column:
    value = leaf["value"]
    fits_double = value.rlike(r"^-?[\d.]{1,16}$") | (
        value.try_cast("double").cast("string") == value
    )
    kind = (
        when(leaf["kind"] != "number", leaf["kind"])
        .when(value.try_cast("long").isNotNull(), "integer")
        .when(fits_double, "number")
        .otherwise("string")
    )
    return concat_ws(":", kind, lower(replace(leaf["path"], lit(PAYLOAD_PREFIX))))


def _get_field_type(field: str) -> DataType:
    return _SPARK_TYPES[field.partition(":")[0]]


def _make_unique_column_name(field: str, used_names: set[str]) -> str:
    kind, path = field.split(":", 1)
    base_name = re.sub(r"[^a-z0-9]+", "_", path).strip("_") or "field"
    candidates = chain(
        [base_name, f"{base_name}_{kind}"],
        (f"{base_name}_{kind}_{suffix}" for suffix in count(2)),
    )
    return next(name for name in candidates if name not in used_names)
