"""Load CSV reports that were left in the staging area.

A staged file contains the target columns interleaved with up to three contact columns. Mapping fields by
position would misalign the trailing columns, so each record is parsed using its own file's header.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    get,
    isnotnull,
    isnull,
    min_by,
    size,
    sort_array,
    transform,
    when,
)

from turnfold.functions.columns import string_array_literal
from turnfold.functions.csv_records import is_well_quoted, split_fields, unquote
from turnfold.operators.joins import salted_join
from turnfold.operators.skew import materialize_if_large
from turnfold.schema import BIGINT, TARGET_COLUMNS, build_schema
from turnfold.sessions.report import target_overrides
from turnfold.sources.tables import Table
from turnfold.workspace import cached

LOADED_RECORD_SCHEMA = build_schema(*build_schema(record_id=BIGINT), *TARGET_COLUMNS)


def load_staged_records(records: DataFrame, target: Table, quarantine: Table) -> None:
    """Append valid records to ``target`` and quarantine the rest with their raw text and a rejection reason."""
    with cached(parse_records(records)) as parsed_df:
        target.append(get_valid_records(parsed_df))
        quarantine.append(get_rejected_records(parsed_df))


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records as ``record_id`` followed by the target columns."""
    column_exprs = [
        f"cells[{index}] AS {name}" for index, name in enumerate(TARGET_COLUMNS)
    ]
    return (
        parsed_df.where("reason IS NULL")
        .selectExpr("record_id", *column_exprs)
        .withColumns(target_overrides())
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reason IS NOT NULL").drop("cells")


def parse_file_headers(records: DataFrame) -> DataFrame:
    """Return each file's field count, target column positions and header validity.

    A valid header is correctly quoted and contains each target column exactly once.
    """
    headers_df = (
        records.where("record_no = 0")
        .groupBy("file_id")
        .agg(min_by("csv_text", "record_id").alias("header"))
    )
    target_names = string_array_literal(TARGET_COLUMNS)
    matched_names = sort_array(
        F.filter("names", lambda name: array_contains(target_names, name))
    )
    return headers_df.withColumn(
        "names", transform(split_fields("header"), lambda name: unquote(name))
    ).select(
        "file_id",
        size("names").alias("width"),
        transform(
            target_names, lambda name: array_position("names", name).cast("int") - 1
        ).alias("places"),
        (is_well_quoted("header") & (matched_names == sort_array(target_names))).alias(
            "sound_header"
        ),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each non-header record into its target ``cells``, or keep its raw text with a rejection ``reason``."""
    reject_reason = (
        when(isnull("sound_header"), "no_header")
        .when(~col("sound_header"), "bad_header")
        .when(~is_well_quoted("csv_text"), "bad_quoting")
        .when(size("fields") != col("width"), "wrong_field_count")
    )
    target_values = transform("places", lambda index: unquote(get("fields", index)))
    return (
        salted_join(
            records.where("record_no != 0"),
            materialize_if_large(parse_file_headers(records)),
            ["file_id"],
        )
        .withColumn("fields", split_fields("csv_text"))
        .withColumn("reason", reject_reason)
        .select(
            "record_id",
            "file_id",
            "record_no",
            when(isnotnull("reason"), col("csv_text")).alias("csv_text"),
            "reason",
            when(isnull("reason"), target_values).alias("cells"),
        )
    )
