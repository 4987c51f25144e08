"""Flatten and profile JSON payloads that have no declared schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, lit, lower, replace

from turnfold.functions.json_values import with_json_leaves
from turnfold.operators.figures import entry_count, tally
from turnfold.schema import PAYLOAD, PAYLOAD_PREFIX


def flatten_payloads(lines: DataFrame) -> DataFrame:
    """Return one row per line and payload leaf, at any depth, with its dotted ``path`` and JSON type (``kind``)."""
    return _leaves(lines).drop("file_name")


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return the line count and the first and last file for each payload path and JSON type.

    ``variants`` greater than 1 means that the field also occurs with different casing or a different type.
    """
    leaves_df = _leaves(lines).withColumnRenamed("line_id", "row_id")
    per_file_df = tally(leaves_df, ["path", "kind", "file_name"], lines=entry_count())
    field_stats_df = per_file_df.groupBy("path", "kind").agg(
        F.sum("lines").alias("lines"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )
    return field_stats_df.withColumn(
        "variants", count("*").over(Window.partitionBy(lower("path")))
    )


def _leaves(lines: DataFrame) -> DataFrame:
    parsed_df = with_json_leaves(lines, "json_text", "leaves", below=PAYLOAD)
    leaves_df = parsed_df.select("line_id", "file_name", inline("leaves"))
    return leaves_df.withColumn("path", replace("path", lit(PAYLOAD_PREFIX)))
