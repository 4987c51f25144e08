"""Read and parse exported JSON Lines log files, handling malformed lines and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from turnfold.functions.json_values import with_json_record
from turnfold.functions.text import digest
from turnfold.functions.times import parse_log_time
from turnfold.operators.joins import broadcast_if_small
from turnfold.schema import BIGINT, LOG_RECORD_SCHEMA, PAYLOAD, TEXT, build_schema
from turnfold.workspace import materialize

LINE_SCHEMA = build_schema(line_id=BIGINT, file_name=TEXT, json_text=TEXT)
REJECTED_LINE_SCHEMA = build_schema(*LINE_SCHEMA, "reason")

_RAW_COLUMNS = ("file_name", "part", "json_text")
_ENTRY_SCHEMA = build_schema("insertId", "timestamp", *LOG_RECORD_SCHEMA)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the lines of all text files under a folder, with ids from ``assign_line_ids``."""
    return assign_line_ids(
        select_raw_lines(spark.read.text(path, recursiveFileLookup=True))
    )


def select_raw_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name``, ``part`` (the file split's start offset) and ``json_text`` from Spark's text source."""
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF(*_RAW_COLUMNS)


def assign_line_ids(lines: DataFrame) -> DataFrame:
    """Assign sequential ids to ``select_raw_lines`` output, starting from a hash of each file's path and content.

    Ids are deterministic regardless of how Spark splits a file, and differ between files. The lines are not
    shuffled: each split's ids are offset by the row counts of the preceding splits.
    """
    lines = materialize(lines.withColumn("place", monotonically_increasing_id()))
    content_hash = F.sum(F.hash("json_text")).alias("content")
    splits = lines.groupBy("file_name", "part").agg(
        F.min("place").alias("first"), count("*").alias("size"), content_hash
    )
    file_window = Window.partitionBy("file_name")
    base_id = shiftright(xxhash64("file_name", F.sum("content").over(file_window)), 1)
    id_offset = (
        base_id
        + F.sum("size").over(file_window.orderBy("part"))
        - col("size")
        - col("first")
    )
    id_offsets = broadcast_if_small(
        materialize(splits.select("file_name", "part", id_offset.alias("shift")))
    )
    return lines.join(id_offsets, ["file_name", "part"]).selectExpr(
        "place + shift AS line_id", "file_name", "json_text"
    )


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """Like ``parse_lines``, for lines without ids whose payload may be a JSON string or have dotted or prefixed keys.

    Only identical lines share an ``entry_key``, which sorts by the entry's ``insertId``.
    """
    entries = with_json_record(
        lines, "json_text", _ENTRY_SCHEMA, "_entry", loose=PAYLOAD
    )
    return _parse_and_validate_lines(
        entries.withColumn(
            "entry_key", struct("_entry.insertId", digest("json_text").alias("digest"))
        )
    )


def parse_lines(lines: DataFrame, extra_reason: Column | None = None) -> DataFrame:
    """Parse each line into the nested log schema and add a rejection ``reason``, which is null for valid lines.

    The reason is ``malformed``, ``bad_timestamp`` or otherwise ``extra_reason``, which may reference the parsed entry.
    Only rejected lines keep their ``json_text``, so the result is no larger than the input.
    """
    entries = with_json_record(lines, "json_text", _ENTRY_SCHEMA, "_entry")
    return _parse_and_validate_lines(
        entries.withColumn("row_id", col("line_id")), extra_reason
    )


def get_accepted_logs(parsed_lines: DataFrame) -> DataFrame:
    """Return the entries of the accepted lines as a log table."""
    return parsed_lines.where("reason IS NULL").select(
        "row_id", "timestamp", "received_at", *LOG_RECORD_SCHEMA.names
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, raw text and rejection reason."""
    return parsed_lines.where("reason IS NOT NULL").select(*REJECTED_LINE_SCHEMA.names)


def _parse_and_validate_lines(
    lines: DataFrame, extra_reason: Column | None = None
) -> DataFrame:
    entries = lines.withColumns(
        {
            "timestamp": parse_log_time("_entry.timestamp"),
            "received_at": lit(None).cast("timestamp"),
            **{name: col("_entry")[name] for name in LOG_RECORD_SCHEMA.names},
        }
    )
    reason = when(isnull("_entry"), "malformed").when(
        isnull("timestamp"), "bad_timestamp"
    )
    validated_lines = entries.withColumn("reason", reason.otherwise(extra_reason)).drop(
        "_entry"
    )
    return validated_lines.withColumn(
        "json_text", when(isnotnull("reason"), col("json_text"))
    )
