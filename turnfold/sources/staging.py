"""The staging area: batches of CSV files that round-trip losslessly, with one folder per batch."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnfold.sources.tables import generate_run_name

# RFC 4180 with a header. Null is written as an empty field and '' as a quoted one, so they remain distinguishable.
LOSSLESS_CSV = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# For exchanging files with warehouses that escape a quote with a backslash.
BACKSLASH_CSV = {**LOSSLESS_CSV, "escape": "\\", "charToEscapeQuoteEscaping": "\\"}


def write_csv(
    df: DataFrame, path: str, dialect: Mapping[str, str] = LOSSLESS_CSV
) -> str:
    """Write one CSV file per task to a new folder and return its path. Fail if the folder already exists."""
    df.write.options(**dialect).mode("errorifexists").csv(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Mapping[str, str] = LOSSLESS_CSV,
) -> DataFrame:
    """Read a folder of CSV files, failing on malformed records or a header that does not match the schema."""
    # Spark reads any field equal to nullValue as null, even if quoted, so use a sentinel that never occurs in the data.
    strict_options = {
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**{**strict_options, **dialect}).csv(path)


def stage_batch(df: DataFrame, root: str, name: str | None = None) -> str | None:
    """Write a batch to a new folder under ``root`` (timestamped by default). Return its path, or ``None`` if empty."""
    if df.isEmpty():
        return None
    return write_csv(df, f"{root}/{name or generate_run_name()}")


@contextmanager
def staging_table(spark: SparkSession, path: str, schema: StructType) -> Iterator[str]:
    """Register a batch as a typed temporary view and yield its name. The view is always dropped; the files are kept."""
    view_name = f"staging_{uuid.uuid4().hex}"
    read_csv(spark, path, schema).createTempView(view_name)
    try:
        yield view_name
    finally:
        spark.catalog.dropTempView(view_name)
