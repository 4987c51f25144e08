"""Tests for the CSV staging area, using synthetic edge-case strings."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import TimestampNTZType

from tests.support.compare import assert_tables_equal
from tests.support.rows import records
from turnfold.schema import BIGINT, build_schema
from turnfold.sources.small_tables import create_local_df
from turnfold.sources.staging import (
    BACKSLASH_CSV,
    LOSSLESS_CSV,
    read_csv,
    stage_batch,
    staging_table,
    write_csv,
)

CSV_SPECIAL_TOKENS = [",", '"', "\\", "\n", "\r", "\r\n", "\t", " ", "#", "\\N", "null"]
CSV_SPECIAL_TOKENS += ["é", "🙏", "\x00", "\ufeff", "\u2028", "'", "a"]


@pytest.fixture
def batch(spark):
    return create_local_df(
        spark, [("a", "1"), ("b", "2")], build_schema("name", "value")
    )


@pytest.fixture(scope="module")
def awkward_rows():
    rng = random.Random(4)
    texts = [None, "", "first", "x" * 100_000, *CSV_SPECIAL_TOKENS]
    texts += ["".join(rng.choices(CSV_SPECIAL_TOKENS, k=i % 7)) for i in range(3000)]
    return [(text, rng.choice(texts)) for text in texts] + [
        (None, None),
        ("", ""),
        ("first", "last"),
    ]


@pytest.mark.parametrize(
    "dialect", [LOSSLESS_CSV, BACKSLASH_CSV], ids=["doubled", "backslash"]
)
def test_csv_round_trip_preserves_special_characters(
    spark, tmp_path, awkward_rows, dialect
):
    df = create_local_df(spark, awkward_rows, build_schema("first", "last"))
    path = write_csv(df, str(tmp_path / "batch"), dialect)
    assert_tables_equal(read_csv(spark, path, df.schema, dialect), df)


def test_staged_csv_is_readable_by_stdlib_parser(spark, tmp_path, awkward_rows):
    df = create_local_df(spark, awkward_rows, build_schema("first", "last")).coalesce(1)
    (csv_path,) = Path(stage_batch(df, str(tmp_path))).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["first", "last"],
            *[[value or "" for value in row] for row in awkward_rows],
        ]


def test_csv_round_trip_preserves_microseconds(spark, tmp_path):
    rows = [
        (datetime(2024, 3, 10, 2, 30, 0, micros), micros) for micros in (0, 1, 999_999)
    ]
    df = create_local_df(
        spark, rows, build_schema(at=TimestampNTZType(), micros=BIGINT)
    )
    assert records(read_csv(spark, stage_batch(df, str(tmp_path)), df.schema)) == rows


def test_batch_directories_are_unique_and_sort_chronologically(tmp_path, batch):
    paths = [stage_batch(batch, str(tmp_path)) for _ in range(2)]
    assert paths == sorted(map(str, tmp_path.iterdir()))


def test_staging_fails_if_batch_directory_exists(tmp_path, batch):
    stage_batch(batch, str(tmp_path), "run")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        stage_batch(batch, str(tmp_path), "run")


def test_empty_batch_writes_nothing(tmp_path, batch):
    assert stage_batch(batch.where("name = 'c'"), str(tmp_path)) is None
    assert not list(tmp_path.iterdir())


def test_dropping_staging_table_preserves_files(spark, tmp_path, batch):
    path = stage_batch(batch, str(tmp_path))
    with staging_table(spark, path, batch.schema) as table_name:
        assert_tables_equal(spark.table(table_name), batch)
    assert not spark.catalog.tableExists(table_name)
    assert_tables_equal(read_csv(spark, path, batch.schema), batch)


def test_read_csv_fails_on_header_schema_mismatch(spark, tmp_path, batch):
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(
            spark, stage_batch(batch, str(tmp_path)), build_schema("value", "name")
        ).collect()
