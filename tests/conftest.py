import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support.odd_tables import write_edge_case_tables
from tests.support.session import TINY_SLICE_ROWS, create_local_session
from turnfold.operators.skew import SLICE_ROWS_SETTING
from turnfold.workspace import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def samples() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1"
    )


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(samples) -> str:
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, odd_dir) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(odd_dir).iterdir():
        pq.write_table(
            pq.read_table(table_path).slice(0, 0), data_dir / table_path.name
        )
    return str(data_dir)


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    with setting(spark, SLICE_ROWS_SETTING, TINY_SLICE_ROWS):
        yield
