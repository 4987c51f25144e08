"""The ``warc`` data source: read and write web archives on any file system that Arrow supports.

The reader bin-packs files into partitions by size. Predicates on header columns are pushed down and evaluated before a
record's block is read, and blocks are only decoded if the schema includes ``http_head`` or ``payload``. Missing headers
are null. An empty directory yields no rows. A corrupt file fails the read with its path and the error's location.

Each write task attempt uses its own temporary files, and only files from successful attempts are committed, so an
executor failure neither drops nor duplicates records. Existing archives are never overwritten.
"""

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from turnfold.llm.warc_records import encode_record, read_records, split_http

# Maps each column to the WARC header whose raw value it holds.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
BLOCK_COLUMNS = ("http_head", "payload")
SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*HEADER_COLUMNS, "file")]
    + [StructField(name, LongType()) for name in ("offset", "content_length")]
    + [StructField("http_head", StringType()), StructField("payload", BinaryType())]
)

DEFAULT_FILE_BYTES = 128 << 20

_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_BYTES_PER_HEADER = 512

_COMPARISONS: dict[type, Callable[[object, object], bool]] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources through the calling thread's active session, and a new thread has none.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    where: Column | str = "true",
) -> DataFrame:
    """Read the records matching ``where`` from a file or directory, selecting ``columns`` (all by default)."""
    register_warc(spark)
    schema = StructType([SCHEMA[name] for name in columns]) if columns else SCHEMA
    records = spark.read.load(
        path, "warc", schema, min_partitions=spark.sparkContext.defaultParallelism
    )
    # Spark reuses the last pushed-down predicates for all plans over the same loaded table. The 100% sample blocks
    # further pushdown, so callers can safely apply different filters to the result.
    return records.where(where).sample(fraction=1.0, seed=0)


def write_warc(
    records: DataFrame, path: str, level: int = 4, file_bytes: int = DEFAULT_FILE_BYTES
) -> None:
    """Append files of about ``file_bytes`` to a directory. ``level`` is the gzip level; zero disables compression."""
    register_warc(records.sparkSession)
    records.write.save(path, "warc", "append", level=level, file_bytes=file_bytes)


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            int(self.options.get("min_partitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> ds.DataSourceWriter:
        if overwrite:
            raise ValueError("Archives can only be added to")
        level = int(self.options.get("level", 4))
        file_bytes = int(self.options.get("file_bytes", DEFAULT_FILE_BYTES))
        return WarcWriter(self.options["path"], level, file_bytes)


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, schema: pa.Schema, min_partitions: int):
        self.files, self.root = _resolve_filesystem(path)
        self.schema = schema
        self.min_partitions = min_partitions
        self.predicates: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.predicates = list(filter(_is_header_predicate, filters))
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[ds.InputPartition]:
        root = self.files.get_file_info(self.root)
        file_infos = (
            [root]
            if root.is_file
            else self.files.get_file_info(fs.FileSelector(self.root, recursive=True))
        )
        archives = [
            file
            for file in file_infos
            if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
        ]
        target_bytes = min(
            DEFAULT_FILE_BYTES,
            sum(file.size for file in archives) / self.min_partitions,
        )
        file_groups, group_bytes = [[]], 0
        for file in sorted(archives, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return list(map(ds.InputPartition, file_groups))

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _BYTES_PER_HEADER + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = any(name in self.schema.names for name in BLOCK_COLUMNS)
        header_names = {
            column: header.lower() for column, header in HEADER_COLUMNS.items()
        }
        with io.BufferedReader(self.files.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for offset, headers, read_block in read_records(file):
                    row = {
                        column: headers.get(header)
                        for column, header in header_names.items()
                    }
                    row |= {
                        "file": path,
                        "offset": offset,
                        "content_length": int(headers["content-length"]),
                    }
                    if not all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self.predicates
                    ):
                        continue
                    if needs_block and (row["content_type"] or "").startswith(
                        "application/http"
                    ):
                        row["http_head"], row["payload"] = split_http(read_block())
                    elif needs_block:
                        row["payload"] = read_block()
                    yield row
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, path: str, level: int, file_bytes: int):
        self.files, self.root = _resolve_filesystem(path)
        self.level, self.file_bytes = level, file_bytes
        self.files.create_dir(self.root)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        paths = []
        for first_record in records:
            paths.append(
                f"{self.root}/{uuid.uuid4().hex}.warc{'.gz' if self.level else ''}"
            )
            with self.files.open_output_stream(
                _in_progress_path(paths[-1]), None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        for path in chain.from_iterable(message.paths for message in messages):
            self.files.move(_in_progress_path(path), path)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            self.files.delete_file(_in_progress_path(path))

    def _encode(self, row: dict) -> bytes:
        headers = {
            name: str(row[column])
            for column, name in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        http_head = (
            b""
            if row.get("http_head") is None
            else f"{row['http_head']}\r\n\r\n".encode("latin-1")
        )
        return encode_record(
            headers, http_head + (row.get("payload") or b""), self.level
        )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(
        path.replace("s3a://", "s3://") if ":/" in path else os.path.abspath(path)
    )
    return filesystem, root.rstrip("/")


def _in_progress_path(path: str) -> str:
    return f"{path}.open"


def _is_header_predicate(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_header_predicate(predicate.child)
    is_supported = type(predicate) in (*_COMPARISONS, ds.IsNull, ds.IsNotNull)
    return is_supported and predicate.attribute[0] not in BLOCK_COLUMNS


def _evaluate_predicate(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where a comparison with null is unknown (``None``)."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if type(predicate) in _COMPARISONS:
        return (
            None
            if value is None
            else _COMPARISONS[type(predicate)](value, predicate.value)
        )
    return (value is None) == isinstance(predicate, ds.IsNull)
