"""Tests for the WARC data source. All pages and file corruption are synthetic."""

import gzip
import io
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds

from tests.support.session import get_physical_plan
from turnfold.llm.warc_records import encode_record, read_records
from turnfold.llm.warc_source import WarcReader, WarcWriter, read_warc
from turnfold.llm.web_archive import archive_pages, read_pages
from turnfold.sources.data_folder import read_table

BLOCKS = {
    "warcinfo": b"",
    "response": bytes(range(256)) * 400,
    "metadata": b"\r\n\r\nWARC/1.1\r\n",
}
ENCODINGS = {
    "plain": lambda headers, block: encode_record(headers, block, 0),
    "with lengths": lambda headers, block: encode_record(headers, block, 6),
    "foreign gzip": lambda headers, block: gzip.compress(
        encode_record(headers, block, 0)
    ),
}


def archive(encoding):
    return b"".join(
        ENCODINGS[encoding]({"WARC-Type": record_type}, block)
        for record_type, block in BLOCKS.items()
    )


def read_without_spark(path, *predicates, columns=("record_type",)):
    reader = WarcReader(
        str(path), pa.schema({name: pa.binary() for name in columns}), min_partitions=2
    )
    assert not list(reader.pushFilters(list(predicates)))
    return [
        value.decode()
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for value in batch[0].to_pylist()
    ]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_reads_or_skips_payloads_and_detects_truncation(encoding):
    data = archive(encoding)
    assert {
        headers["warc-type"]: read_block()
        for _, headers, read_block in read_records(io.BytesIO(data))
    } == BLOCKS
    assert [
        headers["warc-type"] for _, headers, _ in read_records(io.BytesIO(data))
    ] == list(BLOCKS)
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(data[:-6])))


def test_writes_standard_gzip_and_rejects_multi_record_members():
    assert gzip.decompress(archive("with lengths")) == archive("plain")
    with pytest.raises(ValueError, match="more than one record"):
        list(read_records(io.BytesIO(gzip.compress(archive("plain")))))


def test_pruned_and_filtered_payloads_are_not_decoded(tmp_path):
    payload = b"".join(str(i**3).encode() for i in range(9000))
    corrupt_record = bytearray(encode_record({"WARC-Type": "resource"}, payload, 6))
    corrupt_record[-2000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + archive("with lengths"))
    columns_with_payload = ("record_type", "payload")
    is_resource = ds.EqualTo(("record_type",), "resource")
    assert read_without_spark(tmp_path) == ["resource", *BLOCKS]
    assert read_without_spark(
        tmp_path, ds.Not(is_resource), columns=columns_with_payload
    ) == list(BLOCKS)
    assert read_without_spark(tmp_path, ds.Not(ds.In(("target_uri",), ("x",)))) == []
    with pytest.raises(ValueError, match="a.warc.gz"):
        read_without_spark(tmp_path, is_resource, columns=columns_with_payload)


def test_commits_only_files_from_successful_attempts(tmp_path):
    writer = WarcWriter(str(tmp_path), level=1, file_bytes=1)
    batch = pa.record_batch({"record_type": ["a", "b"]})
    writer.write(iter([batch]))
    retry_message = writer.write(iter([batch]))
    assert read_without_spark(tmp_path) == []
    writer.commit([retry_message])
    assert (
        sorted(read_without_spark(tmp_path)) == ["a", "b"]
        and len(retry_message.paths) == 2
    )


def test_page_round_trip_and_predicate_pushdown(spark, odd_corpus, tmp_path):
    pages_df = read_table(spark, odd_corpus, "pages")
    archive_dir = str(tmp_path / "archive")
    archive_pages(pages_df, archive_dir)
    actual_rows = (
        read_pages(spark, archive_dir)
        .selectExpr("bigint(page_id)", "string(content)", "target_uri")
        .collect()
    )
    assert Counter(row[:2] for row in actual_rows) == Counter(
        (row.page_id, row.html or "") for row in pages_df.collect()
    )
    assert {"about:blank", "http://example.com/a%20b%0D%0AWARC-Type:%20forged"} < {
        row.target_uri for row in actual_rows
    }
    assert all(file.name.endswith(".warc.gz") for file in Path(archive_dir).iterdir())

    revisits_df = read_warc(
        spark, archive_dir, where="record_type = 'revisit' AND target_uri LIKE 'http%'"
    )
    assert ") Filter" not in get_physical_plan(revisits_df)
    assert [revisits_df.where("page_id = '5'").count(), revisits_df.count()] == [1, 3]
