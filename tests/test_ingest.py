"""Tests for ingesting JSON lines and staged CSV records. All lines, including malformed ones, are synthetic."""

import csv
import json
import re

import pyarrow.parquet as pq
import pytest

from tests.support.rows import at, records
from turnfold.ingest import queries
from turnfold.ingest.lines import ingest_lines
from turnfold.ingest.staged_files import load_staged_records
from turnfold.ingest.wide_table import WideTable
from turnfold.schema import LOG_SCHEMA, TARGET_COLUMNS, TIME_COLUMNS
from turnfold.sessions.summaries import compute_session_times
from turnfold.sources.data_folder import read_table
from turnfold.sources.log_lines import LINE_SCHEMA, read_log_files
from turnfold.sources.logs import extract_turns
from turnfold.sources.small_tables import create_local_df
from turnfold.sources.tables import FileTable
from turnfold.workspace import setting


def create_lines_df(spark, *documents, first_id=0):
    texts = [doc if isinstance(doc, str) else json.dumps(doc) for doc in documents]
    return create_local_df(
        spark,
        [(line_id, "a.json", text) for line_id, text in enumerate(texts, first_id)],
        LINE_SCHEMA,
    )


def reference_csv_fields(record_text):
    """Parse a record with Python's csv module, returning None if it has an unclosed or stray quote."""
    try:
        (fields,) = csv.reader([record_text], strict=True)
    except csv.Error:
        return None
    field_patterns = [
        f'(?:"{re.escape(f.replace('"', '""'))}"|{re.escape(f.replace('"', ""))})'
        for f in fields
    ]
    return fields if re.fullmatch(",".join(field_patterns), record_text) else None


def leaf_count(value):
    return (
        sum(map(leaf_count, value.values()))
        if isinstance(value, dict)
        else value is not None
    )


def test_each_line_is_loaded_or_quarantined_with_raw_text(spark, tmp_path):
    timestamp = "2024-01-15T10:00:00Z"
    valid_line = json.dumps(
        {
            "Timestamp": timestamp,
            "jsonPayload": {"session_attributes": {"sessionId": ""}},
        }
    )
    incomplete_docs = [
        {"timestamp": 5},
        {"timestamp": timestamp},
        {"timestamp": timestamp, "jsonPayload": {}},
    ]
    lines_df = create_lines_df(
        spark, valid_line, valid_line, valid_line[:-1], *incomplete_docs
    )
    logs = FileTable(str(tmp_path / "logs"))
    quarantine = FileTable(str(tmp_path / "quarantine"))
    ingest_lines(lines_df, logs, quarantine)
    assert logs.read(spark).schema == LOG_SCHEMA
    assert records(logs.read(spark), "row_id", "timestamp", "resource") == [
        (0, at("10:00:00"), None)
    ]
    reasons = ["repeat", "malformed", "bad_timestamp", "no_payload", "no_session"]
    expected = [
        (*line, reason)
        for line, reason in zip(records(lines_df)[1:], reasons, strict=True)
    ]
    assert records(quarantine.read(spark)) == expected


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_staged_record_parsing_matches_python_csv_reader(
    spark, request, tmp_path, tiny_slices, folder
):
    data_dir = request.getfixturevalue(folder)
    staged = pq.read_table(f"{data_dir}/staged_records.parquet").to_pylist()
    headers = {
        row["file_id"]: reference_csv_fields(row["csv_text"])
        for row in staged
        if row["record_no"] == 0
    }
    accepted, rejected = [], []
    for row in (row for row in staged if row["record_no"]):
        header, fields = headers.get(row["file_id"]) or [], reference_csv_fields(
            row["csv_text"]
        )
        if (
            fields
            and len(fields) == len(header)
            and all(header.count(name) == 1 for name in TARGET_COLUMNS)
        ):
            values_by_column = dict(zip(header, fields, strict=True))
            values_by_column |= dict.fromkeys(TIME_COLUMNS, "") | {
                "__index_level_0__": "1"
            }
            accepted.append(
                (row["record_id"], *[values_by_column[name] for name in TARGET_COLUMNS])
            )
        else:
            rejected.append((row["record_id"], row["csv_text"]))

    target = FileTable(str(tmp_path / "target"))
    quarantine = FileTable(str(tmp_path / "quarantine"))
    load_staged_records(
        read_table(spark, data_dir, "staged_records"), target, quarantine
    )
    assert accepted and rejected
    assert records(target.read(spark)) == sorted(accepted)
    assert records(
        quarantine.read(spark).dropna(subset="reason"), "record_id", "csv_text"
    ) == sorted(rejected)


def test_wide_table_evolves_schema_without_rewriting_files(spark, tmp_path):
    table = WideTable(str(tmp_path / "wide"))
    quarantine = FileTable(str(tmp_path / "quarantine"))
    table.append(
        create_lines_df(spark, {"p": {"phone": "555", "none": None}}, "{broken"),
        quarantine,
    )
    initial_files = set(tmp_path.glob("wide/rows/*.parquet"))
    second_batch = [
        {"p": {"Phone": "556", "score": 0.5, "tags": ["a"]}},
        {"p": {"phone": 557, "ok": True}, "line_id": "x"},
    ]
    table.append(create_lines_df(spark, *second_batch, first_id=2), quarantine)

    rows = table.read(spark).drop("file_name").orderBy("line_id").collect()
    assert [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in rows
    ] == [
        {"line_id": 0, "p_phone": "555"},
        {"line_id": 2, "p_phone": "556", "p_score": 0.5, "p_tags": '["a"]'},
        {"line_id": 3, "p_phone_integer": 557, "p_ok": True, "line_id_string": "x"},
    ]
    assert initial_files < set(tmp_path.glob("wide/rows/*.parquet"))
    assert records(quarantine.read(spark), "json_text") == [("{broken",)]


def test_duplicate_field_in_a_line_is_stored_in_other_fields(spark, tmp_path):
    table = WideTable(str(tmp_path / "wide"))
    lines_df = create_lines_df(spark, {"a": "1", "A": "2", "b": 3}, {"a": "4"})
    table.append(lines_df, FileTable(str(tmp_path / "quarantine")))
    (a_value, b_value, other_fields), second_row = records(
        table.read(spark), "a", "b", "other_fields"
    )
    assert (b_value, second_row) == (3, ("4", None, None))
    assert {a_value, *[leaf["value"] for leaf in json.loads(other_fields)]} == {
        "1",
        "2",
    }


def test_every_field_gets_a_column_unless_column_limit_rejects_batch(spark, tmp_path):
    lines_df = create_lines_df(spark, {f"f{n}": n for n in range(1001)})
    quarantine = FileTable(str(tmp_path / "quarantine"))
    with pytest.raises(ValueError, match="more than 1000 columns"):
        WideTable(str(tmp_path / "wide"), refuse_above=1000).append(
            lines_df, quarantine
        )
    assert not list(tmp_path.iterdir())
    table = WideTable(str(tmp_path / "wide"))
    table.append(lines_df, quarantine)
    (row,) = table.read(spark).collect()
    assert [row[f"f{n}"] for n in range(1001)] == list(range(1001))


def test_line_ids_are_deterministic_consecutive_and_unique_across_files(
    spark, tmp_path
):
    (tmp_path / "a.json").write_text(
        "".join(f"line {number:04}\n" for number in range(300))
    )
    (tmp_path / "b.json").write_text("line 0000\nline 0000\n")
    baseline = records(read_log_files(spark, str(tmp_path)))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        assert records(read_log_files(spark, str(tmp_path))) == baseline
    assert len({line_id for line_id, _, _ in baseline}) == 302
    assert (
        len(
            {
                line_id - int(text[5:])
                for line_id, name, text in baseline
                if name.endswith("a.json")
            }
        )
        == 1
    )


def test_second_ingest_is_not_treated_as_duplicate_of_first(spark, tmp_path):
    logs = FileTable(str(tmp_path / "logs"))
    export_path = tmp_path / "export.json"
    for hour in (10, 11):
        payload = {"session_attributes": {"sessionid": "s"}}
        entries = [
            {"timestamp": f"2024-01-15T{hour}:0{minute}:00Z", "jsonPayload": payload}
            for minute in (0, 1)
        ]
        export_path.write_text("\n".join(map(json.dumps, entries)))
        ingest_lines(
            read_log_files(spark, str(export_path)),
            logs,
            FileTable(str(tmp_path / "quarantine")),
        )
    assert records(compute_session_times(extract_turns(logs.read(spark))), "turns") == [
        (4,)
    ]


def test_wide_table_preserves_all_values_across_batches(spark, sample_dir):
    expected = {}
    for line in pq.read_table(f"{sample_dir}/log_lines.parquet").to_pylist():
        try:
            document = json.loads(line["json_text"])
        except ValueError:
            continue
        if isinstance(document, dict) and leaf_count(document):
            expected[line["line_id"]] = leaf_count(document)
    rows = queries.evolving_flat_table(spark, sample_dir).drop("file_name").collect()
    assert len(rows) == len(expected)
    assert {
        row.line_id: sum(value is not None for value in row[1:]) for row in rows
    } == expected
