"""End-to-end CLI tests. All log lines are synthetic."""

import json
from pathlib import Path

import pytest

from tests.support.rows import records
from turnfold.catalog import discover_queries
from turnfold.cli import main


def test_ingests_json_and_loads_target_tables(spark, tmp_path, capsys):
    entry = {
        "timestamp": "2024-01-15T10:00:00Z",
        "jsonPayload": {"session_attributes": {"sessionid": "call-1"}},
    }
    (tmp_path / "files" / "15").mkdir(parents=True)
    (tmp_path / "files" / "15" / "10.json").write_text(
        f"{json.dumps(entry)}\nnot json\n"
    )
    source_args = f"--source {tmp_path}/logs"
    load_args = (
        f"--first-day 2024-01-15 --last-day 2024-01-16 --target {tmp_path}/by_day"
    )
    for command in (
        f"ingest --files {tmp_path}/files --output {tmp_path}/logs --quarantine {tmp_path}/quarantine",
        f"report {source_args} --option mergeSchema=true --output {tmp_path}/report",
        f"daily-load {source_args} --day 2024-01-15 --staging-root {tmp_path}/staging --target {tmp_path}/appended",
        f"backfill {source_args} {load_args} --ledger {tmp_path}/ledger",
        f"reload {source_args} {load_args}",
        f"upsert {source_args} {load_args}",
        f"stream load {source_args} --checkpoint {tmp_path}/checkpoint --output {tmp_path}/streamed",
    ):
        main(command.split())
    assert "2024-01-15: loaded" in capsys.readouterr().out
    for table in ("report", "appended", "by_day", "streamed"):
        assert records(
            spark.read.parquet(f"{tmp_path}/{table}"), "sessionid", "canal"
        ) == [("call-1", "speech")]
    assert records(spark.read.parquet(f"{tmp_path}/quarantine"), "json_text") == [
        ("not json",)
    ]


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_queries() if f"| `{name}` |" not in docs] == []


def test_lists_and_runs_queries_by_name(spark, sample_dir, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    main(["run", "validate_target", "--data-dir", sample_dir])
    assert "surplus_copy" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "unknown", "--data-dir", sample_dir])
