"""Tests for load plan reruns and failure recovery. All turns are synthetic."""

import logging
from collections import Counter
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_tables_equal
from tests.support.rows import at, create_logs_df, records, turn
from tests.support.session import executed_plans, count_field_scans
from turnfold.plans import upkeep
from turnfold.plans.backfill import backfill
from turnfold.plans.loads import daily_load, reload_days, upsert_sessions
from turnfold.plans.recovery import load_stranded_files
from turnfold.schema import (
    BIGINT,
    DATE,
    INSTANT,
    TARGET_COLUMNS,
    TARGET_SCHEMA,
    TEXT,
    build_schema,
)
from turnfold.sessions.report import report_rows
from turnfold.sources.data_folder import read_table, read_turns
from turnfold.sources.logs import extract_turns
from turnfold.sources.small_tables import create_local_df
from turnfold.sources.tables import CatalogTable, FileTable, PartitionedTable
from turnfold.sources.target import dated_target, with_load_date

FIRST, SECOND, EMPTY, LAST = (date(2024, 1, day) for day in (14, 15, 16, 17))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    turns = [
        turn(1, "2024-01-14T23:59:59.999999", "a"),
        turn(2, "2024-01-15T00:00:00", "a", telefono="5550000001"),
        turn(3, "2024-01-15T10:00:00", "", received_at=at("2024-01-19T00:00:00")),
        turn(4, "2024-01-17T10:00:00", "c"),
    ]
    table = FileTable(str(tmp_path_factory.mktemp("logs")))
    table.append(create_logs_df(spark, turns))
    return table


@pytest.fixture
def target(spark, tmp_path):
    seed_rows = [
        ("2024-01-14 x", "gone"),
        ("2024-01-15 x", "a"),
        ("2024-01-15 x", "a"),
        ("2024-01-15 x", None),
    ]
    seed_rows += [("2024-01-16 x", "gone"), ("fragment", "a")]
    table = dated_target(str(tmp_path / "target"))
    table.append(
        with_load_date(
            create_local_df(
                spark, seed_rows, build_schema("timestamp", "sessionid")
            ).to(TARGET_SCHEMA)
        )
    )
    return table


def list_partition_files(table, day):
    return sorted(Path(table.path, f"load_date={day}").glob("*.parquet"))


def fail(*_):
    raise OSError("the storage went away")


def test_each_daily_load_appends_its_own_batch(spark, source, tmp_path, caplog):
    target = FileTable(str(tmp_path / "target"))
    with caplog.at_level(logging.INFO, "turnfold"):
        results = [
            daily_load(spark, source, str(tmp_path / "staging"), target, SECOND)
            for _ in range(2)
        ]
    assert [(result.status, result.sessions) for result in results] == [
        ("loaded", 2)
    ] * 2
    assert results[0].staged_at != results[1].staged_at
    assert records(target.read(spark), "sessionid") == [("",), ("",), ("a",), ("a",)]
    assert "2024-01-15: loaded" in caplog.text and "5550000001" not in caplog.text


def test_daily_load_defaults_to_today_and_writes_nothing_without_sessions(
    spark, source, tmp_path
):
    start_date = datetime.now(UTC).date()
    result = daily_load(
        spark, source, str(tmp_path / "staging"), FileTable(str(tmp_path / "target"))
    )
    assert (
        result.status == "no rows"
        and start_date <= result.day <= datetime.now(UTC).date()
    )
    assert not list(tmp_path.iterdir())


def test_failed_daily_load_raises_and_does_not_affect_next_run(
    spark, source, tmp_path, monkeypatch
):
    target = FileTable(str(tmp_path / "target"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileTable, "append", fail)
        daily_load(spark, source, str(tmp_path), target, SECOND)
    assert not spark.catalog.listTables(pattern="staging*")
    daily_load(spark, source, str(tmp_path), target, LAST)
    assert records(target.read(spark), "sessionid") == [("c",)]


@pytest.mark.parametrize("kind", [FileTable, PartitionedTable])
def test_append_does_not_commit_files_left_by_crashed_write(spark, tmp_path, kind):
    df = create_local_df(
        spark, [("a", FIRST)], build_schema("sessionid", load_date=DATE)
    )
    uncommitted_dir = tmp_path / "table" / "_temporary" / "0" / "task_1_0000_m_000000"
    kind(str(uncommitted_dir), schema=df.schema).append(df)
    table = kind(str(tmp_path / "table"), schema=df.schema)
    table.append(df)
    assert records(table.read(spark)) == [("a", FIRST)]


def test_catalog_target_resolves_columns_by_name(spark, source, tmp_path):
    columns = ", ".join(f"{name} string" for name in reversed(TARGET_COLUMNS))
    spark.sql(f"CREATE TABLE reversed_target ({columns}) USING orc")
    try:
        daily_load(spark, source, str(tmp_path), CatalogTable("reversed_target"), LAST)
        assert records(
            spark.table("reversed_target"), "sessionid", "year", "month"
        ) == [("c", "2024", "1")]
    finally:
        spark.sql("DROP TABLE reversed_target")


def test_reload_preserves_partitions_out_of_range_or_without_source_rows(
    spark, source, target
):
    untouched_files = list_partition_files(target, FIRST) + list_partition_files(
        target, EMPTY
    )
    reload_days(spark, source, SECOND, LAST, target)
    range_result = target.read(spark).toArrow()
    for day in (SECOND, EMPTY, LAST):
        reload_days(spark, source, day, day, target)
    assert_tables_equal(target.read(spark), range_result)
    assert (
        len(untouched_files) == 2
        and list_partition_files(target, FIRST) + list_partition_files(target, EMPTY)
        == untouched_files
    )
    assert records(target.read(spark, [SECOND, None]), "load_date", "sessionid") == [
        (None, "a"),
        (SECOND, ""),
        (SECOND, "a"),
    ]


def test_reload_rejects_reversed_date_range(spark, source, tmp_path):
    with pytest.raises(ValueError, match="lies after"):
        reload_days(spark, source, LAST, FIRST, dated_target(str(tmp_path)))


def test_repeated_upsert_changes_only_action_column(spark, source, target):
    report_df = report_rows(extract_turns(source.read(spark)))
    first = upsert_sessions(report_df, target).marked(target.read(spark)).toArrow()
    second = (
        upsert_sessions(report_df.where(col("load_date") == SECOND), target)
        .marked(target.read(spark))
        .toArrow()
    )
    assert Counter(first["action"].to_pylist()) == {
        "kept": 4,
        "inserted": 3,
        "updated": 1,
    }
    assert Counter(second["action"].to_pylist()) == {"kept": 6, "updated": 2}
    assert_tables_equal(first.drop_columns("action"), second.drop_columns("action"))


def test_upsert_scans_logs_once_and_writes_consistent_schema(spark, source, target):
    with executed_plans(spark) as plans:
        result = upsert_sessions(report_rows(extract_turns(source.read(spark))), target)
    assert count_field_scans(plans, "session_attributes") == 1
    assert (result.inserted, result.updated) == (3, 1)
    assert (
        spark.read.parquet(target.path, mergeSchema=True).columns == target.schema.names
    )


def test_idempotent_loads_write_to_catalog_table_and_report_row_counts(
    spark, source, target, tmp_path
):
    catalog_table = dated_target("table:repeatable_loads")
    assert catalog_table.append(target.read(spark)) == 6
    untouched_rows = catalog_table.read(spark, [FIRST, EMPTY, None]).toArrow()
    assert [
        reload_days(spark, source, SECOND, LAST, catalog_table) for _ in range(2)
    ] == [3, 3]
    assert reload_days(spark, source, EMPTY, EMPTY, catalog_table) == 0
    assert_tables_equal(catalog_table.read(spark, [FIRST, EMPTY, None]), untouched_rows)
    backfill(spark, source, SECOND, LAST, catalog_table, str(tmp_path / "ledger"))
    result = upsert_sessions(
        report_rows(extract_turns(source.read(spark))), catalog_table
    )
    assert (
        result.inserted,
        result.updated,
        spark.table("repeatable_loads").count(),
    ) == (1, 3, 7)


def test_reload_rejects_table_not_partitioned_by_load_date(spark, source, target):
    target.read(spark).write.saveAsTable("not_by_day")
    with pytest.raises(ValueError, match="not partitioned by load_date"):
        reload_days(spark, source, SECOND, LAST, dated_target("table:not_by_day"))
    assert spark.table("not_by_day").count() == 6


def test_upsert_retry_after_partial_overwrite_loses_no_rows(
    spark, source, target, monkeypatch
):
    original_overwrite = PartitionedTable._overwrite

    def overwrite_partially_then_fail(table, df):
        original_overwrite(table, df.where("sessionid = ''"))
        fail()

    report_df = report_rows(extract_turns(source.read(spark)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_overwrite", overwrite_partially_then_fail)
        upsert_sessions(report_df, target)
    merged_df = upsert_sessions(report_df, target).marked(target.read(spark))
    assert merged_df.count() == 8
    assert records(merged_df.where(col("load_date") == SECOND), "sessionid") == [
        (None,),
        ("",),
        ("a",),
    ]


def test_backfill_skips_days_in_ledger_and_retries_unrecorded_days(
    spark, source, tmp_path, monkeypatch
):
    target = dated_target(str(tmp_path / "target"))
    run_backfill = partial(
        backfill,
        spark,
        source,
        FIRST,
        LAST,
        target,
        str(tmp_path / "ledger"),
        days_per_step=2,
    )
    assert run_backfill(max_steps=1).count() == 2
    committed_files = list_partition_files(target, SECOND)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileTable, "append", fail)
        run_backfill()
    assert list_partition_files(target, LAST)
    assert records(run_backfill(), "load_date", "status", "sessions") == [
        (FIRST, "loaded", 1),
        (SECOND, "loaded", 2),
        (EMPTY, "empty", 0),
        (LAST, "loaded", 1),
    ]
    assert list_partition_files(
        target, SECOND
    ) == committed_files and not list_partition_files(target, EMPTY)
    assert run_backfill().count() == target.read(spark).count() == 4


def test_recovery_loads_only_missing_sessions_from_pending_files(spark, tmp_path):
    def make_csv_row(sessionid, response=""):
        values = {
            "timestamp": "2024-01-15 10:00:00",
            "sessionid": sessionid,
            "respuesta": response,
        }
        return ",".join(values.get(name, "") for name in TARGET_COLUMNS)

    files = [
        [make_csv_row("superseded")],
        [make_csv_row("succeeded")],
        [make_csv_row("new"), make_csv_row("known"), "cut,off"],
        [make_csv_row("new", "longer")],
    ]
    staged = [
        (10 * file_id + record_no, file_id, record_no, file_id, text)
        for file_id, texts in enumerate(files)
        for record_no, text in enumerate([",".join(TARGET_COLUMNS), *texts])
    ]
    schema = build_schema(
        record_id=BIGINT,
        file_id=BIGINT,
        record_no=BIGINT,
        call_id=BIGINT,
        csv_text=TEXT,
    )
    requests = [
        (call_id, at(f"1{call_id}:00:00"), status)
        for call_id, status in enumerate([500, 200, 500, None])
    ]
    calls_df = create_local_df(
        spark, requests, build_schema(call_id=BIGINT, called_at=INSTANT, status=BIGINT)
    )
    target = FileTable(str(tmp_path / "target"))
    quarantine = FileTable(str(tmp_path / "quarantine"))
    target.append(
        create_local_df(
            spark, [("2024-01-15", "known")], build_schema("timestamp", "sessionid")
        ).to(TARGET_SCHEMA)
    )

    recover = partial(
        load_stranded_files,
        create_local_df(spark, staged, schema),
        calls_df,
        target,
        quarantine,
    )
    assert records(recover(), "sessionid", "respuesta") == [("new", "longer")]
    assert records(quarantine.read(spark), "csv_text", "reason") == [
        ("cut,off", "wrong_field_count")
    ]
    assert recover().isEmpty()
    assert records(target.read(spark), "sessionid") == [("known",), ("new",)]


def test_compaction_quarantines_invalid_rows(spark, target, tmp_path):
    compacted = dated_target(str(tmp_path / "compacted"))
    quarantine = FileTable(str(tmp_path / "quarantine"))
    upkeep.compact_target(target.read(spark), compacted, quarantine)
    assert compacted.read(spark).count() == 3
    assert records(quarantine.read(spark), "timestamp", "reason") == [
        ("2024-01-15 x", "null_sessionid"),
        ("fragment", "bad_timestamp"),
    ]


def test_maintenance_operations_are_idempotent(spark, odd_dir):
    loaded_df = read_table(spark, odd_dir, "loaded_sessions")
    turns_df = read_turns(spark, odd_dir)
    deduplicated_df = upkeep.deduplicate_sessions(loaded_df)
    restored_df = upkeep.restore_times(loaded_df, turns_df)
    assert_tables_equal(upkeep.deduplicate_sessions(deduplicated_df), deduplicated_df)
    assert_tables_equal(upkeep.restore_times(restored_df, turns_df), restored_df)
    assert (
        upkeep.repair_slipped_columns(upkeep.repair_slipped_columns(loaded_df))
        .where("repaired")
        .isEmpty()
    )
