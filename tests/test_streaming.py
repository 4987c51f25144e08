"""Tests for streaming jobs under out-of-order data, redelivery and failures. Inline turns are synthetic."""

import json
import os
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_tables_equal, run_sql_definition
from tests.support.rows import at, create_logs_df, records, turn
from turnfold.schema import CONTACT_FIELDS, FALLBACK_INTENT, TRANSFER_INTENT
from turnfold.sessions.report import report_rows, to_target_format
from turnfold.sources.data_folder import read_table
from turnfold.sources.logs import extract_turns
from turnfold.sources.target import dated_target
from turnfold.streaming import loads, profiles, warehouse
from turnfold.streaming.feed import Feed
from turnfold.streaming.live_tables import (
    FallbackAlerts,
    HourlyTraffic,
    SessionState,
    TransferContext,
)

JOBS = {
    "incremental_load": (
        warehouse.incremental_load,
        lambda spark, path: dated_target(path).read(spark),
    ),
    "stream_unique_entries": (
        loads.keep_unique_entries,
        lambda spark, path: loads.unique_entries_table(path).read(spark),
    ),
    "stream_ingest_log_files": (loads.ingest_log_files, loads.file_manifest),
    "stream_customer_profiles": (profiles.maintain_profiles, profiles.read_profiles),
    "stream_session_state": (SessionState().maintain, SessionState().read),
    "stream_hourly_traffic": (HourlyTraffic().maintain, HourlyTraffic().read),
    "stream_fallback_alerts": (FallbackAlerts().maintain, FallbackAlerts().read),
    "stream_transfer_context": (TransferContext().maintain, TransferContext().read),
}


class FailingFeed(Feed):
    """A feed that fails after writing a micro-batch but before committing it to the checkpoint."""

    def run(self, stream, process_batch, mode="append"):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("the job was lost")

        super().run(stream, process_batch_and_fail, mode)


@pytest.fixture
def feed(tmp_path):
    return Feed(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def append_to_feed(df, feed):
    df.write.save(feed.source, feed.format, "append")


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_reordering_redelivery_failure_and_compaction(
    spark, odd_dir, feed, output, name
):
    job, read_output = JOBS[name]
    source_df = read_table(
        spark, odd_dir, "log_lines" if job is loads.ingest_log_files else "bot_logs"
    )
    bucket_expr = f"pmod(hash({source_df.columns[0]}), 10)"
    append_to_feed(source_df.where(f"{bucket_expr} < 7"), feed)
    with pytest.raises(StreamingQueryException, match="the job was lost"):
        job(spark, FailingFeed(feed.source, feed.checkpoint), output)
    append_to_feed(source_df.where(f"{bucket_expr} > 5"), feed)
    job(spark, replace(feed, compact_every=2), output)
    assert_tables_equal(read_output(spark, output), run_sql_definition(name, odd_dir))

    paths_before_rerun = sorted(Path(output).rglob("*"))
    job(spark, feed, output)
    assert sorted(Path(output).rglob("*")) == paths_before_rerun
    if job is loads.ingest_log_files:
        entries = loads.ingested_logs_table(output).read(spark)
        rejected = loads.quarantine_table(output).read(spark)
        assert sorted(
            records(entries, "row_id") + records(rejected.dropna(), "line_id")
        ) == records(source_df, "line_id")


def test_late_entry_rewrites_only_its_date_partition(spark, feed, output):
    feed = replace(feed, format="json")
    append_to_feed(
        create_logs_df(
            spark, [turn(1, "2023-01-15T10:00:00"), turn(2, "2024-01-15T10:00:00")]
        ),
        feed,
    )
    warehouse.incremental_load(spark, feed, output)
    other_partition_files = sorted(Path(output, "load_date=2024-01-15").iterdir())
    append_to_feed(
        create_logs_df(spark, [turn(3, "2023-01-15T09:00:00", intent_name="saldo")]),
        feed,
    )
    warehouse.incremental_load(spark, feed, output)
    assert records(dated_target(output).read(spark), "timestamp", "motivoinicial") == [
        ("2023-01-15 09:00:00.000000", "saldo"),
        ("2024-01-15 10:00:00.000000", None),
    ]
    assert (
        sorted(Path(output, "load_date=2024-01-15").iterdir()) == other_partition_files
    )


def test_reads_late_file_with_old_mtime_and_fails_on_missing_row_id(
    spark, feed, output
):
    append_to_feed(create_logs_df(spark, [turn(1, "10:00:00")]), feed)
    loads.keep_unique_entries(spark, feed, output)
    restored_dir = Path(feed.source, "restored")
    create_logs_df(spark, [turn(2, "10:00:00")]).write.parquet(str(restored_dir))
    for file in restored_dir.iterdir():
        os.utime(file, (10**9, 10**9))
    loads.keep_unique_entries(spark, feed, output)
    assert records(loads.unique_entries_table(output).read(spark), "row_id") == [
        (1,),
        (2,),
    ]

    append_to_feed(create_logs_df(spark, [turn(3, "10:00:00")]).drop("row_id"), feed)
    with pytest.raises(StreamingQueryException, match="without a row_id"):
        loads.keep_unique_entries(spark, feed, output)


def test_load_state_stores_one_transcript_per_session_and_no_contact_fields(
    spark, feed
):
    turns = [
        turn(n, f"10:00:0{n}", conversation_log="x" * n, telefono="5550000001")
        for n in range(5)
    ]
    append_to_feed(create_logs_df(spark, [*turns, turn(5, "11:00:00", "other")]), feed)
    with pytest.raises(StreamingQueryException, match="the job was lost"):
        warehouse.incremental_load(
            spark, FailingFeed(feed.source, feed.checkpoint), "table:streamed_sessions"
        )
    stored_turns = spark.read.parquet(f"{feed.checkpoint}/turns").toArrow()
    warehouse.incremental_load(spark, feed, "table:streamed_sessions")
    assert (
        spark.read.parquet(f"{feed.checkpoint}/turns").count() == stored_turns.num_rows
    )
    assert (
        len(stored_turns["transcript"].drop_null())
        == spark.table("streamed_sessions").count()
        == 2
    )
    assert not set(CONTACT_FIELDS) & set(stored_turns.column_names)


@pytest.mark.parametrize("job", [warehouse.incremental_load, warehouse.load_files])
def test_loads_logs_with_json_string_payload_and_no_ids(spark, feed, output, job):
    logs = create_logs_df(
        spark, [turn(1, "10:00:00", intent_name="saldo"), *[turn(2, "10:00:05")] * 2]
    )
    append_to_feed(
        logs.selectExpr("timestamp", "resource", "to_json(jsonPayload) AS jsonPayload"),
        feed,
    )
    job(spark, feed, output)
    (session,) = spark.read.parquet(output).collect()
    assert (session.motivoinicial, session.asDict().get("turns", 2)) == ("saldo", 2)


def test_streaming_legacy_logs_matches_batch_report(spark, odd_dir, feed, output):
    logs = read_table(spark, odd_dir, "legacy_logs")
    append_to_feed(logs, feed)
    warehouse.incremental_load(spark, feed, output)
    assert_tables_equal(
        dated_target(output).read(spark),
        to_target_format(report_rows(extract_turns(logs))),
    )


def line(insert_id, second, payload):
    return json.dumps(
        {
            "insertId": insert_id,
            "timestamp": f"2024-01-15T10:00:0{second}Z",
            "jsonPayload": payload,
        }
    )


def write_feed_file(feed, filename, *lines):
    Path(feed.source).mkdir(exist_ok=True)
    Path(feed.source, filename).write_text("".join(f"{text}\n" for text in lines))


def test_raw_files_are_ingested_exactly_once_across_restart(spark, feed, output):
    feed = replace(feed, format="text")
    write_feed_file(feed, "10.json", line("a", 0, {}), line("a", 0, {}), "{broken")
    with pytest.raises(StreamingQueryException, match="the job was lost"):
        loads.ingest_log_files(
            spark, FailingFeed(feed.source, feed.checkpoint, "text"), output
        )
    write_feed_file(feed, "11.json", line("b", 1, {}), "{}")
    loads.ingest_log_files(spark, feed, output)
    assert records(
        loads.file_manifest(spark, output), "lines", "malformed", "accepted"
    ) == [(2, 0, 1), (3, 1, 2)]
    assert loads.ingested_logs_table(output).read(spark).count() == 3
    assert records(loads.quarantine_table(output).read(spark), "json_text") == [
        ("{broken",),
        ("{}",),
    ]


def test_loads_raw_files_into_warehouse_and_reports_row_counts(spark, feed):
    def make_payload(utterance):
        return {"session_attributes": {"sessionid": "s", "inputtranscript": utterance}}

    feed = replace(feed, format="text", compact_every=2)
    first_batch = [line("b", 0, make_payload("bbb")), "{broken"]
    write_feed_file(feed, "10.json", *first_batch)
    warehouse.load_files(spark, feed, "table:unattended")
    write_feed_file(feed, "10-again.json", *first_batch)
    prefixed = {
        "jsonPayload.session_attributes.sessionid": "s",
        "jsonPayload": {"slot_type": "date"},
    }
    write_feed_file(
        feed,
        "11.json",
        line("a", 0, json.dumps(make_payload("aaa"))),
        line("c", 0, make_payload("ccc")),
        line(None, 1, prefixed),
    )
    warehouse.load_files(spark, feed, "table:unattended")

    sessions = warehouse.warehouse_table("table:unattended").read(spark)
    assert records(sessions, "respuesta", "transacciondurantellamada", "turns") == [
        (", user_say: aaa, bot_say: ", "transactional", 4)
    ]
    assert records(warehouse.delivery_report_table(feed).read(spark)) == [
        (0, 2, 1, 1),
        (1, 5, 1, 1),
    ]
    assert (
        records(warehouse.rejects_table(feed).read(spark), "json_text", "reason")
        == [("{broken", "malformed")] * 2
    )


def test_tolerates_clock_rollback_and_compacts_old_partitions(
    spark, feed, output, monkeypatch
):
    sessions = SessionState()
    feed = replace(feed, compact_every=3)
    for row_id, day in enumerate(["2023-05-01", "2023-05-01", "2024-01-15"]):
        monkeypatch.setattr(
            time, "time_ns", lambda now=time.time_ns() - 60 * 10**9: now
        )
        append_to_feed(create_logs_df(spark, [turn(row_id, f"{day}T10:00:00")]), feed)
        sessions.maintain(spark, feed, output)
    assert records(sessions.read(spark, output), "turns") == records(
        spark.read.parquet(f"{output}/rows"), "turns"
    )
    assert records(sessions.read(spark, output), "turns") == [(1,), (2,)]
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        sessions.maintain(
            spark, replace(feed, checkpoint=f"{feed.checkpoint}-new"), output
        )


def test_later_entries_retract_alert(spark, feed, output):
    alerts = FallbackAlerts()
    bot_fields = {"configuration_name": "bot"}
    append_to_feed(
        create_logs_df(
            spark,
            [
                turn(n, "23:50:00", intent_name=FALLBACK_INTENT, **bot_fields)
                for n in range(3)
            ],
        ),
        feed,
    )
    alerts.maintain(spark, feed, output)
    assert alerts.read(spark, output).count() == 4
    non_fallback_turns = [
        turn(row_id, "2024-01-16T00:14:59", **bot_fields) for row_id in range(3, 10)
    ]
    append_to_feed(
        create_logs_df(
            spark, [*non_fallback_turns, turn(10, "2024-01-16T00:15:00", **bot_fields)]
        ),
        feed,
    )
    alerts.maintain(spark, feed, output)
    assert records(alerts.read(spark, output)) == [
        ("bot", at("23:00:00"), 3, 3),
        ("bot", at("23:15:00"), 10, 3),
    ]


def test_late_fallback_updates_next_day_transfer_context(spark, feed, output):
    context = TransferContext()
    append_to_feed(
        create_logs_df(
            spark, [turn(1, "2024-01-16T00:05:00", intent_name=TRANSFER_INTENT)]
        ),
        feed,
    )
    context.maintain(spark, feed, output)
    assert records(context.read(spark, output), "fallbacks", "last_utterance") == [
        (0, None)
    ]
    late_fallbacks = [
        turn(2, "23:55:00", intent_name=FALLBACK_INTENT, inputTranscript="mmm"),
        turn(
            3,
            "23:54:59.999999",
            intent_name=FALLBACK_INTENT,
            inputTranscript="too early",
        ),
    ]
    append_to_feed(create_logs_df(spark, late_fallbacks), feed)
    context.maintain(spark, feed, output)
    assert records(context.read(spark, output), "fallbacks", "last_utterance") == [
        (1, "mmm")
    ]
