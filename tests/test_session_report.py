"""Tests for the session report against hand-computed results. All turns and contact details are synthetic."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_json

from tests.support.compare import assert_tables_equal
from tests.support.rows import create_logs_df, records, turn
from tests.support.session import executed_plans, get_physical_plan, count_field_scans
from turnfold.plans.loads import build_report_between
from turnfold.schema import REPORT_SCHEMA
from turnfold.sessions.report import report_rows, build_session_report
from turnfold.sessions.summaries import compute_session_times
from turnfold.sessions.turns import rank_turns
from turnfold.sources.data_folder import read_table, read_turns
from turnfold.sources.tables import FileTable

CHAT_SESSION_ID = "whatsapp:+520001"


def get_single_report_row(spark, *turns):
    (row,) = build_session_report(create_logs_df(spark, list(turns))).collect()
    return row


def create_logs_with_attributes(
    spark,
    attributes="named_struct('sessionid', 's')",
    timestamp="TIMESTAMP '2024-01-15 10:00:00Z'",
):
    payload = f"named_struct('session_attributes', {attributes}, 'unknown', 1)"
    resource = "named_struct('type', 'bot')"
    return spark.sql(
        f"SELECT {timestamp} AS timestamp, {resource} AS resource, {payload} AS jsonPayload"
    )


def test_report_row_has_expected_values_in_all_columns(spark):
    row = get_single_report_row(
        spark,
        turn(
            1,
            "10:00:00.9",
            CHAT_SESSION_ID,
            knowledge_domain="loans",
            inputTranscript="hola",
            email="early@example.com",
        ),
        turn(
            2,
            "10:00:30",
            CHAT_SESSION_ID,
            intent_name="asesorEnLinea",
            slot_type="",
            curp="CURP1",
            correo="late@example.com",
        ),
        turn(3, "10:00:40", CHAT_SESSION_ID, telefono="", tel1="555"),
        turn(
            4,
            "10:01:02.1",
            CHAT_SESSION_ID,
            configuration_name="bot-a",
            intent_name="",
            conversation_log="history",
        ),
    )
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "timestamp": datetime(2024, 1, 15, 10, 0, 0, 900_000),
        "sessionid": CHAT_SESSION_ID,
        "lineanegocio": "bot-a",
        "motivoinicial": "asesorEnLinea",
        "respuesta": "history, user_say: , bot_say: ",
        "transacciondurantellamada": "transactional",
        "nombretransaccion": "",
        "concluyeenvoice": "No",
        "transferenciaasesor": "",
        "canal": "whatsapp",
        "intentprevio": "loans",
        "duracion": "00:01:01",
        "tiempo_por_sesion": "00:01:01",
        "horafinal": "10:01:02",
        "__index_level_0__": "0",
        "curp": "CURP1",
        "correo": "late@example.com",
        "telefono": "+520001",
        "year": 2024,
        "month": 1,
    }


def test_leading_nulls_are_backfilled_with_first_topic_and_labels_are_not_propagated(
    spark,
):
    row = get_single_report_row(
        spark,
        turn(
            1,
            "11:00:00",
            conversation_log="longest",
            transactional_or_non_transactional="non_transactional",
        ),
        turn(
            2,
            "11:00:05",
            intent_name="FallbackIntent",
            transactional_or_non_transactional="transactional",
        ),
        turn(
            3,
            "11:00:09",
            intent_name="saldo",
            knowledge_domain="cards",
            telefono="",
            tel1="777",
        ),
    )
    assert (row.motivoinicial, row.fallbackmessage, row.intentprevio) == (
        "FallbackIntent",
        "Yes",
        "cards",
    )
    assert (row.nombretransaccion, row.transacciondurantellamada, row.telefono) == (
        None,
        "non_transactional",
        "",
    )


def test_length_ties_are_broken_by_latest_turn_then_lowest_id(spark):
    row = get_single_report_row(
        spark,
        turn(7, "12:00:00", intent_name="saldo", inputTranscript="ñ🙏"),
        turn(9, "13:00:00", intent_name="otro", inputTranscript="cc", tel1="999"),
        turn(
            8, "13:00:00", intent_name="asesorEnLinea", inputTranscript="bb", tel1="888"
        ),
    )
    assert (row.nombretransaccion, row.transferenciaasesor, row.telefono) == (
        "asesorEnLinea",
        "Si",
        "888",
    )


def test_sessions_split_at_utc_midnight_and_sort_newest_first(spark):
    turns = [
        turn(1, "14:00:00", "us-east-1:whatsapp:+520002"),
        turn(2, "14:00:00", "us-east-1:b"),
        turn(3, "15:00:00", None),
        turn(4, "16:00:00", ""),
        turn(5, "2024-01-31T23:59:59", "call"),
        turn(6, "2024-02-01T00:00:01", "call"),
    ]
    report = build_session_report(create_logs_df(spark, turns)).collect()
    assert [(row.sessionid, row.canal, row.month, row.telefono) for row in report] == [
        ("call", "speech", 2, None),
        ("call", "speech", 1, None),
        ("", "speech", 1, None),
        ("us-east-1:b", "text", 1, None),
        ("us-east-1:whatsapp:+520002", "whatsapp", 1, None),
    ]


def test_skewed_session_forward_fills_topic_to_representative_turn(spark, tiny_slices):
    turns = [
        turn(row_id, "10:00:00", intent_name=f"intent-{row_id}")
        for row_id in range(0, 400, 2)
    ]
    row = get_single_report_row(
        spark, *turns, turn(201, "10:00:00", conversation_log="longest")
    )
    assert row.motivoinicial == "intent-200"


@pytest.mark.parametrize("field", ["timestamp", "resource", "jsonPayload"])
def test_error_names_missing_required_column(spark, field):
    with pytest.raises(ValueError, match=f"required field {field}$"):
        build_session_report(create_logs_with_attributes(spark).drop(field))


def test_error_names_missing_session_id_field(spark):
    with pytest.raises(ValueError, match="sessionid"):
        build_session_report(
            create_logs_with_attributes(spark, "named_struct('curp', 'x')")
        )


@pytest.mark.parametrize(
    ("attributes", "phone"),
    [
        ("named_struct('SessionId', 's', 'phonenumber', 5550001)", "5550001"),
        (
            "named_struct('sessionid', 's', 'telefonos', array('1', '2'), 'slot_type', 'fecha')",
            '["1","2"]',
        ),
        ("map('sessionId', 's', 'TEL1', '555')", "555"),
    ],
)
def test_report_schema_is_stable_under_input_schema_drift(spark, attributes, phone):
    report_df = build_session_report(create_logs_with_attributes(spark, attributes))
    assert report_df.schema.simpleString() == REPORT_SCHEMA.simpleString()
    assert records(report_df, "respuesta", "transacciondurantellamada", "telefono") == [
        (", user_say: , bot_say: ", None, phone)
    ]


@pytest.mark.parametrize(
    "timestamp", ["TIMESTAMP_NTZ '2024-03-10 02:30:00'", "'2024-03-09T20:30:00-06:00'"]
)
def test_ntz_and_string_timestamps_are_normalized_to_utc(spark, timestamp):
    report_df = build_report_between(
        create_logs_with_attributes(spark, timestamp=timestamp),
        date(2024, 3, 10),
        date(2024, 3, 10),
    )
    assert records(report_df, "timestamp", "horafinal") == [
        (datetime(2024, 3, 10, 2, 30), "02:30:00")
    ]


def test_entries_with_invalid_timestamps_are_quarantined(spark, tmp_path):
    quarantine = FileTable(str(tmp_path / "quarantine"))
    logs_df = create_logs_with_attributes(
        spark, timestamp="explode(array('ayer', NULL, '2024-01-15 10:00:00'))"
    )
    assert build_session_report(logs_df, quarantine).count() == 1
    rejected = records(quarantine.read(spark), "timestamp", "reason")
    assert rejected == [(None, "bad_timestamp"), ("ayer", "bad_timestamp")]


def test_report_is_invariant_to_row_order_partitioning_and_duplicates(spark, odd_dir):
    logs_df = read_table(spark, odd_dir, "bot_logs")
    shuffled_df = (
        logs_df.union(logs_df).repartition(7).sortWithinPartitions(F.hash("row_id"))
    )
    assert_tables_equal(
        build_session_report(shuffled_df), build_session_report(logs_df)
    )


def test_report_plan_has_one_scan_and_one_shuffle(spark, sample_dir):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(report_rows(read_turns(spark, sample_dir))),
        re.MULTILINE,
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not [
        operator for operator in operators if re.search("Python|Join|Window", operator)
    ]


def test_transcripts_are_scanned_once_despite_session_skew(spark, odd_dir, tiny_slices):
    for job in (report_rows, rank_turns):
        with executed_plans(spark) as plans:
            job(read_turns(spark, odd_dir)).toArrow()
        assert count_field_scans(plans, "sessionid") > 1
        assert count_field_scans(plans, "conversation_log") == 1


def test_json_string_columns_produce_same_report_as_structs(spark, odd_dir):
    logs_df = read_table(spark, odd_dir, "bot_logs")
    json_logs_df = logs_df.withColumns(
        {name: to_json(name) for name in ("resource", "jsonPayload")}
    )
    assert_tables_equal(
        build_session_report(json_logs_df), build_session_report(logs_df)
    )


def test_strip_prefix_removes_payload_prefix_from_keys(spark):
    payload = "named_struct('jsonPayload.session_attributes', named_struct('sessionid', 's'), 'slot_type', 'date')"
    logs_df = create_logs_df(spark, [turn(1, "10:00:00")])
    for payload_expr in (payload, f"to_json({payload})"):
        (session,) = build_session_report(
            logs_df.withColumn("jsonPayload", expr(payload_expr)), strip_prefix=True
        ).collect()
        assert (session.sessionid, session.transacciondurantellamada) == (
            "s",
            "transactional",
        )


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    day = date(2024, 1, 15)
    plan = get_physical_plan(
        build_report_between(read_table(spark, sample_dir, "bot_logs"), day, day)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp.*LessThan\(timestamp", plan
    )


def test_unused_nested_fields_are_pruned_from_scan(spark, sample_dir):
    read_schema = re.search(
        r"ReadSchema: (.*)",
        get_physical_plan(compute_session_times(read_turns(spark, sample_dir))),
    )[1]
    assert re.findall(r"(\w+):(?!struct)", read_schema) == [
        "row_id",
        "timestamp",
        "sessionid",
    ]
