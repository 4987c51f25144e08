"""Query tests on small synthetic datasets, with expected results computed by hand rather than by SQL."""

import json
from datetime import date

import pytest

from tests.support.rows import at, create_logs_df, records, turn
from turnfold.catalog import discover_queries
from turnfold.plans.history import (
    HISTORY_SCHEMA,
    rebuild_history,
    parse_stored_exchanges,
)
from turnfold.schema import (
    BIGINT,
    FALLBACK_INTENT,
    TARGET_COLUMNS,
    TARGET_SCHEMA,
    TEXT,
    TRANSFER_INTENT,
    build_schema,
)
from turnfold.sources.small_tables import create_local_df
from turnfold.sources.tables import FileTable
from turnfold.sources.target import dated_target

DAY = date(2024, 1, 15)
NEXT_DAY = date(2024, 1, 16)
MIDNIGHT = "2024-01-16T00:00:00"


def create_target_df(spark, *rows):
    return create_local_df(
        spark, rows, build_schema("timestamp", "sessionid", "respuesta")
    ).to(TARGET_SCHEMA)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on log entries, duplicating the first entry to simulate redelivery."""

    def run_query(query_name, entries, *columns):
        create_logs_df(spark, [entries[0], *entries]).write.parquet(
            str(tmp_path / "bot_logs.parquet")
        )
        return records(discover_queries()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def test_turns_rank_by_length_in_code_points_then_latest_then_lowest_id(run):
    utterances = [
        (4, "10:00:00", "abc"),
        (3, "10:00:01", "😀😀"),
        (2, "10:00:01", "ab"),
        (1, "09:00:00", "ab"),
    ]
    turns = [
        turn(row_id, time, inputTranscript=text) for row_id, time, text in utterances
    ]
    assert run(
        "rank_turns",
        turns,
        "row_id",
        "seq",
        "transcript_length",
        "preference",
        "representative",
    ) == [
        (1, 1, 25, 4, False),
        (2, 3, 25, 2, False),
        (3, 4, 25, 3, False),
        (4, 2, 26, 1, True),
    ]


def test_contact_field_priority_overrides_timestamp_and_empty_phone_is_not_skipped(run):
    turns = [
        turn(
            1,
            "10:00:00",
            "a",
            email="early@example.com",
            telefono="",
            tel1="5550000001",
        ),
        turn(2, "11:00:00", "a", correo="late@example.com", curp=""),
        turn(3, "10:00:00", "whatsapp:whatsapp:+52", telefono="", tel1="5550000002"),
        turn(4, "10:00:00", "x-whatsapp:+52"),
    ]
    assert run("session_contacts", turns) == [
        (DAY, "a", "", "late@example.com", "correo", "", "telefono"),
        (DAY, "whatsapp:whatsapp:+52", None, None, None, "+52", "sessionid"),
        (DAY, "x-whatsapp:+52", None, None, None, None, None),
    ]


def test_transactional_flag_propagates_only_from_slots_within_same_day(run):
    turns = [
        turn(1, "10:00:00"),
        turn(2, "11:00:00", slot_type=""),
        turn(3, MIDNIGHT),
        turn(4, "10:00:00", "b"),
    ]
    turns.append(
        turn(5, "09:00:00", "b", transactional_or_non_transactional="transactional")
    )
    assert run(
        "propagate_transactional",
        turns,
        "row_id",
        "session_has_slot",
        "transacciondurantellamada",
    ) == [
        (1, True, "transactional"),
        (2, True, "transactional"),
        (3, False, None),
        (4, False, None),
        (5, False, "transactional"),
    ]


def test_load_audit_counts_duplicates_and_compares_session_ids_exactly(run):
    turns = [
        turn(n, "10:00:00", sessionid)
        for n, sessionid in enumerate([None, "", "a", "A", "a ", "a"])
    ]
    assert run("load_audit", [*turns, turn(9, MIDNIGHT, None)]) == [
        (DAY, 7, 1, 2, 4),
        (NEXT_DAY, 1, 0, 1, 0),
    ]


def test_filled_intents_set_fallback_flag_but_not_transfer_flag(run):
    intents = ["", FALLBACK_INTENT, TRANSFER_INTENT, None, " "]
    turns = [
        *[turn(n, "10:00:00", intent_name=intent) for n, intent in enumerate(intents)],
        turn(5, MIDNIGHT),
    ]
    columns = (
        "row_id",
        "intent_forward",
        "intent_filled",
        "has_intent",
        "transferenciaasesor",
        "fallbackmessage",
    )
    assert run("fill_turn_intents", turns, *columns) == [
        (0, None, FALLBACK_INTENT, 1, "", "Yes"),
        (1, FALLBACK_INTENT, FALLBACK_INTENT, 1, "", "Yes"),
        (2, TRANSFER_INTENT, TRANSFER_INTENT, 1, "Si", None),
        (3, TRANSFER_INTENT, TRANSFER_INTENT, 1, "", None),
        (4, " ", " ", 1, "", None),
        (5, None, None, 0, "", None),
    ]


def test_links_customers_transitively_and_ignores_placeholder_contacts(run):
    turns = [
        turn(1, "10:00:00", None, clavecliente="c", tel1="+52 (555) 000-0001"),
        turn(
            2,
            "10:00:00",
            clavecliente="b",
            telefono="5550000001",
            email=" ANA@example.com ",
        ),
        turn(
            3, "10:00:00", clavecliente="a", correo="ana@example.com", tels="555000009"
        ),
        turn(4, "10:00:00", clavecliente="d", tels="555000009"),
        *[
            turn(n, "10:00:00", clavecliente=f"p{n}", telefono="0000000000")
            for n in range(10, 21)
        ],
    ]
    singletons = [
        (customer, customer, 1) for customer in ["d", *[f"p{n}" for n in range(10, 21)]]
    ]
    assert run("link_customers", turns) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        *singletons,
    ]


def test_peak_concurrency_treats_session_boundaries_as_inclusive(run):
    session_hours = [
        ("a", "10"),
        ("a", "11"),
        ("b", "11"),
        ("b", "13"),
        ("c", "12"),
        ("whatsapp:1", "12"),
    ]
    turns = [
        turn(n, f"{hour}:00:00", sessionid)
        for n, (sessionid, hour) in enumerate(session_hours)
    ]
    assert run("peak_concurrency", turns) == [
        (DAY, "speech", 2, at("11:00:00")),
        (DAY, "whatsapp", 1, at("12:00:00")),
    ]


def test_reconciliation_marks_session_current_if_any_copy_matches(spark, run, tmp_path):
    stored_rows = [
        ("a", ", user_say: , bot_say: "),
        ("a", "older"),
        ("b", "older"),
        ("d", "gone"),
        (None, "no session"),
    ]
    target_df = create_target_df(
        spark,
        *[(f"{DAY} 10:00:00", *row) for row in stored_rows],
        ("fragment", "c", ""),
    )
    target_df.write.parquet(str(tmp_path / "loaded_sessions.parquet"))
    turns = [turn(n, "10:00:00", sessionid) for n, sessionid in enumerate("abc")]
    assert run("reconcile_target", turns, "sessionid", "turns", "copies", "status") == [
        ("a", 1, 2, "current"),
        ("b", 1, 1, "outdated"),
        ("c", 1, 0, "missing"),
        ("d", 0, 1, "orphan"),
    ]


def test_reverting_to_previous_phone_starts_new_validity_period(run):
    phone_a = "5550000001"
    phone_b = "5550000002"
    superseded_phone = "5550000009"
    phone_events = [
        ("08", phone_a),
        ("09", f"+52 {phone_a}"),
        ("10", superseded_phone),
        ("10", phone_b),
        ("11", "123"),
        ("12", phone_a),
    ]
    turns = [
        turn(n, f"{hour}:00:00", clavecliente="c", telefono=phone)
        for n, (hour, phone) in enumerate(phone_events)
    ]
    assert run("customer_phone_history", turns) == [
        ("c", 1, phone_a, at("08:00:00"), at("10:00:00")),
        ("c", 2, phone_b, at("10:00:00"), at("12:00:00")),
        ("c", 3, phone_a, at("12:00:00"), None),
    ]


def test_transfer_takes_precedence_over_last_turn_outcome(run):
    intents_by_session = {
        "a": ["saldo", TRANSFER_INTENT, FALLBACK_INTENT],
        "b": [FALLBACK_INTENT],
    }
    intents_by_session |= {"c": ["cita"], "d": [FALLBACK_INTENT, ""]}
    events = [
        (sessionid, intent)
        for sessionid, intents in intents_by_session.items()
        for intent in intents
    ]
    turns = [
        turn(n, "10:00:00", sessionid, intent_name=intent)
        for n, (sessionid, intent) in enumerate(events)
    ]
    turns.append(turn(9, "10:00:00", "c", slot_type="date"))
    assert run(
        "session_outcomes",
        turns,
        "sessionid",
        "turns",
        "fallbacks",
        "first_intent",
        "outcome",
    ) == [
        ("a", 3, 1, "saldo", "transferred"),
        ("b", 1, 1, None, "not_understood"),
        ("c", 2, 0, "cita", "abandoned"),
        ("d", 2, 1, None, "answered"),
    ]


def test_transcripts_split_on_delimiters_without_data_loss(spark):
    transcript = "nd, bot_say: a, user_say: , user_say:  hi\n, bot_say: b, bot_say: c"
    stored_rows = [("a", transcript), ("a", "x"), ("b", ""), ("c", None)]
    target_df = create_target_df(spark, *[(str(DAY), *row) for row in stored_rows])
    assert records(
        parse_stored_exchanges(target_df), "position", "user_text", "bot_text"
    ) == [
        (0, "nd", "a"),
        (1, "", None),
        (2, " hi\n", "b, bot_say: c"),
    ]


def test_rebuild_history_uses_highest_priority_source_per_session(spark, tmp_path):
    def make_csv_line(timestamp, sessionid, transcript):
        return ",".join([timestamp, sessionid, "", "", transcript, *[""] * 20])

    logs = {
        "current": create_logs_df(
            spark,
            [
                turn(9, "10:00:00", "a", inputTranscript="new"),
                turn(8, "10:00:00", None),
            ],
        ),
        "older": create_logs_df(
            spark,
            [turn(1, "10:00:00", "a", inputTranscript="old"), turn(9, "09:00:00", "a")],
        ),
    }
    lines = [
        ",".join(TARGET_COLUMNS),
        make_csv_line(str(DAY), "a", "s"),
        make_csv_line(str(DAY), "b", "s"),
    ]
    lines += [make_csv_line("", "c", ""), "cut"]
    staged_schema = build_schema(
        record_id=BIGINT, file_id=BIGINT, record_no=BIGINT, csv_text=TEXT
    )
    staged_df = create_local_df(
        spark, [(n, 0, n, line) for n, line in enumerate(lines)], staged_schema
    )
    target_df = create_target_df(
        spark,
        (str(DAY), "b", "longer"),
        (str(DAY), "", "t"),
        (str(DAY), "", "tt"),
        (str(DAY), None, ""),
    )
    history = dated_target("table:worked_history", HISTORY_SCHEMA)
    quarantine = FileTable(str(tmp_path))
    for _ in range(2):
        counts = rebuild_history(logs, staged_df, target_df, history, quarantine)

    assert records(
        history.read(spark),
        "sessionid",
        "timestamp",
        "respuesta",
        "origin",
        "candidates",
    ) == [
        ("", str(DAY), "tt", "target", 2),
        ("a", f"{DAY} 09:00:00.000000", ", user_say: new, bot_say: ", "logs", 2),
        ("b", str(DAY), "s", "staged", 2),
    ]
    assert counts.read == {"current": 2, "older": 2, "staged": 4, "target": 4}
    assert counts.rejected == {"current": 1, "older": 0, "staged": 2, "target": 1}
    assert counts.written == {"logs": 1, "staged": 1, "target": 1}
    assert (
        json.loads(quarantine.read(spark).where("source = 'current'").first().row)[
            "row_id"
        ]
        == 8
    )
