"""Generate a small dataset covering edge cases found in production logs. All values are synthetic.

A third of the turns share one session, and a third of the rows are duplicates of one entry. Timestamps tie and fall
on day and window boundaries, IDs can be negative and non-consecutive, and any field may be null or empty.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.rows import make_nested_entry
from turnfold.schema import (
    CONTACT_COLUMNS,
    EMAIL_FIELDS,
    LOG_SCHEMA,
    PHONE_FIELDS,
    TARGET_COLUMNS,
)

SKEWED_SESSION_ID = "us-east-1:widget"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Hola",
    " hola\t",
    "día",
    "di\u0301a",
    "🙏🙏",
    "\uff5e",
    'dijo "sí", y',
    "C:\\ruta\\",
    "\\N",
    "uno\ndos",
    "uno\r\ndos",
    "#nota",
    "mi tel es 5550000001",
]

_DAYS = [
    datetime(2024, *day, tzinfo=UTC)
    for day in ((1, 14), (1, 15), (1, 16), (1, 22), (1, 31), (2, 1))
]
_TIMES_OF_DAY = [
    timedelta(minutes=minute)
    for minute in (0, 5, 10, 15, 45, 60, 150, 720, 1410, 1430, 1435)
]
_JITTER_OFFSETS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 900_000, 2_100_000)
]
_ARRIVAL_DELAYS = [
    timedelta(seconds=delay)
    for delay in (0, 0, 1, 1, -3, 60, 61, 3600, 86_400, 86_401, 30 * 86_400)
]
_SESSION_IDS = [
    None,
    "",
    " ",
    "whatsapp:",
    "whatsapp:whatsapp:+52",
    "WhatsApp:+52",
    "us-east-1:whatsapp:+52",
]
_SESSION_IDS += ["😀", "\uff5e", SKEWED_SESSION_ID]
_INTENTS = [
    None,
    None,
    "",
    " ",
    "FallbackIntent",
    "FallbackIntent",
    "FallbackIntent",
    "asesorEnLinea",
    "agendarCita",
]
_INTENTS += ["saldo", "saldo > cita", "cita", "fallbackintent"]


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, num_entries: int = 900
) -> str:
    rng = random.Random(seed)
    flat_entries = [_make_flat_entry(rng, index) for index in range(num_entries)]
    logs = [_corrupt_entry(rng, make_nested_entry(**entry)) for entry in flat_entries]
    logs += rng.choices(logs, k=num_entries // 20) + [logs[3]] * (num_entries // 2)
    rng.shuffle(logs)
    target_types = dict.fromkeys(TARGET_COLUMNS, pa.string())
    tables = {
        "bot_logs": pa.Table.from_pylist(logs, to_arrow_schema(LOG_SCHEMA)),
        "legacy_logs": pa.Table.from_pylist(
            [_make_legacy_entry(rng, entry) for entry in flat_entries] * 2
        ),
        "log_lines": _make_log_lines(rng, logs),
        "loaded_sessions": pa.Table.from_pylist(
            [_make_target_row(rng, entry) for entry in flat_entries] * 2,
            pa.schema(target_types),
        ),
        "staged_records": _make_staged_records(rng),
        "load_calls": _make_load_calls(rng),
    }
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part, batch in enumerate(
            table.to_batches(max_chunksize=table.num_rows // 3 + 1)
        ):
            pq.write_table(
                pa.table(batch), output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def _random_timestamp(rng: random.Random, day: datetime | None = None) -> datetime:
    return (
        (day or rng.choice(_DAYS))
        + rng.choice(_TIMES_OF_DAY)
        + rng.choice(_JITTER_OFFSETS)
    )


def _make_flat_entry(rng: random.Random, index: int) -> dict:
    def sample_sparse_value(*values: str) -> str | None:
        return rng.choice(values) if rng.random() < 0.12 else None

    in_skewed_session = index % 3 == 0
    timestamp = _random_timestamp(rng, _DAYS[1] if in_skewed_session else None)
    person_id = rng.randrange(150)
    phones = (
        "",
        "no tengo",
        "0000000000",
        f"+52 555-000-{person_id:04}",
        f"555000{person_id:04}",
        "1" * 14,
    )
    emails = (
        "",
        "sin arroba",
        "a@b@c",
        f" Ana{person_id}@Example.com",
        f"ana{person_id}@example.com",
    )
    return {
        "row_id": (index - 100) * rng.choice([1, 1, 2**52 + 1]),
        "timestamp": timestamp,
        "received_at": timestamp + rng.choice(_ARRIVAL_DELAYS),
        "sessionid": (
            SKEWED_SESSION_ID
            if in_skewed_session
            else rng.choice([*_SESSION_IDS, f"call-{person_id}", f"call-{person_id}"])
        ),
        "configuration_name": rng.choice(
            [None, "", "bot-a", "bot-a", "bot-a", "Bot-A"]
        ),
        "revision_name": rng.choice([None, "", "r1", "r2"]),
        "slot_type": rng.choice([None, None, None, None, "", "sucursal", "fecha"]),
        "intent_name": rng.choice(_INTENTS),
        "knowledge_domain": sample_sparse_value("", "citas", "pagos"),
        "transactional_or_non_transactional": rng.choice(
            [None, "", "transactional", "non_transactional"]
        ),
        "conversation_log": rng.choice(EDGE_CASE_TEXTS),
        "inputTranscript": rng.choice(EDGE_CASE_TEXTS),
        "final_response": rng.choice(EDGE_CASE_TEXTS),
        "clavecliente": rng.choice([None, "", "C0", "C0", f"C{rng.randrange(80)}"]),
        "curp": sample_sparse_value(
            "",
            "ABCD000101HZZXBN00",
            "abcd000101hzzxbn00",
            "ABCD000101HZZXBN00\n",
            "Hola",
        ),
        "sucursal": rng.choice([None, "", "S1", "S2"]),
        "estado": sample_sparse_value("", "Norte", "Sur"),
        "foliocita": sample_sparse_value("", "F0", f"F{person_id}"),
        **{field: sample_sparse_value(*phones) for field in PHONE_FIELDS},
        **{field: sample_sparse_value(*emails) for field in EMAIL_FIELDS},
    }


def _corrupt_entry(rng: random.Random, entry: dict) -> dict:
    for parent in (entry["jsonPayload"], entry["resource"], entry):
        for name, value in parent.items():
            if isinstance(value, dict) and rng.random() < 0.02:
                parent[name] = None
    return entry


def _make_timestamp_string(rng: random.Random, timestamp: datetime) -> str | None:
    if rng.random() < 0.1:
        invalid_values = [
            "",
            "2024-01-15",
            "1705312800",
            "2024-02-30T10:00:00Z",
            "2024-01-15T24:00:00",
        ]
        invalid_values += [" 2024-01-15 10:00:00", "2024-01-15T10:00:60"]
        invalid_values += [
            f"2024-01-15T10:00:00{suffix}" for suffix in ("+18:01", ".", "\n")
        ]
        return rng.choice([None, *invalid_values])
    fraction = rng.choice(["", ".5", ".999999", ".123456789"])
    separator = rng.choice("T ")
    tz_offset = rng.choice(["", "Z", "-06:00", "+18:00"])
    return f"{timestamp:%Y-%m-%d}{separator}{timestamp:%H:%M:%S}{fraction}{tz_offset}"


def _make_legacy_entry(rng: random.Random, entry: dict) -> dict:
    legacy_fields = (
        "sessionid",
        "conversation_log",
        "inputTranscript",
        "slot_type",
        "curp",
        *EMAIL_FIELDS[1:],
    )
    attributes = {
        name.lower(): entry[name]
        for name in (*legacy_fields, "numeroCelular", "phoneNumber", "telefono1_WA")
    }
    intent = {
        name: entry[name]
        for name in ("intent_name", "transactional_or_non_transactional")
    }
    labels = {
        "configuration_name": entry["configuration_name"],
        "project_id": "p",
        "location": "l",
    }
    return {
        "row_id": entry["row_id"],
        "timestamp": _make_timestamp_string(rng, entry["timestamp"]),
        "resource": {"type": "old", "labels": labels},
        "jsonPayload": {
            "intent_information": {
                **intent,
                "origin_channel": "web",
                "confidence": rng.choice([None, 0.25]),
            },
            "session_attributes": {
                **attributes,
                "inputmode": "Text",
                "telefonos": rng.choice([None, [], ["1", None]]),
            },
        },
    }


def _make_log_lines(rng: random.Random, logs: list[dict]) -> pa.Table:
    def randomize_key_case(value: object, row_rng: random.Random) -> object:
        if not isinstance(value, dict):
            return value
        return {
            key.upper() if row_rng.random() < 0.03 else key: randomize_key_case(
                value[key], row_rng
            )
            for key in value
        }

    def make_json_line(entry: dict) -> str:
        row_rng = random.Random(entry["row_id"])
        document = json.loads(
            json.dumps({name: entry[name] for name in ("resource", "jsonPayload")})
        )
        if payload := document["jsonPayload"]:
            payload["jsonPayload.trace"] = row_rng.choice(
                [{}, {"hops": ["é", 1]}, {"deep": {"ms": 12, "hit": True}}]
            )
            if payload["session_attributes"] and row_rng.random() < 0.2:
                payload["session_attributes"] |= {
                    "phoneNumber": 525550000001,
                    "telefonos": ["1", "2"],
                }
        if row_rng.random() < 0.03:
            document["jsonPayload"] = "sin datos"
        document["timestamp"] = _make_timestamp_string(row_rng, entry["timestamp"])
        text = json.dumps(
            randomize_key_case(document, row_rng), ensure_ascii=row_rng.random() < 0.5
        )
        return (
            row_rng.choice([text[:-9], "", "null", "[1]", f"{text} x", text * 2])
            if row_rng.random() < 0.05
            else text
        )

    file_names = [f"2024/{rng.choice('aabcdef')}.json" for _ in logs]
    return pa.table(
        {
            "line_id": range(-5, len(logs) - 5),
            "file_name": file_names,
            "json_text": list(map(make_json_line, logs)),
        }
    )


def _make_target_row(rng: random.Random, entry: dict) -> dict:
    start_time = entry["timestamp"]
    response_parts = (
        entry[name] or ""
        for name in ("conversation_log", "inputTranscript", "final_response")
    )
    return {
        "timestamp": rng.choice(
            [
                None,
                "",
                "2024-02-30 x",
                "2024-1-15 x",
                *[f"{start_time:%Y-%m-%d %H:%M:%S}"] * 20,
            ]
        ),
        "sessionid": rng.choice([entry["sessionid"]] * 9 + ["gone"]),
        "lineanegocio": entry["configuration_name"],
        "motivoinicial": entry["intent_name"],
        "nombretransaccion": entry["intent_name"],
        "respuesta": rng.choice(
            [None, "", "{}, user_say: {}, bot_say: {}".format(*response_parts)]
        ),
        "transferenciaasesor": rng.choice([None, "", "Si", "false"]),
        "fallbackmessage": rng.choice([None, "", "Yes"]),
        "canal": rng.choice([None, "", "text", "speech"]),
        "duracion": rng.choice([None, "", "00:00:01"]),
        "prestamoend": rng.choice([None, "0"]),
        "flujoterminado": rng.choice([None, ""]),
        "year": rng.choice([None, "", "2024"]),
        "month": rng.choice([None, "1", "01", "5550000001"]),
    }


def _make_staged_records(rng: random.Random) -> pa.Table:
    def format_csv_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    valid_header = [*TARGET_COLUMNS, *CONTACT_COLUMNS]
    headers = [
        valid_header,
        valid_header[::-1],
        valid_header[:25],
        valid_header[1:],
        [*valid_header, "canal"],
        [name.upper() for name in valid_header],
        None,
    ]
    rows = []
    for file_id, header in enumerate(headers):
        csv_records = [format_csv_record(header) if header else None]
        for _ in range(120 if file_id == 0 else 12):
            text = format_csv_record(
                [rng.choice(EDGE_CASE_TEXTS) or "" for _ in header or valid_header]
            )
            csv_records.append(
                rng.choice(
                    [text] * 8
                    + [text[: len(text) // 2], f"{text},", f'x"{text}', f'"a"b{text}']
                )
            )
        rows += [
            {
                "file_id": file_id,
                "record_no": record_no,
                "call_id": rng.randrange(45),
                "csv_text": text,
            }
            for record_no, text in enumerate(csv_records)
            if text is not None
        ]
    types = {
        "file_id": pa.int64(),
        "record_no": pa.int32(),
        "call_id": pa.int64(),
        "csv_text": pa.string(),
    }
    return pa.Table.from_pylist(rows, pa.schema(types)).add_column(
        0, "record_id", pa.array(range(len(rows)))
    )


def _make_load_calls(rng: random.Random) -> pa.Table:
    timestamps = [
        _random_timestamp(rng, rng.choice([*_DAYS[1:], _DAYS[0] - timedelta(days=9)]))
        for _ in range(40)
    ]
    statuses = pa.array(
        [rng.choice([200, 200, 500, None]) for _ in timestamps], pa.int32()
    )
    return pa.table(
        {"call_id": range(len(timestamps)), "called_at": timestamps, "status": statuses}
    )
