"""Schemas and constants for the bot logs, the session report and the target table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The intents that mean "the bot did not understand" and "hand over to a human agent".
FALLBACK_INTENT = "FallbackIntent"
TRANSFER_INTENT = "asesorEnLinea"

# The session attributes in which the bots store contact details, most trusted first.
EMAIL_FIELDS = ("correo", "correoElectronico", "correo_WA", "email")
PHONE_FIELDS = (
    "telefono",
    "numeroCelular",
    "phoneNumber",
    "tel1",
    "telefono1_WA",
    "telefonos",
    "tels",
)
CONTACT_FIELDS = ("curp", *EMAIL_FIELDS, *PHONE_FIELDS)

SESSION_KEYS = ("load_date", "sessionid")
TURN_ORDER = ("timestamp", "row_id")

TEXT = StringType()
BOOLEAN = BooleanType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE, INSTANT = DateType(), TimestampType()


def build_schema(*fields: str | StructField, **typed_fields: DataType) -> StructType:
    """Build a schema from ``fields`` (StructFields or names of string columns), followed by ``typed_fields``."""
    struct_fields = [
        StructField(field, TEXT) if isinstance(field, str) else field
        for field in fields
    ]
    return StructType(
        struct_fields
        + [StructField(name, data_type) for name, data_type in typed_fields.items()]
    )


LOG_RECORD_SCHEMA = build_schema(
    resource=build_schema(
        "type",
        labels=build_schema(
            "configuration_name",
            "project_id",
            "location",
            "service_name",
            "revision_name",
        ),
    ),
    jsonPayload=build_schema(
        "slot_type",
        intent_information=build_schema(
            "intent_name",
            "knowledge_domain",
            "origin_channel",
            "transactional_or_non_transactional",
        ),
        gemini_final_response=build_schema("final_response"),
        session_attributes=build_schema(
            "sessionid",
            "botname",
            "inputmode",
            "conversation_log",
            "inputtranscript",
            "clavecliente",
            "sucursal",
            "estado",
            "foliocita",
            *CONTACT_FIELDS,
        ),
    ),
)

# Some producers prefix the payload's keys with the payload field name.
PAYLOAD = "jsonPayload"
PAYLOAD_PREFIX = f"{PAYLOAD}."

LOG_SCHEMA = build_schema(
    *build_schema(row_id=BIGINT, timestamp=INSTANT, received_at=INSTANT),
    *LOG_RECORD_SCHEMA,
)

# Nested log fields are flattened to their leaf name, except for these overrides.
FLAT_NAMES = {
    "resource.type": "resource_type",
    "jsonPayload.session_attributes.botname": "botName",
    "jsonPayload.session_attributes.inputmode": "inputMode",
    "jsonPayload.session_attributes.inputtranscript": "inputTranscript",
}

# The report's columns, named and ordered as downstream dashboards expect them.
REPORT_COLUMNS = (
    "timestamp",
    "sessionid",
    "lineanegocio",
    "motivoinicial",
    "respuesta",
    "transacciondurantellamada",
    "nombretransaccion",
    "concluyeenvoice",
    "transferenciaasesor",
    "datollave",
    "canal",
    "tramiteseleccionado",
    "tramiteaccion",
    "intentprevio",
    "isfallback",
    "fallbackmessage",
    "isderivacion",
    "duracion",
    "tiempo_por_sesion",
    "horafinal",
    "__index_level_0__",
    "prestamoend",
    "flujoterminado",
    "curp",
    "correo",
    "telefono",
    "year",
    "month",
)
CONTACT_COLUMNS = ("curp", "correo", "telefono")
TIME_COLUMNS = ("duracion", "tiempo_por_sesion", "horafinal")

_REPORT_TYPES = {
    "timestamp": TimestampNTZType(),
    "year": IntegerType(),
    "month": IntegerType(),
}
REPORT_SCHEMA = build_schema(
    **{name: _REPORT_TYPES.get(name, TEXT) for name in REPORT_COLUMNS}
)

TARGET_COLUMNS = tuple(name for name in REPORT_COLUMNS if name not in CONTACT_COLUMNS)
TARGET_SCHEMA = build_schema(*TARGET_COLUMNS)
DATED_TARGET_SCHEMA = build_schema(*TARGET_COLUMNS, load_date=DATE)
