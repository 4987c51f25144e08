"""The session report: one 28-column row per session.

The report is computed in a single aggregation. Each task partially aggregates its turns, so only one transcript per
session and task is shuffled, even for a skewed session that holds a third of the logs.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    isnotnull,
    lit,
    month,
    struct,
    when,
    year,
)

from turnfold.functions.columns import as_column
from turnfold.functions.labels import (
    derive_channel,
    fallback_flag,
    has_slot,
    transaction_label,
    transfer_flag,
)
from turnfold.functions.times import format_timestamp, to_utc_ntz
from turnfold.operators.figures import Metric, greatest, least, summarize
from turnfold.operators.skew import (
    GROUP_HASH_COLUMN,
    materialize_and_broadcast,
    group_hash,
    find_skewed_groups,
)
from turnfold.schema import (
    CONTACT_FIELDS,
    REPORT_COLUMNS,
    SESSION_KEYS,
    TARGET_COLUMNS,
    TIME_COLUMNS,
    TURN_ORDER,
)
from turnfold.sessions.summaries import (
    time_bound_metrics,
    contact_columns,
    contact_metrics,
    representative,
    time_columns,
)
from turnfold.sessions.turns import TOPIC_FIELDS, with_transcript
from turnfold.sources.logs import extract_turns, filter_undated_logs
from turnfold.sources.tables import Table
from turnfold.workspace import materialize

# Report columns with a constant value. The null columns are placeholders that downstream consumers expect.
CONSTANT_COLUMNS = {
    "concluyeenvoice": "No",
    "datollave": None,
    "tramiteseleccionado": None,
    "tramiteaccion": None,
    "isfallback": None,
    "isderivacion": None,
    "__index_level_0__": "0",
    "prestamoend": None,
    "flujoterminado": None,
}

_TURN_FIELDS = (
    "transcript",
    "configuration_name",
    "intent_name",
    "transactional_or_non_transactional",
)

# All turn columns that ``aggregate_turns`` reads.
AGGREGATION_FIELDS = (
    *SESSION_KEYS,
    *TURN_ORDER,
    *_TURN_FIELDS,
    *CONTACT_FIELDS,
    "transcript_length",
    "knowledge_domain",
    "slot_type",
)


def build_session_report(
    logs: DataFrame, quarantine: Table | None = None, strip_prefix: bool = False
) -> DataFrame:
    """Build the session report from nested logs, sorted newest session first.

    Entries without a valid timestamp are excluded, and appended to ``quarantine`` if provided. ``strip_prefix``
    also matches fields whose keys are prefixed with the payload name.
    """
    turns = extract_turns(logs, strip_prefix)
    if quarantine:
        quarantine.append(
            filter_undated_logs(logs).withColumn("reason", lit("bad_timestamp"))
        )
    return report_rows(turns).drop("load_date").orderBy(desc("timestamp"), "sessionid")


def report_rows(turns: DataFrame) -> DataFrame:
    """Return the unsorted report rows with a trailing ``load_date`` column."""
    return aggregate_turns(with_transcript(turns))


def aggregate_turns(turns: DataFrame, keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Aggregate turns with transcripts into one report row per group, appending any ``keys`` not in the report."""
    sessions = _sessions_with_topics(turns, keys).selectExpr(
        "*",
        f"{_inherited_value_sql('intent_name')} AS motivoinicial",
        f"{_inherited_value_sql('knowledge_domain')} AS intentprevio",
    )
    return sessions.select(
        *_report_columns(), *[key for key in keys if key not in REPORT_COLUMNS]
    )


def condense_turns(turns: DataFrame) -> DataFrame:
    """Reduce turns with transcripts to the state needed to re-aggregate their sessions when more turns arrive.

    The state is one narrow row per turn plus one full row for each session's representative turn, without contact
    fields. Condensed turns can be unioned and condensed again.
    """
    narrow_rows = turns.select(*SESSION_KEYS, *TURN_ORDER, *TOPIC_FIELDS, "slot_type")
    representatives = summarize(
        turns,
        SESSION_KEYS,
        turn=representative(*_TURN_FIELDS, "knowledge_domain", "slot_type"),
    )
    full_rows = representatives.select(*SESSION_KEYS, "turn.*").drop(
        "longest_first", "latest_first"
    )
    return full_rows.unionByName(narrow_rows, allowMissingColumns=True)


def aggregate_condensed_turns(condensed_turns: DataFrame) -> DataFrame:
    """Aggregate condensed turns into report rows, treating their contact fields as null."""
    return aggregate_turns(
        condensed_turns.withColumns(
            dict.fromkeys(CONTACT_FIELDS, lit(None).cast("string"))
        )
    )


def period_columns() -> dict[str, Column]:
    return {"year": year("load_date"), "month": month("load_date")}


def constant_columns() -> dict[str, Column]:
    return {name: lit(value).cast("string") for name, value in CONSTANT_COLUMNS.items()}


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column except ``load_date`` to string. Timestamps keep all six fractional digits."""
    string_columns = {
        name: (
            format_timestamp(name)
            if data_type == "timestamp_ntz"
            else col(name).cast("string")
        )
        for name, data_type in df.dtypes
        if data_type != "string" and name != "load_date"
    }
    return df.withColumns(string_columns)


def to_target_format(report: DataFrame) -> DataFrame:
    """Convert report rows to the target schema: all strings, no contacts or durations. Keep any ``load_date``."""
    date_columns = [name for name in report.columns if name == "load_date"]
    return cast_to_strings(
        report.selectExpr(*TARGET_COLUMNS, *date_columns)
    ).withColumns(target_overrides())


def target_overrides() -> dict[str, Column]:
    """Return the constants that override report columns in the target table."""
    return {**dict.fromkeys(TIME_COLUMNS, lit("")), "__index_level_0__": lit("1")}


# Cached because expressions are immutable, slow to build from Python, and needed for every micro-batch.
@cache
def _report_metrics() -> dict[str, Metric]:
    turn_metrics = {
        "turn": representative(*_TURN_FIELDS),
        "has_slot": greatest(has_slot()),
    }
    return turn_metrics | time_bound_metrics() | contact_metrics()


@cache
def _report_columns() -> tuple[Column, ...]:
    columns = {
        "timestamp": to_utc_ntz("started_at"),
        "lineanegocio": col("turn.configuration_name"),
        "respuesta": col("turn.transcript"),
        "transacciondurantellamada": transaction_label(
            "has_slot", "turn.transactional_or_non_transactional"
        ),
        "nombretransaccion": col("turn.intent_name"),
        "transferenciaasesor": transfer_flag("turn.intent_name"),
        "canal": derive_channel(),
        "fallbackmessage": fallback_flag("motivoinicial"),
        **period_columns(),
        **time_columns(),
        **contact_columns(),
        **constant_columns(),
    }
    return tuple(
        as_column(columns.get(name, name)).alias(name) for name in REPORT_COLUMNS
    )


def _sessions_with_topics(turns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each session's metrics and collect the ``topics`` that its representative turn may inherit.

    The representative turn is only known after aggregation, so non-skewed sessions collect all their topics. Skewed
    sessions collect none. Instead, a second scan that reads no text other than the topics finds their first topic and
    the last one up to the representative turn.
    """
    topic = when(concat_ws("", *TOPIC_FIELDS) != "", struct(*TURN_ORDER, *TOPIC_FIELDS))
    skewed_groups = find_skewed_groups(turns, keys)
    if skewed_groups is None:
        return summarize(
            turns, keys, **_report_metrics(), topics=Metric(topic, collect_list)
        )

    flagged_turns = turns.withColumn(GROUP_HASH_COLUMN, group_hash(keys)).join(
        skewed_groups, GROUP_HASH_COLUMN, "left"
    )
    is_skewed = isnotnull("_slices")
    topics_metric = Metric(when(~is_skewed, topic), collect_list)
    sessions = materialize(
        summarize(
            flagged_turns,
            keys,
            **_report_metrics(),
            topics=topics_metric,
            heavy=greatest(is_skewed),
        )
    )
    anchor = struct(*[f"turn.{name}" for name in TURN_ORDER]).alias("anchor")
    skewed_turns = turns.join(
        materialize_and_broadcast(sessions.where("heavy").select(*keys, anchor)),
        list(keys),
    )
    boundary_metrics = {}
    for field in TOPIC_FIELDS:
        non_empty_topic = when(col(field) != "", topic)
        boundary_metrics[f"first_{field}"] = least(non_empty_topic)
        boundary_metrics[f"last_{field}"] = greatest(
            when(struct(*TURN_ORDER) <= col("anchor"), non_empty_topic)
        )
    boundary_topics = materialize_and_broadcast(
        summarize(skewed_turns, keys, **boundary_metrics).select(
            *keys, array(*boundary_metrics).alias("ends")
        )
    )
    return sessions.join(boundary_topics, list(keys), "left").withColumn(
        "topics", coalesce("ends", "topics")
    )


def _inherited_value_sql(field: str) -> str:
    """Build SQL for the field's last non-empty value up to the representative turn, falling back to its first."""
    non_empty_topics = f"filter(topics, topic -> topic.{field} != '')"
    topics_up_to_turn = f"filter({non_empty_topics}, topic -> (topic.timestamp, topic.row_id) <= (turn.timestamp, turn.row_id))"
    return f"coalesce(array_max({topics_up_to_turn}), array_min({non_empty_topics})).{field}"
