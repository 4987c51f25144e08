"""Rebuild a deduplicated session history from earlier loads, and parse stored transcripts into exchanges."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnull,
    lit,
    posexplode,
    split,
    struct,
    to_json,
    when,
)

from turnfold.functions.columns import string_array_literal
from turnfold.functions.text import BOT_MARK, USER_MARK
from turnfold.ingest.staged_files import (
    parse_records,
    get_rejected_records,
    get_valid_records,
)
from turnfold.operators.figures import row_count, summarize
from turnfold.plans.upkeep import (
    rejection_reason,
    most_complete_row,
    deduplicate_sessions,
    repair_slipped_columns,
)
from turnfold.schema import (
    BIGINT,
    DATED_TARGET_SCHEMA,
    SESSION_KEYS,
    TARGET_COLUMNS,
    build_schema,
)
from turnfold.sessions.report import report_rows, to_target_format
from turnfold.sources.logs import extract_log_entries, extract_turns
from turnfold.sources.tables import BasePartitionedTable, Table
from turnfold.sources.target import get_session_rows, with_load_date
from turnfold.workspace import materialize

log = logging.getLogger(__name__)

ORIGINS = ("logs", "staged", "target")
HISTORY_SCHEMA = build_schema(*DATED_TARGET_SCHEMA, "origin", candidates=BIGINT)


@dataclass(frozen=True)
class RebuildResult:
    """Counts of rows ``read`` and ``rejected`` per source, and of sessions ``written`` per origin."""

    read: dict[str, int]
    rejected: dict[str, int]
    written: dict[str, int]


def rebuild_history(
    logs: Mapping[str, DataFrame],
    records: DataFrame,
    old_target: DataFrame,
    history: BasePartitionedTable,
    quarantine: Table,
) -> RebuildResult:
    """Overwrite the date partitions of ``history`` for which any source has a session, with one row per session.

    Source precedence is logs, then staged records, then the old target. Within a source, the most complete row
    is selected. The log tables are unioned, and on ties the turns of an earlier table sort first. Rows without a
    valid session key are appended to ``quarantine`` with their ``source``, a ``reason`` and the ``row`` as JSON.
    """
    parsed_df = materialize(parse_records(records))
    turn_dfs = [
        extract_turns(df).withColumn(
            "row_id", struct(lit(rank).alias("table"), "row_id")
        )
        for rank, df in enumerate(logs.values())
    ]
    source_dfs = (
        to_target_format(report_rows(_union(turn_dfs))),
        get_valid_records(parsed_df),
        repair_slipped_columns(old_target),
    )
    candidates = _union(
        [
            df.select(*TARGET_COLUMNS, lit(rank).alias("origin"))
            for rank, df in enumerate(source_dfs)
        ]
    )
    deduplicated_df = summarize(
        get_session_rows(candidates),
        SESSION_KEYS,
        row=most_complete_row("origin"),
        candidates=row_count(),
    )
    origin = get(string_array_literal(ORIGINS), "origin")
    sessions = materialize(
        deduplicated_df.select("row.*", "load_date", "candidates").withColumn(
            "origin", origin
        )
    )
    history.replace(sessions)

    rejected_dfs = {name: _find_invalid_entries(df) for name, df in logs.items()}
    rejected_dfs["staged"] = _to_quarantine_rows(
        get_rejected_records(parsed_df), col("reason")
    ).union(_find_invalid_target_rows(get_valid_records(parsed_df)))
    rejected_dfs["target"] = _find_invalid_target_rows(old_target)
    result = RebuildResult(
        read={
            name: df.count()
            for name, df in {**logs, "staged": parsed_df, "target": old_target}.items()
        },
        rejected={
            name: quarantine.append(df.withColumn("source", lit(name)))
            for name, df in rejected_dfs.items()
        },
        written=dict.fromkeys(ORIGINS, 0)
        | dict(sessions.groupBy("origin").count().collect()),
    )
    log.info("Rebuilt the history: %s", result)
    return result


def parse_stored_exchanges(target_df: DataFrame) -> DataFrame:
    """Split each session's longest stored transcript into verbatim user and bot text, one row per ``position``.

    Position 0 holds an exchange whose start was truncated. ``bot_text`` is null if the bot marker is missing.
    """
    exchanges = posexplode(split("respuesta", USER_MARK)).alias("position", "piece")
    parts = split("piece", BOT_MARK, 2)
    return (
        deduplicate_sessions(target_df)
        .select(*SESSION_KEYS, exchanges)
        .where("position > 0 OR piece != ''")
        .select(
            *SESSION_KEYS,
            "position",
            parts[0].alias("user_text"),
            get(parts, 1).alias("bot_text")
        )
    )


def _find_invalid_entries(logs: DataFrame) -> DataFrame:
    reason = when(isnull("timestamp"), "bad_timestamp").when(
        isnull("sessionid"), "null_sessionid"
    )
    entries = extract_log_entries(logs.withColumn("row", struct("*")), keep=["row"])
    return entries.where(reason.isNotNull()).select(
        reason.alias("reason"), to_json("row").alias("row")
    )


def _find_invalid_target_rows(target_df: DataFrame) -> DataFrame:
    return _to_quarantine_rows(with_load_date(target_df), rejection_reason())


def _to_quarantine_rows(df: DataFrame, reason: Column) -> DataFrame:
    return df.where(reason.isNotNull()).select(
        reason.alias("reason"), to_json(struct("*")).alias("row")
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
