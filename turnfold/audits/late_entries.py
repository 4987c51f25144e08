"""Change feed between the end-of-day report and the report that includes late-arriving entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from turnfold.functions.labels import is_late
from turnfold.functions.text import digest
from turnfold.operators.figures import entry_count, greatest, summarize, tally
from turnfold.operators.joins import salted_join
from turnfold.operators.skew import materialize_if_large
from turnfold.schema import REPORT_COLUMNS, SESSION_KEYS
from turnfold.sessions.report import (
    CONSTANT_COLUMNS,
    AGGREGATION_FIELDS,
    aggregate_turns,
)
from turnfold.sessions.turns import with_transcript

_VARYING_COLUMNS = [
    name for name in REPORT_COLUMNS if name not in (*CONSTANT_COLUMNS, *SESSION_KEYS)
]


def audit_late_entry_changes(turns: DataFrame) -> DataFrame:
    """Classify sessions with late turns as ``inserted``, ``updated`` or ``unchanged`` and list changed report columns.

    Only affected sessions are aggregated, once with and once without their late turns. Transcripts are compared by
    hash.
    """
    late_counts = materialize_if_large(
        tally(turns.where(is_late()), SESSION_KEYS, late_turns=entry_count())
    )
    hashed = with_transcript(turns).withColumn("transcript", digest("transcript"))
    affected = salted_join(
        hashed.select(*AGGREGATION_FIELDS, is_late().alias("late")),
        late_counts,
        SESSION_KEYS,
        "inner",
    )
    versioned_turns = materialize_if_large(affected).selectExpr(
        "*", "explode(if(late, array(true), array(true, false))) AS final"
    )

    report_row = struct(*_VARYING_COLUMNS)
    versions = summarize(
        aggregate_turns(versioned_turns, [*SESSION_KEYS, "late_turns", "final"]),
        [*SESSION_KEYS, "late_turns"],
        before=greatest(when(~col("final"), report_row)),
        after=greatest(when(col("final"), report_row)),
    )
    changed_columns = [
        expr(f"if(before.{name} <=> after.{name}, NULL, '{name}')")
        for name in _VARYING_COLUMNS
    ]
    return versions.withColumn(
        "differing", concat_ws(",", *changed_columns)
    ).selectExpr(
        *SESSION_KEYS,
        "late_turns",
        "CASE WHEN before IS NULL THEN 'inserted' WHEN differing = '' THEN 'unchanged' ELSE 'updated' END AS change",
        "if(before IS NULL, '', differing) AS changed_columns",
    )
