"""Validation of the target table against the report's rules, and reconciliation with the source logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from turnfold.functions.columns import unpivot_row
from turnfold.functions.labels import derive_channel, is_fallback, is_transfer
from turnfold.functions.text import digest
from turnfold.operators.figures import entry_count, summarize, tally
from turnfold.schema import SESSION_KEYS
from turnfold.sessions.summaries import representative
from turnfold.sessions.turns import with_transcript
from turnfold.sources.target import period_columns, get_session_rows, with_load_date


def get_row_violation_rules() -> dict[str, Column]:
    """Return the predicates that flag an invalid target row, keyed by rule name."""
    period = period_columns()
    in_period = col("year").eqNullSafe(period["year"]) & col("month").eqNullSafe(
        period["month"]
    )
    return {
        "bad_timestamp": isnull("load_date"),
        "null_sessionid": isnull("sessionid"),
        "wrong_canal": isnotnull("sessionid")
        & ~col("canal").eqNullSafe(derive_channel()),
        "wrong_period": isnotnull("load_date") & ~in_period,
        "wrong_transfer": col("transferenciaasesor").eqNullSafe("Si")
        != is_transfer("nombretransaccion"),
        "wrong_fallback": col("fallbackmessage").eqNullSafe("Yes")
        != is_fallback("motivoinicial"),
    }


def validate_target(target_df: DataFrame) -> DataFrame:
    """Count checked rows and violations per rule. ``surplus_copy`` counts duplicate session rows."""
    rules = get_row_violation_rules()
    sessions = (
        with_load_date(target_df)
        .groupBy(*SESSION_KEYS)
        .agg(
            count("*").alias("checked"),
            *[count_if(predicate).alias(name) for name, predicate in rules.items()],
        )
        .selectExpr(
            "*",
            "if(load_date IS NULL OR sessionid IS NULL, 0, checked - 1) AS surplus_copy",
        )
    )
    rule_names = [*rules, "surplus_copy"]
    totals = sessions.selectExpr(
        *[f"zeroifnull(sum({name})) AS {name}" for name in ("checked", *rule_names)]
    )
    return totals.select(
        unpivot_row(
            "rule",
            {name: {"checked": "checked", "violations": name} for name in rule_names},
        )
    )


def reconcile_target(turns: DataFrame, target_df: DataFrame) -> DataFrame:
    """Classify each session in the logs or the target as ``missing``, ``orphan``, ``outdated`` or ``current``.

    Transcripts are compared by hash in an aggregation, which avoids skew from sessions with many rows.
    """
    representative_turn = representative(digest("transcript").alias("digest"))
    source_sessions = summarize(
        with_transcript(turns), SESSION_KEYS, best=representative_turn
    )
    target_sessions = get_session_rows(target_df).withColumn(
        "digest", digest("respuesta")
    )
    sessions = (
        source_sessions.selectExpr(*SESSION_KEYS, "best.digest", "0 AS copies")
        .unionByName(target_sessions.selectExpr(*SESSION_KEYS, "digest", "1 AS copies"))
        .groupBy(*SESSION_KEYS, "digest")
        .agg(
            expr("min(copies) < max(copies) AS on_both_sides"),
            F.sum("copies").alias("copies"),
        )
        .groupBy(*SESSION_KEYS)
        .agg(bool_or("on_both_sides").alias("agree"), F.sum("copies").alias("copies"))
        .join(
            tally(turns, SESSION_KEYS, turns=entry_count()), list(SESSION_KEYS), "left"
        )
    )
    status = (
        when(col("copies") == 0, "missing")
        .when(isnull("turns"), "orphan")
        .when(col("agree"), "current")
        .otherwise("outdated")
    )
    return sessions.select(
        *SESSION_KEYS,
        zeroifnull("turns").alias("turns"),
        "copies",
        status.alias("status"),
    )
