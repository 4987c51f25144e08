"""Fallback, abandonment and agent transfer analytics. These jobs take the output of ``extract_turns``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from turnfold.functions.labels import derive_channel, is_fallback, is_transfer
from turnfold.functions.times import SECOND, micros_between
from turnfold.operators.figures import entry_count, least, tally
from turnfold.operators.skew import materialize_if_large
from turnfold.operators.timeline import (
    Timeline,
    first_non_null,
    following,
    last_non_null,
)
from turnfold.schema import FALLBACK_INTENT, SESSION_KEYS, TRANSFER_INTENT, TURN_ORDER
from turnfold.sessions.summaries import get_representative_turns


def find_fallback_streaks(turns: DataFrame, min_turns: int = 2) -> DataFrame:
    """Return each streak of at least ``min_turns`` consecutive fallback turns, with its outcome."""
    timeline = _build_timeline(turns, "intent_name").add(
        understood=last_non_null(when(~is_fallback(), col("row_id"))),
        then_transfer=following(is_transfer()),
    )
    # Fallbacks in the same streak share the last preceding non-fallback turn, so use it as the grouping key.
    streaks = timeline.where(is_fallback()).aggregate(
        min_by("row_id", struct(*TURN_ORDER)).alias("first_row_id"),
        count("*").alias("turns"),
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        when(bool_or(isnull("then_transfer")), "ended")
        .when(bool_or("then_transfer"), "transfer")
        .otherwise("continued")
        .alias("outcome"),
        by=["understood"],
    )
    qualifying_streaks = streaks.where(col("turns") >= min_turns)
    return qualifying_streaks.select(
        "first_row_id", *SESSION_KEYS, "turns", "started_at", "ended_at", "outcome"
    )


def find_unflagged_transfers(turns: DataFrame) -> DataFrame:
    """Return sessions with a transfer that the report omits because their representative turn is not a transfer."""
    aggregations = {"transfers": entry_count(), "first_transfer_at": least("timestamp")}
    unflagged_turns = get_representative_turns(turns, "intent_name").where(
        ~is_transfer()
    )
    unflagged_sessions = unflagged_turns.toDF(
        *SESSION_KEYS, "representative_row_id", "nombretransaccion"
    )
    return tally(turns.where(is_transfer()), SESSION_KEYS, **aggregations).join(
        unflagged_sessions, list(SESSION_KEYS)
    )


def summarize_transfer_causes(turns: DataFrame) -> DataFrame:
    """Compute session counts and mean time to first transfer, grouped by the topic preceding that transfer."""
    intent = col("intent_name")
    timeline = _build_timeline(turns, "intent_name").add(
        first_transfer=first_non_null(when(is_transfer(), col("row_id"))),
        topic=last_non_null(
            when(~intent.isin("", FALLBACK_INTENT, TRANSFER_INTENT), intent)
        ),
        after_fallback=last_non_null(when(is_fallback(), True)),
        started_at=first_non_null("timestamp"),
    )
    first_transfers = timeline.rows().where("row_id = first_transfer")
    return first_transfers.groupBy("topic").agg(
        count("*").alias("sessions"),
        count("after_fallback").alias("after_fallback"),
        (avg(micros_between("started_at", "timestamp")) / SECOND).alias("mean_seconds"),
    )


def compute_slot_dropoff(turns: DataFrame) -> DataFrame:
    """Count, per slot type, how often a prompt is directly followed by a reprompt, a transfer or abandonment."""
    timeline = _build_timeline(turns, "slot_type", is_transfer().alias("transfer"))
    prompts = timeline.add(reply=following(struct("slot_type", "transfer"))).where(
        col("slot_type") != ""
    )
    sessions = prompts.aggregate(
        count("*").alias("prompts"),
        lit(1).alias("sessions"),
        expr("count_if(reply.slot_type = slot_type) AS asked_again"),
        expr("count_if(reply.transfer) AS transferred"),
        expr("count_if(reply IS NULL) AS abandoned"),
        by=["slot_type"],
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("prompts", "sessions", "asked_again", "transferred", "abandoned")
    ]
    return (
        sessions.groupBy("slot_type")
        .agg(*totals)
        .selectExpr("*", "abandoned / sessions AS abandon_rate")
    )


def get_appointment_stages() -> dict[str, Column]:
    """Return the predicate for each stage of the appointment booking funnel, in order."""
    return {
        "requested": col("intent_name") == "agendarCita",
        "asked_branch": col("slot_type") == "sucursal",
        "asked_date": col("slot_type") == "fecha",
        "booked": col("foliocita") != "",
    }


def compute_funnel(turns: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Count total sessions and sessions reaching each funnel stage, per channel.

    A stage counts only if it is reached on a later turn than the previous stage.
    """
    stage_flags = [condition.alias(f"is_{name}") for name, condition in stages.items()]
    funnel_turns = turns.select(*SESSION_KEYS, *TURN_ORDER, *stage_flags).where(
        " OR ".join(f"is_{name}" for name in stages)
    )
    timeline = Timeline.of(materialize_if_large(funnel_turns))
    sort_key = struct(*TURN_ORDER)
    after_previous_stage = lit(True)
    for name in stages:
        timeline = timeline.add(
            **{
                name: first_non_null(
                    when(col(f"is_{name}") & after_previous_stage, sort_key)
                )
            }
        )
        after_previous_stage = sort_key > col(name)
    stages_reached = timeline.aggregate(
        *[bool_or(isnotnull(name)).alias(name) for name in stages]
    )
    sessions = turns.select(*SESSION_KEYS).distinct().withColumn("sessions", lit(True))
    counts = [count_if(name).alias(name) for name in ("sessions", *stages)]
    return (
        sessions.unionByName(stages_reached, allowMissingColumns=True)
        .groupBy(derive_channel().alias("canal"))
        .agg(*counts)
    )


def _build_timeline(turns: DataFrame, *columns: Column | str) -> Timeline:
    return Timeline.of(turns.select(*SESSION_KEYS, *TURN_ORDER, *columns))
