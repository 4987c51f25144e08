"""Conversation analyses beyond the report's grain of session id and day. They take the output of ``extract_turns``."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    lag,
)

from turnfold.functions.ordering import collect_ordered
from turnfold.functions.text import format_turn
from turnfold.functions.times import (
    format_duration,
    to_micros,
    micros_between,
    period_index,
    seconds_between,
)
from turnfold.operators.figures import entry_count, tally
from turnfold.operators.timeline import Timeline, position
from turnfold.schema import SESSION_KEYS, TURN_ORDER
from turnfold.sessions.summaries import time_bound_metrics, with_turn_counts


def build_session_dialogues(turns: DataFrame, turns_per_page: int = 200) -> DataFrame:
    """Build each session's full dialogue, one line per turn, paginated to keep the row size bounded."""
    lines = turns.select(
        *SESSION_KEYS,
        *TURN_ORDER,
        format_turn("inputTranscript", "final_response").alias("line")
    )
    timeline = Timeline.of(lines).add(seq=position())
    return timeline.aggregate(
        count("*").cast("int").alias("turns"),
        array_join(collect_ordered("line", ["seq"]), "\n").alias("dialogue"),
        by=[ceil(col("seq") / turns_per_page).cast("int").alias("page")],
    )


def split_conversations(
    turns: DataFrame, longest_pause: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each session id's turns across all days. A gap longer than ``longest_pause`` starts a conversation.

    Such a gap cannot fit inside a time bucket the length of that pause, so the turns are pre-aggregated per
    bucket. The window then processes at most about 48 rows per id and day by default, regardless of skew.
    """
    max_gap_micros = to_micros(longest_pause)
    time_bucket = period_index("timestamp", max_gap_micros + 1).alias("span")
    buckets = tally(
        turns, [*SESSION_KEYS, time_bucket], turns=entry_count(), **time_bound_metrics()
    )
    window = Window.partitionBy("sessionid").orderBy("started_at")
    return (
        buckets.withColumn(
            "begins",
            micros_between(lag("ended_at").over(window), "started_at") > max_gap_micros,
        )
        .withColumn("conversation", count_if("begins").over(window))
        .groupBy("sessionid", "conversation")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("turns").alias("turns"),
            count_distinct("load_date").cast("int").alias("days"),
        )
        .withColumn(
            "duracion", format_duration(seconds_between("started_at", "ended_at"))
        )
        .drop("conversation")
    )


def find_shared_session_ids(turns: DataFrame) -> DataFrame:
    """Find sessions whose report rows mix data from multiple customers, with their share of the day's turns."""
    customers = (
        turns.where("clavecliente != ''")
        .select(*SESSION_KEYS, "clavecliente")
        .distinct()
    )
    shared_sessions = (
        customers.groupBy(*SESSION_KEYS)
        .agg(count("*").alias("customers"))
        .where("customers > 1")
    )
    sessions = with_turn_counts(shared_sessions, turns)
    daily_totals = broadcast(tally(turns, ["load_date"], day_turns=entry_count()))
    return sessions.join(daily_totals, "load_date").selectExpr(
        *sessions.columns, "turns / day_turns AS day_share"
    )
