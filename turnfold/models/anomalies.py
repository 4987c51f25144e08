"""Rank sessions by anomaly score to detect stuck clients, scripts and abuse.

Each signal is scored by its surprisal: the negative log10 of the fraction of the channel's sessions that are at least
as extreme (Li et al., ECOD, IEEE TKDE 2022). A surprisal of 3 means one session in a thousand. The method is
nonparametric, so heavy-tailed signals do not dominate the others.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    log10,
    when,
    xxhash64,
    zeroifnull,
)

from turnfold.functions.labels import derive_channel
from turnfold.functions.text import phrase
from turnfold.functions.times import seconds_between
from turnfold.operators.figures import entry_count, tally
from turnfold.operators.ranking import with_row_number
from turnfold.schema import SESSION_KEYS
from turnfold.sessions.summaries import time_bound_metrics
from turnfold.workspace import materialize

# Maps each anomaly reason to the column that measures it.
SIGNALS = {
    "length": "turns",
    "pace": "turns_per_minute",
    "repetition": "repeats",
    "identities": "identities",
}

_BINS_PER_DOUBLING = 8
_BINS_PER_SIGNAL = 64 * _BINS_PER_DOUBLING


def score_sessions(turns: DataFrame) -> DataFrame:
    """Return each session with its signals, total surprisal as ``score``, top ``reason`` and rank as ``position``."""
    sessions = materialize(compute_session_signals(turns))
    # Log-scale binning limits this table to a few thousand rows, so it is safe to broadcast.
    surprisals = broadcast(materialize(_compute_surprisal(sessions)))
    scored = sessions
    for reason, bin_col in _bin_columns().items():
        scored = scored.withColumn("bar", bin_col).join(
            surprisals.toDF("canal", "bar", f"_{reason}"), ["canal", "bar"]
        )
    top_signal = greatest(
        *[expr(f"(_{reason} AS surprise, '{reason}' AS reason)") for reason in SIGNALS]
    )
    scored = scored.select(
        *sessions.columns,
        expr(" + ".join(f"_{reason}" for reason in SIGNALS)).alias("score"),
        when(top_signal["surprise"] > 0, top_signal["reason"]).alias("reason"),
    )
    return with_row_number(scored, [desc("score"), *SESSION_KEYS])


def compute_session_signals(turns: DataFrame) -> DataFrame:
    """Compute each session's length, turn rate, repeated utterance count and number of distinct claimed identities."""
    phrase_hash = when(isnotnull("phrase"), xxhash64("phrase")).alias("said")
    phrase_stats = tally(
        turns.withColumn("phrase", phrase("inputTranscript")),
        [*SESSION_KEYS, phrase_hash],
        turns=entry_count(),
        **time_bound_metrics(),
    )
    session_stats = phrase_stats.groupBy(*SESSION_KEYS).agg(
        F.sum("turns").alias("turns"),
        seconds_between(F.min("started_at"), F.max("ended_at")).alias("seconds"),
        expr("sum(if(said IS NULL, 0, turns - 1)) AS repeats"),
    )
    claimed_ids = turns.selectExpr(
        *SESSION_KEYS, "posexplode(array(clavecliente, curp)) AS (kind, id)"
    ).where("id != ''")
    identity_count = expr(
        "greatest(count_if(kind = 0), count_if(kind = 1)) AS identities"
    )
    sessions = session_stats.join(
        claimed_ids.distinct().groupBy(*SESSION_KEYS).agg(identity_count),
        list(SESSION_KEYS),
        "left",
    )
    return sessions.select(
        *SESSION_KEYS,
        derive_channel().alias("canal"),
        "turns",
        "seconds",
        # Add one minute to the duration so that two quick turns do not count as a burst.
        expr("turns / (1 + seconds / 60) AS turns_per_minute"),
        "repeats",
        zeroifnull("identities").alias("identities"),
    )


def _bin_columns() -> dict[str, Column]:
    """Return each signal's histogram bin expression, offset so that bin ids do not overlap across signals."""
    return {
        reason: expr(
            f"{index * _BINS_PER_SIGNAL} + floor(log2(1 + {column}) * {_BINS_PER_DOUBLING})"
        )
        for index, (reason, column) in enumerate(SIGNALS.items())
    }


def _compute_surprisal(sessions: DataFrame) -> DataFrame:
    histogram = (
        sessions.withColumn("bar", explode(array(*_bin_columns().values())))
        .groupBy("canal", "bar")
        .count()
    )
    signal_window = Window.partitionBy("canal", floor(col("bar") / _BINS_PER_SIGNAL))
    inverse_tail_prob = F.sum("count").over(signal_window) / F.sum("count").over(
        signal_window.orderBy(desc("bar"))
    )
    return histogram.select("canal", "bar", log10(inverse_tail_prob).alias("surprise"))
