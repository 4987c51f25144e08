"""Service-level metrics per day and channel, computed from the output of ``extract_turns``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    xxhash64,
    zeroifnull,
)

from turnfold.functions.labels import derive_channel, has_slot, is_fallback, is_transfer
from turnfold.functions.times import SECOND, period_index, seconds_between
from turnfold.operators.figures import entry_count, greatest, summarize, tally
from turnfold.operators.ranking import top_n_with_total
from turnfold.schema import SESSION_KEYS
from turnfold.sessions.summaries import (
    time_bound_metrics,
    session_bounds,
    with_turn_counts,
)

DAY_AND_CHANNEL = ("load_date", "canal")


def compute_daily_channel_kpis(turns: DataFrame) -> DataFrame:
    """Aggregate sessions, turns and outcomes. ``containment`` is the share of sessions with no agent transfer."""
    outcomes = {
        "transactional": has_slot(),
        "with_fallback": is_fallback(),
        "transferred": is_transfer(),
    }
    metrics = {name: greatest(condition) for name, condition in outcomes.items()}
    channel = derive_channel().alias("canal")
    daily_kpis = (
        summarize(turns, SESSION_KEYS, **time_bound_metrics(), **metrics)
        .groupBy("load_date", channel)
        .agg(
            count("*").alias("sessions"),
            *[count_if(name).alias(name) for name in outcomes],
            expr("count_if(NOT transferred) / count(*) AS containment"),
            avg(seconds_between("started_at", "ended_at")).alias("mean_seconds"),
        )
    )
    with_turns = daily_kpis.join(
        tally(turns, ["load_date", channel], turns=entry_count()), list(DAY_AND_CHANNEL)
    )
    return with_turns.select(
        *DAY_AND_CHANNEL, "sessions", "turns", *outcomes, "containment", "mean_seconds"
    )


def compute_duration_percentiles(
    turns: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank duration percentiles from a histogram with at most one bin per second of the day."""
    seconds = seconds_between("started_at", "ended_at").alias("seconds")
    histogram = (
        session_bounds(turns)
        .groupBy("load_date", derive_channel().alias("canal"), seconds)
        .count()
    )
    window = Window.partitionBy(*DAY_AND_CHANNEL)
    rank_columns = {
        "rank": F.sum("count").over(window.orderBy("seconds")),
        "sessions": F.sum("count").over(window),
    }
    percentile_exprs = [
        expr(f"min(seconds) FILTER (WHERE rank * 100 >= sessions * {p}) AS p{p}")
        for p in percentiles
    ]
    return (
        histogram.withColumns(rank_columns)
        .groupBy(*DAY_AND_CHANNEL, "sessions")
        .agg(*percentile_exprs, F.max("seconds").alias("max_seconds"))
    )


def peak_concurrency(turns: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions and when it first occurred. Session bounds are inclusive.

    Start and end events are counted per microsecond, and a sweep line processes each one-second bucket in parallel.
    The running total over the day then needs only one row per second.
    """
    events_expr = "inline(array(struct(started_at AS at, 1 AS change), struct(ended_at AS at, -1 AS change)))"
    deltas = (
        session_bounds(turns)
        .select("load_date", derive_channel().alias("canal"), expr(events_expr))
        .groupBy(*DAY_AND_CHANNEL, "at")
        .agg(expr("count_if(change > 0) AS peak"), F.sum("change").alias("change"))
    )
    bucket_peaks = _merge_partial_peaks(
        deltas.withColumn("span", period_index("at", SECOND)),
        [*DAY_AND_CHANNEL, "span"],
    )
    return _merge_partial_peaks(bucket_peaks, DAY_AND_CHANNEL).selectExpr(
        *DAY_AND_CHANNEL, "peak", "at AS peak_at"
    )


def sample_for_review(
    turns: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample sessions uniformly, stratified by day and channel. The result depends only on the sessions and seed."""
    sessions = (
        turns.select(*SESSION_KEYS).distinct().withColumn("canal", derive_channel())
    )
    hashed = sessions.withColumn("lot", xxhash64(lit(seed), *SESSION_KEYS))
    stratum_size = count("*").alias("stratum_sessions")
    sampled = top_n_with_total(
        hashed, DAY_AND_CHANNEL, ["lot", "sessionid"], per_stratum, stratum_size
    )
    with_turns = with_turn_counts(sampled, turns)
    return with_turns.selectExpr(
        *DAY_AND_CHANNEL, "position AS pick", "stratum_sessions", "sessionid", "turns"
    )


def _merge_partial_peaks(partial_peaks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive intervals, each with a net ``change`` and a ``peak`` relative to its starting concurrency."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_peaks.withColumn(
            "level", zeroifnull(F.sum("change").over(preceding_window)) + col("peak")
        )
        .groupBy(*keys)
        .agg(
            F.max("level").alias("peak"),
            expr("min_by(at, (-level, at)) AS at"),
            F.sum("change").alias("change"),
        )
    )
