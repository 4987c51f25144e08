"""Approximate aggregations that use fixed-size, mergeable sketches where exact results would shuffle the logs."""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from turnfold.functions.labels import derive_channel
from turnfold.functions.text import phrase
from turnfold.functions.times import micros_between
from turnfold.operators.timeline import Timeline, previous_value
from turnfold.schema import SESSION_KEYS, TURN_ORDER

_SKETCH_COLUMNS = ("session_ids", "customers")
_MERGE_GROUPS = 256


def build_reach_sketches(turns: DataFrame, precision: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of session ids and customers per day and channel (16 kB, 0.8% error by default)."""
    hashed_ids = turns.select(
        "load_date",
        derive_channel().alias("canal"),
        # Hash the ids first because the sketch ignores empty strings.
        xxhash64("sessionid").alias("session_ids"),
        when(col("clavecliente") != "", xxhash64("clavecliente")).alias("customers"),
    )
    sketch_exprs = [
        hll_sketch_agg(name, precision).alias(name) for name in _SKETCH_COLUMNS
    ]
    return hashed_ids.groupBy("load_date", "canal").agg(*sketch_exprs)


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct session ids and customers over a trailing window for each day and channel in ``sketches``."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    windows = exploded.groupBy(date_add("load_date", "age").alias("load_date"), "canal")
    return (
        windows.agg(*_estimate_distinct_counts(), F.min("age").alias("age"))
        .where("age = 0")
        .drop("age")
    )


def estimate_reach_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct session ids and customers per channel for a date range from ``build_reach_sketches`` output."""
    return (
        sketches.where(col("load_date").between(first_day, last_day))
        .groupBy("canal")
        .agg(*_estimate_distinct_counts())
    )


def estimate_turn_gap_quantiles(
    turns: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the gap between turns per channel, in microseconds, with at most 0.05% rank error."""
    timeline = Timeline.of(turns.select(*SESSION_KEYS, *TURN_ORDER)).add(
        before=previous_value("timestamp")
    )
    quantiles = percentile_approx(
        micros_between("before", "timestamp"), [p / 100 for p in percentiles], 2000
    )
    return (
        timeline.rows()
        .dropna(subset="before")
        .groupBy(derive_channel().alias("canal"))
        .agg(
            count("*").alias("gaps"),
            lit(list(percentiles)).alias("percentile"),
            quantiles.alias("gap_us"),
        )
        .selectExpr("canal", "gaps", "inline(arrays_zip(percentile, gap_us))")
        .select("canal", "percentile", "gaps", "gap_us")
    )


def estimate_frequent_utterances(
    entries: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all phrases in at least ``min_share`` of the rows, with counts accurate to ``tolerance`` of the row total.

    The per-task sketches are merged in two stages so that no single task has to read all of them.
    """
    max_items_tracked = ceil(8 / tolerance)
    top_k = ceil(1 / (min_share - tolerance))
    merge_group = (spark_partition_id() % _MERGE_GROUPS).alias("part")
    return (
        entries.select(phrase("inputTranscript").alias("phrase"), merge_group)
        .dropna()
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(phrase, {max_items_tracked}) AS sketch"),
            count("*").alias("total"),
        )
        # Group by a constant so that empty input yields no rows; an empty set of sketches cannot be combined.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (phrase, estimate)",
            "total",
        )
        .where(col("estimate") >= (min_share - tolerance / 2) * col("total"))
    )


def _estimate_distinct_counts() -> list[Column]:
    return [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_COLUMNS
    ]
