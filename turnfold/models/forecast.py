"""Forecast a week of session starts per hour and channel, for staffing and capacity planning.

The baseline is the product of three factors that can be estimated from little history: the weekday's volume, the
channel's share and the hour's share of the channel's daily volume. The more sessions observed in an hour of the week,
the more its forecast shifts from the baseline toward its own historical mean.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, timestamp_micros

from turnfold.functions.labels import derive_channel
from turnfold.functions.times import HOUR, utc_day_start, period_index
from turnfold.sessions.summaries import session_bounds

WEEK_HOURS = 168

# Prior strengths: the sample size at which a group's own estimate and the pooled estimate get equal weight.
_WEEKDAY_PRIOR_DAYS = 0.1
_DAY_SHAPE_PRIOR_SESSIONS = 1000
_HOUR_PRIOR_SESSIONS = 100


def forecast_week(turns: DataFrame, start_date: date) -> DataFrame:
    """Forecast a week of hourly starts from ``start_date`` per channel with history, alongside ``actual`` starts so far."""
    start_hour = period_index(utc_day_start(start_date), HOUR)
    # After this aggregation there are at most 168 rows per channel.
    hourly_stats = _aggregate_by_hour_of_week(turns, start_hour).selectExpr(
        "*",
        "(max(days) OVER () + slot div 24) div 7 AS weeks",
        "sum(seen) OVER () / max(days) OVER () AS daily",
        "sum(seen) OVER (PARTITION BY slot div 24) AS on_weekday",
        "sum(seen) OVER (PARTITION BY slot % 24) / sum(seen) OVER () AS pooled_hour_share",
        "sum(seen) OVER (PARTITION BY canal, slot % 24) AS in_channel_hour",
        "sum(seen) OVER (PARTITION BY canal) AS in_channel",
        "sum(seen) OVER () AS total",
    )
    factors = hourly_stats.selectExpr(
        "*",
        f"(on_weekday + {_WEEKDAY_PRIOR_DAYS} * daily) / (weeks + {_WEEKDAY_PRIOR_DAYS}) AS volume",
        f"(in_channel_hour + {_DAY_SHAPE_PRIOR_SESSIONS} * pooled_hour_share)"
        f" / (in_channel + {_DAY_SHAPE_PRIOR_SESSIONS}) AS hour_share",
    )
    return factors.selectExpr(
        "*", "volume * in_channel / total * hour_share AS base"
    ).select(
        "canal",
        timestamp_micros((start_hour + col("slot")) * HOUR).alias("hour_start"),
        "actual",
        expr(
            f"base * (seen + {_HOUR_PRIOR_SESSIONS}) / (base * weeks + {_HOUR_PRIOR_SESSIONS}) AS forecast"
        ),
    )


def _aggregate_by_hour_of_week(turns: DataFrame, start_hour: Column) -> DataFrame:
    """Return past starts (``seen``) and ``days`` of history per hour of week (``slot``) for each channel with history."""
    hour_offset = period_index("started_at", HOUR) - start_hour
    starts = expr(
        "(count_if(hour < 0) AS seen, count_if(hour >= 0) AS actual) AS starts"
    )
    counts = (
        session_bounds(turns)
        .select(derive_channel().alias("canal"), hour_offset.alias("hour"))
        .where(col("hour") < WEEK_HOURS)
        .groupBy("canal", pmod("hour", WEEK_HOURS).alias("slot"))
        .agg(starts, F.min("hour").alias("hour"))
    )
    return (
        counts.groupBy("canal")
        .agg(
            expr("map_from_entries(collect_list((slot, starts))) AS week"),
            expr("ceil(-min(hour) / 24) AS days"),
        )
        .where("days > 0")
        .selectExpr("*", f"explode(sequence(0L, {WEEK_HOURS - 1})) AS slot")
        .selectExpr(
            "*",
            "zeroifnull(week[slot].seen) AS seen",
            "zeroifnull(week[slot].actual) AS actual",
        )
    )
