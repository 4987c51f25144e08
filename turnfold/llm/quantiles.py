"""Mergeable quantile sketches stored as DataFrames (DDSketch: Masson, Rim and Lee, VLDB 2019).

A sketch counts values in geometrically growing bins, so every quantile has a relative error of at most 0.5%.
One order of magnitude spans 230 bins, regardless of the number of values. Merging sums the counts and is exact: the
result is independent of partitioning, and the sketch of a new shard can be merged into a stored one.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, ln, when

RELATIVE_ERROR = 0.005

_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``weight`` of each ``bin`` per group. Values must be non-negative; zero maps to the null bin."""
    bin_index = when(col(value_col) > 0, ceil(ln(value_col) / log(_BIN_GROWTH_FACTOR)))
    return (
        df.dropna(subset=value_col)
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(count("*").alias("weight"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count as ``weight``, plus one quantile column per entry in ``probabilities``.

    Each estimate is the smallest bin value whose cumulative fraction is at least the given probability.
    """
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("weight").over(window.orderBy("bin")) / F.sum(
        "weight"
    ).over(window)
    bin_value = coalesce(
        2 * F.pow(_BIN_GROWTH_FACTOR, "bin") / (_BIN_GROWTH_FACTOR + 1), lit(0.0)
    )
    quantiles = [
        F.min(when(col("reached") >= p, bin_value)).alias(name)
        for name, p in probabilities.items()
    ]
    bins = merge(sketches, keys).withColumn("reached", cumulative_fraction)
    return bins.groupBy(*keys).agg(F.sum("weight").alias("weight"), *quantiles)
