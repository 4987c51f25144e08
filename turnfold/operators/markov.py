"""Compute Markov chain hitting probabilities from observed transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, when, zeroifnull

from turnfold.workspace import materialize


def reach_probability(
    transitions: DataFrame, target_state: str, tolerance: float = 1e-13
) -> DataFrame:
    """Return each ``state`` with its ``visits`` and the ``probability`` of eventually reaching ``target_state``.

    ``transitions`` holds a state, the next state (null at the end of a sequence) and a count. The transition matrix
    is squared repeatedly, so twenty iterations cover all walks of up to a million steps. Once an iteration's relative
    increase in every probability is below ``tolerance``, the combined increase from all later iterations is too.
    """
    transitions = materialize(transitions.toDF("state", "following", "times"))
    visits = transitions.groupBy("state").agg(F.sum("times").alias("visits"))
    outgoing = transitions.where(
        (col("state") != target_state) & isnotnull("following")
    ).join(visits, "state")
    walks = materialize(
        outgoing.selectExpr(
            "state", "following", "times / visits AS chance", "times / visits AS gain"
        )
    )
    reaches_target = col("following") == target_state
    while not walks.where(
        reaches_target & (col("gain") > tolerance * col("chance"))
    ).isEmpty():
        second_half = walks.selectExpr(
            "state AS following", "following AS last", "chance AS further"
        )
        squared = walks.join(second_half, "following").selectExpr(
            "state", "last", *["chance * further"] * 2
        )
        walks = materialize(
            walks.where(reaches_target)
            .withColumn("gain", lit(0.0))
            .union(squared)
            .groupBy("state", "following")
            .agg(F.sum("chance").alias("chance"), F.sum("gain").alias("gain"))
        )
    probability = when(col("state") == target_state, 1.0).otherwise(
        least(zeroifnull("chance"), lit(1.0))
    )
    joined = visits.join(walks.where(reaches_target), "state", "left")
    return joined.select("state", "visits", probability.alias("probability"))
