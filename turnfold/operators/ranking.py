"""Ranking operators that never move a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from turnfold.functions.columns import ColumnOrName
from turnfold.operators.skew import materialize_if_large
from turnfold.schema import BIGINT, build_schema
from turnfold.sources.small_tables import create_local_df
from turnfold.workspace import materialize

# Spark applies limits up to this size before the shuffle. Larger limits need an explicit per-partition pass first.
_MAX_WINDOW_GROUP_LIMIT = 1000


def top_n(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 1-based ``position``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with a 1-based ``position``."""

    def rank_and_limit(candidates: DataFrame, *group_keys: str) -> DataFrame:
        ranked = candidates.withColumn(
            "position",
            row_number().over(Window.partitionBy(*group_keys).orderBy(*order)),
        )
        return ranked.where(col("position") <= n)

    if n > _MAX_WINDOW_GROUP_LIMIT:
        df = rank_and_limit(
            df.withColumn("_part", spark_partition_id()), *keys, "_part"
        ).drop("_part")
    return rank_and_limit(df, *keys)


def top_n_with_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    total: Column,
) -> DataFrame:
    """Return ``top_n_per_group`` joined to an aggregate over each whole group.

    A window aggregate would move the whole group into one task.
    """
    df = materialize_if_large(df)
    totals = df.groupBy(*keys).agg(total).withColumn("_keys", struct(*keys)).drop(*keys)
    top_rows = top_n_per_group(df, keys, order, n).withColumn("_keys", struct(*keys))
    return top_rows.join(totals, "_keys").drop("_keys")


def with_row_number(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Prepend a ``position`` column holding the global 1-based row number by ``order``.

    Each partition of the sorted table numbers its own rows, then is offset by the row count of earlier partitions.
    """
    id_columns = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order).withColumns(id_columns))
    offsets, next_position = [], 1
    for partition_id, first_id, size in sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    ):
        offsets.append((partition_id, next_position - first_id))
        next_position += size
    offsets_df = broadcast(
        create_local_df(
            df.sparkSession, offsets, build_schema(_part=BIGINT, _shift=BIGINT)
        )
    )
    return sorted_df.join(offsets_df, "_part").select(
        expr("_id + _shift AS position"), *df.columns
    )
