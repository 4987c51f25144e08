"""Split a table into consecutive batches to simulate incremental arrival."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from turnfold.functions.columns import ColumnOrName, as_column

_SAMPLES_PER_BATCH = 32


def split_in_order(
    df: DataFrame, order: ColumnOrName, id_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches of similar size by ranges of the non-null ``order`` column.

    Every row belongs to exactly one batch.
    """
    order = as_column(order)
    sample_df = (
        df.orderBy(xxhash64(id_column))
        .limit(_SAMPLES_PER_BATCH * num_batches)
        .select(order)
    )
    sample = sorted(value for (value,) in sample_df.collect())
    if not sample or num_batches == 1:
        return [df]
    boundaries = [
        sample[len(sample) * index // num_batches] for index in range(1, num_batches)
    ]
    range_filters = [
        (order >= low) & (order < high) for low, high in pairwise(boundaries)
    ]
    return [
        df.where(condition)
        for condition in (
            order < boundaries[0],
            *range_filters,
            order >= boundaries[-1],
        )
    ]
