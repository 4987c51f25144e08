"""Split a word table into hot keys, which are broadcast, and cold keys, which stay partitioned.

Word frequencies follow Zipf's law, so a bounded set of hot keys serves most lookups without a shuffle and removes the
skew from the join that serves the rest. The threshold never affects the result.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit


def is_hot(
    df: DataFrame, log_frequency: Column, row_size: Column, max_size: int
) -> Column:
    """Return a predicate for the rows with the highest ``log_frequency`` whose total size is at most ``max_size``."""
    bucket = floor(log_frequency)
    histogram = sorted(df.groupBy(bucket).agg(F.sum(row_size)).collect(), reverse=True)
    hot_buckets = [
        row[0]
        for row, running_size in zip(
            histogram, accumulate(row[1] for row in histogram), strict=True
        )
        if running_size <= max_size
    ]
    return bucket >= hot_buckets[-1] if hot_buckets else lit(False)


def collect_columns(df: DataFrame) -> list[pa.Array]:
    """Collect a DataFrame to the driver as one Arrow array per column. Its size must be bounded."""
    return [column.combine_chunks() for column in df.toArrow().columns]
