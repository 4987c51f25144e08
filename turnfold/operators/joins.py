"""Join a large table to a lookup table without concentrating a skewed join key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from turnfold.operators.skew import (
    GROUP_HASH_COLUMN,
    fits_one_task,
    group_hash,
    find_skewed_groups,
)

BROADCAST_BYTES_SETTING = "spark.turnfold.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_HASH_ENTRY_BYTES = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated in-memory hash table for ``df`` is within the broadcast threshold.

    This scans ``df``, so materialize it first if it is expensive to compute.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = _HASH_ENTRY_BYTES + _estimate_bytes(col("row"), df.schema)
    total_bytes = df.select(struct("*").alias("row")).agg(F.sum(row_bytes)).first()[0]
    return (total_bytes or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` allows it. Otherwise the join shuffles both sides."""
    return broadcast(df) if fits_broadcast(df) else df


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    The lookup is broadcast if its measured size is small. Otherwise the rows of each skewed key (including null) are
    distributed across several salts, and only that key's lookup rows are replicated for each salt.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}")
    if fits_one_task(df):
        return df.join(lookup, list(keys), how)
    if fits_one_task(lookup) and fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)

    skewed_groups = find_skewed_groups(df, keys)
    if skewed_groups is None:
        return df.join(lookup, list(keys), how)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_slice_counts = side.withColumn(
            GROUP_HASH_COLUMN, _key_hash(df, keys)
        ).join(
            skewed_groups.select(GROUP_HASH_COLUMN, "_slices"),
            GROUP_HASH_COLUMN,
            "left",
        )
        return (
            with_slice_counts.fillna({"_slices": 1})
            .withColumn("_salt", expr(salt_expr))
            .drop(GROUP_HASH_COLUMN, "_slices")
        )

    # Salting by input partition id also spreads exact duplicates and, unlike a random salt, is stable on task retry.
    salted_df = add_salt(df, "spark_partition_id() % _slices")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, _slices - 1))")
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys cast to their types in ``df``, so both sides match even if the lookup's types differ."""
    return group_hash([col(key).try_cast(df.schema[key].dataType) for key in keys])


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of ``value`` in bytes in Spark's internal row format."""
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
            ),
            slot_bytes,
        )
    if isinstance(data_type, MapType):
        return _estimate_bytes(to_json(value), StringType())
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(slot_bytes + octet_length(value), slot_bytes)
    return slot_bytes
