"""Detect skewed groups that are too large for one task, and compute the boundaries at which to split them.

A web widget's default session id, a placeholder customer key or a burst of redeliveries can put a third of a table
under one key. These functions detect such keys by eagerly running a small sampling job, unless the whole input fits
in one task. The sample only affects partitioning; it never changes a result.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from math import ceil

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    monotonically_increasing_id,
    rand,
    sort_array,
    struct,
    xxhash64,
)

from turnfold.functions.columns import ColumnOrName
from turnfold.schema import BIGINT, build_schema
from turnfold.sources.small_tables import create_local_df
from turnfold.workspace import cached, materialize

SLICE_ROWS_SETTING = "spark.turnfold.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# These limits bound everything collected and broadcast here. The largest groups take priority, so any omitted group
# holds under a millionth of the table. Slices get larger rather than exceed the maximum slice count.
MAX_SKEWED_GROUPS = 1_000_000
MAX_SLICES = 32_768

GROUP_HASH_COLUMN = "_group"

_SAMPLES_PER_SLICE = 32
_MAX_SLICES_PER_TASK = 4
_MAX_STORED_ROW_BYTES = 200
_SKEWED_GROUPS_SCHEMA = build_schema(
    **dict.fromkeys([GROUP_HASH_COLUMN, "_sampled", "_slices"], BIGINT)
)


def slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for one group. A group with twice as many is considered skewed."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the source tables of ``rows`` hold at most four slices (200,000 rows by default).

    A large byte size rules this out. A small one is inconclusive because duplicates compress very well, so the rows
    are then counted.
    """
    spark = rows.sparkSession
    max_rows = _MAX_SLICES_PER_TASK * slice_rows(rows.sparkSession)
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relations = [leaves.apply(index) for index in range(leaves.size())]
    if (
        sum(int(str(relation.stats().sizeInBytes())) for relation in relations)
        > max_rows * _MAX_STORED_ROW_BYTES
    ):
        return False
    return sum(_count_leaf_rows(spark, relation) for relation in relations) <= max_rows


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a large result so that it can be sampled and reused. A small one is cheaper to recompute."""
    return rows if fits_one_task(rows) else materialize(rows)


def group_hash(keys: Sequence[ColumnOrName]) -> Column:
    """Return a 64-bit hash of ``keys``, used as a compact group id in broadcasts and as a fast leading sort key.

    Hash collisions never affect results, because the hash is always used together with the actual keys.
    """
    return xxhash64(*keys).alias(GROUP_HASH_COLUMN)


def find_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each skewed group's hash and the number of ``_slices`` it needs, or ``None`` if no group is skewed."""
    if fits_one_task(rows):
        return None
    return _find_skewed_in_sample(_sample(rows.select(group_hash(keys))))


@dataclass(frozen=True)
class SliceBoundaries:
    table: DataFrame
    """Each skewed group's hash and sorted boundaries (``_cuts``), with a broadcast hint."""
    most: int
    """The maximum number of boundaries in any group."""
    repeated: bool
    """Whether a boundary is repeated, which means that duplicates of one row fill a whole slice."""


def compute_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SliceBoundaries | None:
    """Return the boundaries that split each skewed group evenly by ``order``, or ``None`` if no group is skewed."""
    if fits_one_task(rows):
        return None
    with cached(
        _sample(rows.select(group_hash(keys), struct(*order).alias("place")))
    ) as sample:
        skewed_groups = _find_skewed_in_sample(sample)
        if skewed_groups is None:
            return None
        # Downsample to a few dozen rows per slice, so the window below stays small regardless of table size.
        sample_filter = rand(1) < _SAMPLES_PER_SLICE * col("_slices") / col("_sampled")
        downsampled = (
            sample.join(skewed_groups, GROUP_HASH_COLUMN)
            .where("_slices > 1")
            .where(sample_filter)
        )
        percent_rank = F.percent_rank().over(
            Window.partitionBy(GROUP_HASH_COLUMN).orderBy(
                "place", monotonically_increasing_id()
            )
        )
        boundaries = (
            downsampled.withColumn("part", F.ceil(percent_rank * col("_slices")))
            .where("part BETWEEN 1 AND _slices - 1")
            .groupBy(GROUP_HASH_COLUMN, "part")
            .agg(F.max("place").alias("cut"))
            .groupBy(GROUP_HASH_COLUMN)
            .agg(sort_array(collect_list("cut")).alias("_cuts"))
            .selectExpr(
                "*",
                "size(_cuts) AS cuts",
                "size(array_distinct(_cuts)) < size(_cuts) AS repeated",
            )
        )
        arrow_table = boundaries.toArrow()
    if not arrow_table.num_rows:
        return None
    local_df = rows.sparkSession.createDataFrame(arrow_table, boundaries.schema).select(
        GROUP_HASH_COLUMN, "_cuts"
    )
    return SliceBoundaries(
        broadcast(local_df),
        max(arrow_table["cuts"].to_pylist()),
        any(arrow_table["repeated"].to_pylist()),
    )


def materialize_and_broadcast(rows: DataFrame) -> DataFrame:
    """Eagerly collect a table with about one row per skewed group, and return it with a broadcast hint.

    With only the hint, it would be recomputed for every action on the plan.
    """
    return broadcast(rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema))


def _count_leaf_rows(spark: SparkSession, leaf: JavaObject) -> int:
    if leaf.maxRows().isDefined():
        return leaf.maxRows().get()
    leaf_df = DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, leaf
        ),
        spark,
    )
    files = tuple(leaf_df.inputFiles())
    return (
        _count_file_rows(
            _FilesCacheKey(files, str(leaf.stats().sizeInBytes()), leaf_df)
        )
        if files
        else leaf_df.count()
    )


@dataclass(frozen=True)
class _FilesCacheKey:
    names: tuple[str, ...]
    size: str
    table: DataFrame = field(compare=False)


# Cached because one job needs the row count of the same files several times.
@lru_cache(maxsize=32)
def _count_file_rows(files: _FilesCacheKey) -> int:
    return files.table.count()


def _samples_per_slice(spark: SparkSession) -> int:
    return min(_SAMPLES_PER_SLICE, slice_rows(spark))


def _sample(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    return rows.sample(fraction=_samples_per_slice(spark) / slice_rows(spark), seed=7)


def _find_skewed_in_sample(sample: DataFrame) -> DataFrame | None:
    samples_per_slice = _samples_per_slice(sample.sparkSession)
    group_sizes = (
        sample.groupBy(GROUP_HASH_COLUMN)
        .agg(count("*").alias("_sampled"))
        .where(col("_sampled") >= 2 * samples_per_slice)
    )
    largest_groups = (
        group_sizes.orderBy(desc("_sampled")).limit(MAX_SKEWED_GROUPS).collect()
    )
    if not largest_groups:
        return None
    samples_per_slice = max(
        samples_per_slice,
        sum(sample_count for _, sample_count in largest_groups) / MAX_SLICES,
    )
    groups = [
        (group, sample_count, ceil(sample_count / samples_per_slice))
        for group, sample_count in largest_groups
    ]
    return broadcast(
        create_local_df(sample.sparkSession, groups, _SKEWED_GROUPS_SCHEMA)
    )
