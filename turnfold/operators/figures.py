"""Grouped metrics with fixed-size state, so that every task can partially aggregate before the shuffle.

First and last values are computed as the minimum or maximum of a struct that starts with the sort key. Distinct
entries are counted in 64-bit masks, one per group and block of 64 consecutive ids. Setting a bit is idempotent, so
the partial aggregate removes duplicates. The count is exact for any ids. With sequential ids, a coarse group such
as a day shuffles one row per 64 entries, and any number of conditional counts share that shuffle.

    tally(entries, ["load_date"], entries=entry_count(), fallbacks=entry_count(is_fallback()))
    summarize(turns, ["sessionid"], started_at=least("timestamp"), curp=earliest("curp"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, expr, lit, when
from pyspark.sql.types import StringType, StructType

from turnfold.functions.columns import ColumnOrName, as_column
from turnfold.functions.ordering import with_sort_key
from turnfold.operators.skew import GROUP_HASH_COLUMN, group_hash
from turnfold.schema import TURN_ORDER

_BLOCK_COLUMN = "id_block"


@dataclass(frozen=True)
class Metric:
    value: Column
    """The per-row input expression."""
    merge: Callable[[str], Column]
    """The aggregate function that merges input values or partial results."""
    total: Callable[[str], Column] | None = None
    """The final aggregate that ``tally`` applies across id blocks. Defaults to ``merge``."""


def least(value: ColumnOrName) -> Metric:
    return Metric(as_column(value), F.min)


def greatest(value: ColumnOrName) -> Metric:
    """Take the maximum value. For a boolean condition, this is whether any row satisfies it."""
    return Metric(as_column(value), F.max)


def earliest(value: ColumnOrName, order: Sequence[ColumnOrName] = TURN_ORDER) -> Metric:
    """Take the first non-null value, as the ``value`` field of a struct that also holds its sort key."""
    return least(with_sort_key(value, order))


def latest(value: ColumnOrName, order: Sequence[ColumnOrName] = TURN_ORDER) -> Metric:
    """Take the last non-null value, in the same struct format as ``earliest``."""
    return greatest(with_sort_key(value, order))


def earliest_by_priority(fields: Sequence[str]) -> Metric:
    """Take the earliest value of the first field that is non-null anywhere in the group, with its index as ``rank``.

    Field priority takes precedence over time: a late value of the first field outranks an early value of the second.
    """
    when_clauses = " ".join(
        f"WHEN {field} IS NOT NULL THEN {index}" for index, field in enumerate(fields)
    )
    return earliest(
        coalesce(*fields), (expr(f"CASE {when_clauses} END AS rank"), *TURN_ORDER)
    )


def row_count(condition: Column | None = None) -> Metric:
    """Count rows, including duplicates, optionally filtered by ``condition``."""
    return Metric(
        lit(1) if condition is None else when(condition, 1).otherwise(0), F.sum
    )


def entry_count(condition: Column | None = None) -> Metric:
    """Count distinct ``row_id`` values in a ``tally``, optionally filtered by ``condition``."""
    bit = expr("shiftleft(1L, CAST(row_id & 63 AS INT))")
    mask = bit if condition is None else when(condition, bit).otherwise(0)
    return Metric(mask, bit_or, total=lambda masks: F.sum(bit_count(masks)))


def summarize(rows: DataFrame, keys: Sequence[str], /, **metrics: Metric) -> DataFrame:
    """Aggregate by ``keys`` in one shuffle, with one column per metric. Use ``tally`` to count distinct entries."""
    if any(metric.total for metric in metrics.values()):
        raise ValueError("Only a tally can count distinct entries")
    return _merge_metrics(_select_metric_inputs(rows, keys, metrics), metrics)


def tally(
    entries: DataFrame, keys: Sequence[ColumnOrName], /, **metrics: Metric
) -> DataFrame:
    """Aggregate by ``keys``, with one column per metric. Supports distinct entry counts."""
    return _aggregate_blocks(summarize_blocks(entries, keys, **metrics), metrics)


def summarize_blocks(
    entries: DataFrame, keys: Sequence[ColumnOrName], /, **metrics: Metric
) -> DataFrame:
    """Compute partial aggregates per group and id block, which can be stored and finalized by ``tally_summaries``."""
    return _merge_metrics(
        _select_metric_inputs(
            entries, [*keys, expr(f"row_id >> 6 AS {_BLOCK_COLUMN}")], metrics
        ),
        metrics,
    )


def tally_summaries(
    summaries: DataFrame, keys: Sequence[str], /, **metrics: Metric
) -> DataFrame:
    """Merge and finalize partial aggregates from ``summarize_blocks``, which may cover overlapping entries."""
    return _aggregate_blocks(
        _merge_metrics(summaries.selectExpr(*keys, _BLOCK_COLUMN, *metrics), metrics),
        metrics,
    )


def _select_metric_inputs(
    rows: DataFrame, keys: Sequence[ColumnOrName], metrics: dict[str, Metric]
) -> DataFrame:
    # Projecting here puts the expressions in the scan's generated code and limits the sort to these columns.
    return rows.select(
        *keys, *[metric.value.alias(name) for name, metric in metrics.items()]
    )


def _merge_metrics(rows: DataFrame, metrics: dict[str, Metric]) -> DataFrame:
    return _group_by_other_columns(
        rows, {name: metric.merge(name) for name, metric in metrics.items()}
    )


def _aggregate_blocks(blocks: DataFrame, metrics: dict[str, Metric]) -> DataFrame:
    totals = {
        name: (metric.total or metric.merge)(name) for name, metric in metrics.items()
    }
    return _group_by_other_columns(blocks.drop(_BLOCK_COLUMN), totals)


def _group_by_other_columns(
    rows: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    keys = [name for name in rows.columns if name not in aggregates]
    if any(
        isinstance(rows.schema[name].dataType, StringType | StructType)
        for name in aggregates
    ):
        # Spark uses sort-based aggregation for strings and structs. A leading hash key keeps the sort cheap.
        keys = [group_hash(keys), *keys]
    return (
        rows.groupBy(*keys)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .drop(GROUP_HASH_COLUMN)
    )
