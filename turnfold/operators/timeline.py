"""Ordered window functions that stay parallel under data skew.

A standard window sends a whole group to one task. A ``Timeline`` splits skewed groups into consecutive slices, runs
the window within each slice and adjusts the result using a one-row summary of each of the other slices. Without a
skewed group it is equivalent to the standard window: one shuffle and no join.

    turns = Timeline.of(df, keys=["sessionid"], order=["timestamp", "row_id"])
    turns.add(seq=position(), intent=last_non_null("intent_name")).rows()
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from turnfold.functions.columns import ColumnOrName, as_column
from turnfold.operators.skew import (
    GROUP_HASH_COLUMN,
    SliceBoundaries,
    compute_slice_boundaries,
    group_hash,
)
from turnfold.schema import SESSION_KEYS, TURN_ORDER
from turnfold.workspace import materialize

_SKEWED_COLUMN = "_heavy"
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice."""

    within: Callable[[WindowSpec], Column]
    """The window function over the ordered rows of one slice."""
    summary: Callable[[Column], Column]
    """The partial aggregate of a slice, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """The window function over the ordered slice summaries of a group."""
    combine: Callable[[Column, Column], Column] = coalesce
    """Merges a row's ``within`` value with its slice's ``across`` value, which may be null."""
    finish: Callable[[Column], Column] = as_column
    """Converts the combined value to the output value."""
    counts_rows: bool = False
    """Whether duplicates would change the summary. If not, it is computed without shuffling the rows."""


@dataclass(frozen=True)
class Timeline:
    """Grouped and ordered rows for skew-aware window functions. Build one with ``Timeline.of``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    unshuffled: DataFrame | None = None
    """The sliced rows before the window deduplication. Reset to None by ``add`` and ``where``."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = SESSION_KEYS,
        order: Sequence[str] = TURN_ORDER,
    ) -> Timeline:
        """Group ``df`` by ``keys`` and sort it by ``order``, ascending. None of these columns may be null.

        Rows are deduplicated on the key and order columns. ``df`` is read more than once,
        so call ``materialize_if_large`` first if it is expensive to compute.
        """
        return cls.cut_at(df, keys, order, compute_slice_boundaries(df, keys, order))

    @classmethod
    def cut_at(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        cuts: SliceBoundaries | None,
    ) -> Timeline:
        """Like ``of``, but with precomputed slice boundaries. If ``cuts`` is None, no group is split."""
        # Duplicates of a row always fall in the same slice, so drop them before the shuffle when there are many.
        input_df = df.dropDuplicates([*keys, *order]) if cuts and cuts.repeated else df
        sliced = _assign_slices(
            input_df.withColumn(GROUP_HASH_COLUMN, group_hash(keys)), cuts, order
        )
        timeline = cls(sliced, keys, order, unshuffled=sliced)
        is_duplicate = lit(True)
        for name in order:
            is_duplicate &= lag(name).over(timeline._window()).eqNullSafe(col(name))
        return replace(
            timeline,
            sliced=sliced.withColumn("_copy", is_duplicate)
            .where("NOT _copy")
            .drop("_copy"),
        )

    def add(self, **measures: WindowMeasure) -> Timeline:
        """Add one column for each measure."""
        local_columns = {
            f"_own_{name}": measure.within(self._window())
            for name, measure in measures.items()
        }
        df = self.sliced.withColumns(local_columns)
        values = {name: col(f"_own_{name}") for name in measures}
        if self._is_split():
            df = self._join_other_slices(df, measures)
            values = {
                name: measures[name].combine(value, col(f"_other_{name}"))
                for name, value in values.items()
            }
        df = df.withColumns(
            {name: measures[name].finish(value) for name, value in values.items()}
        )
        return replace(
            self,
            sliced=df.drop(*local_columns, *[f"_other_{name}" for name in measures]),
            unshuffled=None,
        )

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Measures added later see only the remaining rows and need no further shuffle."""
        return replace(self, sliced=self.sliced.where(condition), unshuffled=None)

    def reorder(self, order: Sequence[str]) -> Timeline:
        """Sort the same groups by another unique sort key. This needs no further shuffle unless a group was split."""
        if self._is_split():
            return Timeline.of(materialize(self.rows()), self.keys, order)
        return replace(self, order=order)

    def rows(self) -> DataFrame:
        return self.sliced.drop(GROUP_HASH_COLUMN, _SKEWED_COLUMN, _SLICE_COLUMN)

    def aggregate(
        self, *aggregates: Column, by: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        """Aggregate by the keys and ``by``. This needs no further shuffle unless a group was split."""
        return (
            self.sliced.groupBy(GROUP_HASH_COLUMN, *self.keys, *by)
            .agg(*aggregates)
            .drop(GROUP_HASH_COLUMN)
        )

    def _is_split(self) -> bool:
        return _SLICE_COLUMN in self.sliced.columns

    def _slice_keys(self) -> list[str]:
        return (
            [GROUP_HASH_COLUMN, *self.keys, _SKEWED_COLUMN, _SLICE_COLUMN]
            if self._is_split()
            else [GROUP_HASH_COLUMN, *self.keys]
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys()).orderBy(*self.order)

    def _join_other_slices(
        self, df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        slice_keys = self._slice_keys()
        sort_key = F.struct(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        needs_distinct = self.unshuffled is None or any(
            measure.counts_rows for measure in measures.values()
        )
        cross_slice_df = materialize(
            (self.sliced if needs_distinct else self.unshuffled)
            .where(_SKEWED_COLUMN)
            .groupBy(*slice_keys)
            .agg(
                *[
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                ]
            )
            .select(
                *[col(key).alias(f"_of_{key}") for key in slice_keys],
                *[
                    measure.across(col(name), summary_window).alias(f"_other_{name}")
                    for name, measure in measures.items()
                ],
            )
        )
        join_conditions = [col(key) == col(f"_of_{key}") for key in slice_keys]
        return df.join(cross_slice_df, join_conditions, "left").drop(
            *[f"_of_{key}" for key in slice_keys]
        )


def position() -> WindowMeasure:
    """Compute the 1-based row number within the group."""
    return replace(
        running_total(lit(1)),
        within=lambda window: row_number().over(window).cast("long"),
    )


def running_total(amount: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum, including the current row. Null counts as 0 and true as 1."""
    amount = _as_count(amount)
    return WindowMeasure(
        within=lambda window: F.sum(amount).over(_running_frame(window)),
        summary=lambda _: F.sum(amount),
        across=lambda total, window: F.sum(total).over(_preceding_frame(window)),
        combine=lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
        counts_rows=True,
    )


def group_total(amount: ColumnOrName) -> WindowMeasure:
    """Compute the sum over the whole group. Null counts as 0 and true as 1."""
    amount = _as_count(amount)
    return WindowMeasure(
        within=lambda window: F.sum(amount).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(amount),
        across=lambda total, window: F.sum(total).over(_unbounded_frame(window)),
        combine=lambda local_sum, group_sum: coalesce(group_sum, local_sum),
        counts_rows=True,
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Forward-fill with the last non-null value up to and including the current row."""
    value = as_column(value)
    return WindowMeasure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda last, window: F.last(last, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def first_non_null(value: ColumnOrName) -> WindowMeasure:
    """Get the first non-null value in the whole group."""
    value = as_column(value)
    return WindowMeasure(
        within=lambda window: F.first(value, ignorenulls=True).over(
            _unbounded_frame(window)
        ),
        summary=lambda sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        across=lambda first, window: F.first(first, ignorenulls=True).over(
            _unbounded_frame(window)
        ),
        combine=lambda local_value, group_value: coalesce(group_value, local_value),
    )


def previous_value(value: ColumnOrName) -> WindowMeasure:
    """Get the previous row's value (lag), or null for the group's first row."""
    value_struct = F.struct(as_column(value).alias("value"))
    return WindowMeasure(
        within=lambda window: lag(value_struct).over(window),
        summary=lambda sort_key: max_by(value_struct, sort_key),
        across=lambda last, window: lag(last).over(window),
        finish=lambda struct: struct["value"],
    )


def following(value: ColumnOrName) -> WindowMeasure:
    """Get the next row's value (lead), or null for the group's last row."""
    value_struct = F.struct(as_column(value).alias("value"))
    return WindowMeasure(
        within=lambda window: lead(value_struct).over(window),
        summary=lambda sort_key: min_by(value_struct, sort_key),
        across=lambda first, window: lead(first).over(window),
        finish=lambda struct: struct["value"],
    )


def _assign_slices(
    df: DataFrame, cuts: SliceBoundaries | None, order: Sequence[str]
) -> DataFrame:
    """Assign each row a slice index by binary search of its group's boundaries, unrolled to allow code generation."""
    if cuts is None:
        return df
    initial_columns = {
        _SKEWED_COLUMN: isnotnull("_cuts"),
        _SLICE_COLUMN: lit(0),
        "_place": F.struct(*order),
    }
    df = df.join(cuts.table, GROUP_HASH_COLUMN, "left").withColumns(initial_columns)
    for bit in reversed(range(cuts.most.bit_length())):
        probe = f"{_SLICE_COLUMN} + {1 << bit}"
        df = df.withColumn(
            _SLICE_COLUMN,
            expr(f"if(get(_cuts, {probe} - 1) < _place, {probe}, {_SLICE_COLUMN})"),
        )
    return df.drop("_cuts", "_place")


def _as_count(amount: ColumnOrName) -> Column:
    return coalesce(as_column(amount).cast("long"), lit(0))


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
