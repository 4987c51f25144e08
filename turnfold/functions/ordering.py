"""Column expressions for ordered aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import collect_list, isnotnull, sort_array, struct, when

from turnfold.functions.columns import ColumnOrName, as_column
from turnfold.schema import TURN_ORDER


def with_sort_key(
    value: ColumnOrName, order_by: Sequence[ColumnOrName] = TURN_ORDER
) -> Column:
    """Return a struct of the sort columns followed by ``value``, or null if the value is null."""
    value = as_column(value)
    return when(isnotnull(value), struct(*order_by, value.alias("value")))


def collect_ordered(
    value: ColumnOrName, order_by: Sequence[ColumnOrName] = TURN_ORDER
) -> Column:
    """Aggregate non-null values into an array sorted by ``order_by``. Use only for groups of bounded size."""
    return sort_array(collect_list(with_sort_key(value, order_by)))["value"]
