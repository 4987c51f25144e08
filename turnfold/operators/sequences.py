"""Sequential pattern mining that deduplicates identical sequences and bounds the row size of very long ones."""

import sys
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    flatten,
    lit,
    struct,
    when,
)

from turnfold.functions.ordering import collect_ordered
from turnfold.operators.joins import salted_join
from turnfold.operators.timeline import Timeline, group_total, position
from turnfold.workspace import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAGES_PER_MERGE = 64


def build_weighted_sequences(
    timeline: Timeline, item_column: str, max_length: int, page_steps: int = 512
) -> DataFrame:
    """Collect each group's ordered ``items``, with the number of groups that share the sequence as ``weight``.

    Sequences longer than ``page_steps`` are split into pages, which are tree-merged and condensed after each merge.
    The result contains exactly the same patterns of up to ``max_length`` items.
    """

    def condense_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [condense_sequence(items, max_length) for items in batch.to_pylist()],
            batch.type,
        )

    pages = timeline.add(step=position(), steps=group_total(lit(1))).aggregate(
        collect_ordered(item_column, ["step"]).alias("items"),
        by=[
            expr(f"(step - 1) div {page_steps} AS page"),
            expr(f"(steps - 1) div {page_steps} AS last_page"),
        ],
    )
    sequence_key = when(col("last_page") > 0, struct(*timeline.keys)).alias("owner")
    levels = [
        materialize(
            pages.groupBy(sequence_key, "page", "last_page", "items").agg(
                count("*").alias("weight")
            )
        )
    ]
    while not (unmerged := levels[-1].where("last_page > 0")).isEmpty():
        parents = [
            expr(f"{name} div {_PAGES_PER_MERGE} AS {name}")
            for name in ("page", "last_page")
        ]
        merged = unmerged.groupBy("owner", *parents).agg(
            flatten(collect_ordered("items", ["page"])).alias("items")
        )
        condensed = arrow_udf(condense_batch, unmerged.schema["items"].dataType)(
            "items"
        )
        levels.append(
            materialize(merged.withColumns({"items": condensed, "weight": lit(1)}))
        )
    return (
        reduce(DataFrame.unionByName, levels)
        .where("last_page = 0")
        .select("items", "weight")
    )


def mine_frequent_patterns(
    sequences: DataFrame, min_support: int, max_length: int
) -> DataFrame:
    """Return each sequential ``pattern`` (gaps allowed) whose weighted ``support`` is at least ``min_support``.

    Patterns grow by one item per level, as in PrefixSpan: each sequence is projected to the suffix after a frequent
    pattern's first occurrence.
    """
    suffixes = sequences.selectExpr(
        "slice(items, 1, 0) AS pattern", "items AS rest", "weight"
    )
    levels = []
    for length in range(1, max_length + 1):
        candidates = suffixes.selectExpr(
            "*", "explode(array_distinct(rest)) AS item"
        ).selectExpr(
            "array_append(pattern, item) AS pattern",
            "slice(rest, int(array_position(rest, item)) + 1, size(rest)) AS rest",
            "weight",
        )
        frequent = (
            candidates.groupBy("pattern")
            .agg(F.sum("weight").alias("support"))
            .where(f"support >= {min_support}")
        )
        if length < max_length:
            frequent = materialize(frequent)
            suffixes = salted_join(candidates, frequent, ["pattern"], "semi")
        levels.append(frequent)
    return reduce(DataFrame.unionByName, levels)


def condense_sequence(items: list, max_length: int) -> list:
    """Drop redundant items while preserving all subsequences of up to ``max_length`` items.

    An item's depth is the length of the shortest subsequence whose earliest occurrence ends at it. The item is kept
    only if its forward and backward depths sum to at most ``max_length + 1`` (Fleischer and Kufleitner, MFCS 2018).
    """

    def advance_depths(depths: dict, item: object) -> dict:
        next_depth = depths.get(item, 1) + 1
        return {other: min(depth, next_depth) for other, depth in depths.items()} | {
            item: next_depth
        }

    depths, forward_depths = {}, []
    for item in items:
        forward_depths.append(depths.get(item, 1))
        depths = advance_depths(depths, item)
    depths, condensed = {}, []
    for item, depth in zip(reversed(items), reversed(forward_depths), strict=True):
        if depth + depths.get(item, 1) <= max_length + 1:
            condensed.append(item)
            depths = advance_depths(depths, item)
    return condensed[::-1]
