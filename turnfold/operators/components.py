"""Connected components by random contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes randomly. Every node picks the lowest-ranked node it is known to be connected to as
its leader, and the graph is contracted to those leaders. This removes a constant fraction of the nodes regardless
of topology, so even a long chain needs only a logarithmic number of iterations. Each task first merges its local
edges, which lets a node find a leader far beyond its direct neighbours.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from turnfold.operators.joins import salted_join
from turnfold.operators.skew import fits_one_task
from turnfold.workspace import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ARROW_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``leader``, an arbitrary representative of its component."""
    edges = materialize(edges.toDF("node", "other"))
    leader_mappings = []
    while not (fits_one_task(edges) or edges.isEmpty()):
        leaders = materialize(
            _pick_leaders(
                edges, seed=len(leader_mappings), at_once=_MAX_ARROW_BATCHES_IN_MEMORY
            )
        )
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, "node", leaders), "other", leaders
        ).where("node != other")
        edges = materialize(
            contracted.selectExpr(
                "least(node, other) AS node", "greatest(node, other) AS other"
            ).distinct()
        )
        leader_mappings.append(leaders)

    # The remaining graph is known to be small, so it is safe to finish in a single task.
    components = materialize(
        _pick_leaders(edges.coalesce(1), seed=len(leader_mappings), at_once=None)
    )
    for leaders in reversed(leader_mappings):
        components = materialize(_replace_with_leaders(leaders, "leader", components))
    return components


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = salted_join(df, leaders.toDF(column, "_leader"), [column])
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def _pick_leaders(edges: DataFrame, seed: int, at_once: int | None) -> DataFrame:
    ranked = edges.withColumns(
        {f"{column}_rank": xxhash64(lit(seed), column) for column in edges.columns}
    )
    candidates = ranked.mapInArrow(
        partial(_merge_links, at_once=at_once), edges.toDF("node", "leader").schema
    )
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    )


def _merge_links(
    batches: Iterator[pa.RecordBatch], at_once: int | None
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, at_once)):
        edges = pa.concat_batches(chunk)
        rank_order = np.argsort(
            np.concatenate([edges["node_rank"], edges["other_rank"]])
        )
        endpoints = (
            pa.concat_arrays([edges["node"], edges["other"]])
            .take(rank_order)
            .dictionary_encode()
        )
        node_indices = np.empty_like(rank_order)
        node_indices[rank_order] = endpoints.indices
        roots = label_local_components(
            *np.split(node_indices, 2), size=len(endpoints.dictionary)
        )
        yield pa.record_batch(
            {"node": endpoints.dictionary, "leader": endpoints.dictionary.take(roots)}
        )


def label_local_components(
    left: np.ndarray, right: np.ndarray, size: int
) -> np.ndarray:
    """Label each of ``size`` nodes with the lowest node index reachable through the task's local edges."""
    roots = np.arange(size)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
