"""Cluster near-duplicate documents by SimHash, searching the fingerprints with a pivot distance table.

By the triangle inequality, two fingerprints within Hamming distance r have distances to any pivot that differ by at
most r. Candidate pairs are pruned by the maximum difference between their rows of the table, and the rest are verified.

Pruning alone would still visit all pairs, so most pivots are chosen to define cells that serve as shuffle keys. The 64
bits are split into r + 3 blocks, and each block has a *family* of pivots that differ from the first pivot only within
that block. A fingerprint's distances to a family, minus its distance to the first pivot, depend on that block alone.
A matching pair is identical in at least three blocks, so it agrees on three whole families, and those coordinates
define a cell. There are no false negatives. For r = 2 a fingerprint belongs to ten cells, each one of about 2^36.

Fingerprints are deduplicated before the search. A cell with too many near duplicates is split again in the same way,
using families over the bits in which its members may still differ, so the work stays linear. Each task returns a
spanning forest instead of all matching pairs.

Edge cases: a null text has no words, and a text without words has fingerprint zero, which is matched like any other.
Every input row gets a result. Rows with null ids are clustered too, but a component's id is null only if all its ids
are. Texts are never truncated. Empty input produces empty output. Other columns are ignored, regardless of their names.
"""

from collections.abc import Iterator
from itertools import combinations, product, repeat
from random import Random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from turnfold.llm.batches import apply_arrow_udf, rebatch_by_size
from turnfold.llm.documents import identity, materialize_lookup, without
from turnfold.llm.expressions import sanitize_text
from turnfold.operators.components import connected_components, label_local_components
from turnfold.operators.joins import salted_join
from turnfold.schema import BIGINT, build_schema
from turnfold.sources.small_tables import create_local_df
from turnfold.workspace import materialize

BITS = 64
HASH_SEED = 42

_MATCHING_FAMILIES = 3
_MEMBER_CHUNK_BYTES = 1 << 18

# Seeded random bits: the first pivot, the XOR masks that derive a family from it, and extra pivots for the table.
_RANDOM_BITS = np.frombuffer(Random(0).randbytes(32 * 8), "<i8").tolist()
_FIRST_PIVOT = _RANDOM_BITS[0]
_FAMILY_FLIPS = _RANDOM_BITS[1:9]
_FURTHER_PIVOTS = _RANDOM_BITS[9:]
_ALL_BITS = -1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: a bit is set if it is set in the XXH64 of over half the shingles, counting duplicates.

    Only A-Z are lowercased, and words are split on ASCII whitespace. Fewer than ``shingle_words`` words form one shingle.
    """

    def hash_text(encoded: bytes) -> int:
        words = encoded.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    return apply_arrow_udf(
        lambda texts: pa.array(map(hash_text, texts.to_pylist()), pa.int64()),
        text.cast("binary"),
        "long",
    )


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the minimum id in its connected component."""
    members = _assign_groups(docs, shingle_words, max_bits)
    return members.select(
        "identity.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns, chosen by minimum id and then minimum text digest."""
    members = (
        _assign_groups(docs, shingle_words, max_bits)
        .groupBy("identity", "keeper")
        .count()
    )
    duplicates = materialize(members.where("identity != keeper OR count > 1"))
    repeated_canonical = duplicates.where("identity = keeper").select("identity")
    if repeated_canonical.isEmpty():
        return without(docs, duplicates)
    rows = docs.select(identity().alias("identity"), struct("*").alias("row"))
    deduplicated = (
        rows.join(materialize_lookup(repeated_canonical), "identity")
        .dropDuplicates(["identity"])
        .select("row.*")
    )
    return without(docs, duplicates).union(deduplicated)


def link_fingerprints(
    fingerprints: DataFrame, max_bits: int = 2, max_cell_size: int = 1024
) -> DataFrame:
    """Return edges between ``fingerprint`` values that form the same components as all pairs within ``max_bits``.

    Cells are split until they have at most ``max_cell_size`` members, or too few free bits to hold many more.
    """
    num_families = max_bits + _MATCHING_FAMILIES
    if not _MATCHING_FAMILIES <= num_families <= BITS:
        raise ValueError(
            f"Fingerprints cannot be linked at a distance of {max_bits} bits"
        )
    pending = (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("*", "0L AS cell", f"{_ALL_BITS}L AS free")
    )
    cell_size = count("*").over(Window.partitionBy("cell"))
    needs_split = (col("crowd") > max_cell_size) & (bit_count("free") > num_families)
    finalized = pending.limit(0)
    free_masks = [_ALL_BITS]
    while free_masks:
        subcells = _split_cells(pending, free_masks, num_families)
        members = materialize(
            subcells.withColumn("crowd", cell_size).where("crowd > 1")
        )
        finalized, pending = finalized.union(
            members.where(~needs_split).drop("crowd")
        ), members.where(needs_split)
        free_masks = [row.free for row in pending.select("free").distinct().collect()]

    family_pivots = [
        _FIRST_PIVOT ^ flips & block
        for block, flips in product(
            _split_bit_mask(_ALL_BITS, num_families), _FAMILY_FLIPS
        )
    ]
    pivots = np.array([_FIRST_PIVOT, *family_pivots, *_FURTHER_PIVOTS]).view(np.uint64)

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_batch in rebatch_by_size(
            (batch["members"] for batch in batches), _MEMBER_CHUNK_BYTES
        ):
            yield _link_within_cells(cell_batch, pivots, max_bits)

    cells = finalized.groupBy("cell").agg(collect_list("fingerprint").alias("members"))
    return cells.select("members").mapInArrow(
        link_partition, "fingerprint long, other long"
    )


def _split_bit_mask(mask: int, num_blocks: int) -> list[int]:
    """Distribute the set bits of ``mask`` round-robin across ``num_blocks`` masks."""
    bits = [
        _to_signed(1 << position) for position in range(BITS) if mask >> position & 1
    ]
    return [sum(bits[offset::num_blocks]) for offset in range(num_blocks)]


def _split_cells(
    members: DataFrame, free_masks: list[int], num_families: int
) -> DataFrame:
    """Assign each member to one smaller ``cell`` per combination of matching families. Other blocks stay ``free``."""
    layouts = [
        (free_mask, _split_bit_mask(free_mask, num_families))
        for free_mask in free_masks
    ]
    layouts = broadcast(
        create_local_df(
            members.sparkSession,
            layouts,
            build_schema(free=BIGINT, blocks=ArrayType(BIGINT)),
        )
    )
    pivot_xor = f"fingerprint ^ {_FIRST_PIVOT}L"

    def hash_coordinates(family: int) -> Column:
        distances = [
            f"bit_count({pivot_xor} ^ ({flips}L & blocks[{family}]))"
            for flips in _FAMILY_FLIPS
        ]
        return xxhash64(
            *[expr(f"{distance} - bit_count({pivot_xor})") for distance in distances]
        )

    def build_subcell(matching_families: tuple[int, ...]) -> Column:
        free_mask = expr(
            " ^ ".join(["free", *[f"blocks[{family}]" for family in matching_families]])
        )
        cell_id = xxhash64(
            "cell",
            free_mask,
            *[col("coordinates")[family] for family in matching_families],
        )
        return struct(cell_id.alias("cell"), free_mask.alias("free"))

    hashed = members.join(layouts, "free").withColumn(
        "coordinates", array(*map(hash_coordinates, range(num_families)))
    )
    family_combinations = combinations(range(num_families), _MATCHING_FAMILIES)
    return hashed.select(
        "fingerprint", inline(array(*map(build_subcell, family_combinations)))
    )


def _link_within_cells(
    cells: pa.ListArray, pivots: np.ndarray, max_bits: int
) -> pa.RecordBatch:
    """Return a spanning forest of matches, comparing members ``offset`` positions apart in all cells at once."""
    members = cells.flatten().to_numpy()
    cell_ids = np.append(cells.value_parent_indices(), -1)
    bits = members.view(np.uint64)
    distances = np.bitwise_count(bits[:, None] ^ pivots).astype(np.int8)
    edges = [np.empty((2, 0), int)]
    left = np.arange(len(members))
    offset = 1
    while len(left := left[cell_ids[left + offset] == cell_ids[left]]):
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1) <= max_bits
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset]) <= max_bits
        ]
        edges.append(np.stack([matches, matches + offset]))
        offset += 1
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = nodes[
        label_local_components(*node_indices[np.hstack(edges)], size=len(nodes))
    ]
    return pa.record_batch(
        {"fingerprint": nodes[nodes != roots], "other": roots[nodes != roots]}
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, and the identity of its cluster's canonical row as ``keeper``."""
    hashed_docs = docs.select(
        identity().alias("identity"),
        fingerprint(sanitize_text(), shingle_words).alias("fingerprint"),
    )
    hashed_docs = materialize(hashed_docs)
    nulls_last = struct(col("identity.doc_id").isNull().alias("unnamed"), "identity")
    groups = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(nulls_last).alias("least"), count("*").alias("n")
        )
    )
    components = connected_components(link_fingerprints(groups, max_bits)).toDF(
        "fingerprint", "leader"
    )
    # Most documents are in singleton clusters, which need no row in the lookup tables below.
    duplicates = salted_join(groups, components, ["fingerprint"]).where(
        "n > 1 OR leader IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("leader", coalesce("leader", "fingerprint"))
    )
    canonical = materialize(
        duplicates.groupBy("leader").agg(F.min("least")["identity"].alias("keeper"))
    )
    canonical_lookup = materialize(
        salted_join(duplicates, canonical, ["leader"]).select("fingerprint", "keeper")
    )
    return salted_join(hashed_docs, canonical_lookup, ["fingerprint"]).withColumn(
        "keeper", coalesce("keeper", "identity")
    )


def _to_signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)
