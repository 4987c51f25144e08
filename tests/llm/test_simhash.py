"""Test SimHash fingerprints, edges and clusters against brute-force implementations."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from turnfold.llm.queries import simhash_dedup
from turnfold.llm.simhash import link_fingerprints
from turnfold.schema import BIGINT, build_schema
from turnfold.sources.small_tables import create_local_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_clusters_match_brute_force(spark, sample_dir, tmp_path, tiny_slices):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    # Add synthetic near-duplicates, since the sample only contains exact duplicates.
    docs += [
        {"doc_id": -1 - doc["doc_id"], "text": f"{doc['text']} more"}
        for doc in docs[:200]
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    components = reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(components[doc_id]))
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(simhash_dedup(spark, str(tmp_path)).collect()) == expected
    assert (
        len(set(components.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )


@pytest.mark.parametrize(("max_bits", "cell_members"), [(2, 1024), (2, 3), (4, 16)])
def test_linking_preserves_components_with_skewed_buckets_and_long_chains(
    spark, max_bits, cell_members
):
    rng, fingerprints = random.Random(max_bits), set()
    for num_variants, max_flips in [(400, 7), *[(2, max_bits)] * 300]:
        center = rng.getrandbits(64)
        flips = [
            rng.sample(range(64), rng.randint(0, max_flips))
            for _ in range(num_variants)
        ]
        fingerprints |= {
            (center ^ sum(1 << bit for bit in bits)) - 2**63 for bits in flips
        }
    fingerprints |= {(1 << length) - 1 for length in range(0, 64, 2)}
    fingerprints_df = create_local_df(
        spark,
        [(value,) for value in fingerprints] * 2,
        build_schema(fingerprint=BIGINT),
    )
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_bits
    ]
    assert reference_components(
        fingerprints,
        link_fingerprints(fingerprints_df, max_bits, cell_members).collect(),
    ) == reference_components(fingerprints, similar_pairs)
