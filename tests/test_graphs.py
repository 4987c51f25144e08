"""Test connected components, Markov hitting probabilities and sequential patterns against reference results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from turnfold.operators.components import connected_components
from turnfold.operators.markov import reach_probability
from turnfold.operators.sequences import (
    condense_sequence,
    mine_frequent_patterns,
    build_weighted_sequences,
)
from turnfold.operators.skew import SLICE_ROWS_SETTING
from turnfold.operators.timeline import Timeline
from turnfold.schema import BIGINT, TEXT, build_schema
from turnfold.sources.small_tables import create_local_df
from turnfold.workspace import setting


def get_component_members(components_df):
    members = defaultdict(set)
    for node, component_id in components_df.collect():
        members[component_id].add(node)
    return sorted(map(sorted, members.values()))


def subsequences(items, max_length):
    patterns = {()}
    for item in items:
        patterns |= {
            (*pattern, item) for pattern in patterns if len(pattern) < max_length
        }
    return patterns - {()}


@pytest.mark.parametrize("slice_rows", ["10", "50000"])
def test_connected_components_handles_chains_stars_and_pairs(spark, slice_rows):
    chain = [f"chain-{i}" for i in range(600)]
    star = [f"star-{i}" for i in range(300)]
    pairs = [[f"left-{i}", f"right-{i}"] for i in range(50)]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *map(tuple, pairs),
        ("alone", "alone"),
    ]
    edges_df = create_local_df(
        spark, random.Random(1).sample(edges, len(edges)), build_schema("one", "other")
    )
    with setting(spark, SLICE_ROWS_SETTING, slice_rows):
        assert get_component_members(connected_components(edges_df)) == sorted(
            map(sorted, [chain, star, *pairs, ["alone"]])
        )


def test_reach_probability_accounts_for_cycles(spark):
    transitions = [
        ("a", "b", 1),
        ("a", "goal", 9),
        ("a", None, 10),
        ("b", "a", 1),
        ("b", "c", 9),
        ("c", "d", 5),
    ]
    transitions += [("d", "c", 4), ("d", None, 1), ("goal", "c", 9)]
    transitions_df = create_local_df(
        spark, transitions, build_schema("state", "following", times=BIGINT)
    )
    result = {
        state: metrics
        for state, *metrics in reach_probability(transitions_df, "goal").collect()
    }
    prob_from_a = 0.45 / (1 - 0.05 * 0.1)
    assert result == {
        "a": [20, pytest.approx(prob_from_a, abs=1e-12)],
        "b": [10, pytest.approx(prob_from_a / 10, abs=1e-12)],
        "c": [5, 0],
        "d": [5, 0],
        "goal": [9, 1],
    }


def test_reach_probability_converges_on_large_graph_with_low_exit_probability(spark):
    transitions = [
        ("a", "b", 1000),
        ("b", "a", 999),
        ("b", "goal", 1),
        ("x", "y", 1),
        ("y", "x", 1),
    ]
    transitions += [
        (f"start-{i}", next_state, 1) for i in range(2600) for next_state in ("a", "x")
    ]
    result_df = reach_probability(
        create_local_df(
            spark, transitions, build_schema("state", "following", times=BIGINT)
        ),
        "goal",
    )
    probs = dict(result_df.drop("visits").collect())
    assert [probs[state] for state in ("a", "start-7", "x")] == [
        pytest.approx(1),
        pytest.approx(0.5),
        0,
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from("aaabbcd"), max_size=60), st.integers(1, 5))
def test_condense_sequence_preserves_subsequences_up_to_max_length(items, max_length):
    assert subsequences(
        condense_sequence(items, max_length), max_length
    ) == subsequences(items, max_length)


def test_condense_sequence_bounds_length_of_repetitive_input():
    assert len(condense_sequence(list("ab" * 5000 + "c" + "ab" * 5000), 5)) <= 20


def test_patterns_of_paged_sequences_match_brute_force(spark):
    rng = random.Random(2)
    sequences = [rng.choices("aabbcde", k=rng.randrange(1, 8)) for _ in range(80)]
    sequences += [list("ab" * 300 + "e" + "ab" * 20 + "d")] * 2
    events = [
        (key, position, item)
        for key, items in enumerate(sequences)
        for position, item in enumerate(items)
    ]
    timeline = Timeline.of(
        create_local_df(spark, events, build_schema(key=BIGINT, at=BIGINT, item=TEXT)),
        ["key"],
        ["at"],
    )
    patterns_df = mine_frequent_patterns(
        build_weighted_sequences(timeline, "item", max_length=4, page_steps=5),
        3,
        max_length=4,
    )
    support = Counter(
        pattern for items in sequences for pattern in subsequences(items, 4)
    )
    assert {tuple(row.pattern): row.support for row in patterns_df.collect()} == {
        pattern: count for pattern, count in support.items() if count >= 3
    }
