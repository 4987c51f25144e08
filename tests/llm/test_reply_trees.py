"""Test reply tree paths against a brute-force reference, and chat template round trips. All messages are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.conftest import COLLIDING_COLUMN_NAMES
from tests.support.session import executed_plans
from turnfold.llm.chat_template import ChatTemplate
from turnfold.llm.queries import chat_round_trip
from turnfold.llm.reply_trees import DEFAULT_TEMPLATE, format_conversations
from turnfold.schema import BIGINT, TEXT, build_schema
from turnfold.sources.small_tables import create_local_df

MESSAGE_SCHEMA = build_schema(
    tree_id=BIGINT,
    message_id=BIGINT,
    parent_id=BIGINT,
    role=TEXT,
    text=TEXT,
    score=BIGINT,
)
TURN_SCHEMA = build_schema(conv_id=BIGINT, turn=BIGINT, role=TEXT, text=TEXT)


def texts_by_leaf(conversations):
    rows = conversations.select(
        "tree_id", "leaf_id", DEFAULT_TEMPLATE.read_turns(col("text"))["text"]
    ).collect()
    return {(tree_id, leaf_id): texts for tree_id, leaf_id, texts in rows}


@pytest.mark.parametrize("branches", [2, None])
def test_top_branches_match_brute_force(spark, branches):
    rng, messages, expected = random.Random(7), [], {}
    for tree_id in range(6):
        paths, scores = {None: []}, [rng.randrange(3) for _ in range(40)]
        for message_id, score in enumerate(scores):
            parent_id = (
                rng.randrange(max(message_id - 4, 0), message_id)
                if message_id
                else None
            )
            paths[message_id] = [*paths[parent_id], message_id]
            messages.append(
                (tree_id, message_id, parent_id, "user", str(message_id), score)
            )
        internal_nodes = {
            message_id for path in paths.values() for message_id in path[:-1]
        }
        leaf_paths = [
            path for path in paths.values() if path and path[-1] not in internal_nodes
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[message_id] for message_id in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, path[-1]): list(map(str, path)) for path in leaf_paths[:branches]
        }
    assert (
        texts_by_leaf(
            format_conversations(
                create_local_df(spark, messages, MESSAGE_SCHEMA), branches=branches
            )
        )
        == expected
    )


def test_treats_orphans_as_roots_drops_cycles_and_deduplicates_ids(spark):
    edges = [
        (1, 1, 99, "orphan"),
        (1, 2, 1, "b"),
        (1, 2, 1, "a"),
        (None, 1, None, "root"),
        (None, None, 1, "unnamed"),
    ]
    edges += [
        (2, 1, 2, "loop"),
        (2, 2, 1, "loop"),
        (2, 3, 2, "below"),
        (2, 4, 4, "itself"),
    ]
    messages = create_local_df(
        spark, [(*ids, None, text, None) for *ids, text in edges], MESSAGE_SCHEMA
    )
    assert texts_by_leaf(format_conversations(messages)) == {
        (1, 2): ["orphan", "a"],
        (None, None): ["root", "unnamed"],
    }


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_prevents_turn_injection_and_limits_loss_mask_to_assistant_turns(
    spark, template
):
    rng = random.Random(9)
    fragments = [*template.controls, *"<|>/s\\\n$😀\ufeff"]
    cases = [
        ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3)]
        for _ in range(200)
    ]
    messages = [
        (tree_id, 0, None, role, question, 0)
        for tree_id, (role, question, _) in enumerate(cases)
    ]
    messages += [
        (tree_id, 1, 0, "assistant", answer, 0)
        for tree_id, (_, _, answer) in enumerate(cases)
    ]
    formatted = format_conversations(
        create_local_df(spark, messages, MESSAGE_SCHEMA), template
    )
    loss_texts_col = template.read_trained_texts(col("text"), col("loss_spans"))
    rows = sorted(
        formatted.select(
            "tree_id", "text", template.read_turns(col("text")), loss_texts_col
        ).collect()
    )
    for (_, text, turns, loss_texts), (role, question, answer) in zip(
        rows, cases, strict=True
    ):
        assert (turns, loss_texts) == (
            [(role, question), ("assistant", answer)],
            [answer],
        )
        assert text.count(template.after_text.strip()) == 2 and "[INST]" not in text


def test_edge_case_turns_are_preserved_in_deterministic_order(spark):
    ordered_turns = [(0, "user", None), (1, "assistant", "a"), (1, "assistant", "a")]
    ordered_turns += [(1, "user", "é" * 200_000), (None, None, "z")]
    turns = create_local_df(
        spark,
        [(conv_id, *turn) for conv_id in (None, 1) for turn in reversed(ordered_turns)],
        TURN_SCHEMA,
    )
    turns = turns.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "aa")]
    with executed_plans(spark) as plans:
        actual = {row[0]: row[1:5] for row in chat_round_trip(turns).collect()}
    assert actual == dict.fromkeys([None, 1], (5, digests[0], 2, digests[1]))
    assert not re.search("Python|Arrow|Pandas", "".join(plans))
    assert chat_round_trip(turns.limit(0)).collect() == []
