"""Test adaptive quality rules and their quantile sketches. All texts are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import collect_by_doc_id, documents, prose
from tests.support.compare import assert_tables_equal
from tests.support.session import executed_plans
from turnfold.llm.quality_rules import (
    compute_adaptive_limits,
    evaluate_quality,
    build_quality_sketches,
)
from turnfold.llm.quantiles import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    build_sketch,
)
from turnfold.schema import BIGINT, DOUBLE, build_schema
from turnfold.sources.small_tables import create_local_df


def markup(seed):
    return prose(seed).replace(" ", "* ")


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    rng = random.Random(3)
    values = [0.0] * 200 + [rng.lognormvariate(0, 3) for _ in range(1800)]
    rows = [(1, i % 3, value) for i, value in enumerate(values)]
    df = create_local_df(spark, rows, build_schema(k=BIGINT, part=BIGINT, v=DOUBLE))
    partial_sketches = build_sketch(df, ["k", "part"], "v")
    assert_tables_equal(merge(partial_sketches, ["k"]), build_sketch(df, ["k"], "v"))
    (estimated,) = estimate_quantiles(
        partial_sketches, ["k"], {"low": 0.05, "middle": 0.5, "high": 0.99}
    ).collect()
    exact = np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf")
    assert list(estimated) == pytest.approx([1, 2000, *exact], rel=RELATIVE_ERROR)


def test_outliers_are_detected_per_source(spark):
    repetitive_text = " ".join(
        word for word in prose("stutter", 12).split() for _ in range(4)
    )
    news = documents(
        spark,
        [
            markup(0),
            repetitive_text,
            prose(1).replace(" ", "", 30),
            *map(prose, range(150)),
        ],
        source="news",
    )
    forum = documents(spark, list(map(markup, range(40))), source="forum")
    forum = forum.selectExpr("doc_id + 1000", *news.columns[1:])
    single_doc_source = documents(spark, [markup(0)], source="lone").selectExpr(
        "doc_id + 2000", *news.columns[1:]
    )
    with executed_plans(spark) as plans:
        evaluated = evaluate_quality(news.union(forum).union(single_doc_source))
        rejected = (
            evaluated.where("NOT kept").select("doc_id", "broken_rules").collect()
        )
    assert dict(rejected) == {
        0: ["symbols"],
        1: ["stutters"],
        2: ["word_length"],
        2000: ["symbols"],
    }
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


def test_limits_are_not_skewed_by_duplicates_and_apply_to_new_documents(spark):
    shards = [
        documents(spark, list(map(prose, range(20)))),
        documents(spark, [markup(0)] * 500),
    ]
    limits = compute_adaptive_limits(
        build_quality_sketches(shards[0]).union(build_quality_sketches(shards[1]))
    )
    assert collect_by_doc_id(
        evaluate_quality(documents(spark, [prose(99), markup(0)]), limits=limits),
        "kept",
    ) == [True, False]


def test_fixed_rules_at_threshold_boundaries(spark):
    passage = " ".join("abcdefghi")
    filler = [f"w{i}" for i in range(42)]
    texts = [" ".join(filler[:19]), " ".join(filler[:20])]
    texts += [" ".join([passage, *filler[offset:], passage]) for offset in (0, 1)]
    evaluated = evaluate_quality(documents(spark, texts)).selectExpr(
        "doc_id", "(n_repeat_words, base_failed) AS verdict"
    )
    assert collect_by_doc_id(evaluated, "verdict") == [
        (0, True),
        (0, False),
        (18, False),
        (18, True),
    ]
