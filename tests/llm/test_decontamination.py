"""Test phrase search against a brute-force reference, and the contamination thresholds. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import collect_list, sort_array

from tests.llm.corpus import documents
from tests.support.rows import records
from tests.support.session import executed_plans, get_physical_plan
from turnfold.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
    drop_contaminated,
)
from turnfold.llm.phrase_index import find_phrases, build_inverted_index
from turnfold.schema import BIGINT, TEXT, build_schema
from turnfold.sources.small_tables import create_local_df
from turnfold.workspace import materialize, setting


def reference_phrase_matches(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            remaining = remaining[word == remaining[0] :]
            if not remaining:
                yield start, end
                break


def test_phrase_and_proximity_matches_equal_brute_force(spark):
    rng = random.Random(5)
    texts, phrases = (
        [rng.choices("aaaabbbccde", k=rng.randint(1, max_words)) for _ in range(40)]
        for max_words in (60, 7)
    )
    docs = documents(spark, [", ".join(words).upper() for words in texts])
    phrases_df = spark.createDataFrame(
        zip([*phrases, ["a", "absent"], [], None]), "phrase array<string>"
    )
    matches = find_phrases(
        docs, materialize(build_inverted_index(docs)), phrases_df, slop=2
    )
    actual = matches.select("identity.doc_id", "phrase", "start", "end")
    assert sorted(
        (doc_id, tuple(phrase), *span) for doc_id, phrase, *span in actual.collect()
    ) == sorted(
        (doc_id, phrase, *span)
        for doc_id, words in enumerate(texts)
        for phrase in set(map(tuple, phrases))
        for span in reference_phrase_matches(words, phrase, 2)
    )


def test_contamination_threshold_is_five_percent(spark):
    item = [f"i{i}" for i in range(15)]
    filler = [f"f{i}" for i in range(248)]
    texts = [
        item[:13] + filler[:247],
        item[2:] + filler,
        item[:12],
        [*item[:7], "extra", *item[7:]],
        item * 2,
    ]
    docs = documents(spark, [*map(" ".join, texts), "ÉTÉ chaud", "été CHAUD!"])
    benchmark = create_local_df(
        spark,
        [(7, " ".join(item)), (8, "été chaud")],
        build_schema(item_id=BIGINT, text=TEXT),
    )
    with executed_plans(spark) as plans:
        actual = records(
            summarize_contamination(docs, find_benchmark_matches(docs, benchmark))
        )
    assert actual == [
        (0, 260, 13, [7], [], True),
        (1, 261, 13, [7], [], False),
        (2, 12, 0, [], [], False),
        (3, 16, 0, [], [7], False),
        (4, 30, 30, [7], [], True),
        (5, 2, 0, [], [], False),
        (6, 2, 2, [8], [], True),
    ]
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, ["some words", None])
    benchmark = create_local_df(spark, [], build_schema(item_id=BIGINT, text=TEXT))
    assert records(drop_contaminated(docs, benchmark)) == records(docs)


def test_indexes_every_word_without_sort_or_shuffle(spark):
    index = build_inverted_index(
        documents(spark, ["to be or not to be", None, "", "Be"])
    )
    assert not re.search("Sort|Exchange|Aggregate", get_physical_plan(index))
    postings = index.groupBy("term").agg(
        sort_array(collect_list("position")).alias("positions")
    )
    assert records(postings, "positions") == [([0, 1, 5],), ([0, 4],), ([2],), ([3],)]


def test_position_shuffle_excludes_anchors_column(spark):
    docs = documents(
        spark, ["one two three four", "four two", "one two and three four"]
    )
    phrases_df = spark.createDataFrame(
        zip([["one", "two", "three", "four"]]), "phrase array<string>"
    )
    with executed_plans(spark) as plans, setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        matches = find_phrases(
            docs, materialize(build_inverted_index(docs)), phrases_df, slop=1
        )
    assert records(matches, "identity.doc_id", "extra_words") == [(0, 0), (2, 1)]
    shuffle_inputs = re.findall(
        r"Input .*\nArguments: hashpartitioning\(doc#\w+, position", "".join(plans)
    )
    assert shuffle_inputs and "anchors" not in "".join(shuffle_inputs)


def test_null_and_duplicate_rows_each_produce_one_result(spark):
    contaminated_text = "two quoted words"
    rows = [
        (None, contaminated_text),
        (1, None),
        (2, ""),
        (3, contaminated_text),
        (3, contaminated_text),
        (3, "words quoted two"),
    ]
    docs = create_local_df(spark, rows, build_schema(doc_id=BIGINT, text=TEXT))
    benchmark = create_local_df(
        spark,
        [(7, "quoted words")] * 2 + [(8, None)],
        build_schema(item_id=BIGINT, text=TEXT),
    )
    assert records(
        summarize_contamination(docs, find_benchmark_matches(docs, benchmark)),
        "doc_id",
        "n_words",
        "n_hit",
        "items",
    ) == [
        (None, 3, 2, [7]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 3, 0, []),
        (3, 3, 2, [7]),
        (3, 3, 2, [7]),
    ]
