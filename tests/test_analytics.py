"""Tests for analytics and parameters not covered by the SQL definitions. All turns are synthetic."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from math import ceil, floor, sqrt

import pytest

from tests.support.compare import assert_tables_equal, run_sql_definition
from tests.support.rows import create_logs_df, records, turn
from turnfold.analytics import queries
from turnfold.analytics.friction import get_appointment_stages, compute_funnel
from turnfold.analytics.journeys import top_intent_paths
from turnfold.analytics.service import sample_for_review
from turnfold.analytics.sketches import estimate_reach_between, build_reach_sketches
from turnfold.schema import SESSION_KEYS, TRANSFER_INTENT
from turnfold.sessions.conversations import split_conversations
from turnfold.sources.data_folder import read_turns
from turnfold.sources.logs import extract_turns


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(request.param)


def holds(path, pattern):
    remaining = iter(path)
    return all(intent in remaining for intent in pattern)


def test_frequent_sequences_match_brute_force(spark, data_dir):
    path_counts = Counter(
        map(tuple, run_sql_definition("intent_paths", data_dir)["intents"].to_pylist())
    )
    intents = {intent for path in path_counts for intent in path}
    min_support = max(10, ceil(path_counts.total() / 200))
    expected, frequent_patterns = [], [()]
    for length in range(1, 6):
        candidates = [
            (*pattern, intent) for pattern in frequent_patterns for intent in intents
        ]
        support = {
            pattern: sum(
                count for path, count in path_counts.items() if holds(path, pattern)
            )
            for pattern in candidates
        }
        frequent_patterns = [
            pattern for pattern in candidates if support[pattern] >= min_support
        ]
        expected += [
            (" > ".join(pattern), length, support[pattern])
            for pattern in frequent_patterns
        ]
    assert records(queries.frequent_intent_sequences(spark, data_dir)) == sorted(
        expected
    )


def test_transfer_probabilities_satisfy_markov_equations(spark, data_dir):
    result = {
        row.intent: row
        for row in queries.eventual_transfer_probability(spark, data_dir).collect()
    }
    successor_probs = defaultdict(list)
    for path in run_sql_definition("intent_paths", data_dir)["intents"].to_pylist():
        for intent, next_intent in pairwise([*path, None]):
            successor_probs[intent].append(
                result[next_intent].probability if next_intent else 0
            )
    assert result.keys() == successor_probs.keys()
    for intent, probs in successor_probs.items():
        expected = 1 if intent == TRANSFER_INTENT else sum(probs) / len(probs)
        assert (result[intent].visits, result[intent].probability) == (
            len(probs),
            pytest.approx(expected, abs=1e-12),
        )


def test_top_paths_are_not_truncated_by_small_budget(spark, odd_dir):
    assert_tables_equal(
        top_intent_paths(read_turns(spark, odd_dir), budget=12),
        run_sql_definition("top_intent_paths", odd_dir),
    )


def test_rolling_reach_approximates_exact_counts(spark, data_dir):
    turns_pdf = run_sql_definition("delivered_turns", data_dir).to_pandas()
    estimates = records(queries.approx_rolling_reach(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        set(zip(turns_pdf.load_date, turns_pdf.canal, strict=True))
    )
    for day, channel, session_count, customer_count in estimates:
        week_pdf = turns_pdf[
            turns_pdf.load_date.between(day - timedelta(days=6), day)
            & (turns_pdf.canal == channel)
        ]
        assert session_count == pytest.approx(week_pdf.sessionid.nunique(), rel=0.02)
        assert customer_count == pytest.approx(
            week_pdf.clavecliente[week_pdf.clavecliente != ""].nunique(), rel=0.02
        )


def test_sketches_have_bounded_size_and_support_custom_date_ranges(spark):
    turns_df = spark.range(300_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id div 100000)) AS load_date",
        "string(id % 150000) AS sessionid",
        "'' AS clavecliente",
    )
    sketches_df = build_reach_sketches(turns_df)
    assert max(len(row.session_ids) for row in sketches_df.collect()) < 20_000
    assert records(
        estimate_reach_between(sketches_df, date(2024, 1, 2), date(2024, 1, 9))
    ) == [("speech", pytest.approx(150_000, rel=0.03), 0)]


def test_gap_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    turns_pdf = (
        run_sql_definition("distinct_turns", data_dir).to_pandas().sort_values("seq")
    )
    turns_pdf["gap"] = turns_pdf.groupby(
        list(SESSION_KEYS)
    ).timestamp.diff() / timedelta(microseconds=1)
    quantiles = records(queries.approx_turn_gap_quantiles(spark, data_dir))
    assert len(quantiles) == 12
    for channel, percentile, count, estimate in quantiles:
        gaps = sorted(turns_pdf[turns_pdf.canal == channel].gap.dropna())
        min_rank = max(floor(count * (percentile - 0.5) / 100), 1)
        max_rank = min(ceil(count * (percentile + 0.5) / 100), count)
        assert (
            count == len(gaps) and gaps[min_rank - 1] <= estimate <= gaps[max_rank - 1]
        )


def test_frequent_utterances_are_within_error_bounds(spark, large_dir):
    counts = Counter(
        run_sql_definition("delivered_phrases", large_dir)["phrase"].to_pylist()
    )
    total = counts.total()
    actual_rows = records(queries.approx_frequent_utterances(spark, large_dir))
    assert {
        utterance for utterance, count in counts.items() if count >= 0.005 * total
    } <= {row[0] for row in actual_rows}
    for utterance, estimate, reported_total in actual_rows:
        assert reported_total == total and counts[utterance] >= 0.004 * total
        assert abs(estimate - counts[utterance]) <= 0.001 * total


def test_stratified_sample_is_complete_unbiased_and_deterministic(spark, sample_dir):
    sessions_pdf = (
        run_sql_definition("session_facts", sample_dir)
        .to_pandas()
        .sort_values(["started_at", "sessionid"])
    )
    strata = sessions_pdf.groupby(["load_date", "canal"])
    sessions_pdf = sessions_pdf.assign(
        place=strata.cumcount() + 0.5,
        stratum_sessions=strata.sessionid.transform("size"),
    )
    sample = queries.sample_sessions_for_review(spark, sample_dir).toArrow()
    sampled_pdf = sample.to_pandas().merge(sessions_pdf, validate="one_to_one")
    assert len(sampled_pdf) == sample.num_rows == strata.size().clip(upper=5).sum()
    assert abs(
        (sampled_pdf.place / sampled_pdf.stratum_sessions).mean() - 0.5
    ) <= 1.5 / sqrt(len(sampled_pdf))
    assert_tables_equal(
        sample_for_review(read_turns(spark, sample_dir).repartition(5)), sample
    )


def test_turn_advances_at_most_one_funnel_stage(spark):
    multi_stage_fields = {
        "intent_name": "agendarCita",
        "slot_type": "sucursal",
        "foliocita": "F1",
    }
    turns = [
        turn(1, "10:00:00", slot_type="fecha"),
        *[turn(2, "10:01:00", **multi_stage_fields)] * 2,
    ]
    turns += [turn(3, "11:00:00", "idle")]
    turns += [
        turn(row_id, "12:00:00", "done", **multi_stage_fields) for row_id in (4, 5, 7)
    ]
    turns += [turn(6, "12:00:00", "done", slot_type="fecha")]
    assert records(
        compute_funnel(
            extract_turns(create_logs_df(spark, turns)), get_appointment_stages()
        )
    ) == [("speech", 3, 2, 1, 1, 1)]


def test_conversation_can_span_multiple_days(spark):
    timestamps = [
        "2024-01-15T00:00:00",
        "2024-01-17T02:00:00",
        "2024-01-19T04:00:00",
        "2024-01-21T06:00:00.000001",
    ]
    turns_df = extract_turns(
        create_logs_df(
            spark,
            [turn(row_id, timestamp) for row_id, timestamp in enumerate(timestamps)],
        )
    )
    conversations_df = split_conversations(turns_df, longest_pause=timedelta(hours=50))
    assert records(conversations_df, "turns", "days", "duracion") == [
        (1, 1, "00:00:00"),
        (3, 3, "100:00:00"),
    ]
