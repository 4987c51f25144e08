"""Tests for the models on held-out days. The injected conversations are synthetic."""

from collections import Counter
from datetime import date, timedelta
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from tests.support.compare import assert_tables_equal, run_sql_definition
from tests.support.rows import at, create_logs_df, make_nested_entry, records, turn
from turnfold.models import queries
from turnfold.models.anomalies import score_sessions
from turnfold.models.forecast import forecast_week
from turnfold.models.intents import suggest_intents, train_intent_model
from turnfold.models.segments import FEATURE_COLUMNS, segment_sessions
from turnfold.models.topics import FAMILIAR_WORDING_TOPIC, extract_fallback_topics
from turnfold.models.transfer_risk import score_risk, train_risk_model
from turnfold.operators.ranking import top_n_per_group
from turnfold.schema import FALLBACK_INTENT, SESSION_KEYS, TRANSFER_INTENT, TURN_ORDER
from turnfold.sources.data_folder import read_entries, read_table, read_turns
from turnfold.sources.logs import extract_log_entries, extract_turns

IS_RECENT = f"load_date >= DATE '{queries.CUTOFF}'"
SYNTHETIC_WORDS = list(map("".join, product(ascii_lowercase, repeat=3)))


def test_saved_intent_model_is_accurate_on_held_out_days(spark, sample_dir, tmp_path):
    path = str(tmp_path / "model")
    predictions = queries.learn_intent_from_utterance(
        spark, sample_dir, model_path=path
    ).toArrow()
    scored = predictions.to_pandas()
    labelled = scored[~scored.intent_name.fillna("").isin(["", FALLBACK_INTENT])]
    assert (labelled.intent_name == labelled.predicted_intent).mean() >= 0.75
    assert scored.row_id.is_unique and scored.confidence.between(0, 1).all()
    assert not scored.predicted_intent.isin(["", FALLBACK_INTENT]).any()

    unlabelled_df = (
        read_entries(spark, sample_dir)
        .where(IS_RECENT)
        .withColumn("intent_name", lit(""))
    )
    rescored_df = suggest_intents(unlabelled_df, PipelineModel.load(path))
    assert_tables_equal(
        rescored_df.drop("intent_name"), predictions.drop_columns("intent_name")
    )


def test_intent_model_predicts_with_one_label_and_returns_null_with_none(
    spark, tmp_path
):
    turns = [
        turn(1, "10:00:00", intent_name="saldo", inputTranscript="🙏"),
        turn(2, "11:00:00", inputTranscript=" "),
    ]
    entries_df = extract_log_entries(create_logs_df(spark, turns))
    single_label_df = suggest_intents(
        entries_df, train_intent_model(entries_df, str(tmp_path / "one"))
    )
    assert (
        records(single_label_df, "predicted_intent", "confidence")
        == [("saldo", 1.0)] * 2
    )
    no_label_df = suggest_intents(
        entries_df,
        train_intent_model(entries_df.where("row_id = 2"), str(tmp_path / "none")),
    )
    assert records(no_label_df, "predicted_intent", "confidence") == [(None, None)] * 2


def test_intent_model_learns_rarest_of_thousands_of_classes(spark, tmp_path):
    utterances = [*SYNTHETIC_WORDS[:2000] * 2, "zzzz yyyy xxxx"]
    turns = [
        turn(row_id, "10:00:00", intent_name=text, inputTranscript=text)
        for row_id, text in enumerate(utterances)
    ]
    entries_df = extract_log_entries(create_logs_df(spark, turns))
    model = train_intent_model(entries_df, str(tmp_path / "model"), features=256)
    assert records(
        suggest_intents(entries_df.where("row_id = 4000"), model), "predicted_intent"
    ) == [(utterances[-1],)]


def test_risk_model_uses_predictive_feature_among_thousands_of_more_frequent_ones(
    spark, tmp_path
):
    noise_text = " ".join(SYNTHETIC_WORDS[:4200])
    turns = [
        turn(
            n,
            "10:00:00",
            f"calm-{n}",
            inputTranscript=f"{noise_text} {SYNTHETIC_WORDS[-n]}",
        )
        for n in range(1, 30)
    ]
    initial_intents = enumerate(["saldo", "queja"] * 20)
    turns += [
        turn(100 + n, "10:00:00", f"{intent}-{n}", intent_name=intent)
        for n, intent in initial_intents
    ]
    turns += [
        turn(200 + n, "10:01:00", f"queja-{n}", intent_name=TRANSFER_INTENT)
        for n in range(1, 40, 2)
    ]
    turns_df = extract_turns(create_logs_df(spark, turns))
    model = train_risk_model(turns_df, str(tmp_path / "model"))
    risks = dict(score_risk(turns_df, model).select("sessionid", "risk").collect())
    assert risks["queja-1"] > risks["saldo-0"] + 0.05


def test_saved_risk_model_meets_auc_and_calibration_targets_using_only_first_turns(
    spark, large_dir, tmp_path
):
    path = str(tmp_path / "model")
    predictions = queries.learn_transfer_risk(
        spark, large_dir, model_path=path
    ).toArrow()
    sessions = predictions.to_pandas()
    positives = sessions.transferred.sum()
    negatives = (~sessions.transferred).sum()
    auc = (
        sessions.risk.rank()[sessions.transferred].mean() - (positives + 1) / 2
    ) / negatives
    assert auc >= 0.64 and sessions.risk.mean() == pytest.approx(
        sessions.transferred.mean(), abs=0.02
    )

    first_turns_df = top_n_per_group(
        read_turns(spark, large_dir).where(IS_RECENT), SESSION_KEYS, TURN_ORDER, 1
    )
    rescored_df = score_risk(first_turns_df, PipelineModel.load(path))
    assert_tables_equal(
        rescored_df.drop("transferred"), predictions.drop_columns("transferred")
    )


def test_risk_defaults_to_half_without_training_data(spark, odd_dir):
    scored_df = queries.learn_transfer_risk(spark, odd_dir, cutoff=date(2020, 1, 1))
    assert records(scored_df.select("risk").distinct()) == [(0.5,)]


def test_forecast_beats_constant_baseline_without_data_leakage(spark, large_dir):
    forecast = queries.forecast_hourly_sessions(spark, large_dir).toArrow()
    hours = forecast.to_pandas()
    sessions = run_sql_definition("session_facts", large_dir).to_pandas()
    history = sessions[sessions.load_date < queries.CUTOFF]
    baseline = history.canal.value_counts() / (
        (queries.CUTOFF - history.load_date.min()).days * 24
    )
    assert (hours.actual - hours.forecast).abs().sum() <= 0.4 * (
        hours.actual - hours.canal.map(baseline)
    ).abs().sum()

    start_counts = Counter(
        zip(
            sessions.canal,
            sessions.started_at.dt.floor("h").dt.tz_localize("UTC"),
            strict=True,
        )
    )
    assert len(hours) == 3 * 168
    assert all(
        hour.actual == start_counts[hour.canal, hour.hour_start]
        for hour in hours.itertuples()
    )
    history_only_df = forecast_week(
        read_turns(spark, large_dir).where(f"NOT {IS_RECENT}"), queries.CUTOFF
    )
    assert_tables_equal(history_only_df.drop("actual"), forecast.drop_columns("actual"))


def test_one_day_of_history_forecasts_full_week_for_observed_channel_only(spark):
    turns_df = extract_turns(
        create_logs_df(
            spark, [turn(1, "10:00:00"), turn(2, "2024-01-16T09:00:00", "whatsapp:+52")]
        )
    )
    hours = forecast_week(turns_df, date(2024, 1, 16)).collect()
    assert len(hours) == 168 and sum(hour.forecast for hour in hours) == pytest.approx(
        7
    )


def test_segmentation_converges_with_low_within_cluster_variance(spark, sample_dir):
    segmented = queries.segment_sessions(spark, sample_dir).toArrow()
    features = run_sql_definition("session_facts", sample_dir).select(
        [*SESSION_KEYS, *FEATURE_COLUMNS]
    )
    assert_tables_equal(segmented.drop_columns("segment"), features)
    sessions = segmented.to_pandas()
    points = np.log1p(sessions[list(FEATURE_COLUMNS)])
    distances = (
        (
            points.to_numpy()[:, None]
            - points.groupby(sessions.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assigned_distances = distances[np.arange(len(sessions)), sessions.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_distances.sum()
        <= 0.16 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    turns_df = extract_turns(
        create_logs_df(
            spark,
            [
                turn(row_id, "10:00:00", session)
                for row_id, session in enumerate("abccc")
            ],
        )
    )
    assert records(segment_sessions(turns_df), "sessionid", "segment") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_injected_topics_are_found_despite_shared_filler_words(spark):
    fallback_counts = {
        "quiero un seguro de auto": 5,
        "Quiero un SEGURO de vida": 3,
        "la póliza de mi auto": 2,
    }
    fallback_counts |= {
        "quiero mi saldo": 2,
        "quiero la app": 4,
        "la app no abre": 2,
        "🙏": 1,
        " ": 3,
        None: 3,
    }
    utterances = [
        (FALLBACK_INTENT, text) for text in Counter(fallback_counts).elements()
    ]
    utterances += [("saldo", "no quiero un saldo de la cuenta de mi hijo")] * 20
    entries = [
        turn(n, "10:00:00", intent_name=name, inputTranscript=text)
        for n, (name, text) in enumerate(utterances)
    ]
    topics_df = extract_fallback_topics(
        extract_log_entries(create_logs_df(spark, entries * 2))
    ).where("position = 1")
    assert records(topics_df, "entries", "topic", "phrase") == [
        (3, FAMILIAR_WORDING_TOPIC, "quiero mi saldo"),
        (6, "app, abre", "quiero la app"),
        (10, "seguro, auto, vida, poliza", "quiero un seguro de auto"),
    ]


def test_injected_anomalous_sessions_rank_near_the_top(spark, sample_dir):
    start = at("10:00:00")
    anomalous_entries = [
        make_nested_entry(
            -number,
            start + timedelta(seconds=number),
            sessionid="stuck",
            inputTranscript="bueno",
        )
        for number in range(1, 500)
    ] + [
        make_nested_entry(
            -number,
            start + timedelta(minutes=number % 100 * 9),
            sessionid="probe",
            curp=f"CURP{number}",
        )
        for number in range(500, 560)
    ]
    logs_df = read_table(spark, sample_dir, "bot_logs").union(
        create_logs_df(spark, anomalous_entries * 2)
    )
    ranked = (
        score_sessions(extract_turns(logs_df))
        .toArrow()
        .to_pandas()
        .sort_values("position")
    )
    assert list(ranked.position) == list(
        range(1, run_sql_definition("session_facts", sample_dir).num_rows + 3)
    )
    assert ranked.score.is_monotonic_decreasing
    stuck, probe = (
        ranked[ranked.sessionid == name].iloc[0] for name in ("stuck", "probe")
    )
    assert (stuck.position, stuck.turns, stuck.repeats) == (1, 499, 498)
    assert probe.position <= len(ranked) / 50 and (probe.identities, probe.reason) == (
        60,
        "identities",
    )
