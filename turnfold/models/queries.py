"""Run the models on a data directory. Predictive models train on data before a cutoff date and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from turnfold.functions.times import utc_day_start
from turnfold.models import (
    anomalies,
    forecast,
    intents,
    segments,
    topics,
    transfer_risk,
)
from turnfold.sources.data_folder import read_entries, read_turns
from turnfold.workspace import create_scratch_folder

CUTOFF = date(2024, 1, 29)


def learn_intent_from_utterance(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save an intent model, then predict an intent for each utterance on or after the cutoff."""
    train_entries, test_entries = _split_at_cutoff(
        read_entries(spark, data_dir), cutoff
    )
    model = intents.train_intent_model(
        train_entries, model_path or _scratch_path(spark)
    )
    return intents.suggest_intents(test_entries, model)


def learn_transfer_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a transfer risk model, then score each session on or after the cutoff from its first turn."""
    train_turns, test_turns = _split_at_cutoff(read_turns(spark, data_dir), cutoff)
    model = transfer_risk.train_risk_model(
        train_turns, model_path or _scratch_path(spark)
    )
    return transfer_risk.score_risk(test_turns, model)


def forecast_hourly_sessions(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual session starts per hour and channel for the week starting at the cutoff."""
    return forecast.forecast_week(read_turns(spark, data_dir), cutoff)


def segment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to one of six behavioural segments."""
    return segments.segment_sessions(read_turns(spark, data_dir))


def discover_fallback_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics found in fallback utterances, each with its most frequent phrases."""
    return topics.extract_fallback_topics(read_entries(spark, data_dir))


def score_abnormal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sessions by an anomaly score based on length, turn rate, repetition and identity count."""
    return anomalies.score_sessions(read_turns(spark, data_dir))


def _split_at_cutoff(entries: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("timestamp") < utc_day_start(cutoff)
    return entries.where(is_before_cutoff), entries.where(~is_before_cutoff)


def _scratch_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/pipeline"
