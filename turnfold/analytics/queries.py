"""Analytics queries that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from turnfold.analytics import (
    bots,
    business,
    customers,
    friction,
    journeys,
    service,
    sketches,
)
from turnfold.sources.data_folder import (
    read_entries,
    read_table,
    read_turns,
    write_and_read_back,
)


def daily_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session, turn and outcome counts, containment rate and mean duration per day and channel."""
    return service.compute_daily_channel_kpis(read_turns(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail session durations per day and channel."""
    return service.compute_duration_percentiles(read_turns(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per day and channel, for phone line and bot capacity planning."""
    return service.peak_concurrency(read_turns(spark, data_dir))


def sample_sessions_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five sessions per day and channel for quality review."""
    return service.sample_for_review(read_turns(spark, data_dir))


def fallback_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a bot's fallback rate spiked relative to the previous week."""
    return bots.detect_fallback_spikes(read_entries(spark, data_dir))


def compare_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bot revision's fallback and transfer rates with the previous revision's."""
    return bots.compare_revisions(read_entries(spark, data_dir))


def longest_log_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten longest gaps between log entries for each bot."""
    return bots.find_longest_log_gaps(read_entries(spark, data_dir))


def top_fallback_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty phrases that most often triggered a fallback for each bot."""
    return bots.get_top_fallback_phrases(read_entries(spark, data_dir))


def intent_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between consecutive intents, including session starts and ends."""
    return journeys.compute_intent_transitions(read_turns(spark, data_dir))


def top_intent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty most common end-to-end intent paths."""
    return journeys.top_intent_paths(read_turns(spark, data_dir))


def frequent_intent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequential intent patterns across sessions."""
    return journeys.mine_frequent_intent_sequences(read_turns(spark, data_dir))


def eventual_transfer_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each intent eventually leads to an agent transfer."""
    return journeys.compute_transfer_probability(read_turns(spark, data_dir))


def fallback_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive fallbacks and their outcomes."""
    return friction.find_fallback_streaks(read_turns(spark, data_dir))


def unflagged_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that the report misses because it uses only one turn per session."""
    return friction.find_unflagged_transfers(read_turns(spark, data_dir))


def transfer_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the topics that lead to agent transfers."""
    return friction.summarize_transfer_causes(read_turns(spark, data_dir))


def slot_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reprompts and user drop-off per slot."""
    return friction.compute_slot_dropoff(read_turns(spark, data_dir))


def appointment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that complete each stage of the appointment booking funnel, per channel."""
    return friction.compute_funnel(
        read_turns(spark, data_dir), friction.get_appointment_stages()
    )


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each session with the customer's next one to measure first-contact resolution and channel switching."""
    return customers.find_repeat_contacts(read_turns(spark, data_dir))


def weekly_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new customers."""
    return customers.compute_weekly_cohorts(read_entries(spark, data_dir))


def customer_phone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's phone number history with validity periods."""
    return write_and_read_back(
        customers.build_phone_history(read_entries(spark, data_dir)), "phones"
    )


def link_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into households by shared phone numbers and emails."""
    return customers.link_customers(read_entries(spark, data_dir))


def monthly_business_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up loaded sessions by month, line of business and channel, with subtotals."""
    return business.compute_monthly_rollup(
        read_table(spark, data_dir, "loaded_sessions")
    )


def top_contact_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common contact reasons among loaded sessions, per week and channel."""
    return business.get_top_contact_reasons(
        read_table(spark, data_dir, "loaded_sessions")
    )


def branch_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked appointments per branch and week."""
    return business.count_branch_appointments(read_entries(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct session ids and customers over a rolling week."""
    return sketches.estimate_rolling_reach(
        write_and_read_back(
            sketches.build_reach_sketches(read_turns(spark, data_dir)), "reach"
        )
    )


def approx_turn_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail gaps between turns per channel, for tuning timeouts."""
    return sketches.estimate_turn_gap_quantiles(read_turns(spark, data_dir))


def approx_frequent_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent user utterances with approximate counts."""
    return sketches.estimate_frequent_utterances(read_entries(spark, data_dir))
