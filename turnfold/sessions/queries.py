"""Entry points for running the session jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from turnfold.sessions import conversations, outcomes, report, summaries, turns
from turnfold.sources.data_folder import read_table, read_turns, create_scratch_table


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 28-column report with one row per session and day, newest first."""
    return report.build_session_report(read_table(spark, data_dir, "bot_logs"))


def legacy_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session report from a legacy deployment's logs. Entries without a valid timestamp are quarantined."""
    return report.build_session_report(
        read_table(spark, data_dir, "legacy_logs"),
        create_scratch_table(spark, "quarantine"),
    )


def prepare_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log entries that belong to a session, each with its channel and transcript."""
    return turns.prepare_turns(read_turns(spark, data_dir))


def fill_turn_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in each turn's intent and knowledge domain from its session."""
    return turns.fill_turn_intents(read_turns(spark, data_dir))


def propagate_transactional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each turn as transactional if any turn in its session requests a slot."""
    return turns.propagate_transactional(read_turns(spark, data_dir))


def rank_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each turn chronologically and by how well it represents its session."""
    return turns.rank_turns(read_turns(spark, data_dir))


def session_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one national id, email and phone number per session, with the source field of each."""
    return summaries.session_contacts(read_turns(spark, data_dir))


def session_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's channel, start time, end time and duration."""
    return summaries.compute_session_times(read_turns(spark, data_dir))


def latest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently started sessions."""
    return summaries.get_latest_sessions(read_turns(spark, data_dir))


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first and last recognized intent and its outcome, such as answered or transferred."""
    return outcomes.session_outcomes(read_turns(spark, data_dir))


def session_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's full paginated dialogue, for when the report's single transcript is not enough."""
    return conversations.build_session_dialogues(read_turns(spark, data_dir))


def split_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize turns into conversations, merging across midnight and splitting at long inactivity gaps."""
    return conversations.split_conversations(read_turns(spark, data_dir))


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions whose id is shared by multiple customers."""
    return conversations.find_shared_session_ids(read_turns(spark, data_dir))
