"""Health metrics per bot configuration. These jobs take the output of ``extract_log_entries``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, unix_micros

from turnfold.functions.labels import is_fallback, is_transfer
from turnfold.functions.text import phrase
from turnfold.functions.times import HOUR, micros_between, period_start
from turnfold.operators.figures import entry_count, least, tally
from turnfold.operators.ranking import top_n_per_group
from turnfold.operators.timeline import Timeline, previous_value

BOT_COLUMN = "configuration_name"


def detect_fallback_spikes(
    entries: DataFrame,
    baseline_hours: int = 168,
    min_fallbacks: int = 5,
    spike_factor: float = 2,
) -> DataFrame:
    """Return hourly counts per bot, flagging hours whose fallback rate spikes above the trailing baseline."""
    hour = period_start("timestamp", HOUR).alias("hour_start")
    hourly_counts = tally(
        entries.dropna(subset=BOT_COLUMN),
        [BOT_COLUMN, hour],
        entries=entry_count(),
        fallbacks=entry_count(is_fallback()),
    )
    baseline_window = (
        Window.partitionBy(BOT_COLUMN)
        .orderBy(unix_micros("hour_start"))
        .rangeBetween(-baseline_hours * HOUR, -HOUR)
    )
    return hourly_counts.withColumn(
        "baseline",
        F.sum("fallbacks").over(baseline_window)
        / F.sum("entries").over(baseline_window),
    ).selectExpr(
        "*",
        f"(fallbacks >= {min_fallbacks} AND fallbacks / entries > {spike_factor} * baseline) IS TRUE AS spike",
    )


def compare_revisions(entries: DataFrame) -> DataFrame:
    """Compute each deployed revision's fallback and transfer rates and their change from the previous revision."""
    revisions = tally(
        entries.dropna(subset=[BOT_COLUMN, "revision_name"]),
        [BOT_COLUMN, "revision_name"],
        first_seen=least("timestamp"),
        entries=entry_count(),
        fallbacks=entry_count(is_fallback()),
        transfers=entry_count(is_transfer()),
    ).selectExpr(
        "*",
        "fallbacks / entries AS fallback_rate",
        "transfers / entries AS transfer_rate",
    )
    # Window partitions hold one row per deployment, regardless of a bot's log volume.
    revision_window = Window.partitionBy(BOT_COLUMN).orderBy(
        "first_seen", "revision_name"
    )
    return revisions.drop("fallbacks", "transfers").withColumns(
        {
            "previous_revision": lag("revision_name").over(revision_window),
            "fallback_change": col("fallback_rate")
            - lag("fallback_rate").over(revision_window),
            "transfer_change": col("transfer_rate")
            - lag("transfer_rate").over(revision_window),
        }
    )


def find_longest_log_gaps(entries: DataFrame, limit: int = 10) -> DataFrame:
    """Return each bot's longest gaps between log entries, which may indicate outages or lost logs."""
    timestamps = entries.dropna(subset=[BOT_COLUMN, "timestamp"]).selectExpr(
        BOT_COLUMN, "timestamp AS silent_until"
    )
    gaps = (
        Timeline.of(timestamps, [BOT_COLUMN], ["silent_until"])
        .add(silent_from=previous_value("silent_until"))
        .rows()
        .dropna()
    )
    gap_durations = gaps.withColumn(
        "length_us", micros_between("silent_from", "silent_until")
    )
    longest_gaps = top_n_per_group(
        gap_durations, [BOT_COLUMN], [desc("length_us"), "silent_from"], limit
    )
    return longest_gaps.select(
        BOT_COLUMN, "position", "silent_from", "silent_until", "length_us"
    )


def get_top_fallback_phrases(entries: DataFrame, limit: int = 20) -> DataFrame:
    """Return each bot's most frequent fallback utterances, normalized for case and whitespace."""
    utterances = (
        entries.where(is_fallback())
        .withColumn("phrase", phrase("inputTranscript"))
        .dropna(subset="phrase")
    )
    phrase_counts = tally(utterances, [BOT_COLUMN, "phrase"], entries=entry_count())
    top_phrases = top_n_per_group(
        phrase_counts, [BOT_COLUMN], [desc("entries"), "phrase"], limit
    )
    return top_phrases.select(BOT_COLUMN, "position", "phrase", "entries")
