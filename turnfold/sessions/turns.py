"""Turn-level jobs over the output of ``extract_turns``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, length, unix_micros, when

from turnfold.functions.labels import (
    derive_channel,
    fallback_flag,
    has_slot,
    transaction_label,
    transfer_flag,
)
from turnfold.functions.text import empty_to_null, transcript
from turnfold.operators.skew import GROUP_HASH_COLUMN, group_hash, find_skewed_groups
from turnfold.operators.timeline import (
    Timeline,
    first_non_null,
    last_non_null,
    position,
)
from turnfold.schema import SESSION_KEYS, TURN_ORDER
from turnfold.workspace import materialize

# Bots log these fields only when the topic changes, so the turns in between are forward-filled.
TOPIC_FIELDS = ("intent_name", "knowledge_domain")

_TURN_KEY_COLUMNS = ("row_id", *SESSION_KEYS)


def with_transcript(turns: DataFrame) -> DataFrame:
    """Add each turn's ``transcript`` and its ``transcript_length`` in code points."""
    text = transcript("conversation_log", "inputTranscript", "final_response")
    return turns.withColumn("transcript", text).withColumn(
        "transcript_length", length("transcript")
    )


def prepare_turns(turns: DataFrame) -> DataFrame:
    """Return each turn with its channel and transcript, without deduplicating."""
    return with_transcript(turns).select(
        *_TURN_KEY_COLUMNS,
        derive_channel().alias("canal"),
        "transcript",
        "transcript_length",
    )


def fill_missing_values(turns: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate turns and fill missing values (null or ``''``) in the given fields within each session.

    ``<field>_forward`` is the forward-filled value. ``<field>_filled`` also backfills the turns that precede the
    session's first value.
    """
    measures = {}
    for field in fields:
        measures[f"{field}_forward"] = last_non_null(empty_to_null(field))
        measures[f"{field}_filled"] = first_non_null(empty_to_null(field))
    filled_turns = (
        Timeline.of(turns.select(*SESSION_KEYS, *TURN_ORDER, *fields))
        .add(**measures)
        .rows()
    )
    return filled_turns.withColumns(
        {
            f"{field}_filled": coalesce(f"{field}_forward", f"{field}_filled")
            for field in fields
        }
    )


def fill_turn_intents(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and fill missing intents and knowledge domains within each session.

    A transfer is flagged only on the turn that logged it. The fallback flag carries forward until the next intent.
    """
    return fill_missing_values(turns, *TOPIC_FIELDS).select(
        *_TURN_KEY_COLUMNS,
        col("intent_name").alias("intent_raw"),
        col("intent_name_forward").alias("intent_forward"),
        col("intent_name_filled").alias("intent_filled"),
        col("knowledge_domain_filled").alias("domain_filled"),
        col("intent_name_filled").isNotNull().cast("int").alias("has_intent"),
        transfer_flag("intent_name").alias("transferenciaasesor"),
        fallback_flag("intent_name_filled").alias("fallbackmessage"),
    )


def propagate_transactional(turns: DataFrame) -> DataFrame:
    """Label each distinct turn as transactional if any turn in its session requests a slot."""
    label = col("transactional_or_non_transactional")
    timeline = Timeline.of(
        turns.select(*SESSION_KEYS, *TURN_ORDER, label, has_slot().alias("asks"))
    )
    annotated_turns = timeline.add(asked=first_non_null(when(col("asks"), True))).rows()
    flagged_turns = annotated_turns.withColumn("session_has_slot", isnotnull("asked"))
    return flagged_turns.select(
        *_TURN_KEY_COLUMNS,
        "session_has_slot",
        transaction_label("session_has_slot", label).alias("transacciondurantellamada"),
    )


def number_turns(turns: DataFrame) -> DataFrame:
    """Assign each distinct turn a sequence number (``seq``) within its session."""
    timeline = Timeline.of(turns.select(*SESSION_KEYS, *TURN_ORDER))
    return (
        timeline.add(seq=position())
        .rows()
        .select(*_TURN_KEY_COLUMNS, "timestamp", "seq")
    )


def rank_turns(turns: DataFrame) -> DataFrame:
    """Rank each session's distinct turns by time (``seq``) and by priority as its representative (``preference``).

    The longest transcript is preferred, then the latest turn, then the lowest id. Non-skewed sessions get both ranks
    from a single shuffle. Only skewed sessions, which are repartitioned for each sort order, are shuffled again.
    """
    turn_lengths = with_transcript(turns).select(
        *SESSION_KEYS,
        *TURN_ORDER,
        "transcript_length",
        (-col("transcript_length")).alias("longest_first"),
        (-unix_micros("timestamp")).alias("latest_first"),
    )
    skewed_groups = find_skewed_groups(turns, SESSION_KEYS)
    if skewed_groups is None:
        return _rank_turns(
            Timeline.cut_at(turn_lengths, SESSION_KEYS, TURN_ORDER, None)
        )
    # Materialize this narrow projection to avoid scanning the transcripts twice.
    turn_lengths = materialize(turn_lengths).withColumn(
        GROUP_HASH_COLUMN, group_hash(SESSION_KEYS)
    )
    non_skewed = Timeline.cut_at(
        turn_lengths.join(skewed_groups, GROUP_HASH_COLUMN, "anti"),
        SESSION_KEYS,
        TURN_ORDER,
        None,
    )
    return _rank_turns(non_skewed).union(
        _rank_turns(
            Timeline.of(turn_lengths.join(skewed_groups, GROUP_HASH_COLUMN, "semi"))
        )
    )


def _rank_turns(timeline: Timeline) -> DataFrame:
    sequenced = timeline.add(seq=position())
    ranked = (
        sequenced.reorder(["longest_first", "latest_first", "row_id"])
        .add(preference=position())
        .rows()
    )
    return ranked.select(
        *_TURN_KEY_COLUMNS,
        "seq",
        "transcript_length",
        "preference",
        (col("preference") == 1).alias("representative"),
    )
