"""Intent transition and path analytics. These jobs take the output of ``extract_turns``.

A session's path is the sequence of intents logged on its turns, with consecutive duplicates removed.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    expr,
    length,
    lit,
    size,
    substring,
    zeroifnull,
)

from turnfold.functions.ordering import collect_ordered
from turnfold.operators.markov import reach_probability
from turnfold.operators.ranking import top_n
from turnfold.operators.sequences import (
    mine_frequent_patterns,
    build_weighted_sequences,
)
from turnfold.operators.timeline import (
    Timeline,
    following,
    previous_value,
    running_total,
)
from turnfold.schema import SESSION_KEYS, TRANSFER_INTENT, TURN_ORDER
from turnfold.workspace import materialize

SEPARATOR = " > "


def compute_intent_transitions(turns: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between intents. Null marks the start or end of a path."""
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_intent"))
    return _count_transitions(turns).withColumn(
        "probability", col("transitions") / outgoing_total
    )


def compute_transfer_probability(turns: DataFrame) -> DataFrame:
    """Compute the probability of an eventual transfer to a human agent from each intent."""
    transitions = _count_transitions(turns).dropna(subset="from_intent")
    return reach_probability(transitions, TRANSFER_INTENT).withColumnRenamed(
        "state", "intent"
    )


def top_intent_paths(
    turns: DataFrame, limit: int = 50, budget: int = 1 << 16
) -> DataFrame:
    """Return the most common complete paths, with their share of all sessions that have a path.

    A shared session ID can produce a path of billions of steps that is unlikely to rank in the top N. Paths longer
    than ``budget`` characters are therefore truncated and grouped by prefix, giving an upper bound on their counts.
    If a truncated path ranks in the top N, the budget grows until every returned path is complete and exactly counted.
    """
    step_length = length("intent_name") + len(SEPARATOR)
    steps = _deduplicate_consecutive_intents(turns).add(
        reach=running_total(step_length)
    )
    while True:
        prefix_steps = steps.where(
            col("reach") - step_length <= budget + len(SEPARATOR)
        )
        path_text = array_join(collect_ordered("intent_name", ["reach"]), SEPARATOR)
        paths = prefix_steps.aggregate(
            substring(path_text, 1, budget + 1).alias("path")
        )
        path_counts = materialize(
            paths.groupBy("path").agg(count("*").alias("sessions"))
        )
        top_paths = top_n(path_counts, [desc("sessions"), "path"], limit)
        if top_paths.where(length("path") > budget).isEmpty():
            break
        budget *= 16
    (total_sessions,) = path_counts.agg(F.sum("sessions")).first()
    return top_paths.select(
        "position",
        "path",
        "sessions",
        (col("sessions") / lit(total_sessions)).alias("share"),
    )


def mine_frequent_intent_sequences(
    turns: DataFrame,
    max_length: int = 5,
    min_support: Fraction = Fraction(1, 200),
    min_sessions: int = 10,
) -> DataFrame:
    """Mine frequent intent subsequences across sessions. Intents must occur in order but need not be adjacent."""
    paths = build_weighted_sequences(
        _deduplicate_consecutive_intents(turns), "intent_name", max_length
    )
    (total_sessions,) = paths.agg(zeroifnull(F.sum("weight"))).first()
    return mine_frequent_patterns(
        paths, max(ceil(total_sessions * min_support), min_sessions), max_length
    ).select(
        array_join("pattern", SEPARATOR).alias("pattern"),
        size("pattern").alias("intents"),
        col("support").alias("sessions"),
    )


def _build_intent_timeline(turns: DataFrame) -> Timeline:
    return Timeline.of(
        turns.where("intent_name != ''").select(
            *SESSION_KEYS, *TURN_ORDER, "intent_name"
        )
    )


def _deduplicate_consecutive_intents(turns: DataFrame) -> Timeline:
    return (
        _build_intent_timeline(turns)
        .add(before=previous_value("intent_name"))
        .where(expr("before IS DISTINCT FROM intent_name"))
    )


def _count_transitions(turns: DataFrame) -> DataFrame:
    adjacent_intents = (
        _build_intent_timeline(turns)
        .add(before=previous_value("intent_name"), after=following("intent_name"))
        .rows()
    )
    incoming_transition = "struct(before AS from_intent, intent_name AS to_intent)"
    terminal_transition = "if(after IS NULL, struct(intent_name AS from_intent, after AS to_intent), NULL)"
    return (
        adjacent_intents.selectExpr(
            f"inline(array({incoming_transition}, {terminal_transition}))"
        )
        .where("from_intent IS DISTINCT FROM to_intent")
        .groupBy("from_intent", "to_intent")
        .agg(count("*").alias("transitions"))
    )
