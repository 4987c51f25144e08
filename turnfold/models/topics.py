"""Discover topics in fallback utterances as candidates for new intents.

A *keyword* is a word with high lift: it is far more frequent in fallbacks than in recognized utterances. This filters
out greetings and fillers without a stop word list. An utterance's anchor is its most frequent keyword, each keyword is
linked to the anchor it co-occurs with most often, and each connected component of that graph is a topic. The number of
topics is therefore determined by the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    expr,
    isnotnull,
    when,
    zeroifnull,
)

from turnfold.functions.labels import is_fallback, is_understood
from turnfold.functions.ordering import collect_ordered
from turnfold.functions.text import phrase, words
from turnfold.operators.components import connected_components
from turnfold.operators.figures import entry_count, tally
from turnfold.operators.joins import salted_join
from turnfold.operators.ranking import top_n_per_group, top_n_with_total
from turnfold.workspace import materialize

# Default topic for fallbacks with no keyword. These indicate that the existing intents need better training.
FAMILIAR_WORDING_TOPIC = "(familiar wording)"


def extract_fallback_topics(
    entries: DataFrame, num_examples: int = 5, min_lift: float = 8, min_entries: int = 2
) -> DataFrame:
    """Return each ``topic``, named by its top keywords, with its size, share of all fallbacks and most frequent phrases."""
    utterances = entries.where(is_fallback() | is_understood()).withColumn(
        "phrase", phrase("inputTranscript")
    )
    counts = {
        "missed": entry_count(is_fallback()),
        "understood": entry_count(is_understood()),
    }
    phrases = tally(utterances, ["phrase"], **counts).withColumn(
        "words", array_distinct(words("phrase"))
    )
    phrases = materialize(phrases).dropna()
    total_fallbacks, total_understood = phrases.agg(
        *[zeroifnull(F.sum(name)) for name in counts]
    ).first()

    phrase_words = phrases.withColumn("word", explode("words"))
    keywords = materialize(
        phrase_words.groupBy("word")
        .agg(F.sum("missed").alias("weight"), F.sum("understood").alias("understood"))
        .where(col("weight") >= min_entries)
        .where(
            col("weight") / max(total_fallbacks, 1)
            >= min_lift * col("understood") / max(total_understood, 1)
        )
        .drop("understood")
    )
    phrase_anchors = materialize(
        salted_join(
            phrases.where("missed > 0").withColumn("word", explode_outer("words")),
            keywords,
            ["word"],
        )
        .withColumn("word", when(isnotnull("weight"), col("word")))
        .groupBy("phrase", "missed")
        .agg(
            expr("max_by(word, (weight, word)) AS anchor"),
            collect_list("word").alias("words"),
        )
    )
    phrase_topics = salted_join(
        phrase_anchors,
        _assign_word_topics(phrase_anchors, keywords).toDF("anchor", "topic"),
        ["anchor"],
    )
    order_by = [desc("missed"), "phrase"]
    topic_size = F.sum("missed").alias("entries")
    top_phrases = top_n_with_total(
        phrase_topics.fillna({"topic": FAMILIAR_WORDING_TOPIC}),
        ["topic"],
        order_by,
        num_examples,
        topic_size,
    )
    return top_phrases.selectExpr(
        "topic",
        "entries",
        f"entries / {max(total_fallbacks, 1)} AS share",
        "position",
        "phrase",
        "missed AS phrase_entries",
    )


def _assign_word_topics(
    phrase_anchors: DataFrame, keywords: DataFrame, words_per_name: int = 5
) -> DataFrame:
    edges = (
        phrase_anchors.withColumn("word", explode("words"))
        .groupBy("word", "anchor")
        .agg(F.sum("missed").alias("together"))
        .groupBy("word")
        .agg(expr("max_by(anchor, (together, anchor))"))
    )
    components = (
        connected_components(edges).toDF("word", "leader").join(keywords, "word")
    )
    topic_names = (
        top_n_per_group(
            components, ["leader"], [desc("weight"), "word"], words_per_name
        )
        .groupBy("leader")
        .agg(array_join(collect_ordered("word", ["position"]), ", ").alias("topic"))
    )
    return salted_join(components, topic_names, ["leader"]).select("word", "topic")
