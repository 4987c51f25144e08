"""Train an intent classifier on user utterances, to suggest an intent where the bot logged none or a fallback.

The model is naive Bayes over hashed word features. It trains in one pass, and its size does not grow with the logs.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, desc

from turnfold.functions.labels import is_understood
from turnfold.functions.text import words
from turnfold.models.store import save_and_reload
from turnfold.operators.figures import entry_count, tally
from turnfold.workspace import materialize


def train_intent_model(
    entries: DataFrame, path: str, features: int = 1 << 13
) -> PipelineModel | None:
    """Fit a model on entries with a recognized intent and save it to ``path``. Return ``None`` if there are none.

    Each distinct utterance is one weighted example. Every intent becomes a class with ``features`` weights.
    """
    labelled = _filter_nonempty_utterances(entries).where(is_understood())
    examples = materialize(
        tally(labelled, ["inputTranscript", "intent_name"], weight=entry_count())
    )
    intent_counts = examples.groupBy("intent_name").agg(F.sum("weight").alias("uses"))
    labels = [
        row.intent_name
        for row in intent_counts.orderBy(desc("uses"), "intent_name").collect()
    ]
    if not labels:
        return None
    indexer = StringIndexerModel.from_labels(
        labels, inputCol="intent_name", outputCol="label"
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=features, binary=True
    )
    classifier = NaiveBayes(smoothing=0.03, weightCol="weight").fit(
        indexer.transform(
            hashing_tf.transform(examples.withColumn("words", words("inputTranscript")))
        )
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_intent", labels=labels
    )
    return save_and_reload(
        PipelineModel([hashing_tf, classifier, label_converter]), path
    )


def suggest_intents(entries: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict the most likely intent and its probability for each distinct entry with a non-empty utterance."""
    utterances = (
        _filter_nonempty_utterances(entries)
        .select("row_id", "intent_name", "inputTranscript")
        .distinct()
    )
    if model is None:
        null_predictions = (
            "string(NULL) AS predicted_intent",
            "double(NULL) AS confidence",
        )
        return utterances.selectExpr("row_id", "intent_name", *null_predictions)
    scored = model.transform(utterances.withColumn("words", words("inputTranscript")))
    confidence = array_max(vector_to_array(col("probability")))
    return scored.select(
        "row_id", "intent_name", "predicted_intent", confidence.alias("confidence")
    )


def _filter_nonempty_utterances(entries: DataFrame) -> DataFrame:
    return entries.where("inputTranscript != ''")
