"""Predict from a session's first turn whether it will need a human agent, so that it can be routed early."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, concat_ws, expr, lit, struct

from turnfold.functions.labels import derive_channel, is_transfer
from turnfold.functions.text import null_to_empty, words
from turnfold.models.store import save_and_reload
from turnfold.operators.figures import greatest, least, summarize
from turnfold.schema import SESSION_KEYS, TURN_ORDER
from turnfold.workspace import materialize

_CATEGORICAL_COLUMNS = ("intent_name", "configuration_name", "slot_type")
# L2 penalty on the summed loss. It shrinks the coefficients of features seen in fewer than a few hundred sessions.
_REGULARIZATION_STRENGTH = 50


def train_risk_model(
    turns: DataFrame, path: str, num_features: int = 1 << 16
) -> PipelineModel:
    """Fit a logistic regression and save it at ``path``.

    Sessions with the same first-turn features and label become one weighted example, which keeps iterations cheap.
    No feature is dropped: each is hashed into one of ``num_features`` buckets.
    """
    features_df = _extract_first_turn_features(turns).select("clues", "transferred")
    # One placeholder example per class keeps the model defined when the training data is empty or has a single class.
    prior = turns.sparkSession.sql(
        "SELECT array('') AS clues, explode(array(true, false)) AS transferred"
    )
    examples = materialize(
        features_df.union(prior)
        .groupBy("clues", expr("double(transferred) AS label"))
        .count()
    )
    session_count = examples.agg(F.sum("count")).first()[0]
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", binary=True, numFeatures=num_features
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION_STRENGTH / session_count,
        standardization=False,
        tol=1e-5,
    )
    return save_and_reload(
        Pipeline(stages=[hashing_tf, regression]).fit(examples), path
    )


def score_risk(turns: DataFrame, model: PipelineModel) -> DataFrame:
    """Return the predicted transfer ``risk`` and actual outcome of each session that does not start with a transfer."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(_extract_first_turn_features(turns)).select(
        *SESSION_KEYS, "transferred", risk.alias("risk")
    )


def _extract_first_turn_features(turns: DataFrame) -> DataFrame:
    first_turn = least(struct(*TURN_ORDER, *_CATEGORICAL_COLUMNS, "inputTranscript"))
    sessions = summarize(
        turns, SESSION_KEYS, first=first_turn, transferred=greatest(is_transfer())
    )
    categories = [
        concat_ws("=", lit(name), f"first.{name}") for name in _CATEGORICAL_COLUMNS
    ]
    tokens = words(null_to_empty("first.inputTranscript"))
    features = concat(
        array(concat(lit("canal="), derive_channel()), *categories), tokens
    )
    return sessions.where(~is_transfer("first.intent_name")).select(
        *SESSION_KEYS, "transferred", features.alias("clues")
    )
