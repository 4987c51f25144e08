"""Classify document quality by perplexity under a Kneser-Ney model trained on trusted text.

Perplexity is not comparable across languages, so thresholds come from per-language quantiles. The terciles determine a
document's ``bucket``, and it is ``kept`` unless its perplexity is far above the upper quartile. Unlike dropping a fixed
fraction, this rejects almost nothing from a clean corpus. Training texts have artificially low perplexity, so they and
their duplicates are excluded from the quantiles unless the language has no other documents.

Edge cases: a document without tokens, such as a null text, has null perplexity and bucket and is not kept. A null
language forms its own group. Every input row gets a result, regardless of its id. Equal perplexities are classified
identically. Without trusted text, all tokens have the same cost. Texts are never truncated. Empty input produces empty
output. Other columns are ignored, regardless of their names.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when, xxhash64

from turnfold.llm.documents import materialize_lookup
from turnfold.llm.expressions import sanitize_text
from turnfold.llm.kneser_ney import NgramModels, train_models
from turnfold.llm.ngram_scoring import HOT_NGRAMS, compute_cross_entropies
from turnfold.llm.quantiles import RELATIVE_ERROR, estimate_quantiles, build_sketch
from turnfold.llm.vocabulary import learn_vocabulary, look_up_tokens
from turnfold.workspace import materialize, materialized

# Shuffling all of a corpus's trigrams to the model shards in one pass would take more space than the text itself.
SCORING_PASSES = 6


@dataclass(frozen=True)
class QualityModel(NgramModels):
    trained_on: DataFrame
    """The ``digest`` of each training text."""


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_ids: int | None = None
) -> DataFrame:
    """Return the ``text`` of documents labelled good and never labelled bad or toxic. Null labels are ignored.

    ``max_ids`` limits the number of labelled ids, which are then sampled by hash.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    trusted_ids = doc_labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    if max_ids is not None:
        trusted_ids = trusted_ids.orderBy(xxhash64("doc_id")).limit(max_ids)
    return (
        docs.select("doc_id", "text")
        .join(materialize_lookup(trusted_ids), "doc_id", "semi")
        .select("text")
    )


def train_quality_model(
    trusted_docs: DataFrame, order: int = 3, min_token_fraction: float = 0.0
) -> QualityModel:
    """Train a model on the trusted texts, deduplicating first because duplicates would distort the discounts.

    The vocabulary has every word that occurs at least twice and makes up at least ``min_token_fraction`` of all tokens.
    """
    with materialized(trusted_docs.select("text").distinct()) as texts:
        vocabulary = learn_vocabulary(texts, min_token_fraction)
        model = train_models(
            {"bits": look_up_tokens(texts, vocabulary)}, vocabulary, order
        )
        return QualityModel(
            **vars(model), trained_on=materialize(texts.select(_digest()).distinct())
        )


def compute_perplexity(
    docs: DataFrame, model: NgramModels, hot_ngrams: int = HOT_NGRAMS
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``n_tokens``, ``n_unknown`` and ``perplexity``.

    The unknown token represents all rare words, so an out-of-vocabulary word gets only a fraction of its probability.
    """
    return _score_documents(docs, model, ["doc_id", "lang"], hot_ngrams)


def classify_by_perplexity(
    docs: DataFrame, model: QualityModel, outlier_factor: float = 5.0
) -> DataFrame:
    """Return the ``compute_perplexity`` columns plus each document's ``bucket`` and ``kept`` flag.

    On a log scale, the threshold is ``Q3 + outlier_factor * (Q3 - median)``, where Q3 is the upper quartile for the
    document's language.
    """
    keyed_docs = docs.select(
        "doc_id", "lang", "text", struct("lang").alias("language"), _digest()
    )
    scored = materialize(
        _score_documents(keyed_docs, model, keyed_docs.drop("text").columns, HOT_NGRAMS)
    )
    probabilities = {"head": 1 / 3, "median": 1 / 2, "middle": 2 / 3, "q3": 3 / 4}
    quantiles = estimate_quantiles(
        _held_out_sketches(scored, model), ["language"], probabilities
    )
    perplexity = col("perplexity")
    q3_upper_bound = col("q3") / (1 - RELATIVE_ERROR)
    threshold = q3_upper_bound * F.pow(q3_upper_bound / col("median"), outlier_factor)
    bucket = when(perplexity <= col("head"), "head").when(
        perplexity <= col("middle"), "middle"
    )
    return scored.join(materialize_lookup(quantiles), "language", "left").select(
        *scored.drop("language", "digest").columns,
        bucket.when(perplexity.isNotNull(), "tail").alias("bucket"),
        (perplexity <= threshold).eqNullSafe(True).alias("kept"),
    )


def _digest() -> Column:
    return xxhash64(sanitize_text()).alias("digest")


def _score_documents(
    docs: DataFrame,
    model: NgramModels,
    passthrough_cols: Sequence[str],
    hot_ngrams: int,
) -> DataFrame:
    oov_penalty = (
        col("n_unknown") * log2(model.vocabulary.rare_types + 1) / (col("n_tokens") + 1)
    )
    perplexity = when(col("n_tokens") > 0, F.pow(2.0, col("bits") + oov_penalty))
    tokens = look_up_tokens(docs, model.vocabulary, passthrough_cols)
    scored = compute_cross_entropies(
        tokens, model, passthrough_cols, hot_ngrams, SCORING_PASSES
    )
    return scored.withColumn("perplexity", perplexity).drop("bits")


def _held_out_sketches(scored: DataFrame, model: QualityModel) -> DataFrame:
    training_digests = materialize_lookup(
        model.trained_on.withColumn("trained", lit(True))
    )
    flagged = scored.join(training_digests, "digest", "left").withColumn(
        "held_out", isnull("trained")
    )
    sketches = build_sketch(flagged, ["language", "held_out"], "perplexity")
    any_held_out = F.max("held_out").over(Window.partitionBy("language"))
    return sketches.withColumn("any_held_out", any_held_out).where(
        "held_out = any_held_out"
    )
