"""Score documents by cross-entropy difference (Moore and Lewis, 2010) to select text similar to a target corpus.

One model is trained on the target and a background model on the full corpus. Both use the same order, smoothing and
vocabulary, so domain-independent token costs cancel out and the difference measures similarity to the target.

Edge cases: a null or empty text is scored on its end token alone. Every input row produces a result and contributes to
the background model regardless of its id, and identical texts get identical scores. An empty target has no model, so
its loss is always zero. Texts are never truncated. Empty input produces empty output. Other columns are ignored,
regardless of their names.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turnfold.llm.kneser_ney import train_models
from turnfold.llm.ngram_scoring import HOT_NGRAMS, compute_cross_entropies
from turnfold.llm.vocabulary import (
    HOT_WORD_BYTES,
    count_tokens,
    look_up_tokens,
    build_full_vocabulary,
)


def compute_cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    hot_bytes: int = HOT_WORD_BYTES,
    hot_ngrams: int = HOT_NGRAMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_unknown``, both mean losses in bits, and their difference as ``score``.

    Lower scores are closer to the target. The vocabulary contains every token that occurs at least twice in the
    target. Both models count every n-gram in all of their documents. Up to ``hot_bytes`` of words and models with at
    most ``hot_ngrams`` n-grams are broadcast. Everything else is joined, so neither threshold affects the result.
    """
    vocabulary = build_full_vocabulary(count_tokens(target), hot_bytes)
    target = look_up_tokens(target, vocabulary)
    docs = look_up_tokens(docs, vocabulary, ["doc_id"])
    models = train_models(
        {"target_bits": target, "background_bits": docs}, vocabulary, order
    )
    losses = compute_cross_entropies(docs, models, ["doc_id"], hot_ngrams)
    return losses.withColumn("score", col("target_bits") - col("background_bits"))
