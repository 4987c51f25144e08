"""Test language models with sharded n-gram counts. All texts are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tests.llm.corpus import collect_by_doc_id, documents, prose
from tests.llm.test_language_models import (
    EVAL_TEXTS,
    TRAINING_TEXTS,
    VOCABULARY,
    ReferenceModel,
    tokens,
)
from turnfold.llm.cross_entropy import compute_cross_entropy_difference
from turnfold.llm.kneser_ney import train_models
from turnfold.llm.ngram_scoring import compute_cross_entropies
from turnfold.llm.vocabulary import (
    OOV_RANK,
    Vocabulary,
    count_tokens,
    look_up_tokens,
    build_full_vocabulary,
)
from turnfold.workspace import get_shared_root


def test_scores_are_independent_of_sharding_replication_and_pass_count(spark):
    texts = {"trusted": TRAINING_TEXTS, "others": EVAL_TEXTS}
    vocabulary = build_full_vocabulary(count_tokens(documents(spark, TRAINING_TEXTS)))
    corpora = {
        name: look_up_tokens(documents(spark, texts[name]), vocabulary, ["doc_id"])
        for name in texts
    }
    models = train_models(corpora, vocabulary, 3, shard_bytes=20_000)
    assert models.shards > 2
    scored = compute_cross_entropies(
        corpora["others"],
        models,
        ["doc_id"],
        hot_ngrams=0,
        max_passes=2,
        shard_bytes=200,
    )
    assert sorted(scored.collect()) == sorted(
        compute_cross_entropies(corpora["others"], models, ["doc_id"]).collect()
    )
    for name in texts:
        reference = ReferenceModel(texts[name], VOCABULARY, 3)
        assert collect_by_doc_id(scored, name) == pytest.approx(
            list(map(reference.bits, EVAL_TEXTS)), abs=1e-5
        )


def test_intermediate_tables_are_smaller_than_input_text(spark):
    docs = documents(spark, [prose(seed, 1000) for seed in range(200)])
    shared_root = Path(get_shared_root(spark))
    existing_files = set(shared_root.rglob("*.parquet"))
    assert (
        compute_cross_entropy_difference(
            docs, docs.where("doc_id < 100"), hot_ngrams=0
        ).count()
        == 200
    )
    bytes_written = sum(
        file.stat().st_size
        for file in set(shared_root.rglob("*.parquet")) - existing_files
    )
    assert 0 < bytes_written < docs.agg(F.sum(octet_length("text"))).first()[0] / 2


def test_trigrams_support_two_billion_word_vocabulary(spark):
    vocab_size = 2_000_000_000
    ranks = {
        word: vocab_size - 1 - 1_000_003 * i
        for i, word in enumerate(sorted(VOCABULARY))
    }
    packed_ranks = [
        np.array(
            [ranks.get(token, OOV_RANK) for token in tokens(text)], np.int32
        ).tobytes()
        for text in EVAL_TEXTS
    ]
    docs = spark.createDataFrame(
        list(enumerate(packed_ranks)), "doc_id long, tokens binary"
    ).coalesce(1)
    vocabulary = Vocabulary(spark.sparkContext.broadcast(None), vocab_size, 0)
    models = train_models({"bits": docs.where("doc_id < 8")}, vocabulary, 3)
    reference = ReferenceModel(EVAL_TEXTS[:8], VOCABULARY, 3)
    ngrams_per_doc = list(map(reference.grams, EVAL_TEXTS))
    reference.vocabulary = range(vocab_size)
    expected = [
        np.mean([-np.log2(reference.p(ngram)) for ngram in ngrams])
        for ngrams in ngrams_per_doc
    ]
    assert collect_by_doc_id(
        compute_cross_entropies(docs, models, ["doc_id"]), "bits"
    ) == pytest.approx(expected, abs=1e-5)
