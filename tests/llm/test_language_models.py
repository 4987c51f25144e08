"""Test Kneser-Ney scores against a recursive reference implementation, and both classifiers on held-out labels."""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from math import log2
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_doc_id, documents, prose
from turnfold.llm.cross_entropy import compute_cross_entropy_difference
from turnfold.llm.kneser_ney import (
    END,
    FIRST_WORD,
    START,
    get_id_bit_width,
    ngram_keys_from_texts,
)
from turnfold.llm.perplexity import (
    classify_by_perplexity,
    compute_perplexity,
    train_quality_model,
    select_trusted_documents,
)
from turnfold.llm.queries import perplexity_quality
from turnfold.llm.vocabulary import Vocabulary
from turnfold.sources.data_folder import read_table

# Synthetic texts.
TRAINING_TEXTS = [f"{prose(seed, 120)}." for seed in range(30)]
EVAL_TEXTS = [
    TRAINING_TEXTS[0],
    prose("new").upper(),
    "never seen, at all",
    "",
    "ka",
    *map(prose, range(40, 50)),
]


def tokens(text):
    return re.findall(r"\w+|\S", text.lower())


class ReferenceModel:
    def __init__(self, texts, vocabulary, order):
        self.vocabulary = vocabulary
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            estimable_counts = (1, 2, 3) if n[1] * n[2] * n[3] * n[4] else ()
            estimated_discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in estimable_counts
            ]
            self.discounts[length] = [
                0,
                *(
                    estimated_discounts
                    if min(estimated_discounts, default=0) > 0
                    else (0.5, 1, 1.5)
                ),
            ]
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        mapped_tokens = [
            token if token in self.vocabulary else "<unk>" for token in tokens(text)
        ]
        padded = ["<s>"] * (self.order - 1) + mapped_tokens + ["</s>"]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(mapped_tokens) + 1)
        ]

    def p(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 2)
        next_counts = self.after[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return self.p(ngram[1:])
        ngram_count = next_counts[ngram[-1]]
        backoff_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + backoff_mass * self.p(ngram[1:])
        ) / next_counts.total()

    def bits(self, text):
        return mean(-log2(self.p(ngram)) for ngram in self.grams(text))


TOKEN_COUNTS = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
VOCABULARY = {token for token, count in TOKEN_COUNTS.items() if count > 1}


def test_perplexity_matches_reference_across_hot_ngram_limits(spark):
    reference = ReferenceModel(TRAINING_TEXTS, VOCABULARY, 3)
    expected = []
    assert sum(
        reference.p(("ka", "lo", token)) for token in [*VOCABULARY, "<unk>", "</s>"]
    ) == pytest.approx(1)
    for text in EVAL_TEXTS:
        oov_rate = sum(token not in VOCABULARY for token in tokens(text)) / (
            len(tokens(text)) + 1
        )
        bits = reference.bits(text) + oov_rate * log2(
            len(TOKEN_COUNTS) - len(VOCABULARY) + 1
        )
        expected.append(pytest.approx(2**bits, rel=1e-5) if text else None)
    model = train_quality_model(documents(spark, TRAINING_TEXTS * 2))
    for hot_ngrams in (0, 300, 10**6):
        assert (
            collect_by_doc_id(
                compute_perplexity(documents(spark, EVAL_TEXTS), model, hot_ngrams),
                "perplexity",
            )
            == expected
        )


def test_cross_entropy_difference_matches_reference(spark):
    target = ReferenceModel(TRAINING_TEXTS, VOCABULARY, 2)
    background = ReferenceModel(EVAL_TEXTS, VOCABULARY, 2)
    scored = compute_cross_entropy_difference(
        documents(spark, EVAL_TEXTS), documents(spark, TRAINING_TEXTS), hot_ngrams=100
    )
    expected = [target.bits(text) - background.bits(text) for text in EVAL_TEXTS]
    assert collect_by_doc_id(scored, "score") == pytest.approx(expected, abs=1e-5)


def test_rare_words_in_large_target_corpus_affect_score(spark):
    # Synthetic texts: 240,000 common tokens and three rare words, one of them very long.
    rare_text = f"zyx wvu {'long' * 20}"
    target_texts = ["ka lo mi " * 1000] * 80 + [rare_text] * 2
    eval_texts = [rare_text, "abc def ghi", "ka lo mi"]
    target, background = (
        ReferenceModel(texts, {"ka", "lo", "mi", *rare_text.split()}, 2)
        for texts in (target_texts, eval_texts)
    )
    scored = compute_cross_entropy_difference(
        documents(spark, eval_texts), documents(spark, target_texts)
    )
    assert collect_by_doc_id(scored, "n_unknown") == [0, 3, 0]
    expected = [target.bits(text) - background.bits(text) for text in eval_texts]
    assert (
        collect_by_doc_id(scored, "score") == pytest.approx(expected, abs=1e-5)
        and expected[0] < expected[1]
    )


@pytest.mark.parametrize("hot_bytes", [0, 400])
def test_scores_are_independent_of_hot_bytes(spark, hot_bytes):
    target = ReferenceModel(TRAINING_TEXTS, VOCABULARY, 2)
    background = ReferenceModel([*EVAL_TEXTS, ""], VOCABULARY, 2)
    scored = compute_cross_entropy_difference(
        documents(spark, [*EVAL_TEXTS, None]),
        documents(spark, TRAINING_TEXTS),
        hot_bytes=hot_bytes,
    )
    expected = [target.bits(text) - background.bits(text) for text in [*EVAL_TEXTS, ""]]
    assert collect_by_doc_id(scored, "score") == pytest.approx(expected, abs=1e-5)


def test_bigram_keys_widen_for_large_vocabulary():
    bit_width = get_id_bit_width(Vocabulary(None, 5_000_000, 0))
    ranks = np.array([4_999_999, 0], np.int32)
    keys, _ = ngram_keys_from_texts(pa.array([ranks.tobytes()]), None, 2, bit_width)
    assert [divmod(key, 1 << bit_width) for key in keys] == list(
        pairwise([START, *ranks + FIRST_WORD, END])
    )


def test_empty_training_set_keeps_all_documents_and_gives_zero_target_bits(spark):
    docs = documents(spark, EVAL_TEXTS[:3])
    assert (
        collect_by_doc_id(
            classify_by_perplexity(docs, train_quality_model(docs.limit(0), order=1)),
            "kept",
        )
        == [True] * 3
    )
    assert (
        collect_by_doc_id(
            compute_cross_entropy_difference(docs, docs.limit(0), order=1),
            "target_bits",
        )
        == [0] * 3
    )


def test_training_texts_do_not_loosen_the_threshold(spark):
    # Synthetic texts: 40 from the training distribution, plus one that is deliberate noise.
    unseen = [f"{prose(seed, 120)}." for seed in range(100, 140)] + [
        " ".join(f"x{n}q" for n in range(120))
    ]
    model = train_quality_model(documents(spark, TRAINING_TEXTS))
    baseline_rows = classify_by_perplexity(documents(spark, unseen), model).collect()
    training_only_docs = documents(spark, TRAINING_TEXTS[:1], lang="fr").selectExpr(
        "doc_id + 1000", "text", "lang", "source"
    )
    mixed_rows = sorted(
        classify_by_perplexity(
            documents(spark, unseen + TRAINING_TEXTS * 2).union(training_only_docs),
            model,
        ).collect()
    )
    assert [row.doc_id for row in mixed_rows if not row.kept] == [40]
    assert mixed_rows[: len(unseen)] == sorted(baseline_rows)


def test_held_out_noise_is_rejected_and_good_documents_are_kept(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        select_trusted_documents(docs, labels.where("doc_id % 2 = 0"), max_ids=120)
    )
    held_out = labels.where("doc_id % 2 = 1").join(docs, "doc_id")
    predictions = classify_by_perplexity(docs, model).join(held_out, "doc_id").collect()
    assert mean(row.kept for row in predictions if row.quality) > 0.95
    assert (
        mean(row.kept for row in predictions if not row.quality and "###" in row.text)
        < 0.1
    )


def test_quality_model_trains_on_all_trusted_documents(spark, tmp_path):
    # Synthetic texts: 2.4 million tokens in total. Each text has a unique word that occurs twice.
    docs = documents(spark, [f"own{i} {'ka lo mi ' * 250}own{i}" for i in range(3_200)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    predictions = perplexity_quality(spark, str(tmp_path))
    assert Counter(collect_by_doc_id(predictions, "n_unknown")) == {0: 3_200}
    assert len(set(collect_by_doc_id(predictions, "perplexity"))) == 1
