"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), trained with one aggregation per order.

An n-gram's *key* packs the ids of its last two tokens into one integer, with the last token in the low bits. Its *lead*
is the id of the preceding token, or zero. Each document is one sequence, padded with start tokens and terminated by an
end token.

A model is stored as counts, sharded by n-gram. Lower orders use continuation counts (the number of distinct preceding
tokens) and store four more statistics for the n-gram as a context: the total count of the n-grams that extend it, and
how many of those have a count of one, two, and three or more. Probabilities are computed at scoring time.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from turnfold.llm.batches import flat_map_arrow
from turnfold.llm.ngram_tables import (
    sum_by_ngram,
    encode_shard_blocks,
    decode_shard_blocks,
)
from turnfold.llm.vocabulary import OOV_RANK, Vocabulary, token_bytes, token_ranks
from turnfold.workspace import materialize

KEY_TOKENS = 2
MAX_ORDER = 3
UNKNOWN, START, END, FIRST_WORD = 1, 2, 3, 4

# Bytes of training text per shard for bigram models. Trigram models use twice as many shards.
SHARD_BYTES = 8 << 20

# Costs are summed as fixed-point integers at this scale, so results do not depend on summation order.
UNITS_PER_BIT = 1 << 20

# Used when the counts are too sparse or irregular to estimate valid discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SHARD_BLOCK_SCHEMA = "shard long, parcel binary"


@dataclass(frozen=True)
class NgramModels:
    """N-gram language models that share an order and a vocabulary."""

    vocabulary: Vocabulary
    order: int
    names: list[str]
    counts: DataFrame
    """One encoded block (``parcel``) per ``shard`` and n-gram order (``tokens``). Statistics are stored per model."""
    shards: int
    size: int
    """Total number of n-grams."""
    discounts: list[list[tuple[float, ...]]]
    """Indexed by n-gram order, then by model."""


def get_id_bit_width(vocabulary: Vocabulary) -> int:
    """Return the number of bits per token id in a key. This grows with the vocabulary, up to 31 bits."""
    return (FIRST_WORD + vocabulary.size).bit_length()


def suffix_mask(num_tokens: int, id_bits: int) -> int:
    return (1 << id_bits * min(num_tokens, KEY_TOKENS)) - 1


def encode_token_ids(texts: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the concatenated token ids of all texts, with an end token after each text."""
    ranks, offsets = token_ranks(texts, words)
    return np.insert(
        np.where(ranks == OOV_RANK, UNKNOWN, ranks.astype(np.int64) + FIRST_WORD),
        offsets[1:],
        END,
    )


def find_text_starts(ids: np.ndarray) -> np.ndarray:
    return np.r_[0, np.flatnonzero(ids[:-1] == END) + 1]


def ngram_keys_from_ids(
    ids: np.ndarray, order: int, id_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token, and the start offset of each text's keys."""
    text_starts = find_text_starts(ids)
    return (_lag_within_texts(ids, text_starts, START) << id_bits | ids) & suffix_mask(
        order, id_bits
    ), text_starts


def ngram_keys_from_texts(
    texts: pa.Array, words: pa.Array, order: int, id_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts as token ids, including end tokens, and apply ``ngram_keys_from_ids``."""
    return ngram_keys_from_ids(encode_token_ids(texts, words), order, id_bits)


def build_ngram_table(
    keys: np.ndarray, text_starts: np.ndarray, order: int, id_bits: int
) -> np.ndarray:
    """Build a table of n-gram keys and leads from the output of ``ngram_keys_from_ids``."""
    return np.stack(
        [
            keys,
            (
                _lag_within_texts(keys >> id_bits, text_starts, START)
                if order > KEY_TOKENS
                else np.zeros_like(keys)
            ),
        ]
    )


def train_models(
    corpora: Mapping[str, DataFrame],
    vocabulary: Vocabulary,
    order: int,
    shard_bytes: int = SHARD_BYTES,
) -> NgramModels:
    """Train one model per named corpus from ``look_up_tokens``. ``shard_bytes`` does not affect the result."""
    words = vocabulary.words
    id_bits = get_id_bit_width(vocabulary)
    num_models = len(corpora)
    if not 1 <= order <= MAX_ORDER or id_bits > 31:
        raise ValueError(
            f"An n-gram holds up to {MAX_ORDER} ids of 31 bits, not {order} of {id_bits} bits each"
        )
    num_shards = max(
        1,
        ceil(max(1, order - 1) * sum(map(token_bytes, corpora.values())) / shard_bytes),
    )

    def count_ngrams(model_idx: int, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        table = np.pad(
            build_ngram_table(
                *ngram_keys_from_texts(texts, words.value, order, id_bits),
                order,
                id_bits,
            ),
            ((0, num_models), (0, 0)),
        )
        table[2 + model_idx] = 1
        yield encode_shard_blocks(sum_by_ngram(table), num_shards)

    def derive_lower_order(
        num_tokens: int, blocks: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        for i in range(len(blocks)):
            for table in _iter_lower_order_counts(
                decode_shard_blocks(blocks[i : i + 1])[0],
                num_tokens,
                id_bits,
                num_models,
            ):
                yield encode_shard_blocks(table, num_shards)

    def aggregate_shard(blocks: pa.Table) -> pa.Table:
        table = sum_by_ngram(decode_shard_blocks(blocks["parcel"])[0])
        count_of_counts = [
            np.count_nonzero(counts == count)
            for counts in table[2 : 2 + num_models]
            for count in range(1, 5)
        ]
        aggregates = {
            "parcel": encode_shard_blocks(table, 1)["parcel"],
            "size": [table.shape[1]],
            "having": [count_of_counts],
        }
        return pa.table({"shard": blocks["shard"][:1], **aggregates})

    blocks_by_model = [
        flat_map_arrow(
            docs, "tokens", partial(count_ngrams, model_idx), _SHARD_BLOCK_SCHEMA
        )
        for model_idx, docs in enumerate(corpora.values())
    ]
    blocks, counts_by_order = (
        reduce(lambda left, right: left.union(right), blocks_by_model),
        [],
    )
    for num_tokens in range(order, -1, -1):
        by_shard = blocks.repartition(num_shards, "shard").groupBy("shard")
        order_counts = materialize(
            by_shard.applyInArrow(
                aggregate_shard, f"{_SHARD_BLOCK_SCHEMA}, size long, having array<long>"
            )
        )
        counts_by_order.append(
            order_counts.withColumn("tokens", lit(num_tokens).cast("long"))
        )
        blocks = flat_map_arrow(
            order_counts,
            "parcel",
            partial(derive_lower_order, num_tokens),
            _SHARD_BLOCK_SCHEMA,
        )
    counts = reduce(lambda left, right: left.union(right), counts_by_order)

    count_of_counts_agg = array(
        *[F.sum(col("having")[i]) for i in range(4 * num_models)]
    )
    count_of_counts = np.zeros((order + 1, num_models, 4), np.int64)
    total_ngrams = 0
    for num_tokens, num_ngrams, order_totals in (
        counts.groupBy("tokens").agg(F.sum("size"), count_of_counts_agg).collect()
    ):
        count_of_counts[num_tokens].flat, total_ngrams = (
            order_totals,
            total_ngrams + num_ngrams,
        )
    discounts_by_order = [
        list(map(discounts, per_model)) for per_model in count_of_counts.tolist()
    ]
    return NgramModels(
        vocabulary,
        order,
        list(corpora),
        counts.select("tokens", "shard", "parcel"),
        num_shards,
        total_ngrams,
        discounts_by_order,
    )


def discounts(having: list[int]) -> tuple[float, ...]:
    """Estimate the discounts D1, D2 and D3+ from ``having``, the number of n-grams with each count from one to four."""
    if not all(having):
        return _FALLBACK_DISCOUNTS
    ratio = having[0] / (having[0] + 2 * having[1])
    estimated = tuple(
        count - (count + 1) * ratio * having[count] / having[count - 1]
        for count in (1, 2, 3)
    )
    return estimated if min(estimated) > 0 else _FALLBACK_DISCOUNTS


def compute_token_costs(
    stats_by_order: Iterable[tuple[np.ndarray, np.ndarray]],
    text_starts: np.ndarray,
    discounts_by_order: list[list[tuple]],
    vocab_size: int,
) -> np.ndarray:
    """Return each token's cost per model, scaled by ``UNITS_PER_BIT``. Orders with an unseen context add no cost.

    For each order from zero up, ``stats_by_order`` yields n-gram statistics and, for each token, the index of the
    n-gram ending there. The last token is a start token, whose n-grams serve as the contexts at ``text_starts``.
    """
    num_models = len(discounts_by_order[0])
    uniform_prob = 1 / (vocab_size + 2)
    probs = [uniform_prob] * num_models
    costs = [0] * num_models
    for num_tokens, (
        (context_stats, context_indices),
        (ngram_stats, ngram_indices),
    ) in enumerate(pairwise(stats_by_order), start=1):
        context_indices = _lag_within_texts(
            context_indices, text_starts, context_indices[-1]
        )
        for model_idx, model_discounts in enumerate(discounts_by_order[num_tokens]):
            _, total, *count_of_counts = context_stats[model_idx::num_models]
            is_seen, total = total > 0, np.maximum(total, 1)
            backoff_weight = np.where(
                is_seen,
                sum(map(np.multiply, count_of_counts, model_discounts)) / total,
                1,
            )
            discounted_counts = ngram_stats[model_idx] - np.take(
                [0, *model_discounts], ngram_stats[model_idx], mode="clip"
            )
            backoff_probs = backoff_weight[context_indices] * probs[model_idx]
            probs[model_idx] = (
                discounted_counts[ngram_indices] / total[context_indices]
                + backoff_probs
            )
            weight = (
                np.where(is_seen, backoff_weight * uniform_prob, 1)
                if num_tokens == 1
                else backoff_weight
            )
            costs[model_idx] += _to_cost_units(weight)[
                context_indices
            ] + _to_cost_units(probs[model_idx] / backoff_probs)
    return np.array(costs)


def _to_cost_units(probs: np.ndarray) -> np.ndarray:
    return np.rint(np.log2(probs) * -UNITS_PER_BIT).astype(np.int64)


def _lag_within_texts(
    values: np.ndarray, text_starts: np.ndarray, padding: int
) -> np.ndarray:
    lagged = np.roll(values, 1)
    lagged[text_starts] = padding
    return lagged


def _iter_lower_order_counts(
    table: np.ndarray, num_tokens: int, id_bits: int, num_models: int
) -> Iterator[np.ndarray]:
    """Yield partial suffix continuation counts, then context statistics, from n-grams of length ``num_tokens``."""
    (keys, leads), counts = table[:2], table[2 : 2 + num_models]
    suffixes = sum_by_ngram(
        [
            keys & suffix_mask(num_tokens - 1, id_bits),
            np.zeros_like(keys),
            *np.sign(counts),
        ]
    )
    yield np.pad(suffixes, ((0, 4 * num_models), (0, 0)))
    count_indicators = np.concatenate(
        [counts == 1, counts == 2, counts > 2], dtype=np.int64
    )
    yield sum_by_ngram(
        [
            leads << id_bits | keys >> id_bits,
            *[np.zeros_like(keys)] * (1 + num_models),
            *counts,
            *count_indicators,
        ]
    )
