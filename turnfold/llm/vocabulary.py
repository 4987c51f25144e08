"""Tokenize texts into lowercase words and punctuation marks, and rank the tokens by frequency."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
)

from turnfold.llm.batches import (
    get_bytes_and_offsets,
    count_items,
    split_texts,
    apply_arrow_udf,
)
from turnfold.llm.expressions import sanitize_text
from turnfold.llm.hot_keys import is_hot
from turnfold.operators.ranking import with_row_number
from turnfold.workspace import materialize, materialize_with_cleanup

MAX_WORD_BYTES = 64
HOT_WORD_BYTES = 16 << 20

# Rank assigned to out-of-vocabulary tokens.
OOV_RANK = -1

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_WORD_BYTE = np.array([bytes([byte]).isalnum() or byte > 127 for byte in range(256)])
_TOKEN_STARTS = ~_IS_SPACE & ~np.outer(_IS_WORD_BYTE, _IS_WORD_BYTE)


@dataclass(frozen=True)
class Vocabulary:
    words: Broadcast[pa.StringArray]
    """Hot tokens, broadcast to every task, in descending order of frequency. A token's index is its rank."""
    size: int
    rare_types: int
    """Number of distinct tokens excluded from the vocabulary for being too rare or too long."""
    cold: DataFrame | None = None
    """Vocabulary tokens that are not broadcast, if any, as ``item`` and ``rank`` columns."""


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase each text and split it on whitespace and ASCII punctuation, keeping each mark as its own token."""
    parts = split_texts(pc.ascii_ltrim_whitespace(pc.utf8_lower(texts)), _TOKEN_STARTS)
    return pa.ListArray.from_arrays(
        parts.offsets, pc.ascii_rtrim_whitespace(parts.values)
    )


def count_tokens(docs: DataFrame, unless: str | None = None) -> DataFrame:
    """Return token frequencies as ``item`` and ``count``, skipping texts that contain the RE2 pattern ``unless``."""

    def extract_tokens(texts: pa.Array) -> pa.Array:
        return tokenize(
            texts.filter(pc.invert(pc.match_substring_regex(texts, unless)))
            if unless
            else texts
        ).values

    return materialize(
        count_items(docs.select(sanitize_text()), extract_tokens, "string")
    )


def learn_vocabulary(docs: DataFrame, min_share: float) -> Vocabulary:
    """Build a vocabulary of tokens seen at least twice and making up at least ``min_share``, excluding overlong ones."""
    counts = count_tokens(docs)
    num_tokens, num_types = counts.agg(F.sum("count"), count("*")).first()
    is_common = (col("count") >= max(2, (num_tokens or 0) * min_share)) & (
        octet_length("item") <= MAX_WORD_BYTES
    )
    vocabulary = build_full_vocabulary(counts.where(is_common))
    return replace(vocabulary, rare_types=num_types - vocabulary.size)


def build_full_vocabulary(
    counts: DataFrame, max_hot_bytes: int = HOT_WORD_BYTES
) -> Vocabulary:
    """Build a vocabulary of all tokens seen at least twice, broadcasting the most frequent up to ``max_hot_bytes``."""
    repeated = counts.where("count >= 2")
    is_hot_token = is_hot(
        repeated, 8 * log2("count"), octet_length("item") + 4, max_hot_bytes
    )
    hot_words = (
        repeated.where(is_hot_token)
        .toArrow()
        .sort_by([("count", "descending"), ("item", "ascending")])["item"]
    )
    size, num_types = counts.agg(count_if(col("count") >= 2), count("*")).first()
    cold_words = (
        _rank_by_frequency(repeated.where(~is_hot_token), len(hot_words))
        if size > len(hot_words)
        else None
    )
    return Vocabulary(
        counts.sparkSession.sparkContext.broadcast(hot_words.combine_chunks()),
        size,
        num_types - size,
        cold_words,
    )


def look_up_tokens(
    docs: DataFrame, vocabulary: Vocabulary, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``passthrough_cols`` and a ``tokens`` column to pass to ``token_ranks``.

    If the whole vocabulary is hot, ``tokens`` is the text itself. Otherwise, tokens that miss the hot lookup are joined
    with the cold vocabulary, and ``tokens`` holds each text's ranks as packed 32-bit integers.
    """
    if vocabulary.cold is None:
        return docs.select(*passthrough_cols, sanitize_text().alias("tokens"))
    if vocabulary.size > np.iinfo(np.int32).max:
        raise ValueError("A rank has 31 bits")
    hot_words = vocabulary.words

    def compute_ranks() -> DataFrame:
        split_col = apply_arrow_udf(
            lambda texts: _split_hot_and_cold(texts, hot_words.value),
            sanitize_text(),
            "ranks binary, rest array<string>",
        )
        tokenized = materialize(
            docs.select(
                *passthrough_cols,
                monotonically_increasing_id().alias("row"),
                split_col.alias("split")
            )
        )
        cold_matches = (
            tokenized.select("row", posexplode("split.rest").alias("gap", "item"))
            .join(vocabulary.cold, "item")
            .groupBy("row")
            .agg(collect_list(struct("gap", "rank")).alias("found"))
        )
        merged_ranks = apply_arrow_udf(
            _fill_cold_ranks, struct("split.ranks", "found"), "binary"
        )
        return tokenized.join(cold_matches, "row", "left").select(
            *passthrough_cols, merged_ranks.alias("tokens")
        )

    return materialize_with_cleanup(docs.sparkSession, compute_ranks)


def token_bytes(docs: DataFrame) -> int:
    """Return the total size in bytes of the ``tokens`` column produced by ``look_up_tokens``."""
    return docs.agg(F.sum(octet_length("tokens"))).first()[0] or 0


def token_ranks(tokens: pa.Array, hot_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert ``tokens`` from ``look_up_tokens`` into a flat array of ranks and the offsets that delimit each text."""
    if tokens.type in (pa.binary(), pa.large_binary()):
        return _unpack_ranks(tokens)
    tokenized = tokenize(tokens)
    return _look_up_hot_ranks(tokenized.values, hot_words), tokenized.offsets.to_numpy()


def _rank_by_frequency(counts: DataFrame, start_rank: int) -> DataFrame:
    return with_row_number(counts, [desc("count"), "item"]).select(
        "item", (col("position") + start_rank - 1).alias("rank")
    )


def _look_up_hot_ranks(tokens: pa.Array, hot_words: pa.Array) -> np.ndarray:
    # Build the hash table from this slice's distinct tokens, which uses less memory than hashing all hot words.
    encoded = pc.dictionary_encode(tokens)
    dictionary_indices = pc.index_in(hot_words, encoded.dictionary)
    ranks = np.full(len(encoded.dictionary), OOV_RANK, np.int32)
    ranks[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
        dictionary_indices.is_valid()
    )
    return ranks[encoded.indices.to_numpy()]


def _split_hot_and_cold(texts: pa.Array, hot_words: pa.Array) -> pa.StructArray:
    tokens = tokenize(texts)
    ranks = _look_up_hot_ranks(tokens.values, hot_words)
    offsets = tokens.offsets.to_numpy()
    miss_positions = np.flatnonzero(ranks == OOV_RANK)
    unmatched = pa.ListArray.from_arrays(
        np.searchsorted(miss_positions, offsets).astype(np.int32),
        tokens.values.take(miss_positions),
    )
    return pa.StructArray.from_arrays(
        [_pack_ranks(ranks, offsets), unmatched], ["ranks", "rest"]
    )


def _fill_cold_ranks(rows: pa.StructArray) -> pa.Array:
    ranks, offsets = _unpack_ranks(rows.field("ranks"))
    ranks, cold_matches, miss_positions = (
        ranks.copy(),
        rows.field("found"),
        np.flatnonzero(ranks == OOV_RANK),
    )
    miss_offsets = np.repeat(
        np.searchsorted(miss_positions, offsets[:-1]),
        cold_matches.value_lengths().fill_null(0).to_numpy(),
    )
    local_indices, cold_ranks = (
        field.to_numpy() for field in cold_matches.flatten().flatten()
    )
    ranks[miss_positions[miss_offsets + local_indices]] = cold_ranks
    return _pack_ranks(ranks, offsets)


def _pack_ranks(ranks: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ranks)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_ranks(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(packed.cast(pa.binary()).view(pa.string()))
    return data.view(np.int32), offsets // 4
