"""Score documents by joining their n-grams with language models that may far exceed executor memory.

Documents are stored as *blocks* of token ids. Each block sends its distinct n-grams to their shards, gets their counts
back and scores its documents. An n-gram is therefore shuffled once per block regardless of its frequency, and raw text
is never shuffled. Models that are small enough are broadcast instead.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructType

from turnfold.llm.batches import flat_map_arrow
from turnfold.llm.kneser_ney import (
    SHARD_BYTES,
    START,
    UNITS_PER_BIT,
    UNKNOWN,
    NgramModels,
    get_id_bit_width,
    ngram_keys_from_ids,
    suffix_mask,
    find_text_starts,
    compute_token_costs,
    encode_token_ids,
    build_ngram_table,
)
from turnfold.llm.ngram_tables import (
    sum_by_ngram,
    encode_shard_blocks,
    distinct,
    decode_shard_blocks,
    look_up_counts,
    compress_blocks,
    argsort_by_shard,
    decompress_blocks,
)
from turnfold.llm.vocabulary import token_bytes
from turnfold.schema import BIGINT, build_schema
from turnfold.workspace import materialize, materialize_with_cleanup

HOT_NGRAMS = 1_000_000

# Maps an n-gram length and sorted n-grams of that length to their counts in the models.
NgramLookup = Callable[[int, np.ndarray], np.ndarray]


def compute_cross_entropies(
    docs: DataFrame,
    models: NgramModels,
    passthrough_cols: Sequence[str],
    hot_ngrams: int = HOT_NGRAMS,
    max_passes: int = 1,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_tokens``, ``n_unknown`` and the mean bits per token under each model's name.

    ``docs`` is the output of ``look_up_tokens``. The end marker counts as a token in the mean, so null and empty texts
    also get a score. Models with at most ``hot_ngrams`` n-grams are broadcast. Larger ones are joined with the
    documents in up to ``max_passes`` sequential passes, which reduces peak disk usage for the documents' n-grams but
    shuffles the models on every pass. Each task looks up the n-grams of about ``shard_bytes`` of text at a time. None
    of these settings affects the result.
    """
    token_df = docs.select(struct(*passthrough_cols).alias("carried"), "tokens")
    if models.size <= hot_ngrams:
        scored = _score_map_side(token_df, models)
    else:
        size_in_shards = max(1, token_bytes(docs) / shard_bytes)
        num_passes = min(max_passes, ceil(size_in_shards / 2))
        num_replicas = ceil(size_in_shards / num_passes / models.shards)

        def score_pass(pass_index: int) -> DataFrame:
            pass_df = token_df.where(
                pmod(xxhash64("carried"), num_passes) == pass_index
            )
            return materialize_with_cleanup(
                docs.sparkSession, lambda: _score_by_join(pass_df, models, num_replicas)
            )

        scored = reduce(
            lambda acc, df: acc.union(df), map(score_pass, range(num_passes))
        )
    denominator = (col("n_tokens") + 1) * UNITS_PER_BIT
    entropy_cols = [
        (col("costs")[i] / denominator).alias(name)
        for i, name in enumerate(models.names)
    ]
    return scored.select("carried.*", "n_tokens", "n_unknown", *entropy_cols)


def _score_map_side(df: DataFrame, models: NgramModels) -> DataFrame:
    words = models.vocabulary.words
    summarize = _make_summarizer(models)
    read_counts = _make_reader(models)
    counts = df.sparkSession.sparkContext.broadcast(models.counts.toArrow())

    def look_up(n: int, ngrams: np.ndarray) -> np.ndarray:
        return look_up_counts(
            ngrams, read_counts(n, counts.value.filter(pc.field("tokens") == n))
        )

    def score_batch(batch: pa.StructArray) -> Iterator[pa.RecordBatch]:
        passthrough, texts = batch.flatten()
        yield summarize(passthrough, encode_token_ids(texts, words.value), look_up)

    return flat_map_arrow(
        df,
        struct("carried", "tokens"),
        score_batch,
        _build_score_schema(df.schema["carried"].dataType),
    )


def _score_by_join(df: DataFrame, models: NgramModels, num_replicas: int) -> DataFrame:
    """Score with a salted join. Each shard goes to ``num_replicas`` tasks so shard count does not limit parallelism."""
    words = models.vocabulary.words
    order = models.order
    bit_width = get_id_bit_width(models.vocabulary)
    num_shards = models.shards
    summarize = _make_summarizer(models)
    read_counts = _make_reader(models)

    def to_block(batch: pa.StructArray) -> Iterator[pa.RecordBatch]:
        passthrough, texts = batch.flatten()
        ids = encode_token_ids(texts, words.value)
        passthrough_list = pa.ListArray.from_arrays([0, len(passthrough)], passthrough)
        yield pa.record_batch(
            {
                "carried": passthrough_list,
                "ids": compress_blocks(ids[None], [0, len(ids)]),
            }
        )

    def build_requests(batch: pa.StructArray) -> Iterator[pa.RecordBatch]:
        block_ids, payloads = batch.flatten()
        for row, block_id in enumerate(block_ids):
            for n, (ngrams, _) in enumerate(
                _iter_ngrams(
                    decompress_blocks(payloads[row : row + 1])[0][0], order, bit_width
                )
            ):
                requests = encode_shard_blocks(ngrams, num_shards)
                requests = requests.append_column("tokens", pa.repeat(n, len(requests)))
                yield requests.append_column(
                    "block", pa.repeat(block_id, len(requests))
                )

    def build_responses(requests: pa.Table, shard: pa.Table) -> pa.Table:
        responses = pa.array([], pa.binary())
        if len(requests):
            ngrams, offsets = decode_shard_blocks(requests["parcel"])
            responses = compress_blocks(
                look_up_counts(
                    ngrams, read_counts(requests["tokens"][0].as_py(), shard)
                ),
                offsets,
            )
        return requests.select(["block", "tokens", "shard"]).append_column(
            "numbers", responses
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        def look_up(n: int, ngrams: np.ndarray) -> np.ndarray:
            sharded_counts, _ = decompress_blocks(
                responses.filter(pc.field("tokens") == n).sort_by("shard")["numbers"]
            )
            inverse = np.empty_like(ngrams[0])
            inverse[argsort_by_shard(ngrams, num_shards)[0]] = np.arange(len(inverse))
            return sharded_counts.take(inverse, axis=1)

        return pa.table(
            summarize(
                block["carried"][0].values,
                decompress_blocks(block["ids"])[0][0],
                look_up,
            )
        )

    block_schema = build_schema(
        carried=ArrayType(df.schema["carried"].dataType), ids=BinaryType()
    )
    blocks = flat_map_arrow(df, struct("carried", "tokens"), to_block, block_schema)
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    requests = flat_map_arrow(
        blocks,
        struct("block", "ids"),
        build_requests,
        "shard long, parcel binary, tokens long, block long",
    )
    requests = requests.withColumn("copy", pmod(F.hash("block"), num_replicas))
    counts = models.counts.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    by_shard = requests.groupBy("tokens", "shard", "copy").cogroup(
        counts.groupBy("tokens", "shard", "copy")
    )
    responses = by_shard.applyInArrow(
        build_responses, "block long, tokens long, shard long, numbers binary"
    )
    by_block = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return by_block.applyInArrow(
        score_block, _build_score_schema(blocks.schema["carried"].dataType.elementType)
    )


def _build_score_schema(passthrough_type: DataType) -> StructType:
    return build_schema(
        carried=passthrough_type,
        n_tokens=BIGINT,
        n_unknown=BIGINT,
        costs=ArrayType(BIGINT),
    )


def _iter_ngrams(
    ids: np.ndarray, order: int, bit_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 0 to ``order``, yield the ``distinct`` n-grams ending at each id and at a trailing start marker."""
    keys, text_starts = ngram_keys_from_ids(np.append(ids, START), order, bit_width)
    yield np.zeros((2, 1), np.int64), np.zeros_like(keys)
    for n in range(1, order + 1):
        yield distinct(
            build_ngram_table(
                keys & suffix_mask(n, bit_width), text_starts, n, bit_width
            )
        )


def _make_reader(models: NgramModels) -> Callable[[int, pa.Table], np.ndarray]:
    order = models.order
    num_models = len(models.names)

    def read_counts(n: int, counts: pa.Table) -> np.ndarray:
        if not len(counts):
            return np.zeros((2 + num_models * (1 if n == order else 5), 1), np.int64)
        table, _ = decode_shard_blocks(counts["parcel"])
        return table if len(counts) == 1 else sum_by_ngram(table)

    return read_counts


def _make_summarizer(
    models: NgramModels,
) -> Callable[[pa.Array, np.ndarray, NgramLookup], pa.RecordBatch]:
    order = models.order
    bit_width = get_id_bit_width(models.vocabulary)
    discounts = models.discounts
    vocab_size = models.vocabulary.size

    def summarize(
        passthrough: pa.Array, ids: np.ndarray, look_up: NgramLookup
    ) -> pa.RecordBatch:
        text_starts = find_text_starts(ids)
        counts_by_order = (
            (look_up(n, ngrams), inverse)
            for n, (ngrams, inverse) in enumerate(_iter_ngrams(ids, order, bit_width))
        )
        costs = np.add.reduceat(
            compute_token_costs(counts_by_order, text_starts, discounts, vocab_size)[
                :, :-1
            ],
            text_starts,
            axis=1,
        )
        summary = {
            "carried": passthrough,
            "n_tokens": np.diff(text_starts, append=len(ids)) - 1,
            "n_unknown": np.add.reduceat(ids == UNKNOWN, text_starts, dtype=np.int64),
            "costs": pa.array(costs.T.tolist(), pa.list_(pa.int64())),
        }
        return pa.record_batch(summary)

    return summarize
