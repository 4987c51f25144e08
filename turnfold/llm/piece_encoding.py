"""Encode and decode text with a SentencePiece model, building the encoding lattice with DataFrame operations.

Texts are split into words at boundaries that no piece can span, and each distinct word is encoded once: its substrings
are joined to the piece table, the resulting edges are grouped by word, and a Spark fold finds the Viterbi path. The ids
of the most frequent (hot) words are broadcast. The ids of the remaining (cold) words are joined back to the documents
that contain them. The ids match those of the SentencePiece library.

Edge cases: a null text is treated as empty and has no ids. Every input row gets a result, regardless of its id. As in
the library, U+2581 is treated as a space; all other valid text round-trips. Ties between merges go to the leftmost.
Texts are never truncated. Empty input produces empty output. Other columns are ignored, regardless of their names.
"""

from collections.abc import Callable
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    element_at,
    explode,
    expr,
    flatten,
    least,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from sentencepiece import SentencePieceProcessor

from turnfold.llm.batches import count_items, group_into_lists, apply_arrow_udf
from turnfold.llm.expressions import let, sanitize_text
from turnfold.llm.hot_keys import collect_columns, is_hot
from turnfold.llm.piece_model import (
    INITIAL_MARK,
    ID_BITS,
    NO_PIECE_ID,
    POSITION_UNIT,
    PieceModel,
    lattice_nodes,
    split_words,
)
from turnfold.workspace import materialize, materialize_with_cleanup

HOT_WORD_BYTES = 8 << 20

# A fold copies its accumulator at every step, so its cost is quadratic in word length. The rare words that exceed this
# limit, such as a megabyte of one repeated letter, fall back to the SentencePiece library's encoder.
MAX_LATTICE_WORD_BYTES = 256

_ENCODED_SCHEMA = "ids array<int>, decoded_sha256 string, round_trip boolean"
_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_TASK = 25_000

Splitter = Callable[[pa.Array], pa.ListArray]


def encode_documents(
    docs: DataFrame, model: PieceModel, hot_word_bytes: int = HOT_WORD_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with the piece ``ids`` of its text, checked by decoding them in the same task.

    ``decoded_sha256`` is the digest of the decoded text, and ``round_trip`` indicates whether it matches the input.
    ``hot_word_bytes`` limits the total size of the broadcast words. It does not affect the result.
    """
    spark = docs.sparkSession
    words_of = partial(split_words, prefix=model.prefix, cuts=model.cuts)
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "text_digest", xxhash64("text")
    )
    hot_encodings = materialize_with_cleanup(
        spark,
        lambda: encode_words(_find_hot_words(texts, words_of, hot_word_bytes), model),
    )
    hot_words, hot_ids, model_file = map(
        spark.sparkContext.broadcast,
        [*collect_columns(hot_encodings), model.without_prefix],
    )
    cold_lookups = materialize_with_cleanup(
        spark, lambda: _build_cold_word_lookups(texts, words_of, hot_words, model)
    )

    # Joining with the cold-word lookups shuffles the texts once, so compress them first.
    compressed = apply_arrow_udf(_compress, col("text").cast("binary"), "binary").alias(
        "packed"
    )
    compressed_docs = texts.select(
        "doc_id", "text_digest", octet_length("text").alias("n_bytes"), compressed
    )
    assemble = partial(_assemble_piece_ids, words_of, hot_words, hot_ids, model_file)
    encode_batch = partial(_encode_and_verify, assemble, _build_decoder(model))
    encoded = apply_arrow_udf(
        encode_batch,
        struct("n_bytes", "packed", "glossary"),
        _ENCODED_SCHEMA,
        size=_uncompressed_size,
    )
    joined = compressed_docs.join(cold_lookups, "text_digest", "left")
    return joined.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct ``word`` (1 to ``MAX_LATTICE_WORD_BYTES`` bytes) with the ``ids`` on its best lattice path.

    The lattice ``nodes`` are the positions in the word where a piece may start or end.
    """
    spark = words.sparkSession
    pieces = broadcast(spark.createDataFrame(model.pieces))
    max_piece_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    unknown_cost = lit(model.unknown_cost).cast("array<long>")
    nodes = apply_arrow_udf(
        partial(lattice_nodes, pair_ranks=model.pair_ranks), col("word"), "array<int>"
    )
    words = materialize(words.select("word").distinct().withColumn("nodes", nodes))
    start = col("start")
    end = col("end")
    last_node = size("nodes") - 1
    position = col("nodes")[start]
    length = col("nodes")[end] - col("nodes")[start]
    shift = position.cast("long") * POSITION_UNIT
    cost = coalesce("cost", unknown_cost)
    # Each word explodes into about a dozen edges, so partitions are sized by word count. The edges preserve the
    # partitioning and sort order of the words, so grouping them needs no shuffle.
    lattices = (
        words.repartition(
            max(
                words.count() // _WORDS_PER_TASK + 1,
                spark.sparkContext.defaultParallelism,
            ),
            "word",
        )
        .sortWithinPartitions("word")
        .withColumn("start", explode(sequence(lit(0), last_node - 1)))
        .withColumn(
            "end",
            explode(sequence(start + 1, least(start + max_piece_length, last_node))),
        )
        .where(length <= max_piece_length)
        .join(pieces, substring("word", position + 1, length) == col("piece"), "left")
        .where(col("cost").isNotNull() | (end == start + 1))
        .select(
            "word",
            struct("start", "end", shift.alias("shift"), cost.alias("cost")).alias(
                "edge"
            ),
        )
        .groupBy("word")
        .agg(collect_list("edge").alias("edges"))
    )
    return lattices.select(
        "word",
        let(_viterbi(model), lambda marks: _marks_to_ids(marks, model)).alias("ids"),
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode a list of ids to text. Null lists and null, control or out-of-range ids decode to the empty string."""
    return make_valid_utf8(
        apply_arrow_udf(_build_decoder(model), ids, "binary").cast("string")
    )


def _find_hot_words(texts: DataFrame, words_of: Splitter, max_bytes: int) -> DataFrame:
    """Return the most frequent words, up to ``max_bytes`` in total. Words that no task sees twice are excluded."""
    counts = count_items(
        texts.select("text"),
        lambda batch: words_of(batch).values,
        "string",
        least_per_task=2,
    )
    counts = materialize(
        counts.toDF("word", "count").where(
            octet_length("word") <= MAX_LATTICE_WORD_BYTES
        )
    )
    return counts.where(
        is_hot(counts, 8 * log2("count"), octet_length("word"), max_bytes)
    )


def _build_cold_word_lookups(
    texts: DataFrame, words_of: Splitter, hot_words: Broadcast, model: PieceModel
) -> DataFrame:
    """Build a lookup from cold words to ids for each ``text_digest``. Hash collisions only add unused entries."""
    cold_words = apply_arrow_udf(
        partial(_extract_cold_words, words_of, hot_words), col("text"), "array<string>"
    )
    words_by_digest = materialize(
        texts.select("text_digest", array_distinct(cold_words).alias("words"))
    )
    words_by_digest = words_by_digest.select(
        "text_digest", explode("words").alias("word")
    )
    encoded_words = words_by_digest.join(
        materialize(encode_words(words_by_digest, model)), "word"
    )
    return encoded_words.groupBy("text_digest").agg(
        collect_set(struct("word", "ids")).alias("glossary")
    )


def _build_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.BinaryArray]:
    surfaces, prefix = model.surfaces, model.prefix

    def decode_batch(id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(surfaces)))
        piece_bytes = surfaces.take(pc.if_else(in_range, ids, None)).fill_null(b"")
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, piece_bytes), b"")
        return pc.if_else(
            pc.starts_with(texts, prefix),
            pc.binary_replace_slice(texts, 0, len(prefix), b""),
            texts,
        )

    return decode_batch


def _viterbi(model: PieceModel) -> Column:
    """Return the marks (packed position and id) along the lowest-cost path over a word's ``edges``, left to right."""

    def extend_path(path: Column, edge: Column) -> Column:
        cost, shift = edge["cost"], edge["shift"]
        if model.by_merges:
            return sort_array(
                flatten(array(path, transform(cost, lambda entry: entry + shift)))
            )
        return concat(
            array(path[0] + cost[0]),
            F.slice(path, 2, size(path)),
            array(cost[1] + shift),
        )

    def append_best_path(best_paths: Column, node: Column) -> Column:
        incoming_edges = F.filter("edges", lambda edge: edge["end"] == node)
        return array_append(
            best_paths,
            array_min(
                transform(
                    incoming_edges,
                    lambda edge: extend_path(best_paths[edge["start"]], edge),
                )
            ),
        )

    def extract_marks(best_paths: Column) -> Column:
        return F.filter(element_at(best_paths, -1), lambda entry: entry >= INITIAL_MARK)

    initial_paths = array(array() if model.by_merges else array(lit(0))).cast(
        "array<array<long>>"
    )
    return aggregate(
        sequence(lit(1), array_max("edges.end")),
        initial_paths,
        append_best_path,
        extract_marks,
    )


def _marks_to_ids(marks: Column, model: PieceModel) -> Column:
    """Convert marks to piece ids, using byte fallback for characters that have no piece."""
    byte_ids = expr(f"array({', '.join(map(str, model.byte_ids))})")

    def expand_piece(piece_id: Column, mark: Column) -> Column:
        character = substring(
            "word", shiftright(mark - INITIAL_MARK, ID_BITS).cast("int") + 1, 1
        )
        hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
        fallback_ids = transform(
            hex_bytes, lambda byte: byte_ids[conv(byte, 16, 10).cast("int")]
        )
        return when(piece_id == NO_PIECE_ID, fallback_ids).otherwise(array(piece_id))

    def apply_byte_fallback(ids: Column) -> Column:
        return when(
            array_max(ids) == NO_PIECE_ID, flatten(zip_with(ids, marks, expand_piece))
        ).otherwise(ids)

    return let(
        transform(marks, lambda mark: (mark % POSITION_UNIT).cast("int")),
        apply_byte_fallback,
    )


def _is_long(words: pa.Array) -> pa.BooleanArray:
    return pc.greater(pc.binary_length(words), MAX_LATTICE_WORD_BYTES)


def _hot_word_mask(hot_words: Broadcast, words: pa.ListArray) -> pa.BooleanArray:
    """Flag the hot words present in a batch. A hash table of its words is far smaller than one of all hot words."""
    return pc.is_in(hot_words.value, words.values.unique())


def _extract_cold_words(
    words_of: Splitter, hot_words: Broadcast, texts: pa.Array
) -> pa.ListArray:
    words = words_of(texts)
    batch_hot_words = hot_words.value.filter(_hot_word_mask(hot_words, words))
    is_cold = pc.invert(
        pc.or_(pc.is_in(words.values, batch_hot_words), _is_long(words.values))
    )
    return group_into_lists(
        words.values.filter(is_cold),
        words.value_parent_indices().filter(is_cold).to_numpy(),
        len(texts),
    )


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, texts.to_pylist()), pa.binary()
    )


def _uncompressed_size(parcels: pa.StructArray) -> int:
    return pc.sum(parcels.field("n_bytes"), min_count=0).as_py()


def _encode_and_verify(
    assemble: Callable, decoder: Callable, parcels: pa.StructArray
) -> pa.StructArray:
    texts = pa.array(
        map(
            zstandard.ZstdDecompressor().decompress, parcels.field("packed").to_pylist()
        )
    )
    ids = assemble(texts, parcels.field("glossary").flatten())
    decoded = decoder(ids)
    digests = [sha256(text).hexdigest() for text in decoded.to_pylist()]
    encoded = {
        "ids": ids,
        "decoded_sha256": digests,
        "round_trip": pc.equal(decoded, texts),
    }
    return pa.record_batch(encoded).to_struct_array()


def _assemble_piece_ids(
    words_of: Splitter,
    hot_words: Broadcast,
    hot_ids: Broadcast,
    model_file: Broadcast,
    texts: pa.Array,
    cold: pa.Array,
) -> pa.ListArray:
    words = words_of(texts)
    in_batch = _hot_word_mask(hot_words, words)
    lookups = [
        (hot_words.value.filter(in_batch), hot_ids.value.filter(in_batch)),
        cold.flatten(),
    ]
    if len(long_words := words.values.filter(_is_long(words.values)).unique()):
        encoder = SentencePieceProcessor(model_proto=model_file.value)
        lookups.append(
            (
                long_words,
                pa.array(encoder.encode(long_words.to_pylist(), num_threads=1)),
            )
        )
    lookup_words = pa.concat_arrays(
        [word_array.cast(pa.string()) for word_array, _ in lookups]
    )
    ids = pa.concat_arrays([id_lists.cast(_IDS_TYPE) for _, id_lists in lookups]).take(
        pc.index_in(words.values, lookup_words)
    )
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
