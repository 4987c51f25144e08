"""Test lattice-based encoding against the SentencePiece library. The texts and the unigram model are synthetic."""

import os
import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpus import collect_by_doc_id, documents
from turnfold.llm.piece_encoding import decode, encode_documents
from turnfold.llm.piece_model import lattice_nodes, load_piece_model

EDGE_CASE_TEXTS = [
    "",
    " ",
    "aaaaaaa",
    "a" * 5000,
    "<s>x</s>",
    "日本語のテキスト😀\U0010ffff",
    "\x00\r\n\t;\r",
    "\ufeffé é",
]


def write_unigram_model(path, byte_fallback=True):
    rng = random.Random(8)
    model = ModelProto()
    piece_type = ModelProto.SentencePiece
    model.trainer_spec.byte_fallback, model.normalizer_spec.remove_extra_whitespaces = (
        byte_fallback,
        False,
    )
    model.pieces.add(piece="<unk>", type=piece_type.UNKNOWN)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_type.BYTE)
    for piece in sorted(
        {*"abc▁", *["".join(rng.sample("abc▁", rng.randint(2, 4))) for _ in range(30)]}
    ):
        model.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_token_ids_match_sentencepiece_and_round_trip(spark, sample_dir):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    rng = random.Random(4)
    model = load_piece_model(path)
    reference = SentencePieceProcessor(model_file=path)
    pieces = model.pieces["piece"].to_pylist()
    texts = EDGE_CASE_TEXTS + [
        char * length + "x" for char in " =*-." for length in range(1, 40)
    ]
    texts += ["".join(rng.choices(pieces, k=8)) for _ in range(300)]
    texts += pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[:20]
    encoded = encode_documents(documents(spark, texts), model, hot_word_bytes=500)
    rows = sorted(
        encoded.select("doc_id", "ids", decode(encoded["ids"], model)).collect()
    )
    assert [ids for _, ids, _ in rows] == reference.encode(texts)
    assert [text for _, _, text in rows] == texts


def test_lattice_pruning_preserves_sentencepiece_token_boundaries():
    model, rng = load_piece_model(), random.Random(5)
    reference = SentencePieceProcessor(model_proto=model.without_prefix)
    pieces = model.pieces["piece"].to_pylist()
    words = ["".join(rng.choices(pieces, k=3)) for _ in range(20_000)]
    words += [
        "".join(rng.choices(" etahinrsé", k=rng.randint(1, 12))) for _ in range(20_000)
    ]
    nodes_per_word = lattice_nodes(
        pa.array(["skipped", *words])[1:], model.pair_ranks
    ).to_pylist()
    for word, nodes, encoded in zip(
        words, nodes_per_word, reference.encode(words, out_type=str), strict=True
    ):
        assert set(accumulate(map(len, encoded), initial=0)) <= set(nodes) and nodes[
            -1
        ] == len(word)
    assert sum(map(len, nodes_per_word)) < 0.9 * sum(map(len, words))


def test_unigram_encoding_selects_most_probable_path(spark, tmp_path):
    path = write_unigram_model(tmp_path / "unigram.model")
    rng = random.Random(6)
    reference = SentencePieceProcessor(model_file=path)
    texts = ["".join(rng.choices("aabbcc é", k=25)) for _ in range(100)]
    actual_ids = collect_by_doc_id(
        encode_documents(
            documents(spark, texts), load_piece_model(path), hot_word_bytes=0
        ),
        "ids",
    )
    assert reference.decode(actual_ids) == texts
    expected_scores = [
        sum(map(reference.get_score, ids)) for ids in reference.encode(texts)
    ]
    assert [sum(map(reference.get_score, ids)) for ids in actual_ids] == pytest.approx(
        expected_scores
    )


def test_decode_skips_null_unknown_and_out_of_range_ids(spark, tmp_path):
    model = load_piece_model(write_unigram_model(tmp_path / "unigram.model"))
    ids_df = spark.createDataFrame(
        [(None,), ([0, None, -5, 10**6, 1 + ord("x")],), ([1 + 0xFF],)],
        "ids array<int>",
    )
    assert [
        text for (text,) in ids_df.select(decode(ids_df["ids"], model)).collect()
    ] == ["", "x", "\ufffd"]


def test_model_without_byte_fallback_is_rejected(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        load_piece_model(
            write_unigram_model(tmp_path / "lossy.model", byte_fallback=False)
        )
