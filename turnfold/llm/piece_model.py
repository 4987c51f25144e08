"""Load a SentencePiece model file as a table of pieces and their Viterbi costs.

For a unigram model, a piece's cost is its negated score and costs are additive. BPE scores are only merge ranks, so the
path with the best total score is not the BPE segmentation. Instead, a BPE piece's cost is the list of merges that build
it, each encoded as an integer that sorts by rank and then by position. BPE always applies the best available merge, so
its path has the lexicographically smallest sorted merge list. Adding the same merges to two paths preserves their
order, which is all that Viterbi requires.

In both cases, a cost is a list of integers ending in the piece's *mark*, which packs its position and id. Marks sort
after all merges, so a path's cost also encodes the path itself and the fold needs no backpointers.
"""

import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from turnfold.llm.batches import encode_byte_pairs, get_bytes_and_offsets, split_texts

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Bit layout, least significant first: a mark is (id, position) and a merge is (zeros, position, rank).
ID_BITS = 24
POSITION_UNIT = 1 << ID_BITS
NO_PIECE_ID = POSITION_UNIT - 1
INITIAL_MARK = 1 << 62

_RANK_UNIT = POSITION_UNIT << 16
_NO_MERGE_RANK = np.iinfo(np.int32).max
_SCORE_SCALE = 1 << 24
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    pieces: pa.Table
    """Each ``piece``, with space markers replaced by spaces, and its ``cost`` at the start of a word."""
    by_merges: bool
    unknown_cost: list[int]
    """The cost of a character that requires byte fallback."""
    byte_ids: list[int]
    surfaces: pa.BinaryArray
    """The bytes that each id decodes to. Empty for control pieces."""
    cuts: np.ndarray
    """For each byte pair, whether it is safe to split between the bytes because no piece spans them."""
    pair_ranks: np.ndarray
    """For each byte pair, the rank of merging exactly that pair and the best rank of any merge that contains it."""
    prefix: str
    """The dummy prefix that the model prepends to non-empty text."""
    without_prefix: bytes
    """The serialized model with the dummy prefix disabled, for encoding words from the middle of a text."""


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a lossless model: one with byte fallback, no user-defined pieces and no rewriting of the text.

    The default is ``piece_bpe_32k.model`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    model = ModelProto.FromString(
        Path(path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").read_bytes()
    )
    piece_types = ModelProto.SentencePiece
    normalizer_spec = model.normalizer_spec
    trainer_spec = model.trainer_spec
    normalizes_text = (
        normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or trainer_spec.treat_whitespace_as_suffix
    )
    if (
        normalizes_text
        or not trainer_spec.byte_fallback
        or any(entry.type == piece_types.USER_DEFINED for entry in model.pieces)
    ):
        raise ValueError(
            "The model must have byte fallback, no user-defined pieces and no text normalization"
        )
    if trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError("The model must be a BPE or a unigram model")

    surfaces = []
    byte_ids = [0] * 256
    ids = {}
    scores = {}
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(entry.piece[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(SPACE_MARKER, " ")
            surfaces.append(piece.encode())
            ids[piece], scores[piece] = piece_id, entry.score
        else:
            surfaces.append(b"")

    is_bpe = trainer_spec.model_type == TrainerSpec.BPE
    costs = (
        _compute_merge_costs(scores)
        if is_bpe
        else {piece: _score_to_cost(score) for piece, score in scores.items()}
    )
    unknown_cost = (
        [] if is_bpe else _score_to_cost(min(scores.values()) - _UNKNOWN_PENALTY)
    )
    table = {
        "piece": list(costs),
        "cost": [[*cost, INITIAL_MARK + ids[piece]] for piece, cost in costs.items()],
    }
    prefix, normalizer_spec.add_dummy_prefix = (
        " " if normalizer_spec.add_dummy_prefix else ""
    ), False
    return PieceModel(
        pieces=pa.table(table),
        by_merges=is_bpe,
        unknown_cost=[*unknown_cost, INITIAL_MARK + NO_PIECE_ID],
        byte_ids=byte_ids,
        surfaces=pa.array(surfaces),
        cuts=_find_safe_splits(list(costs)),
        pair_ranks=_build_pair_ranks(costs if is_bpe else {}),
        prefix=prefix,
        without_prefix=model.SerializeToString(),
    )


def split_words(texts: pa.Array, prefix: str, cuts: np.ndarray) -> pa.ListArray:
    """Split each text into *words* at boundaries that no piece spans, so each word can be encoded independently."""
    normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
    return split_texts(
        pc.binary_join_element_wise(
            pc.if_else(pc.equal(normalized, ""), "", prefix), normalized, ""
        ),
        cuts,
    )


def lattice_nodes(words: pa.Array, pair_ranks: np.ndarray) -> pa.ListArray:
    """Return each word's candidate piece boundaries as code point offsets, from zero to the word's length.

    Two characters always end up in the same piece if their merge outranks every competing merge for either of them.
    Pruning the nodes between such characters eliminates half of the edges.
    """
    data, byte_offsets = get_bytes_and_offsets(words)
    ranks = np.full((2, len(data) + 1), _NO_MERGE_RANK, np.int32)
    ranks[:, 1:-1] = pair_ranks.reshape(2, -1)[:, encode_byte_pairs(data)]
    ranks[:, byte_offsets] = _NO_MERGE_RANK
    exact_ranks, best_ranks = ranks
    is_char_start = data & 0xC0 != 0x80
    is_node = is_char_start.copy()
    is_node[1:] &= exact_ranks[1:-1] >= np.minimum(best_ranks[:-2], best_ranks[2:])
    char_offsets = np.append(0, np.cumsum(is_char_start))
    node_starts = np.flatnonzero(is_node)
    list_offsets = np.searchsorted(node_starts, byte_offsets)
    positions = char_offsets[node_starts] - np.repeat(
        char_offsets[byte_offsets[:-1]], np.diff(list_offsets)
    )
    nodes = np.insert(positions, list_offsets[1:], np.diff(char_offsets[byte_offsets]))
    return pa.ListArray.from_arrays(
        (list_offsets + np.arange(len(list_offsets))).astype(np.int32),
        nodes.astype(np.int32),
    )


def _score_to_cost(score: float) -> list[int]:
    return [round(-score * _SCORE_SCALE)]


def _compute_merge_costs(scores: dict[str, float]) -> dict[str, list[int]]:
    """Return the BPE merges that build each piece from its characters. Unreachable pieces are omitted."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    costs = {}
    for piece in scores:
        boundaries, merges = list(range(len(piece) + 1)), []
        while candidate_merges := [
            (
                rank_by_score[scores[piece[start:end]]] * _RANK_UNIT
                + start * POSITION_UNIT,
                middle,
            )
            for start, middle, end in zip(
                boundaries, boundaries[1:], boundaries[2:], strict=False
            )
            if piece[start:end] in scores
        ]:
            merge, middle = min(candidate_merges)
            merges.append(merge)
            boundaries.remove(middle)
        if len(boundaries) == 2:
            costs[piece] = merges
    return costs


def _find_safe_splits(pieces: list[str]) -> np.ndarray:
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split


def _build_pair_ranks(merges_by_piece: dict[str, list[int]]) -> np.ndarray:
    exact_ranks, best_ranks = ranks = np.full((2, 256, 256), _NO_MERGE_RANK, np.int32)
    for piece, merges in merges_by_piece.items():
        rank = merges[-1] // _RANK_UNIT if merges else _NO_MERGE_RANK
        piece_bytes = piece.encode()
        for pair in pairwise(piece_bytes):
            best_ranks[pair] = min(best_ranks[pair], rank)
            if len(piece_bytes) == 2:
                exact_ranks[pair] = rank
    return ranks
