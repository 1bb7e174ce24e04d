"""SentencePiece encoding (by streaming Viterbi search) and decoding.

The model file supplies only the pieces and their scores. Unigram scores are log-probabilities and are used directly.
BPE scores are negated merge ranks, which are converted to probabilities using Zipf's law. A BPE model therefore
yields the most likely segmentation over its vocabulary, which may differ from the result of applying its merges.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    flatten_lists,
    slice_by_size,
)
from tillhouse.llm.chunks import ChunkEncoder, pair_cuts
from tillhouse.llm.tables import with_text_fields

_SPACE_MARK = "▁"
# Integer costs keep sums exact, so tie-breaking doesn't depend on a word's position in the text.
_COST_SCALE = 2**16
_FALLBACK_PENALTY = 10 * _COST_SCALE
_IDS_PER_BATCH = 2**19


def encode_pieces(
    documents: DataFrame, model_file: str | Path, *, verify: bool = False
) -> DataFrame:
    """Add or replace the piece_ids column with the minimum-cost segmentation of each row's text.

    Texts are not normalised. An out-of-vocabulary character falls back to byte pieces if the model has them, in
    which case `decode_pieces` restores every text exactly; otherwise it maps to the unknown id. Ties go to the
    segmentation with the longer last piece. Null and empty texts produce no ids, and no rows are dropped.
    With `verify`, the ids are also decoded, and a round_trip column records whether the result matches the text.
    """
    model_proto = Path(model_file).read_bytes()

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        vocabulary = Vocabulary(model_proto)
        viterbi = StreamingViterbi(
            vocabulary.pieces, vocabulary.byte_ids, vocabulary.unknown_id
        )
        encoder = ChunkEncoder(
            partial(pair_cuts, vocabulary.cuts()), viterbi.encode_all
        )
        for texts in batches:
            prefixed = pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix)
            ids = encoder(pc.if_else(pc.equal(texts, ""), texts, prefixed))
            yield (
                [ids, pc.equal(vocabulary.decode(ids), texts.cast(pa.binary()))]
                if verify
                else [ids]
            )

    return with_text_fields(
        documents,
        encode_batches,
        "piece_ids ARRAY<INT>" + (", round_trip BOOLEAN" if verify else ""),
    )


def decode_pieces(piece_ids: Column | str, model_file: str | Path) -> Column:
    """Decode an array of piece ids to text.

    A null array is treated as empty and control ids are skipped. Null and unknown ids decode to the model's
    placeholder for unknown tokens, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    model_proto = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model_proto)
        for id_lists in batches:
            for batch_slice in slice_by_size(
                np.diff(flatten_lists(id_lists)[1]), _IDS_PER_BATCH
            ):
                yield vocabulary.decode(id_lists[batch_slice])

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(piece_ids).cast("string"))


class Vocabulary:
    """A SentencePiece vocabulary. `pieces` maps the text of each non-special piece to its id and cost."""

    def __init__(self, model_proto: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.get_piece_size()))
        piece_texts = processor.id_to_piece(ids)
        scores = np.array(processor.get_score(ids))
        is_byte = np.array(processor.is_byte(ids))
        is_special = (
            is_byte
            | processor.is_control(ids)
            | processor.is_unknown(ids)
            | processor.is_unused(ids)
        )
        normal_ids = np.flatnonzero(~is_special)
        if np.all(scores == np.round(scores)):
            costs = np.log(
                np.arange(1, len(normal_ids) + 1) * math.log(len(normal_ids) + 2)
            )
        else:
            costs = -scores[normal_ids]
        self.pieces = {
            piece_texts[piece_id].replace(_SPACE_MARK, " "): (
                piece_id,
                round(cost * _COST_SCALE),
            )
            for piece_id, cost in zip(normal_ids.tolist(), costs.tolist(), strict=True)
        }
        self.byte_ids = {
            int(piece_texts[piece_id][1:-1], 16): piece_id
            for piece_id in np.flatnonzero(is_byte).tolist()
        }
        self.unknown_id = processor.unk_id()
        self.prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""

        bytes_by_id = {
            piece_id: text.encode() for text, (piece_id, _) in self.pieces.items()
        }
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in self.byte_ids.items()
        }
        bytes_by_id[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        self._written = pa.array([bytes_by_id.get(piece_id, b"") for piece_id in ids])

    def cuts(self) -> np.ndarray:
        """Return a mask of byte pairs that never occur inside a piece or character, so every segmentation splits them."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        data, offsets = flatten_bytes(pa.array(list(self.pieces)))
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        can_split[data[inner_positions - 1], data[inner_positions]] = False
        return can_split

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._written)), ids, self.unknown_id)
        data, piece_offsets = flatten_bytes(self._written.take(ids))
        texts = build_binary_array(data, piece_offsets[offsets]).cast(pa.binary())
        without_prefix = pc.binary_replace_slice(texts, 0, len(self.prefix), "")
        return pc.if_else(pc.starts_with(texts, self.prefix), without_prefix, texts)


class StreamingViterbi:
    """Online Viterbi search that incrementally emits the minimum-cost segmentation of a character stream."""

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, int]],
        byte_ids: Mapping[int, int],
        unknown_id: int,
    ) -> None:
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._fallback_cost = (
            max(cost for _, cost in pieces.values()) + _FALLBACK_PENALTY
        )
        self._horizon = 16 * max(map(len, pieces))
        # Trie of pieces. Each node is [children by character, id, cost]; id and cost are None if no piece ends there.
        self._root: dict[str, list] = {}
        for text, piece in pieces.items():
            node = [self._root]
            for character in text:
                node = node[0].setdefault(character, [{}, None, None])
            node[1:] = piece

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield each id as soon as no later character can change it.

        The window has one entry per boundary that starts a still-extendable trie match, so its size is bounded by
        the longest piece. Each entry stores the cost of its best path and a bitmask of that path's boundaries.
        Once all paths share a boundary, the ids up to it are committed and their backpointers dropped.

        In a long run of one character, paths may not converge until the run ends. Their backpointers must then stay
        buffered, but the oldest bits of the masks are discarded, so each step still takes constant time.
        """
        root, window = self._root, []
        backpointers: list[tuple[int, int | str]] = []
        cost, path, current_bit = 0, 1, 0
        for character in characters:
            window.append((root, cost, path))
            cost = cost + self._fallback_cost
            piece = character
            next_window, shared_mask = [], -1
            for children, start_cost, start_path in window:
                if character in children:
                    children, piece_id, piece_cost = children[character]
                    if piece_id is not None:
                        total_cost = start_cost + piece_cost
                        if (
                            total_cost < cost
                            or total_cost == cost
                            and start_path < path
                        ):
                            cost = total_cost
                            path = start_path
                            piece = piece_id
                    if children:
                        next_window.append((children, start_cost, start_path))
                        shared_mask &= start_path
            window = next_window
            current_bit += 1
            backpointers.append((current_bit + 1 - path.bit_length(), piece))
            path |= 1 << current_bit
            if (shared_mask := shared_mask & path) > 1:
                shift = shared_mask.bit_length() - 1
                boundary = len(backpointers) - current_bit + shift
                yield from self._traced(backpointers, boundary)
                del backpointers[:boundary]
            elif current_bit > 2 * self._horizon:
                shift = self._horizon
            else:
                continue
            path = path >> shift
            current_bit = current_bit - shift
            window = [
                (children, start_cost, start_path >> shift)
                for children, start_cost, start_path in window
            ]
        yield from self._traced(backpointers, len(backpointers))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode all texts and return the concatenated ids and per-text offsets."""
        ids, offsets = array("i"), array("q", [0])
        for text in texts.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            ids.extend(self.encode(text))
            offsets.append(len(ids))
        return np.asarray(ids), np.asarray(offsets)

    def _traced(
        self, backpointers: list[tuple[int, int | str]], boundary: int
    ) -> list[int]:
        """Backtrack from `boundary` and return the ids on the best path.

        Each backpointer is (length, id), or (length, character) for an out-of-vocabulary character.
        """
        ids = []
        while boundary:
            length, piece = backpointers[boundary - 1]
            boundary -= length
            if isinstance(piece, int):
                ids.append(piece)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            else:
                ids.append(self._unknown_id)
        return ids[::-1]
