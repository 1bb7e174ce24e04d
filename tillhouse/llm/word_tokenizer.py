"""A tokenizer of the tokenizers library that, if it is plain byte-level BPE, sees each different word only once."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models

from tillhouse.llm.arrays import as_text, flatten_bytes, flatten_lists, build_list_array
from tillhouse.llm.chunks import ChunkEncoder

# Latin letters after an optional space, which the byte-level split pattern leaves in one piece.
_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# A byte that UTF-8 never uses, so that nothing merges with it.
_SEPARATOR_BYTE = 0xC0
_WORDS_PER_CALL = 64
# The first byte of U+00C0 to U+00FF, which are all letters but × and ÷.
_ACCENTED_LEAD_BYTE = 0xC3

# Byte-level BPE writes a visible Latin-1 byte as that character, and the other bytes as U+0100 and onwards.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_CHARACTERS = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype(np.int32)


class WordTokenizer:
    """Gives whole texts exactly the ids that the library gives them without special tokens."""

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        ids = tokenizer.get_vocab()
        self.vocabulary = max(ids.values()) + 1
        self._by_chunks = None
        if _is_plain_byte_level(tokenizer, ids):
            self._merges_only = Tokenizer(tokenizer.model)
            self._separator_id = ids[chr(_SEPARATOR_BYTE)]
            self._by_chunks = ChunkEncoder(
                partial(_cuts, _find_splittable_byte_pairs(tokenizer)),
                self._encode_chunks,
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._by_chunks(texts)
            if self._by_chunks
            else _encode_texts(self._tokenizer, texts.to_pylist())
        )

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Splitting is half of the library's work, so single words go straight to its merges."""
        chunks = chunks.cast(pa.string())
        is_word = pc.match_substring_regex(chunks, _WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        lists = [
            _encode_texts(self._tokenizer, chunks.filter(~is_word).to_pylist()),
            self._merged(chunks.filter(is_word)),
        ]
        ids, offsets = flatten_lists(
            pa.concat_arrays(lists).take(np.argsort(np.argsort(is_word, kind="stable")))
        )
        return ids.to_numpy(), offsets

    def _merged(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        points = _BYTE_CHARACTERS[np.insert(data, offsets[1:], _SEPARATOR_BYTE)]
        calls = np.split(
            points,
            (offsets + np.arange(len(offsets)))[_WORDS_PER_CALL::_WORDS_PER_CALL],
        )
        ids = _encode_texts(self._merges_only, map(as_text, calls)).flatten().to_numpy()
        ends = np.flatnonzero(ids == self._separator_id)
        return build_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.ListArray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _is_plain_byte_level(tokenizer: Tokenizer, ids: dict[str, int]) -> bool:
    splitting = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and splitting.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and isinstance(model, models.BPE)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
        and all(
            re.fullmatch("[!-~]+", token.content) and not token.content.isalpha()
            for token in added
        )
        and [token for token in ids if chr(_SEPARATOR_BYTE) in token]
        == [chr(_SEPARATOR_BYTE)]
    )


def _cuts(parted_pairs: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Cut before the spaces, line feeds and marks that are parted from what precedes, and after a lone line feed."""
    cuts = data[1:] < ord("0")
    places = np.flatnonzero(cuts)
    before = data.take(places)
    after = data[1:].take(places)
    accented = np.flatnonzero(data.take(places - 1) == _ACCENTED_LEAD_BYTE)
    before[accented[~np.isin(before[accented], list("×÷".encode()[1::2]))]] = ord("a")
    cuts[places] = parted_pairs.take((before.astype(np.intp) << 8) | after)
    line_feeds = places[(after == ord("\n")) & (places < len(cuts) - 1)] + 1
    following = data[line_feeds + 1]
    is_visible = ((following > ord(" ")) & (following <= ord("~"))) | (
        following == _ACCENTED_LEAD_BYTE
    )
    cuts[line_feeds] = cuts[line_feeds - 1] & is_visible
    return cuts


def _find_splittable_byte_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """Pairs of bytes that the split pattern always parts, and that lie in no added token."""
    last_of_white_space = {
        chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()
    }
    cuts = np.zeros((256, 256), bool)
    cuts[np.ix_(sorted(set(range(256)) - last_of_white_space), list(b" \n"))] = True
    cuts[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        content = list(token.content.encode())
        cuts[content[:-1], content[1:]] = False
    return cuts
