"""Batch tokenization of texts. Byte-level BPE runs only once per distinct word."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reeltally.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    text_slices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_REMEMBERED_BYTES = 24 << 20
_BYTES_PER_CALL = 4096
_WORDS_PER_COPY = 1 << 16


def read_tokenizer(path: str | os.PathLike | None = None) -> str:
    """Read a tokenizer's JSON definition, by default the byte-level one in ``$TOKENIZER_DIR``."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return path.read_text(encoding="utf-8")


def tokenizer_loader(definition: str) -> Loader:
    """Return a factory for tasks to build the fastest encoder with this tokenizer's exact ids."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    needs_whole_texts = (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or config["model"].get("continuing_subword_prefix")
        or config["model"].get("end_of_word_suffix")
        or any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    return partial(TextTokenizer if needs_whole_texts else BlockTokenizer, definition)


class TextTokenizer:
    """Runs any tokenizer on one full text at a time, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        ids_per_text = [
            np.array(
                self._tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), sizes_to_offsets(
            np.array([len(ids) for ids in ids_per_text])
        )


Loader = Callable[[], TextTokenizer]


class BlockTokenizer(TextTokenizer):
    """Produces the same ids as a byte-level tokenizer run on each full text, several times faster.

    No token spans a visible character and the whitespace after it, so texts can be split into
    words there. The ids of the first words seen are cached, up to 24 MB; all other words are
    tokenized again in each batch that contains them.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._words = pa.chunked_array([[]], pa.binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, starts, sizes = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        chunks = np.array_split(word_indices, len(word_indices) // _WORDS_PER_COPY + 1)
        tokens = np.concatenate(
            [ids[concat_ranges(starts[chunk], sizes[chunk])] for chunk in chunks]
        )
        return (
            tokens,
            sizes_to_offsets(sizes[word_indices])[np.searchsorted(boundaries, offsets)],
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids and each distinct word's start and size, tokenizing cache misses."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        entries = np.full(len(words), -1)
        entries[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        new_words = words.filter(entries < 0)
        entries[entries < 0] = len(self._words) + np.arange(len(new_words))
        new_ids, new_ends = self._tokenize(new_words)
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate(
            [self._bounds, len(self._ids) + new_ends], dtype=np.int32
        )
        if (
            self._words.nbytes + new_words.nbytes + ids.nbytes + offsets.nbytes
            <= _REMEMBERED_BYTES
        ):
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids, self._bounds = ids, offsets
        return ids, offsets[entries], offsets[entries + 1] - offsets[entries]

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's end offset."""
        id_chunks = [np.zeros(0, "<u4")]
        for chunk in text_slices(words, _BYTES_PER_CALL):
            chunk_words = (
                words[chunk].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            (encoded,) = self._tokenizer.encode_batch_fast(
                [chunk_words], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoded.ids, "<u4"))
        ids = np.concatenate(id_chunks)
        return ids, np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1][1:]
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines after a visible character."""
    ends_visible = (data > 0x20) & (data < 0x7F)
    # No two-byte character from U+00C0 up is whitespace. Never split after other non-ASCII ones.
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
