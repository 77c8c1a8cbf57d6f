"""Vectorised tokenisation and 64-bit word hashing, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reeltally.llm.arrays import flatten_bytes, sizes_to_offsets, concat_ranges

_SUFFIX_BYTES = 3
_LONG_WORD_BYTES = 64
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class Words:
    """The whitespace-delimited words of ``texts``, in order, with per-text word ``counts``."""

    def __init__(self, texts: pa.Array, fold_case: bool = True):
        data, offsets = flatten_bytes(pc.ascii_lower(texts) if fold_case else texts)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self._starts
        self._data = np.concatenate([data, np.zeros(8, np.uint8)])
        self.counts = np.diff(np.searchsorted(self._starts, offsets))

    def hashes(self) -> np.ndarray:
        """Hash each word, processing all words together in eight-byte chunks."""
        starts, sizes = self._starts, self._sizes
        hashes = mix64(
            sizes.astype(np.uint64) * _MIX_MULTIPLIERS[0] ^ self._read(starts, sizes)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = self._read(starts[pending] + offset, sizes[pending] - offset)
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[sizes[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._data[starts[index] :][: sizes[index]]
            )
        return hashes

    def endings(self) -> np.ndarray:
        """Hash each word's three-byte suffix, which is informative even for rare words."""
        sizes = np.minimum(self._sizes, _SUFFIX_BYTES)
        return mix64(self._read(self._starts + self._sizes - sizes, sizes))

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of each text's ``width``-word shingles.

        A shorter text yields one shingle of all its words, and a text without words yields none.
        """
        offsets = sizes_to_offsets(self.counts + width)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = self.hashes()
        shingles = np.zeros(offsets[-1], np.uint64)
        for step in range(width):
            shingles = (
                shingles * _MIX_MULTIPLIERS[0] + padded[step : step + len(shingles)]
            )
        shingles = mix64(shingles)
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return [
            _unique_values(shingles[start : start + count])
            for start, count in zip(offsets, shingle_counts)
        ]

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        sliding_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return sliding_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]
