"""Binary codes for cosine search, learned by iterative quantisation (Gong and Lazebnik, 2011)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BITS_PER_ROTATION = 64
_PREFILTER_BITS = 128
_ITERATIONS = 20
_CALIBRATION_PAIRS = 2000
_ROW_BATCH_SIZE = 1024
# Hyperplanes through the centroid of a tight cluster would split near-duplicates across buckets.
_MAX_CENTRE_NORM = 0.9
_TABLE_COUNTS = (4, 8, 12, 16, 20, 24, 32, 48, 64, 96, 128, 192, 256)


class Quantiser(NamedTuple):
    """Hyperplanes through ``centre`` and the hash table layout for their sign bits.

    Each of the ``n_tables`` hash tables is keyed by a segment of ``segment_bits`` bits. The first
    128 bits also form a code used to prefilter pairs within a bucket by Hamming ``radius``.
    """

    centre: np.ndarray
    planes: np.ndarray
    segment_bits: int
    n_tables: int
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's key in every table and its prefilter code as 64-bit words."""
        batches = np.array_split(unit_vectors, len(unit_vectors) // _ROW_BATCH_SIZE + 1)
        return tuple(map(np.vstack, zip(*map(self._encode, batches))))

    def _encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = (unit_vectors - self.centre) @ self.planes > 0
        shape = len(bits), self.n_tables, self.segment_bits
        segments = bits[:, : self.n_tables * self.segment_bits].reshape(shape)
        keys = segments @ (1 << np.arange(self.segment_bits, dtype=np.uint32))
        return keys, np.packbits(bits[:, :_PREFILTER_BITS], axis=1).view(np.uint64)


def learn_quantiser(
    sample: np.ndarray, threshold: float, recall: float, segment_bits: int
) -> Quantiser:
    """Fit a quantiser to a ``sample`` of unit vectors, using the fewest tables that reach ``recall``.

    Randomly initialised rotations are fitted to half of the sample until there are enough bits.
    Recall is measured on worst-case pairs: vectors from the held-out half and copies rotated to a
    cosine similarity of exactly ``threshold``. If adding tables is not enough, segments are shortened.
    """
    rng = np.random.default_rng(0)
    centre = sample.mean(axis=0)
    centre /= max(np.linalg.norm(centre) / _MAX_CENTRE_NORM, 1)
    centred = sample[: len(sample) // 2] - centre
    holdout = sample[len(sample) // 2 :]
    principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
        :, -_BITS_PER_ROTATION:
    ]
    pairs = _generate_pairs_at_cosine(threshold, holdout, rng)
    planes = np.zeros((len(centre), 0))
    for n_bits, n_tables in _candidate_layouts(segment_bits):
        while planes.shape[1] < max(n_bits * n_tables, _PREFILTER_BITS):
            planes = np.hstack(
                [planes, principal_axes @ learn_rotation(centred @ principal_axes, rng)]
            )
        quantiser = Quantiser(centre, planes, n_bits, n_tables, radius=_PREFILTER_BITS)
        (keys, codes), (rotated_keys, rotated_codes) = map(quantiser.encode, pairs)
        if (keys == rotated_keys).any(axis=1).mean() >= recall:
            break
    return quantiser._replace(radius=int(hamming_distance(codes, rotated_codes).max()))


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that aligns centred points with the vertices of the binary hypercube."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(_ITERATIONS):
        # The regularisation term keeps the random initialisation in directions the points do not span.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit L2 norm, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between two arrays of binary codes."""
    return np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)


def _candidate_layouts(segment_bits: int) -> Iterator[tuple[int, int]]:
    """Yield (segment length, table count) layouts, cheapest first. The last one is brute force."""
    yield from ((segment_bits, n_tables) for n_tables in _TABLE_COUNTS)
    yield from ((n_bits, 32) for n_bits in range(segment_bits - 1, 0, -1))
    yield 0, 1


def _generate_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return sampled vectors and copies rotated to the given ``cosine`` similarity.

    Half are rotated in a random direction and half towards other sampled vectors.
    """
    vectors, targets = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
    if sample.shape[1] == 1:
        return [vectors, vectors]
    directions = normalize_rows(rng.normal(size=vectors.shape))
    directions[::2] = targets[::2] + 1e-3 * directions[::2]
    directions = normalize_rows(
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return [vectors, cosine * vectors + math.sqrt(1 - cosine**2) * directions]
