"""Learn binary codes with iterative quantisation (Gong and Lazebnik, 2011) and split them into hash table keys."""

import math
from dataclasses import dataclass

import numpy as np

MAX_TABLES = 96
MAX_SEGMENT_BITS = 40
_ROTATION_BITS = 128
_ITERATIONS = 25
_TRIAL_PAIRS = 4000
# Centring balances the bits but widens the angles between vectors near the centre. This norm cap limits that to 2x.
_MAX_CENTRE = 0.5


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision. Rows are scaled first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(
    projected: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn a rotation that reduces quantisation error by alternating binarisation and Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))[0]
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(projected.T @ np.copysign(1.0, projected @ rotation))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index hash. Codes have one bit per column of `planes` and are split into `tables` equal-width keys."""

    centre: np.ndarray
    planes: np.ndarray
    tables: int

    def segments(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's key in each table. On a dimension mismatch, the planes are truncated or tiled."""
        axes = np.arange(unit_vectors.shape[1]) % len(self.centre)
        centre = self.centre if unit_vectors.shape[1] == len(self.centre) else 0
        segment_bits = self.planes.shape[1] // self.tables
        bits = (unit_vectors - centre) @ self.planes[axes] > 0
        return bits.reshape(len(unit_vectors), self.tables, segment_bits) @ (
            1 << np.arange(segment_bits)
        )


def _sample_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a neighbour of each vector at exactly `cosine` similarity, mixing random and data-driven directions."""
    directions = rng.permutation(unit_vectors) + normalize_rows(
        rng.normal(size=unit_vectors.shape)
    )
    directions -= unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-9)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * directions


def fit_index(
    sample: np.ndarray, num_rows: int, cosine: float, recall: float, seed: int = 0
) -> HammingIndex:
    """Fit an index on a `sample` of `num_rows` vectors so that pairs at `cosine` collide with probability `recall`.

    Segments start wide enough that unrelated vectors rarely collide, and tables are added until validation pairs reach
    the target recall. A rotation yields at most one bit per dimension, so longer codes concatenate independently
    initialised rotations. If `MAX_TABLES` is not enough, segments are shortened; at zero bits, all pairs are compared.
    """
    rng = np.random.default_rng(seed)
    # Validate on held-out vectors: a rotation moves its training vectors away from the planes, which inflates recall.
    train = normalize_rows(sample[::2])
    held_out = normalize_rows(sample[len(sample) > 1 :: 2])
    centre = train.mean(axis=0)
    centre *= _MAX_CENTRE / max(np.linalg.norm(centre), _MAX_CENTRE)
    centred = train - centre
    principal_axes = np.linalg.svd(centred, full_matrices=len(train) < _ROTATION_BITS)[
        2
    ][:_ROTATION_BITS].T
    projected = centred @ principal_axes
    anchors = held_out[rng.integers(len(held_out), size=_TRIAL_PAIRS)]
    pairs = np.stack([anchors, _sample_at_cosine(anchors, cosine, rng)]) - centre

    planes = np.empty((len(centre), 0))
    bit_matches = np.empty((_TRIAL_PAIRS, 0), bool)
    for segment_bits in range(min(num_rows.bit_length() + 4, MAX_SEGMENT_BITS), 0, -1):
        has_collision = np.zeros(_TRIAL_PAIRS, bool)
        for num_tables in range(1, MAX_TABLES + 1):
            while planes.shape[1] < num_tables * segment_bits:
                new_planes = principal_axes @ learn_rotation(projected, rng)
                planes = np.hstack([planes, new_planes])
                bit_matches = np.hstack(
                    [bit_matches, np.equal(*(pairs @ new_planes > 0))]
                )
            has_collision |= bit_matches[
                :, (num_tables - 1) * segment_bits : num_tables * segment_bits
            ].all(axis=1)
            if has_collision.mean() >= recall:
                return HammingIndex(
                    centre, planes[:, : num_tables * segment_bits], num_tables
                )
    return HammingIndex(centre, planes[:, :0], 1)
