"""Binary vector codes from iterative quantisation (ITQ), split into multi-index hash keys.

ITQ (Gong and Lazebnik, 2011) centres the vectors, projects them onto their principal components
and learns the rotation that minimises the quantisation error to the binary hypercube, so that each
bit is set for about half of the vectors. Multi-index hashing (Norouzi, Punjani and Fleet, 2012)
then finds nearby codes through exact matches on their substrings.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BITS_PER_ROTATION = 64
_ROTATION_STEPS = 30
_MAX_KEY_BITS = 30
_NUM_PROBES = 4_000
_SIGNATURE_BITS = 128


def to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return L2-normalised rows of size `dim`. Short vectors are padded; long ones wrap around."""
    row_indices = vectors.value_parent_indices().to_numpy()
    offsets = vectors.offsets.to_numpy()
    col_indices = (
        np.arange(len(row_indices)) - (offsets - offsets[0])[row_indices]
    ) % dim
    rows = np.bincount(
        row_indices * dim + col_indices,
        vectors.flatten().to_numpy(),
        len(vectors) * dim,
    )
    return _l2_normalize(rows.reshape(-1, dim))


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation = np.linalg.svd(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class BinaryCoder:
    centre: np.ndarray
    planes: np.ndarray  # projection matrix with one column per bit
    key_bits: int
    radius: int  # maximum Hamming distance between the signatures of a candidate pair
    recall: (
        float  # measured candidate recall for pairs exactly at the similarity threshold
    )

    @property
    def n_tables(self) -> int:
        return self.planes.shape[1] // self.key_bits

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centre) @ self.planes > 0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Split each vector's binary code into one integer key per hash table."""
        substrings = self.bits(unit_vectors).reshape(
            len(unit_vectors), self.n_tables, self.key_bits
        )
        return substrings @ (1 << np.arange(self.key_bits, dtype=np.int32))

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Pack each code's prefix into 64-bit words. The prefix suffices to prune distant pairs."""
        prefix = self.bits(unit_vectors)[:, :_SIGNATURE_BITS]
        padded = np.pad(prefix, [(0, 0), (0, _SIGNATURE_BITS - prefix.shape[1])])
        return np.packbits(padded, axis=1).view(np.int64)

    @classmethod
    def fit(
        cls,
        unit_vectors: np.ndarray,
        threshold: float,
        code_bits: int,
        min_recall: float,
    ) -> "BinaryCoder":
        """Train on half of the vectors and tune the key length and radius on the held-out half.

        Codes that need more bits than one rotation provides concatenate several independently
        initialised rotations. The key length is the largest that achieves `min_recall` for pairs
        whose cosine similarity equals `threshold`.
        """
        rng = np.random.default_rng(0)
        training = unit_vectors[::2]
        held_out = unit_vectors[1::2] if len(unit_vectors) > 1 else unit_vectors
        centre = training.mean(axis=0)
        centred = training - centre
        pca_axes = np.linalg.svd(centred.T @ centred)[0][:, :_BITS_PER_ROTATION]
        bit_offsets = range(0, code_bits, pca_axes.shape[1])
        planes = np.hstack(
            [pca_axes @ learn_rotation(centred @ pca_axes, rng) for _ in bit_offsets]
        )

        probes = rng.choice(held_out, _NUM_PROBES)
        neighbours = _rotate_to_cosine(
            probes, rng.choice(unit_vectors, _NUM_PROBES), threshold, rng
        )
        bit_flips = ((probes - centre) @ planes > 0) != (
            (neighbours - centre) @ planes > 0
        )
        for key_bits in range(min(_MAX_KEY_BITS, code_bits), 0, -1):
            used_bits = code_bits - code_bits % key_bits
            matched = (
                (~bit_flips[:, :used_bits])
                .reshape(_NUM_PROBES, -1, key_bits)
                .all(axis=2)
                .any(axis=1)
            )
            if matched.mean() >= min_recall:
                break
        radius = (
            bit_flips[matched, : min(used_bits, _SIGNATURE_BITS)]
            .sum(axis=1)
            .max(initial=0)
        )
        return cls(
            centre, planes[:, :used_bits], key_bits, int(radius), float(matched.mean())
        )


def _rotate_to_cosine(
    unit_vectors: np.ndarray,
    targets: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Create neighbours at the given cosine, rotating towards `targets` to follow data variance."""
    jittered = targets + rng.normal(scale=1e-3, size=targets.shape)
    orthogonal = _l2_normalize(
        jittered - unit_vectors * (jittered * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    """L2-normalise rows, with max-abs scaling first to avoid overflow. Zero rows stay zero."""
    max_abs = np.abs(rows).max(axis=1, keepdims=True)
    scaled = rows / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
