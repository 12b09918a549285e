"""Quantize unit vectors to int8 codes whose dot products give upper bounds on cosine similarity.

A unit vector ``u`` is quantized to int8 codes that represent ``q``, with known quantization error
``e = |u - q|``. By Cauchy-Schwarz ``u.u' <= q.q' + e + (1 + e) e'``, so the dot product of the
codes prunes nearly all pairs with no false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Allows for rounding error in the bound itself, which is evaluated in single precision.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantized:
    """Unit vectors as int8 ``codes`` times a ``scale``, each within ``error`` of the original."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantized":
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scale = (np.abs(unit_vectors).max(axis=1, keepdims=True) / 127).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / scale)
        error = np.linalg.norm(unit_vectors - codes * scale, axis=1, keepdims=True)
        return cls(codes.astype(np.int8), scale, error.astype(np.float32))

    def pack(self) -> list[bytes]:
        """Serialize each vector as a 4-byte scale, a 4-byte error and its codes."""
        parts = (self.scale.view(np.int8), self.error.view(np.int8), self.codes)
        return [row.tobytes() for row in np.hstack(parts)]

    @classmethod
    def unpack(cls, packed: list[bytes]) -> "Quantized":
        rows = np.frombuffer(b"".join(packed), np.int8).reshape(len(packed), -1)
        scale, error = (
            rows[:, offset : offset + 4].copy().view(np.float32) for offset in (0, 4)
        )
        return cls(rows[:, 8:], scale, error)

    def upper_bounds(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return upper bounds on pairwise cosine similarity between two subsets of the vectors."""
        # BLAS has no integer matmul, but float matmul is exact while the sums fit in the mantissa.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        bounds = self.codes[rows].astype(dtype) @ self.codes[columns].astype(dtype).T
        bounds *= self.scale[rows]
        bounds *= self.scale[columns].T
        bounds += (1 + self.error[rows]) * self.error[columns].T
        bounds += self.error[rows] + _TOLERANCE
        return bounds


def as_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, each scaled to avoid overflow when squared.

    The scale is a power of two, so cosine similarities are unchanged.
    """
    vectors = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def packed_codes(embeddings: pa.ListArray) -> pa.Array:
    """Quantize and pack finite, non-zero vectors, which may differ in dimension."""
    dims = embeddings.value_lengths().to_numpy()
    packed = np.empty(len(embeddings), object)
    for dim in np.unique(dims):
        mask = dims == dim
        codes = Quantized.of(as_matrix(embeddings.filter(mask))).pack()
        packed[mask] = np.array(codes, object)
    return pa.array(packed, pa.binary())
