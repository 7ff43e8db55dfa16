"""A string subsequence kernel for words (Lodhi et al., 2002) and a support vector machine solver.

Each word is padded with a boundary byte at both ends and represented by its three-byte
subsequences. A subsequence's weight decays with each skipped byte, so ``stuupid`` and ``stpid``
both remain similar to ``stupid``.
"""

from itertools import product

import numpy as np
import pyarrow as pa

from zonetally.llm.texts import (
    Texts,
    iter_chunks,
    owners,
    concat_ranges,
    mark_run_starts,
)

DECAY = 0.7
# Subsequences that skip more bytes than this have little weight and are pruned, which makes the
# kernel's cost linear in word length (Seewald and Kleedorfer, "Lambda pruning", 2007).
MAX_SKIPPED = 2
# Raising the kernel to a power keeps it a valid kernel and stops weak similarities between
# unrelated words from accumulating.
POWER = 3

_WORD_BOUNDARY = ord(" ")
_CHUNK_BYTES = 4096


class Landmarks:
    """Landmark words that form the basis of the Nyström kernel approximation."""

    def __init__(self, words: list[str]):
        self.words = words
        rows, codes, weights = _subsequence_vectors(
            Texts.of(pa.array(words, pa.string()))
        )
        order = np.argsort(codes, kind="stable")
        self._rows = rows[order]
        self._weights = weights[order]
        codes = np.append(codes[order], 1 << 24)
        self._firsts = np.flatnonzero(mark_run_starts(codes))
        self._codes = codes[self._firsts]

    def kernel(self, words: list[str], weights: np.ndarray | None = None) -> np.ndarray:
        """Return the normalised word-by-landmark kernel matrix, or its row sums under ``weights``."""
        chunks = [np.zeros((0, len(self.words)) if weights is None else 0, np.float32)]
        for _, texts in iter_chunks(pa.array(words, pa.string()), _CHUNK_BYTES):
            values = self._kernel(texts)
            chunks.append(values if weights is None else (values * weights).sum(axis=1))
        return np.concatenate(chunks)

    def whitening(self) -> np.ndarray:
        """Return a matrix mapping kernel values to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def _kernel(self, words: Texts) -> np.ndarray:
        rows, codes, weights = _subsequence_vectors(words)
        positions = np.searchsorted(self._codes, codes)
        is_match = self._codes[positions] == codes
        starts = self._firsts[positions[is_match]]
        counts = self._firsts[positions[is_match] + 1] - starts
        landmark_entries = concat_ranges(starts, counts)
        flat_indices = (
            np.repeat(rows[is_match] * len(self.words), counts)
            + self._rows[landmark_entries]
        )
        products = (
            np.repeat(weights[is_match], counts) * self._weights[landmark_entries]
        )
        cosines = np.bincount(
            flat_indices, products, len(words) * len(self.words)
        ).astype(np.float32)
        return (cosines * cosines ** (POWER - 1)).reshape(len(words), len(self.words))


def _subsequence_vectors(words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors in COO form: word indices, packed three-byte codes and weights."""
    boundaries = np.repeat(words.offsets, 2)[1:-1]
    data = np.insert(
        np.frombuffer(words.data, np.uint8), boundaries, _WORD_BOUNDARY
    ).astype(np.int64)
    word_indices = owners(words.offsets + 2 * np.arange(len(words) + 1))
    key_prefixes = word_indices << 28 | data << 20
    keys = []
    for first_gap, second_gap in product(range(MAX_SKIPPED + 1), repeat=2):
        if (skipped := first_gap + second_gap) <= MAX_SKIPPED:
            n = max(len(data) - skipped - 2, 0)
            key = (
                key_prefixes[:n]
                | data[first_gap + 1 :][:n] << 12
                | data[skipped + 2 :] << 4
                | skipped
            )
            keys.append(key[word_indices[:n] == word_indices[skipped + 2 :]])
    keys = np.sort(np.concatenate(keys))
    is_run_start = mark_run_starts(keys >> 4)
    weights = np.bincount(
        np.cumsum(is_run_start) - 1, (DECAY ** np.arange(MAX_SKIPPED + 1))[keys & 15]
    )
    keys = keys[is_run_start]
    rows = keys >> 28
    return (
        rows,
        keys >> 4 & 0xFFFFFF,
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit SVM weights and bias with squared hinge loss using Newton's method (Chapelle, 2007)."""
    signs = np.where(is_positive, 1, -1)[:, None]
    signed_features = np.column_stack([features * signs, signs])

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost * np.square(np.maximum(1 - signed_features @ weights, 0)).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(50):
        support = signed_features[signed_features @ weights < 1]
        target = np.linalg.solve(
            np.eye(len(weights)) / cost + support.T @ support, support.sum(0)
        )
        next_weights = min(
            (weights + (target - weights) / 2**k for k in range(6)), key=loss
        )
        if loss(next_weights) > loss(weights) * (1 - 1e-6):
            break
        weights = next_weights
    return weights[:-1], float(weights[-1])
