"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

The whole signature comes from two permutations of the 32-bit integers: ``sigma`` permutes a set
once, and signature value ``k`` is its minimum under ``pi`` circularly shifted by ``k`` positions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from zonetally.llm.texts import (
    Texts,
    to_python_list,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mark_run_starts,
    sorted_distinct,
    make_struct_array,
)

# Each permutation is defined by two odd multipliers.
SIGMA_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)
PI_MULTIPLIERS = (0x7FEB352D, 0x846CA68B)
ROWS_PER_BAND = 6
# Probability that a pair exactly at the threshold shares no LSH band; it drops quickly above it.
FALSE_NEGATIVE_RATE = 1e-6

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_CACHED_VALUES = 1 << 16


def permute(values: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    """Apply a permutation to 32-bit values, in place. Every step is invertible."""
    values *= np.uint32(multipliers[0])
    values ^= values >> np.uint32(15)
    values *= np.uint32(multipliers[1])
    return values


def compute_signatures(shingle_sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return a MinHash signature of ``num_hashes`` values for each set of 64-bit hashes."""
    elements = permute(
        (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32),
        SIGMA_MULTIPLIERS,
    )
    set_ids = owners(lengths_to_offsets([len(shingles) for shingles in shingle_sets]))
    signatures = np.full((len(shingle_sets), num_hashes), 0xFFFFFFFF, np.uint32)
    for chunk_start in range(0, len(elements), _CACHED_VALUES):
        chunk = slice(chunk_start, chunk_start + _CACHED_VALUES)
        run_starts = np.flatnonzero(mark_run_starts(set_ids[chunk]))
        shifted = (
            permute(elements[chunk] - np.uint32(k), PI_MULTIPLIERS)
            for k in range(1, num_hashes + 1)
        )
        minima = np.array(
            [np.minimum.reduceat(values, run_starts) for values in shifted]
        )
        rows = set_ids[chunk][run_starts]
        signatures[rows] = np.minimum(signatures[rows], minima.T)
    return signatures


@dataclass(frozen=True)
class Shingling:
    """Compare texts as sets of ``width``-word shingles, with a Jaccard threshold of ``percent``."""

    width: int
    percent: int

    def __post_init__(self):
        if not 50 <= self.percent <= 100 or self.width < 1:
            raise ValueError(
                "Near duplicates need a similarity of 50 to 100 % and a word or more"
            )

    @property
    def bands(self) -> int:
        band_miss_probability = 1 - (self.percent / 100) ** ROWS_PER_BAND
        return (
            math.ceil(math.log(FALSE_NEGATIVE_RATE, band_miss_probability))
            if band_miss_probability
            else 1
        )

    def sign(self, texts: Texts) -> pa.Array:
        """Return each shingle set's ``size``, 128-bit ``digest`` and per-band LSH ``buckets``."""
        shingle_sets = self._hashed_sets(texts)
        signatures = compute_signatures(
            shingle_sets, self.bands * ROWS_PER_BAND
        ).reshape(len(shingle_sets), self.bands, ROWS_PER_BAND)
        buckets = np.tile(
            np.arange(self.bands, dtype=np.uint64) << np.uint64(32),
            (len(shingle_sets), 1),
        )
        for row in range(ROWS_PER_BAND):
            buckets = _combine_hashes(buckets, signatures[:, :, row])
        return make_struct_array(
            size=[len(shingles) for shingles in shingle_sets],
            digest=[xxh3_128_digest(shingles) for shingles in shingle_sets],
            buckets=_to_list_array(list(buckets)),
        )

    def hashes(self, texts: Texts) -> pa.Array:
        return _to_list_array(self._hashed_sets(texts))

    def alike(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check each pair against the threshold using exact Jaccard similarity, without hashing."""
        matches = []
        previous_text = None
        left_shingles = None
        for left_text, right_text in zip(Texts.of(left_texts), Texts.of(right_texts)):
            if left_text != previous_text:
                previous_text = left_text
                left_shingles = self._shingles(left_text)
            right_shingles = self._shingles(right_text)
            overlap = len(left_shingles & right_shingles)
            matches.append(
                100 * overlap
                >= self.percent * (len(left_shingles) + len(right_shingles) - overlap)
            )
        return pa.array(matches, pa.bool_())

    def _shingles(self, text: bytes) -> set[tuple]:
        words = text.lower().split()
        return set(
            zip(*[words[offset:] for offset in range(min(self.width, len(words)))])
        )

    def _hashed_sets(self, texts: Texts) -> list[np.ndarray]:
        """Hash each text's shingles. Zero padding makes a short text one distinct shingle."""
        words = texts.lower().split()
        vocabulary = to_python_list(words.vocabulary.cast(pa.large_binary()))
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        starts = lengths_to_offsets(words.counts + self.width)
        padded_hashes = np.zeros(starts[-1] + self.width, np.uint64)
        padded_hashes[concat_ranges(starts[:-1], words.counts)] = word_hashes[words.ids]
        shingles = np.zeros(starts[-1], np.uint64)
        for offset in range(self.width):
            shingles = _combine_hashes(
                shingles, padded_hashes[offset : offset + len(shingles)]
            )
        shingle_counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        return [
            sorted_distinct(shingles[start : start + n])
            for start, n in zip(starts, shingle_counts)
        ]


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    hashes ^= values
    hashes *= _GOLDEN_RATIO
    hashes ^= hashes >> np.uint64(29)
    return hashes


def _to_list_array(hash_arrays: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(hashes) for hashes in hash_arrays])
    return pa.ListArray.from_arrays(offsets, np.concatenate(hash_arrays).view(np.int64))
