"""Flat-array text representations that let operators avoid per-word Python loops in a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
# Target amount of text that a task processes at a time. A longer text is never split.
CHUNK_BYTES = 2 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive runs of these lengths, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[mark_run_starts(values)]


def to_python_list(strings: pa.Array) -> list:
    """Convert Arrow strings or bytes to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded words, lines or other pieces of a batch of texts.

    Text ``i`` consists of ``ids[offsets[i] : offsets[i + 1]]``, which index into ``vocabulary``.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, offsets: np.ndarray) -> "Pieces":
        encoded = strings.dictionary_encode()
        return cls(
            encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, offsets
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def frequencies(self) -> tuple["Pieces", np.ndarray]:
        """Return the distinct pieces of each text and their occurrence counts in that text."""
        keys = np.sort(owners(self.offsets) << 32 | self.ids)
        run_starts = np.flatnonzero(mark_run_starts(keys))
        offsets = np.searchsorted(run_starts, self.offsets)
        distinct = Pieces(keys[run_starts] & 0xFFFFFFFF, self.vocabulary, offsets)
        return distinct, np.diff(run_starts, append=len(keys))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per piece, within each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts; text ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build from an Arrow string array, treating nulls as empty strings."""
        filled = pc.fill_null(strings.cast(pa.large_binary()), b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def strings(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def marks(self, byte_set: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_set``."""
        table = bytes(byte in byte_set for byte in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.marks(byte_set)), self.offsets)
        )

    def without(self, byte_set: bytes) -> "Texts":
        removed = lengths_to_offsets(self.count(byte_set))
        return Texts(self.data.translate(None, byte_set), self.offsets - removed)

    def runs(self, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of every maximal run of non-separator bytes in a text."""
        in_run = ~self.marks(separators)
        continues_run = np.zeros(len(in_run) + 1, bool)
        continues_run[1:-1] = in_run[1:] & in_run[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(in_run & ~continues_run[:-1])
        return starts, np.flatnonzero(in_run & ~continues_run[1:]) + 1 - starts

    def split(self, separators: bytes = WHITE_SPACE) -> Pieces:
        """Split each text on ASCII separators, dropping empty pieces."""
        starts, lengths = self.runs(separators)
        pieces = Texts(
            self.data.translate(None, separators), lengths_to_offsets(lengths)
        )
        return Pieces.of(pieces.strings(), np.searchsorted(starts, self.offsets))


def iter_chunks(
    strings: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield ``(row slice, texts)`` chunks of about ``size`` bytes, never splitting a text."""
    ends = np.cumsum(
        pc.fill_null(pc.binary_length(strings), 0).to_numpy(), dtype=np.int64
    )
    for start, stop in pairwise(
        [*np.flatnonzero(mark_run_starts(ends // size)), len(strings)]
    ):
        yield slice(start, stop), Texts.of(strings[start:stop])


def make_text_udf(
    func: Callable[[Texts], pa.Array], return_type: str, size: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per text in a chunk."""

    def apply(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for _, texts in iter_chunks(strings, size)]
        )

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, return_type)
