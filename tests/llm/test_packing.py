"""Test the genetic algorithm on instances with a known optimum, and that packing is lossless."""

import os
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import plain
from tests.support import assert_same_rows
from zonetally.llm.grouping import Island
from zonetally.llm.packing import (
    EvolutionConfig,
    split_documents,
    pack,
    build_sequences,
)
from zonetally.llm.queries import WORD_TOKENIZER, get_tokenizer_path


def make_triplet_sizes(n_bins: int) -> np.ndarray:
    """Generate size triplets that exactly fill bins of capacity 1000, a hard case for best fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(251, (1000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


def count_sequences(rows, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    spans_by_sequence = defaultdict(list)
    for row in rows:
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert [0, *accumulate(lengths)] == [*offsets, sum(lengths)]
        assert sum(lengths) <= capacity
    return len(spans_by_sequence)


def test_offspring_are_valid_and_inherit_full_bins_from_donor():
    island = Island(np.array([6, 5, 4, 3, 2]), 10, [0])
    child = island.cross(np.array([0, 1, 1, 0, 2]), np.array([0, 1, 0, 1, 1]))
    assert list(child) == [0, 1, 0, 1, 1]
    for capacity in (1, 2, 7, 100):
        sizes = np.sort(
            np.random.default_rng(capacity).integers(capacity, size=80) + 1
        )[::-1]
        island = Island(sizes, capacity, [0])
        child = island.mutate(island.cross(*island.founders(2)))
        assert all(0 < bin_load <= capacity for bin_load in np.bincount(child, sizes))
        assert sizes.sum() / capacity <= island.fewest_possible <= child.max() + 1


def test_island_model_is_near_optimal_where_best_fit_is_not(frame):
    sizes = make_triplet_sizes(200)
    assert Island(sizes, 1000, [0]).founders(1)[0].max() > 225
    chunks_df = frame(zip(sizes.tolist()), "length long", "offset item row")
    rows = pack(chunks_df, 1000).collect()
    assert sorted(row.length for row in rows) == sorted(sizes)
    assert count_sequences(rows, 1000) <= 204


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_sequences_contain_every_document_chunk(frame):
    rows = [
        *plain.EDGE_CASE_ROWS,
        (20, "a " * 63),
        *[(n, plain.prose(n, n - 20)) for n in range(21, 70)],
    ]
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    chunks_df = split_documents(
        frame(rows, extra="length ids piece"), tokenizer_path, 64
    )
    packed_df = pack(
        chunks_df, 64, EvolutionConfig(pool_size=25, epochs=1)
    ).checkpoint()
    token_ids = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in build_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    actual = [
        (*row[:3], token_ids[row.sequence_id][row.offset :][: row.length].tolist())
        for row in packed_rows
    ]
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    expected = [
        (doc_id, start // 64, start, [*encoding.ids, 0][start : start + 64])
        for (doc_id, _), encoding in zip(rows, encodings)
        for start in range(0, len(encoding) + 1, 64)
    ]
    assert_same_rows(actual, expected)
    assert count_sequences(packed_rows, 64) == len(token_ids)


def test_pack_handles_empty_input_and_rejects_invalid_lengths(frame):
    assert pack(frame([], "length long")).collect() == []
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack(frame([(0,), (None,), (9,), (8,)], "length long"), 8)
