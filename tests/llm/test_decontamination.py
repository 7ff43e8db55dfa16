"""Test suffix array search and benchmark decontamination against brute-force references."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.support import assert_same_rows
from zonetally.llm import decontamination
from zonetally.llm.suffix_array import SuffixArray

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_WORDS = plain.prose(1, 30).replace(".", "").split()
BENCHMARK = [
    (1, " ".join(QUESTION_WORDS)),
    (1, " ".join(QUESTION_WORDS)),
    (2, "Short, Ünïque item!"),
    (10, "la " * 12),
    (10, "one"),
    (None, "a b " * 6),
    (3, None),
    (4, "?!"),
]
ROWS = [
    *plain.EDGE_CASE_ROWS,
    (20, "so it went: " + "-".join(QUESTION_WORDS[5:22]).upper() + " the end"),
    (21, " ".join([*QUESTION_WORDS[:9], "but", *QUESTION_WORDS[9:18]])),
    (22, "a SHORT Ünïque (item) and a short ünïque item"),
    (23, " ".join(QUESTION_WORDS[:5])),
    (24, " ".join(QUESTION_WORDS[5:10])),
    *[
        (30 + n, " ".join(Random(n).choices(["a b", "a b a b", "b"], k=30)))
        for n in range(5)
    ],
]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 1, 2])),
    st.lists(st.integers(0, 3), max_size=12),
)
def test_search_finds_every_match_with_its_exact_length(text, patterns):
    index = SuffixArray(np.array([*text, 0]))
    actual = [
        (pattern, position, matches.length)
        for matches in index.search(np.array([*patterns, 0]))
        for pattern, start, count in zip(*matches[1:])
        for position in index.suffixes[start : start + count]
    ]
    masked_patterns = [word or -1 for word in patterns]
    assert sorted(actual) == [
        (pattern, position, length)
        for pattern in range(len(patterns))
        for position in range(len(text))
        if (length := len(commonprefix([masked_patterns[pattern:], text[position:]])))
    ]


@pytest.mark.parametrize("block_bytes", [8 << 20, 150])
def test_contamination_matches_reference_across_block_sizes(
    frame, monkeypatch, block_bytes
):
    for limit_name in ("BLOCK_BYTES", "SHARD_BYTES", "_OCCURRENCES_AT_ONCE"):
        monkeypatch.setattr(decontamination, limit_name, block_bytes)
    docs_df = frame(ROWS, extra="matches found key")
    benchmark_df = frame(BENCHMARK, BENCHMARK_SCHEMA)
    rows = decontamination.find_contamination(docs_df, benchmark_df).collect()
    actual = [
        (*row[:3], sorted(match.item_id for match in row.matches)) for row in rows
    ]
    assert_same_rows(
        actual,
        [(doc_id, *plain.contamination(text, BENCHMARK)) for doc_id, text in ROWS],
    )
    assert [row.matches for row in rows if row.doc_id == 20] == [[("1", 5, 3, 17)]]


def test_drops_contaminated_documents_and_preserves_clean_rows(frame):
    docs_df = frame(ROWS, extra="row matches")
    clean_df = decontamination.drop_contaminated(
        docs_df, frame(BENCHMARK, BENCHMARK_SCHEMA)
    )
    clean_rows = [row for row in ROWS if not plain.contamination(row[1], BENCHMARK)[1]]
    assert_same_rows(
        clean_df.collect(), [(*row, "row", "matches") for row in clean_rows]
    )


def test_finds_longest_match_per_suffix_across_shards(frame):
    docs_df = frame([(1, "x a b y"), (2, "b c d"), (3, None)])
    matches_df = decontamination.find_longest_matches(
        docs_df, frame([(7, "a b c z d")], BENCHMARK_SCHEMA)
    )
    expected = [(0, 2, 1, 1), (1, 2, 2, 0), (2, 1, 2, 1), (4, 1, 2, 2)]
    assert_same_rows(matches_df.collect(), [("7", *match) for match in expected])


def test_handles_empty_tables(frame):
    find = decontamination.find_contamination
    assert find(frame([]), frame(BENCHMARK, BENCHMARK_SCHEMA)).collect() == []
    assert find(frame([(1, "a b")]), frame([], BENCHMARK_SCHEMA)).collect() == [
        (1, 2, 0, [])
    ]
