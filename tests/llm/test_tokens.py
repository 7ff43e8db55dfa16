"""Test encoding, token counts and token files against the tokenizers library run on full texts."""

import io
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.plain import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows
from zonetally.llm import token_counts
from zonetally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from zonetally.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from zonetally.llm.texts import Texts
from zonetally.llm.token_files import read_token_files, write_token_files
from zonetally.llm.tokenizing import Encoder
from zonetally.llm.workers import WordCache

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files"
)

ROWS = [*EDGE_CASE_ROWS, *[(100 - n, prose(n, 300)) for n in range(20)]]
TEXT_FRAGMENTS = [*"aZs7'.,<|>_é \n\t\xa0 ́\x85\x1c日😀", "'ll", "<|endoftext|>"]


@cache
def library(name: str = BYTE_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(library(name).to_str())


def encode_to_bytes(text: str | None, tokenizer: Tokenizer | None = None) -> bytes:
    ids = (tokenizer or library()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_segmented_encoding_matches_reference(name, texts):
    actual = encoder(name).encode(Texts.of(pa.array(texts)), 0)
    assert actual == [encode_to_bytes(text, library(name)) for text in texts]


def test_encoding_with_custom_pre_tokenizer_matches_reference():
    tokenizer = Tokenizer.from_str(library().to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    actual = Encoder(tokenizer.to_str()).encode(Texts.of(pa.array(EDGE_CASE_TEXTS)), 0)
    assert actual == [encode_to_bytes(text, tokenizer) for text in EDGE_CASE_TEXTS]


def test_pre_tokens_match_reference():
    text = "It's 12.5%,\n\n  (café) ok"
    actual = encoder(BYTE_TOKENIZER).pre_tokens(Texts.of(pa.array([text])))
    expected = [
        text[a:b] for _, (a, b) in library().pre_tokenizer.pre_tokenize_str(text)
    ]
    assert actual.vocabulary.take(actual.ids).to_pylist() == expected


def test_word_cache_is_bounded_and_preserves_results(monkeypatch):
    monkeypatch.setattr(WordCache, "CAPACITY", 2)
    cache_misses = []
    word_cache = WordCache(
        lambda words: cache_misses.extend(words) or list(map(len, words))
    )
    assert word_cache(["a", "", "ccc"]) == word_cache(["a", "", "ccc"]) == [1, 0, 3]
    assert cache_misses == ["a", "", "ccc", "ccc"]


@pytest.mark.parametrize("common", [0, 50, 1 << 19])
def test_token_counts_are_independent_of_broadcast_size(frame, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON_PRE_TOKENS", common)
    documents_df = frame(ROWS, extra="n_tokens row rare")
    counts_df = token_counts.count_tokens(
        documents_df, get_tokenizer_path(BYTE_TOKENIZER)
    )
    expected = [
        (n, len((text or "").encode()), len(encode_to_bytes(text)) // 4 - 1)
        for n, text in ROWS
    ]
    assert_same_rows(counts_df.collect(), expected)


@pytest.fixture(scope="module")
def stored(frame, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    documents_df = frame(ROWS, extra="tie file frame")
    write_token_files(
        documents_df, output_dir, get_tokenizer_path(BYTE_TOKENIZER), files=3
    )
    return output_dir


def test_token_files_round_trip_in_id_order(spark, stored):
    rows = read_token_files(spark, stored).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in rows],
        [(n, encode_to_bytes(t)) for n, t in ROWS],
    )
    doc_ids = [-1 if row.doc_id is None else row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids)
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(row.ids) // 4 for row in rows[:-1]]),
    ]

    files = sorted(Path(stored).glob("tokens/*.zst"))
    compressed = io.BytesIO(b"".join(map(Path.read_bytes, files)))
    stream = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) == 3
    assert np.frombuffer(stream, "<u2").astype("<u4").tobytes() == b"".join(
        r.ids for r in rows
    )


def test_reads_only_requested_documents_and_ignores_orphaned_files(
    spark, frame, stored
):
    # Simulate a partially written file left behind by a lost executor.
    Path(stored, "tokens/part-00000000-lost").write_bytes(b"\x28\xb5")
    requested_df = frame([(99,), (99,), (12345,)], "doc_id long")
    (row,) = read_token_files(spark, stored, requested_df).collect()
    assert (row.doc_id, row.ids) == (99, encode_to_bytes(prose(1, 300)))


def test_corruption_is_detected_and_other_frames_stay_readable():
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, 3)
    assert [writer.add(content) for content in (b"first", b"", b"third")] == [0, 1, 2]
    writer.finish()
    # Deliberately corrupt the first frame.
    reader = FrameReader(io.BytesIO(buffer.getvalue().replace(b"first", b"fixst")))
    assert (reader.read(2), reader.read(1)) == (b"third", b"")
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(0)
    with pytest.raises(CorruptFileError, match="seek table"):
        FrameReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_empty_input(spark, frame, tmp_path):
    assert (
        token_counts.count_tokens(
            frame([]), get_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )
    write_token_files(frame([]), str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER))
    assert read_token_files(spark, str(tmp_path)).collect() == []
