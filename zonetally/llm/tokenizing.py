"""Exact encoding with a ``tokenizers`` file, with caching to avoid re-encoding repeated words.

Texts are split into segments at boundaries where the tokenizer's own pre-tokenizer always splits.
The library encodes each distinct segment, and the resulting ids are concatenated.
"""

import json
import os
import re
import string
from array import array
from itertools import chain, product
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from zonetally.llm.texts import (
    Pieces,
    Texts,
    to_python_list,
    lengths_to_offsets,
    concat_ranges,
)
from zonetally.llm.workers import WorkerSingleton, WordCache

# Token ids are passed between operators as raw bytes of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

_VISIBLE_BYTES = bytes(range(0x21, 0x100))
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"
# The Latin, Greek and Cyrillic letters are below this code point, and none combines with another.
_SIMPLE_CODE_POINT_LIMIT = 0x530
_GET_ID = attrgetter("id")


def load_encoder(spark: SparkSession, tokenizer_path: str) -> WorkerSingleton:
    """Return a per-worker ``Encoder``. The tokenizer file only needs to exist on the driver."""
    return WorkerSingleton(
        spark, Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


class Encoder:
    """Caching encoder that matches the library without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added = list(tokenizer.get_added_tokens_decoder().values())
        self._spaces = self._always_cut(" \t\n\r", r"\S", "aZ7é.'")
        self._punctuation = self._always_cut(string.punctuation, r"\w", "aZ7")
        self._line_starts = self._always_cut(string.ascii_letters, r"\n", "\n")
        self._spelling = self._spellings_in_words()
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        self._is_word = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        self._ids = WordCache(self._encode_segments)
        self._parts = WordCache(
            lambda segments: list(map(self._pre_tokens_of, segments))
        )

    def encode(self, texts: Texts, end_id: int) -> list[bytes]:
        """Return the token ids of each text, followed by ``end_id``."""
        segments = self._segments(texts)
        encoded_vocab = pa.array(
            self._ids(to_python_list(segments.vocabulary)), pa.large_binary()
        )
        stream = Texts.of(encoded_vocab.take(segments.ids))
        end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        return [
            ids + end_bytes
            for ids in Texts(stream.data, stream.offsets[segments.offsets])
        ]

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of subword pieces in each pre-token."""
        encode = self._tokenizer.encode
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                len(tokenize(pre_token.translate(self._spelling)))
                if self._is_word(pre_token)
                else len(encode(pre_token, add_special_tokens=False))
            )
            for pre_token in pre_tokens
        ]

    def pre_tokens(self, texts: Texts) -> Pieces:
        """Return the pre-tokens of a byte-level tokenizer as substrings of the original texts.

        Segments that contain an added token are left unsplit, as are all segments for other
        tokenizer types.
        """
        segments = self._segments(texts)
        if not self._is_byte_level():
            return segments
        vocab = segments.vocabulary
        non_word_ids = np.flatnonzero(
            pc.invert(pc.match_substring_regex(vocab, r"^ ?\pL+$"))
        )
        parts = self._parts(to_python_list(vocab.take(non_word_ids)))
        starts = np.arange(len(vocab))
        sizes = np.ones(len(vocab), np.int64)
        sizes[non_word_ids] = [len(part) for part in parts]
        starts[non_word_ids] = len(vocab) + lengths_to_offsets(sizes[non_word_ids])[:-1]
        extended_vocab = pa.concat_arrays(
            [vocab, pa.array(chain.from_iterable(parts), vocab.type)]
        )
        sizes = sizes[segments.ids]
        encoded = Pieces.of(extended_vocab, lengths_to_offsets(sizes)[segments.offsets])
        ids = encoded.ids[concat_ranges(starts[segments.ids], sizes)]
        return Pieces(ids, encoded.vocabulary, encoded.offsets)

    def _segments(self, texts: Texts) -> Pieces:
        splits = np.zeros(len(texts.data) + 1, bool)
        splits[1:-1] = texts.marks(_VISIBLE_BYTES)[:-1] & texts.marks(self._spaces)[1:]
        splits[2:-1] &= (
            ~texts.marks(_UNICODE_SPACE_BYTES)[:-2] | texts.marks(_ALPHANUMERIC)[1:-1]
        )
        splits[1:-1] |= (
            texts.marks(_ALPHANUMERIC)[:-1] & texts.marks(self._punctuation)[1:]
        )
        splits[1:-1] |= (
            splits[:-2] & texts.marks(b"\n")[:-1] & texts.marks(self._line_starts)[1:]
        )
        splits[texts.offsets] = True
        boundaries = np.flatnonzero(splits)
        segments = Texts(texts.data, boundaries).strings()
        return Pieces.of(segments, np.searchsorted(boundaries, texts.offsets))

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text, returning the strings passed to the model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalized]
            if splitter is None
            else [p for p, _ in splitter.pre_tokenize_str(normalized)]
        )

    def _always_cut(
        self, candidates: str, prefix_regex: str, prefix_samples: str
    ) -> bytes:
        """Return the candidates before which a text can be split without changing its pre-tokens.

        The split must be safe after any character that matches ``prefix_regex``. That character
        class is probed using ``prefix_samples``.
        """
        if any(
            token.lstrip or token.rstrip or token.single_word for token in self._added
        ):
            return b""

        def is_safe(char: str) -> bool:
            suffixes = [
                char + tail for tail in ("", "s", "7", " ", "\n", ".", char + "a")
            ]
            find_boundary = re.compile(prefix_regex + re.escape(char)).search
            return not any(
                find_boundary(token.content) for token in self._added
            ) and all(
                self._split(prefix + suffix)
                == self._split(prefix) + self._split(suffix)
                for prefix, suffix in product(prefix_samples, suffixes)
            )

        return "".join(filter(is_safe, candidates)).encode()

    def _spellings_in_words(self) -> dict[int, str]:
        """Map a leading space, and each letter that never splits a word, to its model input form.

        A word made of these letters is a single pre-token and can be passed directly to the
        library's model, which takes a third of the time of the full pipeline.
        """
        space_probe = self._split(" a")
        has_word_token = any(
            re.fullmatch(r" ?\w*", token.content) for token in self._added
        )
        if (
            has_word_token
            or self._split("a" * 300) != ["a" * 300]
            or len(space_probe) != 1
        ):
            return {}
        translation_table = {ord(" "): space_probe[0].removesuffix("a")}
        for letter in filter(str.isalpha, map(chr, range(_SIMPLE_CODE_POINT_LIMIT))):
            mapped = "".join(self._split(letter))
            if self._split(f"a{letter}{letter}a") == [f"a{mapped}{mapped}a"]:
                translation_table[ord(letter)] = mapped
        return translation_table

    def _is_byte_level(self) -> bool:
        splitter = self._tokenizer.pre_tokenizer
        settings = {} if splitter is None else json.loads(splitter.__getstate__())
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        return (
            self._tokenizer.normalizer is None and expected.items() <= settings.items()
        )

    def _pre_tokens_of(self, segment: str) -> tuple[str, ...]:
        if any(token.content in segment for token in self._added):
            return (segment,)
        pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(segment)
        return tuple(segment[start:end] for _, (start, end) in pre_tokens)

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        ids, offsets = array("I"), [0]
        encode = self._tokenizer.encode
        tokenize = self._tokenizer.model.tokenize
        for segment in segments:
            if self._is_word(segment):
                ids.extend(map(_GET_ID, tokenize(segment.translate(self._spelling))))
            else:
                ids.extend(encode(segment, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return list(
            Texts(
                np.array(ids, TOKEN_ID_DTYPE).tobytes(),
                np.array(offsets) * TOKEN_ID_DTYPE.itemsize,
            )
        )
