"""Detect benchmark contamination in training documents with suffix arrays, and drop those documents.

Each task builds a suffix array for every shard of its documents and searches it for every suffix
of every benchmark item. The corpus is never shuffled. The benchmark is broadcast in blocks of
bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions.columns import computed_once, coalesce_zero
from zonetally.llm.rows import row_key, wrap_rows_in_struct
from zonetally.llm.suffix_array import SENTINEL, SuffixArray
from zonetally.llm.texts import (
    Pieces,
    Texts,
    iter_chunks,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mark_run_starts,
    make_struct_array,
    make_text_udf,
)
from zonetally.llm.workers import WorkerSingleton
from zonetally.operators.skew import LookupTable
from zonetally.workspace import checkpoint_with_metrics, materialize_to_parquet

DEFAULT_WINDOW_SIZE = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OCCURRENCES_AT_ONCE = 1 << 18
_SEARCH_RESULT_SCHEMA = """n_words long, spans array<struct<start: long, end: long>>,
    matches array<struct<item_id: string, item_start: long, start: long, length: long>>"""


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Find exact word-level matches between each document and ``benchmark`` (``item_id``, ``text``).

    A match must span at least ``window`` words or an entire shorter item. Returns ``doc_id``,
    ``n_words``, ``n_hit`` (words covered by any match) and ``matches``: the longest match per item
    as ``item_id`` (string), ``item_start``, ``start`` and ``length``, in words with 0-based offsets.
    Ties are broken by the earliest position in the document, then in the item.

    Null texts have no words and match nothing. Items with the same id are treated as one item, but
    a match never spans two of them. A null item id is treated as an empty string.
    """
    results = _search_documents(documents.select("doc_id", "text"), benchmark, window)
    hit_positions_expr = (
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
    )
    n_hit = F.size(F.array_distinct(F.expr(hit_positions_expr))).cast("long")
    return results.select("row.doc_id", "n_words", n_hit.alias("n_hit"), "matches")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, unchanged."""
    return (
        _search_documents(documents, benchmark, window)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def find_longest_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the longest match in the corpus for each suffix of each item, with no minimum length.

    Returns ``item_id``, ``item_start``, ``length``, and the ``doc_id`` and ``start`` of one
    occurrence. Suffixes whose first word does not occur in the corpus are omitted.
    """

    def search_block(block: WorkerSingleton) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in iter_chunks(batch["text"], SHARD_BYTES):
                    yield _DocumentShard(texts, block.get()).longest(
                        batch["doc_id"][rows]
                    )

        schema = "item_id string, item_start long, length long, doc_id long, start long"
        return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            search, schema
        )

    return (
        _union_all(map(search_block, _partition_benchmark(benchmark)))
        .groupBy("item_id", "item_start")
        .agg(F.max(F.struct("length", "doc_id", "start")).alias("best"))
        .select("item_id", "item_start", "best.*")
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _partition_benchmark(benchmark: DataFrame) -> list[WorkerSingleton]:
    """Deduplicate the items and hash-partition them by id into blocks of about ``BLOCK_BYTES``."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items, metrics = checkpoint_with_metrics(
        benchmark.select(item_id.alias("item_id"), "text").distinct(),
        size=coalesce_zero(
            F.sum(F.octet_length("item_id") + coalesce_zero(F.octet_length("text")))
        ),
    )
    n_blocks = metrics["size"] // BLOCK_BYTES + 1
    block_id = F.pmod(F.xxhash64("item_id"), n_blocks)
    tables = (items.filter(block_id == i).toArrow() for i in range(n_blocks))
    return [
        WorkerSingleton(benchmark.sparkSession, _BenchmarkBlock, table)
        for table in tables
    ]


def _search_documents(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return each ``row`` with its ``n_words``, and ``spans`` and ``matches`` merged across blocks."""
    rows = wrap_rows_in_struct(documents, row_key("doc_id", "text"))

    def search_block(block: WorkerSingleton) -> DataFrame:
        def search(texts: Texts) -> pa.Array:
            return _DocumentShard(texts, block.get()).contamination(window)

        result = make_text_udf(search, _SEARCH_RESULT_SCHEMA, SHARD_BYTES)("row.text")
        return computed_once(rows, "found", result).select("row", "key", "found.*")

    first_df, *other_dfs = map(search_block, _partition_benchmark(benchmark))
    if not other_dfs:
        return first_df
    array_columns = ("spans", "matches")
    matched_dfs = [
        df.filter(F.size("matches") > 0).select("key", *array_columns)
        for df in other_dfs
    ]
    other_matches = LookupTable(
        _union_all(
            [materialize_to_parquet(df.distinct(), "matches") for df in matched_dfs]
        )
        .groupBy("key")
        .agg(
            *[
                F.flatten(F.collect_list(name)).alias(f"more_{name}")
                for name in array_columns
            ]
        )
    )
    merged_columns = {
        name: F.coalesce(F.concat(name, f"more_{name}"), name) for name in array_columns
    }
    return first_df.join(other_matches.hinted, "key", "left").withColumns(
        merged_columns
    )


class _EncodedTexts:
    """Texts encoded as one flat array of word ids, with a sentinel after each text."""

    def __init__(self, words: Pieces, word_ids: np.ndarray):
        self.numbers = np.insert(word_ids, words.offsets[1:], SENTINEL)
        self.offsets = lengths_to_offsets(words.counts + 1)
        self.owners = owners(self.offsets)

    def within(self, positions: np.ndarray) -> np.ndarray:
        """Convert positions in the flat array to offsets from the start of their text."""
        return positions - self.offsets[self.owners[positions]]


class _BenchmarkBlock(_EncodedTexts):
    """An encoded block of benchmark items. ``codes`` maps each position to an index into ``ids``."""

    def __init__(self, items: pa.Table):
        words = Texts.of(items["text"].combine_chunks()).lower().split(_SEPARATORS)
        super().__init__(words, words.ids + 1)
        self.vocabulary = words.vocabulary
        encoded_ids = (
            items["item_id"].combine_chunks().cast(pa.string()).dictionary_encode()
        )
        self.ids, self.codes = (
            encoded_ids.dictionary,
            encoded_ids.indices.to_numpy()[self.owners],
        )
        self.lengths = words.counts[self.owners]


class _DocumentShard(_EncodedTexts):
    """Documents indexed by a suffix array. Words in no item cannot match, so they become sentinels."""

    def __init__(self, texts: Texts, items: _BenchmarkBlock):
        words = texts.lower().split(_SEPARATORS)
        vocab_indices = (
            pc.index_in(words.vocabulary, items.vocabulary).fill_null(-1).to_numpy()
        )
        super().__init__(words, vocab_indices[words.ids] + 1)
        self.items, self.index = items, SuffixArray(self.numbers)

    def contamination(self, window: int) -> pa.Array:
        match_ends = np.zeros(len(self.numbers), np.int64)
        candidates = [np.zeros((3, 0), np.int64)]
        n_buffered = 0
        for length, patterns, positions in self._occurrences(window):
            match_ends[positions] = positions + length
            candidates.append(
                np.stack([positions, patterns, np.full_like(positions, length)])
            )
            if (n_buffered := n_buffered + len(positions)) > _OCCURRENCES_AT_ONCE:
                candidates = [self._longest_per_item(candidates)]
                n_buffered = 0
        positions, patterns, lengths = self._longest_per_item(candidates)
        matches = make_struct_array(
            item_id=self.items.ids.take(self.items.codes[patterns]),
            item_start=self.items.within(patterns),
            start=self.within(positions),
            length=lengths,
        )
        hit_mask = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
        starts, ends = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
        spans = make_struct_array(start=self.within(starts), end=self.within(ends))
        return make_struct_array(
            n_words=np.diff(self.offsets) - 1,
            spans=pa.ListArray.from_arrays(self._by_document(starts), spans),
            matches=pa.ListArray.from_arrays(self._by_document(positions), matches),
        )

    def longest(self, doc_ids: pa.Array) -> pa.RecordBatch:
        lengths, ranks = np.zeros((2, len(self.items.numbers)), np.int64)
        for result in self.index.search(self.items.numbers):
            lengths[result.patterns], ranks[result.patterns] = (
                result.length,
                result.first_ranks,
            )
        patterns = np.flatnonzero(lengths)
        positions = self.index.suffixes[ranks[patterns]]
        return pa.record_batch(
            {
                "item_id": self.items.ids.take(self.items.codes[patterns]),
                "item_start": self.items.within(patterns),
                "length": lengths[patterns],
                "doc_id": doc_ids.take(self.owners[positions]),
                "start": self.within(positions),
            }
        )

    def _occurrences(self, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield qualifying matches, shortest first, as ``(length, item starts, document starts)``."""
        for length, patterns, ranks, counts in self.index.search(self.items.numbers):
            is_long_enough = length >= np.minimum(window, self.items.lengths[patterns])
            patterns, ranks, counts = (
                patterns[is_long_enough],
                ranks[is_long_enough],
                counts[is_long_enough],
            )
            batch_starts = np.flatnonzero(
                mark_run_starts(np.cumsum(counts) // _OCCURRENCES_AT_ONCE)
            )
            for batch in (
                slice(*bounds) for bounds in pairwise([*batch_starts, len(counts)])
            ):
                positions = self.index.suffixes[
                    concat_ranges(ranks[batch], counts[batch])
                ]
                yield length, np.repeat(patterns[batch], counts[batch]), positions

    def _longest_per_item(self, candidates: list[np.ndarray]) -> np.ndarray:
        positions, patterns, lengths = combined = np.concatenate(candidates, axis=1)
        doc_item_keys = self.owners[positions] << 32 | self.items.codes[patterns]
        order = np.lexsort(
            (self.items.within(patterns), positions, -lengths, doc_item_keys)
        )
        return combined[:, order[mark_run_starts(doc_item_keys[order])]]

    def _by_document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.owners[positions], np.arange(len(self.offsets)))
