"""Zones stored as a table of physical lines: ``path``, ``zone``, ``line_no``, ``line``."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonetally.functions import csv, paths
from zonetally.functions.columns import concat_ordered
from zonetally.operators.skew import join_lookup, prefilter_by_keys
from zonetally.workspace import checkpoint_with_metrics
from zonetally.zones import in_zone

# A block spans 2**BLOCK_BITS line numbers, and so holds at most that many lines.
BLOCK_BITS = 12
# Broadcast an 8-byte hash per block or file up to this count; above it, use a Bloom filter.
BROADCAST_BLOCKS = 1_000_000

_WORD_BITS = 6
_FILE_KEY = ["zone", "path"]
_BLOCK_KEY = [*_FILE_KEY, "block"]


@dataclass(frozen=True)
class LineTable:
    """``Zones`` backed by the unordered ``lines`` DataFrame; line numbers may have gaps."""

    objects: DataFrame
    lines: DataFrame

    @classmethod
    def unlisted(cls, lines_df: DataFrame) -> "LineTable":
        """Build a table whose object listing is derived from the distinct files in ``lines_df``."""
        return cls(lines_df.select("path", "zone").distinct(), lines_df)

    def only(
        self,
        zones: Collection[str] | None = None,
        datasets: Collection[str] | None = None,
    ) -> Self:
        predicate = F.lit(True) if zones is None else in_zone(*zones)
        if datasets is not None:
            predicate &= paths.dataset().isin(list(datasets))
        return replace(
            self,
            objects=self.objects.filter(predicate),
            lines=self.lines.filter(predicate),
        )

    def beside(self, files_df: DataFrame) -> Self:
        folders_df = files_df.select(paths.parent().alias("parent")).distinct()
        objects_df = self.objects.withColumn("parent", paths.parent())
        return replace(
            self,
            objects=join_lookup(objects_df, folders_df, ["parent"], "semi").drop(
                "parent"
            ),
        )

    def reading(self, files_df: DataFrame, max_files: int | None = None) -> Self:
        """Prefilter lines to ``files_df``, allowing false positives; the listing is unchanged."""
        return replace(
            self, lines=_prefilter_lines(self.lines, files_df, _FILE_KEY, max_files)
        )

    def blocks(self, files_df: DataFrame) -> DataFrame:
        files_df, metrics = checkpoint_with_metrics(
            files_df,
            count=F.count("*"),
            zones=F.collect_set("zone"),
            first=F.min("path"),
            last=F.max("path"),
        )
        # The zone and path range filters are pushed down so the Parquet reader can skip row groups.
        scan_filter = in_zone(*metrics["zones"]) & F.col("path").between(
            metrics["first"], metrics["last"]
        )
        block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("word")
        block_stats_df = (
            _words(
                _prefilter_lines(
                    self.lines.filter(scan_filter),
                    files_df,
                    _FILE_KEY,
                    metrics["count"],
                )
            )
            .withColumns(csv.propagate_quote_state(block_window))
            .groupBy(*_BLOCK_KEY)
            .agg(
                F.expr("sum(lines) AS lines"),
                F.expr("sum(filled) AS filled"),
                F.expr("sum(started) AS starts"),
                F.expr("count_if(flips) % 2 = 1 AS flips"),
            )
        )
        return files_df.join(block_stats_df.hint("merge"), _FILE_KEY, "left")

    def with_text(
        self, blocks_df: DataFrame, max_blocks: int | None = None
    ) -> DataFrame:
        lines_df = _prefilter_lines(
            self.blocked_lines(), blocks_df, _BLOCK_KEY, max_blocks
        )
        text_df = lines_df.groupBy(*_BLOCK_KEY).agg(
            concat_ordered("line", "line_no", "\n").alias("text")
        )
        return blocks_df.hint("shuffle_hash").join(text_df, _BLOCK_KEY)

    def block_sizes(self) -> DataFrame:
        """Return the UTF-8 size of each block's text in a ``bytes`` column."""
        size_bytes = F.sum(F.octet_length("line") + 1)
        return self.blocked_lines().groupBy(*_BLOCK_KEY).agg(size_bytes.alias("bytes"))

    def runs(self) -> DataFrame:
        """Return the ``text`` and first ``line_no`` of each run of consecutive lines per ``block``.

        Consecutive lines stored in adjacent rows are concatenated map-side, so fewer rows are
        shuffled and sorted. Any other line forms a single-line run.
        """
        lines_df = self.lines.selectExpr(
            *_FILE_KEY, "line_no", r"binary(nvl(line || '\n', '')) AS text"
        )
        runs_df = lines_df.mapInArrow(
            partial(_merge_consecutive_lines, BLOCK_BITS), lines_df.schema
        )
        return runs_df.withColumn("block", F.shiftright("line_no", BLOCK_BITS))

    def blocked_lines(self) -> DataFrame:
        """Return the lines with an added ``block`` index column."""
        return self.lines.withColumn("block", F.shiftright("line_no", BLOCK_BITS))


def _prefilter_lines(
    lines_df: DataFrame, keys_df: DataFrame, on: list[str], max_keys: int | None
) -> DataFrame:
    """Drop lines with no match in ``keys_df`` before any shuffle; false positives may remain."""
    if max_keys is None or max_keys > BROADCAST_BLOCKS:
        return prefilter_by_keys(lines_df, keys_df, on)
    key_hashes_df = F.broadcast(keys_df.select(F.xxhash64(*on).alias("wanted")))
    return lines_df.join(key_hashes_df, F.xxhash64(*on) == F.col("wanted"), "semi")


def _merge_consecutive_lines(
    block_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        line_numbers = batch["line_no"]
        continues_run = pc.equal(line_numbers[1:], pc.add(line_numbers[:-1], 1))
        for key_col in (
            batch["zone"],
            batch["path"],
            pc.shift_right(line_numbers, block_bits),
        ):
            continues_run = pc.and_(continues_run, pc.equal(key_col[1:], key_col[:-1]))
        starts_run = ~continues_run.fill_null(False).to_numpy(zero_copy_only=False)
        offsets = np.flatnonzero(np.r_[True, starts_run, True])
        run_texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"]), b""
        )
        yield batch.drop_columns("text").take(offsets[:-1]).append_column(
            "text", run_texts
        )


def _words(lines_df: DataFrame) -> DataFrame:
    """Aggregate line statistics per 64-bit word, each covering 64 line numbers.

    Each line maps to one bit in each of two bitmasks. Merging masks is order-independent, so
    this is a plain hash aggregation, and no text is sorted or shuffled just to be counted.
    """
    line_bit = F.expr("shiftleft(1L, int(line_no & 63))")
    word_index = F.shiftright("line_no", _WORD_BITS).alias("word")
    masks_df = lines_df.groupBy("zone", "path", word_index).agg(
        F.count("*").alias("lines"),
        F.bit_or(F.when(csv.has_odd_quote_count("line"), line_bit).otherwise(0)).alias(
            "flipping"
        ),
        F.bit_or(F.when(csv.is_blank("line"), 0).otherwise(line_bit)).alias(
            "not_blank"
        ),
    )
    # A prefix XOR over the preceding bits marks the lines that start inside a quoted field.
    in_quotes_mask = """aggregate(
        array(1, 2, 4, 8, 16, 32), shiftleft(flipping, 1), (m, n) -> m ^ shiftleft(m, n)
    )"""
    return masks_df.selectExpr(
        "*",
        f"shiftright(word, {BLOCK_BITS - _WORD_BITS}) AS block",
        "bit_count(not_blank) AS filled",
        "bit_count(flipping) % 2 = 1 AS flips",
        f"bit_count(not_blank & ~{in_quotes_mask}) AS starts",
    )
