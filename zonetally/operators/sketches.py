"""Approximate statistics from compact sketches that can be stored and merged."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from zonetally.functions import values
from zonetally.functions.columns import computed_once
from zonetally.lake import SERIES_KEYS, Lake
from zonetally.operators.scan import scan_files
from zonetally.operators.skew import join_lookup, range_bucket
from zonetally.zones import ANALYTIC, RAW

# 2**14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With eight bits set per row, false positives hide about 1 in 1700 lost rows.
BLOOM_SEGMENT_BITS = 1 << 15
BLOOM_ROWS_PER_SEGMENT = 2048
_BLOOM_POSITIONS_SQL = f"transform(sequence(1, 8), turn -> xxhash64(draw, turn) & {BLOOM_SEGMENT_BITS - 1})"


def build_key_sketches(lake: Lake) -> DataFrame:
    """Return the ``records`` count and a HyperLogLog ``sketch`` of the keys per non-empty copy."""
    # Hash the key first, because the sketch would ignore an empty key.
    sketch = F.hll_sketch_agg(F.xxhash64("row_key"), HLL_BITS)
    rows_by_copy = lake.rows(lake.copies()).groupBy("zone", *SERIES_KEYS, "path")
    return rows_by_copy.agg(F.count("*").alias("records"), sketch.alias("sketch"))


def estimate_distinct_keys(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct keys per market and overall from any subset of ``build_key_sketches``."""
    group_cols = ["zone", "table_name", "market"]
    return sketches_df.groupingSets([group_cols, group_cols[:-1]], *group_cols).agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
    )


def estimate_column_quantiles(
    lake: Lake, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate the quantiles of each NUMERIC column per zone and table, across markets."""
    probabilities = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(
        F.col("amount").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    column_stats_df = (
        lake.amounts(lake.copies())
        .groupBy("zone", "table_name", "position")
        .agg(F.count("*").alias("numbers"), estimates.alias("estimates"))
    )
    estimates_by_percent = F.explode(
        F.map_from_arrays(F.lit(list(percents)), "estimates")
    )
    return (
        lake.catalog.describe(column_stats_df)
        .select("*", estimates_by_percent.alias("percent", "estimate"))
        .select(
            "zone",
            "table_name",
            "ordinal",
            "percent",
            "column_name",
            "numbers",
            "estimate",
        )
    )


def find_frequent_values(lake: Lake, one_in: int = 100) -> DataFrame:
    """Return the values that make up at least ``1 / one_in`` of a RAW column's non-null cells.

    Values below half that frequency are never returned: the frequent-items sketch tracks enough
    values to keep its error under a quarter of the frequency, and the cutoff is at the midpoint.
    """
    top_k = F.call_function(
        "approx_top_k", F.col("value"), F.lit(2 * one_in), F.lit(20 * one_in)
    )
    column_stats_df = (
        lake.values(lake.copies(RAW))
        .filter(F.col("value").isNotNull())
        .groupBy("table_name", "position")
        .agg(F.count("*").alias("non_null_values"), top_k.alias("top"))
    )
    return (
        lake.catalog.describe(column_stats_df)
        .select("*", F.inline("top").alias("value", "estimate"))
        .filter(F.col("estimate") >= F.col("non_null_values") * 0.75 / one_in)
        .select(
            "table_name",
            "ordinal",
            "value",
            "column_name",
            "non_null_values",
            "estimate",
        )
    )


def build_bloom_filters(lake: Lake) -> DataFrame:
    """Build a Bloom filter over the rows of each ANALYTIC copy, as 4 KB binary segments.

    Each row sets ``bits`` in a single ``segment`` out of the copy's ``segments``, so the filter is
    built and probed in parallel for a copy of any size. Rows are shuffled to their segment as sets
    of 8-byte hashes and only converted to bits after the shuffle.
    """
    scan = scan_files(lake.zones, lake.copies(ANALYTIC))
    num_segments = F.floor(F.col("records") / BLOOM_ROWS_PER_SEGMENT) + 1
    segment_counts_df = scan.counts().select("path", num_segments.alias("segments"))
    # Always store segment 0, so that an empty copy still has a filter.
    segment_hashes_df = (
        _with_hash_and_segment(scan.among(segment_counts_df).rows(lake.catalog))
        .unionByName(
            segment_counts_df.withColumn("segment", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("path", "segments", "segment")
        .agg(F.collect_set("draw").alias("draws"))
    )
    positions = F.expr(
        f"flatten(transform(draws, draw -> {_BLOOM_POSITIONS_SQL}))"
    ).cast("array<smallint>")
    return computed_once(segment_hashes_df, "positions", positions).select(
        "path", "segments", "segment", _build_bitmaps("positions").alias("bits")
    )


def screen_for_losses(lake: Lake, filters_df: DataFrame) -> DataFrame:
    """For each RAW copy with a Bloom filter, count the records definitely missing from ANALYTIC.

    Records are shuffled to their segment as bounded-length lists of 8-byte hashes.
    """
    segment_counts_df = filters_df.filter("segment = 0").select("path", "segments")
    scan = scan_files(lake.zones, lake.copies(RAW)).among(segment_counts_df)
    batch = F.floor(range_bucket() / F.least("segments", F.lit(64))).alias("batch")
    probes_df = (
        _with_hash_and_segment(scan.rows(lake.catalog))
        .groupBy("path", "segment", batch)
        .agg(F.collect_list("draw").alias("draws"))
    )
    byte_sql = "ascii(decode(substr(bits, int(bit >> 3) + 1, 1), 'ISO-8859-1'))"
    is_absent_sql = (
        f"exists({_BLOOM_POSITIONS_SQL}, bit -> getbit({byte_sql}, int(bit & 7)) = 0)"
    )
    lost_counts_df = (
        join_lookup(probes_df, filters_df.drop("segments"), ["path", "segment"], "left")
        .groupBy("path")
        .agg(
            F.expr(
                f"sum(size(filter(draws, draw -> bits IS NULL OR {is_absent_sql}))) AS lost_at_least"
            )
        )
    )
    raw_counts_df = scan.counts().select("path", F.col("records").alias("raw_records"))
    return raw_counts_df.join(lost_counts_df, "path", "left").fillna(0)


@F.arrow_udf(BinaryType())
def _build_bitmaps(positions: pa.Array) -> pa.Array:
    """Convert each list of bit positions to a segment bitmap with exactly those bits set."""
    bitmaps = []
    for segment_positions in positions:
        bits = np.zeros(BLOOM_SEGMENT_BITS, bool)
        bits[segment_positions.values.to_numpy()] = True
        bitmaps.append(np.packbits(bits, bitorder="little").tobytes())
    return pa.array(bitmaps, pa.binary())


def _with_hash_and_segment(rows_df: DataFrame) -> DataFrame:
    """Return each row's hash (``draw``) and the Bloom filter ``segment`` it maps to."""
    segment = F.pmod("draw", F.col("segments")).alias("segment")
    hashed_df = rows_df.withColumn("draw", values.row_hash()["high"])
    return hashed_df.select("path", "segments", "record_no", "draw", segment)
