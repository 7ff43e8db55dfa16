"""Content fingerprints for comparing file copies without shuffling their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.catalog import Catalog
from zonetally.functions import csv
from zonetally.lake import Lake, get_zone_value, series_window
from zonetally.operators.scan import Scan, scan_files
from zonetally.zones import RAW

_HASH_HALVES = ("low", "high")
_EMPTY_FINGERPRINT = "0" * 64


def compute_fingerprints(rows_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute a ``fingerprint`` of the multiset of ``row_values`` in each group.

    The fingerprint is derived from the sum of 128-bit row hashes. A sum is order-independent,
    accounts for duplicates, and is partially aggregated before the shuffle.
    """
    hashed_df = rows_df.withColumn("row", csv.format_record("row_values")).withColumns(
        {
            half: F.xxhash64(F.lit(half), "row").cast("decimal(38,0)")
            for half in _HASH_HALVES
        }
    )
    hash_sums = F.concat_ws(":", *[F.sum(half).cast("string") for half in _HASH_HALVES])
    return hashed_df.groupBy(*group_cols).agg(
        F.sha2(hash_sums, 256).alias("fingerprint")
    )


def coalesce_fingerprint(fingerprint_col: str) -> Column:
    """Replace a null fingerprint, e.g. from an outer join, with the empty fingerprint."""
    return F.coalesce(fingerprint_col, F.lit(_EMPTY_FINGERPRINT))


def fingerprint_copies(scan: Scan, catalog: Catalog) -> DataFrame:
    """Return the scan's counts with each copy's ``fingerprint``, including empty copies."""
    fingerprints_df = compute_fingerprints(scan.rows(catalog), "path", "zone")
    joined_df = scan.counts().join(fingerprints_df, ["path", "zone"], "left")
    return joined_df.withColumn("fingerprint", coalesce_fingerprint("fingerprint"))


def compare_content_fingerprints(lake: Lake) -> DataFrame:
    """Return the fingerprint of each routed copy and whether it matches the RAW copy."""
    same_as_raw = F.col("fingerprint") == get_zone_value(RAW, "fingerprint")
    return fingerprint_copies(
        scan_files(lake.zones, lake.copies()), lake.catalog
    ).select(
        "path",
        "zone",
        "table_name",
        "records",
        "fingerprint",
        same_as_raw.alias("same_as_raw"),
    )


def find_duplicate_deliveries(lake: Lake) -> DataFrame:
    """Find RAW deliveries with exactly the same rows as an earlier delivery in their series."""
    window = series_window("fingerprint")
    return (
        fingerprint_copies(scan_files(lake.zones, lake.deliveries(RAW)), lake.catalog)
        .filter(F.col("records") > 0)
        .select(
            "path",
            F.first("path").over(window).alias("original_path"),
            "records",
            F.datediff("delivery_date", F.first("delivery_date").over(window)).alias(
                "days_apart"
            ),
        )
        .filter(F.col("path") != F.col("original_path"))
    )
