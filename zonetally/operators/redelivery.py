"""Write records back out as CSV and verify the record counts by reading the output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions import csv, paths
from zonetally.functions.columns import coalesce_zero
from zonetally.lake import Lake
from zonetally.operators import manifests, row_diff
from zonetally.operators.checks import require_no_violations
from zonetally.operators.scan import scan_files
from zonetally.operators.validation import validate_records
from zonetally.sinks import files
from zonetally.sources.folders import ZoneFolders
from zonetally.workspace import checkpoint
from zonetally.zones import CERT, RAW

_QUARANTINE = "QUARANTINE"


def certify(lake: Lake, certified_folder: str, quarantine_folder: str) -> DataFrame:
    """Write valid RAW records to the certified folder, quarantine the rest and return the failures.

    Each quarantined record is prefixed with three cells: the record number, the failure reason
    and the failing column. They come first because invalid records can have any number of cells.
    """
    raw_scan = scan_files(lake.zones, lake.copies(RAW))
    validated_df = validate_records(raw_scan, lake.catalog)
    is_invalid = F.col("reason").isNotNull()
    error_prefix = csv.format_record("array(string(record_no), reason, column_name)")
    output_df = validated_df.withColumns(
        {
            "zone": F.when(is_invalid, _QUARANTINE).otherwise(CERT),
            "record": F.concat_ws(",", F.when(is_invalid, error_prefix), "record"),
        }
    )
    output_roots = {CERT: certified_folder, _QUARANTINE: quarantine_folder}
    files.write_texts(files.as_parts(output_df), output_roots)
    output_zones = ZoneFolders(lake.spark, output_roots, verbatim=True)
    _validate_written_counts(
        output_zones,
        raw_scan.counts().select("path", F.col("records").alias("expected")),
    )
    return validated_df.filter(is_invalid).drop("record")


def replay_silent_losses(lake: Lake, replay_folder: str) -> DataFrame:
    """Write rows lost without a logged reject as a new delivery with manifests, and return them."""
    losses_df = checkpoint(row_diff.find_silent_losses(lake))
    records_df = losses_df.withColumns(
        {"zone": F.lit(RAW), "record": csv.format_record("row_values")}
    )
    manifests_df = records_df.groupBy("zone", paths.manifest_path().alias("path")).agg(
        manifests.manifest_text(F.count("*")).alias("text")
    )
    files.write_texts(
        files.as_parts(records_df).unionByName(manifests_df), {RAW: replay_folder}
    )
    output_zones = ZoneFolders(lake.spark, {RAW: replay_folder}, verbatim=True)
    source_counts_df = manifests.source_counts(manifests.scan_manifests(output_zones))
    _validate_written_counts(
        output_zones,
        source_counts_df.select("data_path", "source_count").toDF("path", "expected"),
    )
    return losses_df


def _validate_written_counts(output_zones: ZoneFolders, expected_df: DataFrame) -> None:
    counts_df = expected_df.join(files.count_parts(output_zones), "path", "full")
    require_no_violations(
        counts_df.filter(coalesce_zero("expected") != coalesce_zero("written")),
        "The records written are not as many as expected",
    )
