"""Plans that find records lost or changed between zones and diagnose the cause."""

from pyspark.sql import DataFrame, SparkSession

from zonetally.operators import (
    diagnosis,
    fingerprints,
    redelivery,
    reject_matching,
    row_diff,
    totals,
)
from zonetally.operators.scan import scan_files
from zonetally.sinks import tables
from zonetally.sources.snapshot import read_lake
from zonetally.workspace import new_folder_path


def rows_lost_and_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the individual records lost or added between zones, even when the counts match."""
    return row_diff.find_lost_and_added_rows(read_lake(spark, data_dir))


def values_changed_between_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that changed between RAW and ANALYTIC in records present in both zones."""
    return row_diff.find_changed_values(read_lake(spark, data_dir))


def key_survival_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the keys of each table's latest delivery through each stage to the warehouse."""
    return row_diff.compute_key_funnel(read_lake(spark, data_dir))


def lost_key_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each key lost before ANALYTIC, find the later delivery that recovered it."""
    return row_diff.find_recovered_keys(read_lake(spark, data_dir))


def spot_check_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random audit sample from each delivered file and trace it to ANALYTIC."""
    return row_diff.sample_for_spot_check(read_lake(spark, data_dir), seed=seed)


def silent_loss_replay(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export records that were dropped without being rejected so they can be redelivered."""
    folder = folder or new_folder_path(spark, "replay")
    return redelivery.replay_silent_losses(read_lake(spark, data_dir), folder)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every file copy, sum each column that contains only numeric values."""
    lake = read_lake(spark, data_dir)
    return totals.control_totals(scan_files(lake.zones, lake.copies()), lake.catalog)


def control_totals_across_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sums of each file's declared numeric columns across the three zones."""
    return totals.control_totals_across_zones(read_lake(spark, data_dir))


def content_fingerprints(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Store a checksum of each file copy so copies can be compared without rereading them."""
    checksums_df = fingerprints.compare_content_fingerprints(read_lake(spark, data_dir))
    return tables.create_table(
        checksums_df, table or new_folder_path(spark, "fingerprints")
    )


def losses_explained_by_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the record loss on each hop with the logged rejects."""
    return reject_matching.losses_explained_by_rejects(read_lake(spark, data_dir))


def rejected_rows_leaked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that failed validation but still reached ANALYTIC or the warehouse."""
    return reject_matching.find_leaked_rejects(read_lake(spark, data_dir))


def discrepancy_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose the likely cause of each mismatch, such as a truncated transfer or a stale load."""
    return diagnosis.diagnose_discrepancies(read_lake(spark, data_dir))
