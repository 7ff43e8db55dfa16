"""Plans that track received and missing deliveries and monitor feeds over time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from zonetally import jobs
from zonetally.operators import (
    fingerprints,
    inventory,
    lineage,
    monitoring,
    reconciliation,
)
from zonetally.operators.ledger import Ledger
from zonetally.plans import SNAPSHOT_TIME
from zonetally.sources.snapshot import read_catalog, read_lake, read_objects, read_zones
from zonetally.workspace import new_folder_path

EARLIER_RUN = datetime(2025, 3, 19, 4)


def reconcile_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Return one current row per file after two runs, the second reading only new arrivals."""
    lake = read_lake(spark, data_dir)
    ledger = Ledger(spark, table or new_folder_path(spark, "ledger"))
    ledger.catch_up(lake, run=1, landed_before=earlier_run)
    ledger.catch_up(lake, run=2)
    count_cols = ["source_count", "raw_records", "cert_records", "analytic_records"]
    return ledger.read().select(
        "path", "table_name", *count_cols, "first_run", "last_run"
    )


def reconciliation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that the all-zones reconciliation skips or finds incomplete, with reasons."""
    lake = read_lake(spark, data_dir)
    rules = jobs.ALL_ZONES.rules
    return reconciliation.issues(reconciliation.reconcile(lake, rules, SNAPSHOT_TIME))


def latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's landing paths and the latest folder received there."""
    return inventory.latest_delivery(
        read_objects(spark, data_dir), read_catalog(spark, data_dir)
    )


def unrouted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files that no reconciliation covers, with the lookup that failed for each."""
    return inventory.unrouted_files(
        read_objects(spark, data_dir), read_catalog(spark, data_dir)
    )


def zone_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are missing, are zero bytes long or have no records in at least one zone."""
    return inventory.zone_gaps(read_zones(spark, data_dir))


def resend_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link resent files to their originals and identify the current version."""
    return lineage.resolve_resend_chains(read_zones(spark, data_dir))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that duplicate an earlier extract."""
    return fingerprints.find_duplicate_deliveries(read_lake(spark, data_dir))


def missing_deliveries(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find missing daily and monthly deliveries through the day before the run."""
    yesterday = run_time.date() - timedelta(days=1)
    return monitoring.find_missing_deliveries(
        read_lake(spark, data_dir), through=yesterday
    )


def hop_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file latency between consecutive zones."""
    return monitoring.compute_hop_latency(read_objects(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries that are much smaller or larger than the preceding ones."""
    return monitoring.detect_volume_anomalies(read_lake(spark, data_dir))


def loss_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record losses by dataset, table and month, with subtotals."""
    return monitoring.compute_loss_rollup(read_lake(spark, data_dir))


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that lose records in consecutive deliveries."""
    return monitoring.find_loss_streaks(read_lake(spark, data_dir))


def value_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each amount column's distribution drift between consecutive deliveries."""
    return monitoring.compute_distribution_drift(read_lake(spark, data_dir))
