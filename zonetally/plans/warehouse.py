"""Plans that load the warehouse from the lake and reconcile the two."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.functions import times
from zonetally.lake import SERIES_KEYS
from zonetally.operators import history, loading, totals, warehouse
from zonetally.sinks import tables
from zonetally.sinks.versioned import StoredWarehouse
from zonetally.sources.snapshot import read_lake, table_path
from zonetally.workspace import new_folder_path
from zonetally.zones import ANALYTIC

TYPED_TABLES = ("orders", "lineitem", "customer", "events")
EARLIER_LOAD = datetime(2025, 3, 15)


def warehouse_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema and row count of every warehouse table, including empty tables."""
    return warehouse.count_table_rows(read_lake(spark, data_dir))


def warehouse_check_named_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare table row counts with the line counts of ANALYTIC files named after their dataset."""
    return warehouse.reconcile_named_files(read_lake(spark, data_dir))


def warehouse_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose rows differ between each table and its latest ANALYTIC delivery."""
    return warehouse.diff_warehouse_rows(read_lake(spark, data_dir))


def warehouse_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the warehouse matches the control totals of the latest ANALYTIC files."""
    return totals.warehouse_totals_check(read_lake(spark, data_dir))


def warehouse_loaded_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the delivery actually loaded into each table, to detect stale loads."""
    return warehouse.identify_loaded_deliveries(read_lake(spark, data_dir))


def typed_table_control_totals(
    spark: SparkSession, data_dir: str, names: Sequence[str] = TYPED_TABLES
) -> DataFrame:
    """Return the schema, row count and control totals of typed tables for load reconciliation."""
    typed_tables = {
        name: tables.read(spark, table_path(data_dir, name)) for name in names
    }
    return totals.typed_table_control_totals(typed_tables)


def warehouse_snapshot_reload(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Repair a stored warehouse, seeded from the snapshot, and report what was reloaded."""
    lake = read_lake(spark, data_dir)
    stored_warehouse = StoredWarehouse(
        spark, folder or new_folder_path(spark, "warehouse")
    )
    if not stored_warehouse.loads.version:
        stored_warehouse.adopt(lake.warehouse)
    return loading.reload_changed_tables(lake, stored_warehouse)


def warehouse_upsert(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    earlier_load: datetime = EARLIER_LOAD,
) -> DataFrame:
    """Upsert deliveries into keyed tables in two batches; an incomplete file deletes no rows."""
    lake = read_lake(spark, data_dir)
    keyed_table = loading.open_keyed_warehouse(
        spark, table or new_folder_path(spark, "keyed-warehouse")
    )
    deliveries_df = lake.deliveries(ANALYTIC)
    in_first_batch = F.col("landed_at") < times.timestamp_literal(earlier_load)
    for batch_filter in (in_first_batch, ~in_first_batch):
        loading.upsert_deliveries(lake, deliveries_df.filter(batch_filter), keyed_table)
    path_cols = [
        F.col(f"{prefix}.path").alias(f"{prefix}_path") for prefix in ("first", "last")
    ]
    return keyed_table.read().select(*SERIES_KEYS, "row_key", "row_values", *path_cols)


def delivery_changes(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Store a change feed of keys inserted, updated and deleted between full snapshots."""
    changes_df = history.compute_delivery_changes(read_lake(spark, data_dir))
    return tables.create_table(changes_df, table or new_folder_path(spark, "changes"))


def row_history(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Store the version history of every row to support point-in-time queries."""
    versions_df = history.row_history(read_lake(spark, data_dir))
    return tables.create_table(versions_df, table or new_folder_path(spark, "history"))
