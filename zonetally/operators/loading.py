"""Load ANALYTIC deliveries into stored warehouse tables. All loads are idempotent."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.functions.columns import coalesce_zero
from zonetally.lake import (
    SERIES_KEYS,
    Lake,
    get_latest_deliveries,
    count_warehouse_rows,
)
from zonetally.operators.fingerprints import (
    fingerprint_copies,
    compute_fingerprints,
    coalesce_fingerprint,
)
from zonetally.operators.scan import Scan, scan_files
from zonetally.sinks.versioned import KeyedTable, StoredWarehouse
from zonetally.workspace import checkpoint
from zonetally.zones import ANALYTIC

_DELIVERY_TYPE = "struct<delivery_date:date, path:string>"


def reload_changed_tables(lake: Lake, warehouse: StoredWarehouse) -> DataFrame:
    """Reload only the tables that differ from their latest delivery and return the actions taken.

    Tables and files are compared by fingerprint, so only the reloaded rows are moved.
    """
    latest_scan = scan_files(lake.zones, lake.latest(ANALYTIC))
    before_df = warehouse.read()
    table_fingerprints_df = compute_fingerprints(
        replace(lake, warehouse=before_df).warehouse_rows(), *SERIES_KEYS
    )
    action = (
        F.when(F.col("path").isNull(), "no_delivery")
        .when(F.col("fingerprint") == coalesce_fingerprint("held"), "unchanged")
        .otherwise("reloaded")
    )
    actions_df = checkpoint(
        fingerprint_copies(latest_scan, lake.catalog)
        .join(
            table_fingerprints_df.withColumnRenamed("fingerprint", "held"),
            list(SERIES_KEYS),
            "left",
        )
        .join(count_warehouse_rows(before_df), list(SERIES_KEYS), "full")
        .select(
            *SERIES_KEYS,
            "path",
            action.alias("action"),
            coalesce_zero("warehouse_count").alias("rows_before"),
        )
    )
    changed_paths_df = actions_df.filter(F.col("action") == "reloaded").select("path")
    _replace_tables(lake, latest_scan.among(changed_paths_df), warehouse)
    return actions_df.join(
        count_warehouse_rows(warehouse.read()), list(SERIES_KEYS), "left"
    ).select(*actions_df.columns, coalesce_zero("warehouse_count").alias("rows_after"))


def load_newer_deliveries(
    lake: Lake, deliveries_df: DataFrame, warehouse: StoredWarehouse
) -> None:
    """Overwrite each table with its latest delivery, if that is newer than the one loaded."""
    delivery_version = F.struct("delivery_date", "path", "landed_at")
    loaded_df = warehouse.loads.read().select(
        *SERIES_KEYS, delivery_version.alias("held")
    )
    newer_df = (
        get_latest_deliveries(deliveries_df)
        .join(loaded_df, list(SERIES_KEYS), "left")
        .filter(F.col("held").isNull() | (delivery_version > F.col("held")))
        .drop("held")
    )
    scan = scan_files(lake.zones, newer_df)
    if scan.blocks:
        _replace_tables(lake, scan, warehouse)


def open_keyed_warehouse(spark: SparkSession, root: str) -> KeyedTable:
    """Open the target table of ``upsert_deliveries``, with one row per market, table and key."""
    schema = (
        "market string, table_name string, row_key string, row_values array<string>,"
        f" first {_DELIVERY_TYPE}, last {_DELIVERY_TYPE}"
    )
    return KeyedTable(spark, root, schema, ["row_key", *SERIES_KEYS])


def upsert_deliveries(lake: Lake, deliveries_df: DataFrame, table: KeyedTable) -> None:
    """Upsert deliveries by key without deleting any rows.

    Each key tracks the ``first`` and ``last`` delivery that contained it, and an older delivery
    never overwrites its values, so the result does not depend on load order.
    """
    delivery_version = F.struct("delivery_date", "path")
    incoming_df = (
        lake.rows(deliveries_df)
        .groupBy(*table.key)
        .agg(
            F.max_by(
                "row_values", F.struct(delivery_version, -F.col("record_no"))
            ).alias("row_values"),
            F.min(delivery_version).alias("first"),
            F.max(delivery_version).alias("last"),
        )
    )
    row_state = F.struct("row_values", "first", "last")
    stored_df = table.read().select(*table.key, row_state.alias("old"))
    is_stale = F.col("last") < F.col("old.last")
    merged_df = incoming_df.join(
        stored_df.hint("merge"), table.key, "left"
    ).withColumns(
        {
            "row_values": F.when(is_stale, F.col("old.row_values")).otherwise(
                F.col("row_values")
            ),
            "first": F.least("first", "old.first"),
            "last": F.greatest("last", "old.last"),
        }
    )
    table.upsert(merged_df.filter(~row_state.eqNullSafe(F.col("old"))))


def _replace_tables(lake: Lake, scan: Scan, warehouse: StoredWarehouse) -> None:
    rows_df = scan.rows(lake.catalog).withColumn("cells", F.col("row_values"))
    warehouse.replace(scan.counts(), rows_df)
