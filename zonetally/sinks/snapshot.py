"""Write a reusable snapshot of a lake for plans to run against."""

from pyspark.sql import functions as F

from zonetally.functions.columns import typed_literal
from zonetally.lake import Lake
from zonetally.sinks import tables
from zonetally.sources.snapshot import CATALOG_SCHEMAS, table_path


def write_snapshot(lake: Lake, data_dir: str) -> None:
    """Write the object listing, file lines, warehouse rows and catalog as new Parquet tables."""
    snapshot_tables = {
        "zone_objects": lake.zones.objects,
        "zone_lines": lake.zones.lines,
        "reject_lines": lake.rejects.lines,
        "warehouse_rows": lake.warehouse,
    }
    for name, entries in lake.catalog.entries().items():
        rows = typed_literal(entries, f"array<struct<{CATALOG_SCHEMAS[name]}>>")
        snapshot_tables[name] = lake.spark.range(1, numPartitions=1).select(
            F.inline(rows)
        )
    for name, rows in snapshot_tables.items():
        tables.create_table(rows, table_path(data_dir, name))
