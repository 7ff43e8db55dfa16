"""Open a live data lake from a configuration such as ``examples/lake.json``."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import SparkSession

from zonetally.catalog import Catalog
from zonetally.lake import Lake
from zonetally.sources.folders import ZoneFolders
from zonetally.sources.warehouse import read_warehouse, read_table_schemas
from zonetally.zones import DATA_ZONES, REJECT_ZONES


def open_lake(spark: SparkSession, config: Mapping, subfolder: str = "") -> Lake:
    """Build a lake from the configured ``zones``, ``error_zones``, ``warehouse`` and ``catalog``.

    Table schemas that the catalog does not declare are read from the warehouse. ``subfolder``
    restricts all zones to one subfolder, such as a market.
    """
    declared_catalog = Catalog.from_entries(**config.get("catalog", {}))
    namespaces = config.get("warehouse", {})
    undeclared_tables = [
        name
        for name in declared_catalog.routed_tables()
        if name not in declared_catalog.tables
    ]
    warehouse_schemas = read_table_schemas(spark, namespaces, undeclared_tables)
    catalog = replace(
        declared_catalog, tables={**warehouse_schemas, **declared_catalog.tables}
    )
    return Lake(
        catalog,
        ZoneFolders(spark, _get_zone_roots(config, "zones", DATA_ZONES), subfolder),
        open_error_zones(spark, config, subfolder),
        read_warehouse(spark, namespaces, catalog.tables),
    )


def open_error_zones(
    spark: SparkSession, config: Mapping, subfolder: str = ""
) -> ZoneFolders:
    """Open only the configured ``error_zones``, without accessing the warehouse."""
    return ZoneFolders(
        spark, _get_zone_roots(config, "error_zones", REJECT_ZONES), subfolder
    )


def _get_zone_roots(
    config: Mapping, config_key: str, valid_zones: tuple[str, ...]
) -> Mapping[str, str]:
    roots = config.get(config_key, {})
    if unknown_zones := set(roots) - set(valid_zones):
        raise ValueError(
            f"{config_key} can be {', '.join(valid_zones)}, not {', '.join(unknown_zones)}"
        )
    return roots
