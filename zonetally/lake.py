"""The data lake access layer and the terminology shared by the operators.

A *data file* is a CSV path that is not a sidecar, and a *copy* is that file in one zone. A
*delivery* is a routed copy whose folder name is a valid date. A *series* is one zone's deliveries
for one market and table, ordered by date and then path.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from zonetally.catalog import Catalog
from zonetally.functions import paths
from zonetally.functions.columns import computed_once
from zonetally.functions.values import NUMERIC, number
from zonetally.operators import routing
from zonetally.operators.scan import scan_files, with_row_values_and_key
from zonetally.operators.skew import top_n_per_group
from zonetally.zones import RAW, SOURCE, Zones, in_zone, pivot_by_zone

SERIES_KEYS = ("market", "table_name")


@dataclass(frozen=True)
class Lake:
    """The data zones, their error folders, the downstream warehouse, and the catalog.

    ``warehouse`` holds the rows of all tables as ``market``, ``table_name`` and ``cells``.
    """

    catalog: Catalog
    zones: Zones
    rejects: Zones
    warehouse: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.sparkSession

    def copies(self, *zones: str) -> DataFrame:
        """Return routed copies in all or the given zones: ``path``, ``zone``, ``landed_at``, series keys."""
        files = filter_data_files(self.zones.objects)
        return self.routed(files.filter(in_zone(*zones)) if zones else files)

    def routed(self, files: DataFrame) -> DataFrame:
        """Filter to files whose ``path`` has a route, adding ``market`` and ``table_name``."""
        files = routing.by_either(files, self.catalog).filter("route.table IS NOT NULL")
        series_columns = {"market": paths.market(), "table_name": F.col("route.table")}
        return files.withColumns(series_columns).drop("route")

    def deliveries(self, *zones: str) -> DataFrame:
        """Return the copies that have a ``delivery_date``."""
        return filter_dated_copies(self.copies(*zones))

    def latest(self, zone: str) -> DataFrame:
        """Return the latest delivery of each series in a zone."""
        return get_latest_deliveries(self.deliveries(zone))

    def counts(self, copies: DataFrame) -> DataFrame:
        """Add line counts (``lines``) and data record counts (``records``) to ``copies``."""
        return scan_files(self.zones, copies).counts()

    def zone_counts(self, copies: DataFrame) -> DataFrame:
        """Pivot each file's record counts by zone (``raw_records`` etc.), null for missing copies."""
        copies = copies.drop("landed_at")
        group_keys = [name for name in copies.columns if name != "zone"]
        return self.counts(copies).groupBy(*group_keys).agg(*pivot_by_zone("records"))

    def rows(self, copies: DataFrame) -> DataFrame:
        """Read the data records of ``copies``: ``record_no``, ``cells``, ``row_values``, ``row_key``."""
        return scan_files(self.zones, copies).rows(self.catalog)

    def values(self, copies: DataFrame, *data_types: str) -> DataFrame:
        """Read ``copies`` as one row per value, for all columns or those of the given types."""
        return scan_files(self.zones, copies).values(self.catalog, *data_types)

    def amounts(self, copies: DataFrame) -> DataFrame:
        """Read the numbers in the NUMERIC columns of ``copies`` as ``position`` and ``amount``."""
        amounts = computed_once(self.values(copies, NUMERIC), "amount", number("value"))
        return amounts.filter(F.col("amount").isNotNull())

    def reject_rows(self, copies: DataFrame) -> DataFrame:
        """Like ``rows``, for rejected records: ``path`` is the data file's, ``zone`` the reject file's."""
        path_mapping = copies.select(
            paths.reject_path().alias("path"),
            F.col("path").alias("data_path"),
            *SERIES_KEYS
        ).distinct()
        reject_files = self.rejects.objects.select("path", "zone").join(
            path_mapping, "path"
        )
        rows = scan_files(self.rejects, reject_files).rows(self.catalog)
        return rows.drop("path").withColumnRenamed("data_path", "path")

    def warehouse_rows(self) -> DataFrame:
        """Return the warehouse rows of tables in the catalog, with ``row_values`` and ``row_key``."""
        catalog_rows = self.warehouse.filter(
            F.col("table_name").isin(*self.catalog.tables)
        )
        return with_row_values_and_key(
            catalog_rows.withColumn("in_key", self.catalog.columns()["in_key"])
        )


def count_warehouse_rows(warehouse: DataFrame) -> DataFrame:
    """Count rows per market and table as ``warehouse_count``. Empty tables are omitted."""
    return warehouse.groupBy(*SERIES_KEYS).agg(F.count("*").alias("warehouse_count"))


def filter_data_files(objects: DataFrame) -> DataFrame:
    """Filter to objects that are copies of data files, whether or not they have a route."""
    return objects.filter(paths.is_data_file())


def select_copies_and_manifests(objects: DataFrame) -> DataFrame:
    """Select copies and manifests keyed by their data file's ``path``; ``object`` is their own path.

    ``stage`` is the zone for a copy, and ``SOURCE`` for a manifest, which represents the source system.
    """
    stage = F.when(~paths.is_manifest(), F.col("zone")).when(in_zone(RAW), SOURCE)
    staged = objects.withColumns({"object": F.col("path"), "stage": stage}).dropna(
        subset="stage"
    )
    return filter_data_files(computed_once(staged, "path", paths.data_path()))


def filter_dated_copies(copies: DataFrame) -> DataFrame:
    """Filter to copies whose folder name is a valid date, adding it as ``delivery_date``."""
    copies = computed_once(copies, "delivery_date", paths.delivery_date())
    return copies.filter(F.col("delivery_date").isNotNull())


def series_window(*extra_keys: str) -> WindowSpec:
    """Return an ordered window per series, for DataFrames with one row per delivery and ``extra_keys``.

    Partition size grows with the number of delivery dates, not with file size.
    """
    return Window.partitionBy(*extra_keys, *SERIES_KEYS).orderBy(
        "delivery_date", "path"
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each series."""
    newest_first = [F.desc("delivery_date"), F.desc("path"), F.desc("landed_at")]
    return top_n_per_group(deliveries, SERIES_KEYS, newest_first).drop("place")


def get_zone_value(zone: str, column: str) -> Column:
    """Look up ``column`` from the same file's copy in ``zone``, or null if there is no such copy."""
    return F.max(F.when(in_zone(zone), F.col(column))).over(Window.partitionBy("path"))


def filter_present_in_zones(copies: DataFrame, *zones: str) -> DataFrame:
    """Filter to copies of files that are present in all of ``zones``."""
    zone_count = F.count_if(in_zone(*zones)).over(Window.partitionBy("path"))
    copies = copies.withColumn("holding", zone_count)
    return copies.filter(F.col("holding") == len(zones)).drop("holding")
