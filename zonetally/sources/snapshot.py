"""Read a lake snapshot: a folder of Parquet tables for listing, lines, catalog and warehouse."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.catalog import Catalog
from zonetally.functions.columns import create_empty_df
from zonetally.lake import Lake
from zonetally.sources.line_tables import LineTable
from zonetally.storage import HadoopPath
from zonetally.zones import DATA_ZONES, REJECT_ZONES, in_zone

# Input split size per task, kept small because stored lines expand roughly 20x in memory.
SPLIT_BYTES = 16 << 20

OBJECTS_SCHEMA = "path string, zone string, landed_at timestamp_ntz"
LINES_SCHEMA = "path string, zone string, line_no bigint, line string"
AUDIT_SCHEMA = "id bigint, timestamp timestamp_ntz, api_name string, payload string"

CATALOG_SCHEMAS = {
    "datasets": "dataset string, cadence string, prefix string, dated_names boolean",
    "prefix_routes": "dataset string, table_key string, table_name string",
    "name_keys": "filename string, table_key string",
    "key_tables": "table_key string, table_name string",
    "warehouse_columns": (
        "table_name string, ordinal int, column_name string, data_type string,"
        " required boolean, in_key boolean"
    ),
}
SCHEMAS = {
    "zone_objects": OBJECTS_SCHEMA,
    "zone_lines": LINES_SCHEMA,
    "reject_lines": LINES_SCHEMA,
    "warehouse_rows": "market string, table_name string, cells array<string>",
    "audit_logs": AUDIT_SCHEMA,
    "audit_copies": AUDIT_SCHEMA,
    **CATALOG_SCHEMAS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a line table in splits small enough for a task to sort into blocks without spilling.

    Split size depends on the config of the session that reads the table. A large table is therefore
    read in a separate session and returned through a union, leaving the caller's config unchanged.
    """
    lines_df = read_table(spark, data_dir, name)
    num_splits = HadoopPath(spark, table_path(data_dir, name)).size() // SPLIT_BYTES
    if num_splits <= spark.sparkContext.defaultParallelism:
        return lines_df
    reader_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    reader_session.conf.set("spark.sql.files.minPartitionNum", num_splits)
    return create_empty_df(spark, lines_df.schema).union(
        read_table(reader_session, data_dir, name)
    )


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_objects").filter(in_zone(*DATA_ZONES))


def read_zones(spark: SparkSession, data_dir: str) -> LineTable:
    return LineTable(
        read_objects(spark, data_dir), read_lines(spark, data_dir, "zone_lines")
    )


def read_rejects(spark: SparkSession, data_dir: str) -> LineTable:
    lines_df = read_lines(spark, data_dir, "reject_lines")
    return LineTable.unlisted(lines_df.filter(in_zone(*REJECT_ZONES)))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Build the catalog from the distinct rows of the five configuration tables in one scan."""
    table_fields = {
        name: dict(field.split() for field in schema.split(","))
        for name, schema in CATALOG_SCHEMAS.items()
    }
    merged_schema = ", ".join(map(" ".join, ChainMap(*table_fields.values()).items()))
    source_table = F.regexp_extract(
        "_metadata.file_path", rf".*/({'|'.join(table_fields)})\.parquet", 1
    )
    catalog_df = spark.read.schema(merged_schema).parquet(
        *[table_path(data_dir, name) for name in table_fields]
    )
    entries = {name: [] for name in table_fields}
    for row in catalog_df.withColumn("origin", source_table).distinct().collect():
        entries[row.origin].append(
            {field: row[field] for field in table_fields[row.origin]}
        )
    return Catalog.from_entries(**entries)


def read_lake(spark: SparkSession, data_dir: str) -> Lake:
    return Lake(
        read_catalog(spark, data_dir),
        read_zones(spark, data_dir),
        read_rejects(spark, data_dir),
        read_table(spark, data_dir, "warehouse_rows"),
    )
