"""Append-only tables. Names containing ``/`` are Parquet paths; all others are catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonetally.functions.columns import create_empty_df
from zonetally.storage import HadoopPath


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""

    def __init__(self, table: str):
        super().__init__(f"Table does not exist: {table}")


def exists(spark: SparkSession, table: str) -> bool:
    if _is_path(table):
        return HadoopPath(spark, table).exists()
    return spark.catalog.tableExists(table)


def require_table(spark: SparkSession, table: str) -> None:
    if not exists(spark, table):
        raise MissingTableError(table)


def read(spark: SparkSession, table: str) -> DataFrame:
    require_table(spark, table)
    return spark.read.parquet(table) if _is_path(table) else spark.table(table)


def create(spark: SparkSession, table: str, schema: str) -> None:
    """Create an empty table, failing if it already exists."""
    create_table(create_empty_df(spark, StructType.fromDDL(schema)), table)


def create_table(df: DataFrame, table: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new table and read it back. Fail if the table already exists."""
    spark = df.sparkSession
    writer = df.write.partitionBy(list(partition_by))
    if _is_path(table):
        writer.parquet(table)
        return spark.read.schema(df.schema).parquet(table).select(*df.columns)
    writer.saveAsTable(table)
    return spark.table(table).select(*df.columns)


def append(
    df: DataFrame, table: str, schema: str | None = None, create_missing: bool = True
) -> None:
    """Append rows, matching columns by name. Not idempotent: a repeated append adds duplicates.

    If ``schema`` is given, ``df`` is first projected to its columns and cast to its types. A
    missing table is created with the schema of ``df``, unless ``create_missing`` is false.
    """
    spark = df.sparkSession
    if schema is not None:
        df = conform_to_schema(df, StructType.fromDDL(schema))
    if create_missing and not exists(spark, table):
        create_table(df, table)
        return
    target_schema = read(spark, table).schema
    if extra_columns := set(df.columns) - set(target_schema.names):
        raise ValueError(f"Table {table} lacks the columns {sorted(extra_columns)}")
    writer = conform_to_schema(df, target_schema).write.mode("append")
    if _is_path(table):
        writer.parquet(table)
    else:
        writer.insertInto(table)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Fail if a column is missing."""
    return df.select(*schema.names).to(schema)


def _is_path(table: str) -> bool:
    return "/" in table
