"""Read warehouse tables from a Spark catalog with one namespace per market."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StructType

from zonetally.catalog import TableColumn
from zonetally.functions import values
from zonetally.functions.columns import create_empty_df
from zonetally.sources.snapshot import SCHEMAS

_CATALOG_TYPES = (
    (IntegralType, values.INTEGER),
    (NumericType, values.NUMERIC),
    (DateType, values.DATE),
)


def read_table_schemas(
    spark: SparkSession, namespaces: Mapping[str, str], table_names: Iterable[str]
) -> dict[str, tuple[TableColumn, ...]]:
    """Return the schema of each table, read from the first market in which it exists."""
    schemas = {}
    for table_name in table_names:
        for _, _, table_df in _iter_existing_tables(spark, namespaces, [table_name]):
            schemas[table_name] = tuple(
                TableColumn(
                    ordinal,
                    field.name,
                    _to_catalog_type(field.dataType),
                    not field.nullable,
                )
                for ordinal, field in enumerate(table_df.schema, start=1)
            )
            break
    return schemas


def read_warehouse(
    spark: SparkSession, namespaces: Mapping[str, str], table_names: Iterable[str]
) -> DataFrame:
    """Union the given tables across all markets as ``market``, ``table_name`` and ``cells``.

    A job that only counts rows reads no columns, since Catalyst prunes the unused ``cells``.
    """
    dfs = [create_empty_df(spark, StructType.fromDDL(SCHEMAS["warehouse_rows"]))]
    for market, table_name, table_df in _iter_existing_tables(
        spark, namespaces, table_names
    ):
        positional_df = table_df.toDF(
            *[f"c{index}" for index in range(len(table_df.columns))]
        )
        cells = F.array(
            *[F.col(column).cast("string") for column in positional_df.columns]
        )
        dfs.append(positional_df.select(F.lit(market), F.lit(table_name), cells))
    return _union_balanced(dfs)


def _iter_existing_tables(
    spark: SparkSession, namespaces: Mapping[str, str], table_names: Iterable[str]
) -> Iterator[tuple[str, str, DataFrame]]:
    for table_name in table_names:
        for market, namespace in namespaces.items():
            if spark.catalog.tableExists(f"{namespace}.{table_name}"):
                yield market, table_name, spark.table(f"{namespace}.{table_name}")


def _to_catalog_type(data_type: DataType) -> str:
    matches = (
        catalog_type
        for spark_type, catalog_type in _CATALOG_TYPES
        if isinstance(data_type, spark_type)
    )
    return next(matches, values.STRING)


def _union_balanced(dfs: list[DataFrame]) -> DataFrame:
    """Union as a balanced tree; chaining thousands of unions reanalyses the full plan each time."""
    mid = len(dfs) // 2
    return (
        _union_balanced(dfs[:mid]).union(_union_balanced(dfs[mid:])) if mid else dfs[0]
    )
