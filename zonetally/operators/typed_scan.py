"""Read headerless files using the column names and types from the catalog."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions import paths, values
from zonetally.lake import Lake
from zonetally.operators.scan import scan_files
from zonetally.zones import RAW


def scan_typed_records(
    lake: Lake,
    tables: Sequence[str],
    excluded_cols: Collection[str] = (),
    zone: str = RAW,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the copies of ``tables`` into one typed DataFrame; values that fail to cast are null.

    The files are assumed not to contain ``excluded_cols``. Table schemas are merged by name: a
    column takes its type from the first table that has it, and is null for tables that lack it.
    ``column_types`` sets the columns and catalog types explicitly instead. Each is cast from text.
    """
    catalog = lake.catalog.without_columns(excluded_cols)
    if column_types is None:
        column_types = {}
        for table in tables:
            for column in catalog.tables.get(table, ()):
                column_types.setdefault(column.column_name, column.data_type)
    scan = scan_files(
        lake.zones, lake.copies(zone).filter(F.col("table_name").isin(list(tables)))
    )
    records_df = scan.with_file_columns(
        delivery_date=paths.delivery_date(),
        positions=F.array(*map(catalog.position_of, column_types)),
    ).records()
    text_cols = {
        f"value_{i}": values.parse_cell(f"get(cells, positions[{i}])")
        for i in range(len(column_types))
    }
    typed_cols = [
        values.try_cast_to_type(text_col, column_types[name]).alias(name)
        for text_col, name in zip(text_cols, column_types)
    ]
    return records_df.withColumns(text_cols).select(
        "path", "record_no", "table_name", "delivery_date", *typed_cols
    )
