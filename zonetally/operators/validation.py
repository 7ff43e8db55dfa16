"""Validate RAW records against the schemas declared in the catalog."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.catalog import Catalog
from zonetally.functions import csv, values
from zonetally.operators.scan import Scan
from zonetally.operators.skew import join_lookup
from zonetally.workspace import checkpoint


def validate_records(scan: Scan, catalog: Catalog) -> DataFrame:
    """Return every ``record`` with its first validation failure ``reason``, or null if it is valid.

    The reasons are ``width``, ``required``, ``type`` and, for an otherwise valid record that shares
    its key with an earlier valid one, ``duplicate``. ``column_name`` is the first invalid column.
    """
    # Reformat records with an unclosed quote, which would consume any text written after them.
    record = F.when(
        csv.has_odd_quote_count("record"), csv.format_record("cells")
    ).otherwise(F.col("record"))
    rows_df = scan.with_file_columns(columns=catalog.columns()).rows(catalog)
    validated_df = checkpoint(
        rows_df.select(
            "path",
            "record_no",
            "row_key",
            record.alias("record"),
            _first_violation().alias("fault"),
        )
    )
    duplicate_reason = F.when(F.col("repeats_key"), "duplicate")
    return flag_duplicate_keys(validated_df, F.col("fault").isNull()).select(
        "path",
        "record_no",
        "row_key",
        F.coalesce("fault.reason", duplicate_reason).alias("reason"),
        "fault.column_name",
        "record",
    )


def flag_duplicate_keys(
    checkpointed_df: DataFrame, counts: Column | None = None
) -> DataFrame:
    """Add a ``repeats_key`` flag that is true if an earlier row in the file has the same key.

    The input must be checkpointed. If ``counts`` is given, only earlier rows that satisfy this
    condition are considered.
    """
    record_no = F.col("record_no")
    duplicate_keys_df = (
        (checkpointed_df if counts is None else checkpointed_df.filter(counts))
        .groupBy("path", "row_key")
        .agg(F.when(F.count("*") > 1, F.min(record_no)).alias("first_no"))
        .dropna()
    )
    joined_df = join_lookup(
        checkpointed_df, duplicate_keys_df, ["path", "row_key"], "left"
    )
    is_duplicate = record_no > F.coalesce("first_no", record_no)
    return joined_df.withColumn("repeats_key", is_duplicate).drop("first_no")


def _first_violation() -> Column:
    def build_violation(reason: str, column_name: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), column_name.alias("column_name"))

    missing_column = _first_invalid_column(
        lambda column, value: column["required"] & value.isNull()
    )
    mistyped_column = _first_invalid_column(
        lambda column, value: value.isNotNull()
        & ~values.conforms_to_type(value, column["data_type"])
    )
    return (
        F.when(
            F.size("cells") != F.size("columns"), build_violation("width", F.lit(None))
        )
        .when(missing_column.isNotNull(), build_violation("required", missing_column))
        .when(mistyped_column.isNotNull(), build_violation("type", mistyped_column))
    )


def _first_invalid_column(is_invalid: Callable[[Column, Column], Column]) -> Column:
    row_values = F.col("row_values")
    invalid_columns = F.filter(
        "columns", lambda column: is_invalid(column, row_values[column["position"]])
    )
    return F.get(invalid_columns, 0)["column_name"]
