"""Derive row-level change history from a series of full ANALYTIC snapshots."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonetally.lake import SERIES_KEYS, Lake, series_window
from zonetally.operators.skew import top_n_per_group
from zonetally.zones import ANALYTIC


def compute_delivery_changes(lake: Lake) -> DataFrame:
    """Return the keys each delivery inserts, updates or deletes relative to the previous one."""
    row = F.col("row_values")
    previous_row = F.col("before")
    changed_columns = F.filter(
        lake.catalog.columns(),
        lambda c: ~row[c["position"]].eqNullSafe(previous_row[c["position"]]),
    )
    insert_or_update = F.when(
        previous_row.isNull(), _change_struct("path", "insert")
    ).when(
        row != previous_row,
        _change_struct(
            "path", "update", F.array_join(changed_columns["column_name"], ",")
        ),
    )
    in_next_delivery = (
        F.lead("sequence").over(_key_history_window()).eqNullSafe(F.col("sequence") + 1)
    )
    deletion = F.when(~F.col("stays"), _change_struct("next_path", "delete"))
    return (
        _key_rows_with_previous(lake)
        .withColumn("stays", in_next_delivery)
        .select("row_key", F.inline(F.array(insert_or_update, deletion)))
        .filter(F.col("path").isNotNull())
        .select("path", "row_key", "change", "changed_columns")
    )


def row_history(lake: Lake) -> DataFrame:
    """Build SCD Type 2 history: one version per key and run of consecutive identical rows."""
    is_new_version = ~F.col("row_values").eqNullSafe(F.col("before"))
    return (
        _key_rows_with_previous(lake)
        .withColumn(
            "version",
            F.count_if(is_new_version).over(_key_history_window()).cast("int"),
        )
        .groupBy("row_key", *SERIES_KEYS, "version", "row_values")
        .agg(
            F.min("delivery_date").alias("valid_from"),
            F.max_by("next_date", "sequence").alias("valid_to"),
        )
        .select(
            *SERIES_KEYS, "row_key", "version", "row_values", "valid_from", "valid_to"
        )
    )


def _key_rows_with_previous(lake: Lake) -> DataFrame:
    """Return the first row per key and delivery, with the previous delivery's row as ``before``."""
    deliveries_df = lake.deliveries(ANALYTIC).withColumns(
        {
            "sequence": F.row_number().over(series_window()),
            "next_path": F.lead("path").over(series_window()),
            "next_date": F.lead("delivery_date").over(series_window()),
        }
    )
    deduped_df = top_n_per_group(
        lake.rows(deliveries_df), ["row_key", *SERIES_KEYS, "sequence"], ["record_no"]
    )
    is_consecutive = (
        F.lag("sequence").over(_key_history_window()) == F.col("sequence") - 1
    )
    return deduped_df.withColumn(
        "before",
        F.when(is_consecutive, F.lag("row_values").over(_key_history_window())),
    )


def _key_history_window() -> WindowSpec:
    """Return the per-key window. Deduplication limits each partition to one row per delivery."""
    return Window.partitionBy("row_key", *SERIES_KEYS).orderBy("sequence")


def _change_struct(
    path_col: str, change_type: str, changed_columns: Column | None = None
) -> Column:
    return F.struct(
        F.col(path_col).alias("path"),
        F.lit(change_type).alias("change"),
        F.lit(changed_columns).cast("string").alias("changed_columns"),
    )
