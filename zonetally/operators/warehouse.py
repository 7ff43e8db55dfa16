"""Reconcile warehouse tables with their ANALYTIC source files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonetally.functions import paths, values
from zonetally.functions.columns import coalesce_zero
from zonetally.functions.verdicts import count_verdict, lines_below_header
from zonetally.lake import SERIES_KEYS, Lake, count_warehouse_rows
from zonetally.operators.scan import scan_files
from zonetally.operators.skew import top_n_per_group, repartition_salted, join_lookup
from zonetally.workspace import checkpoint
from zonetally.zones import ANALYTIC


def count_table_rows(lake: Lake) -> DataFrame:
    """Return the schema and row count of every table in each market, including empty tables."""
    counts_df = count_warehouse_rows(lake.warehouse)
    markets_df = lake.zones.objects.select(paths.market().alias("market"))
    columns = lake.catalog.columns()
    column_specs = F.transform(
        columns, lambda c: F.concat_ws(":", c["column_name"], c["data_type"])
    )
    return (
        markets_df.union(counts_df.select("market"))
        .distinct()
        .withColumn("table_name", F.explode(lake.catalog.table_names()))
        .join(counts_df, list(SERIES_KEYS), "left")
        .select(
            *SERIES_KEYS,
            F.array_join(column_specs, ",").alias("table_schema"),
            F.size(columns).alias("column_count"),
            coalesce_zero("warehouse_count").alias("row_count"),
        )
    )


def reconcile_named_files(lake: Lake) -> DataFrame:
    """Compare table row counts with the line counts of ANALYTIC files named after their dataset."""
    file_counts_df = lake.counts(
        lake.copies(ANALYTIC).filter(paths.filename_contains_dataset())
    )
    return (
        file_counts_df.join(
            count_warehouse_rows(lake.warehouse), list(SERIES_KEYS), "left"
        )
        .select(
            "path",
            "table_name",
            lines_below_header(F.col("lines")).alias("line_count"),
            coalesce_zero("warehouse_count").alias("warehouse_count"),
        )
        .withColumns(count_verdict(F.col("line_count"), F.col("warehouse_count")))
    )


def diff_warehouse_rows(lake: Lake) -> DataFrame:
    """Return the keys whose rows differ between each table and its latest ANALYTIC delivery."""
    latest_scan = scan_files(lake.zones, lake.latest(ANALYTIC))
    row_cols = [*SERIES_KEYS, "row_key", "row_values"]
    file_rows_df = latest_scan.rows(lake.catalog).select(
        *row_cols, F.lit(True).alias("in_file")
    )
    table_rows_df = lake.warehouse_rows().select(
        *row_cols, F.lit(False).alias("in_file")
    )
    file_rows = F.col("file_rows")
    table_rows = F.col("table_rows")
    mismatches_df = (
        file_rows_df.union(table_rows_df)
        .groupBy(*row_cols)
        .agg(
            F.count_if("in_file").alias("file_rows"),
            F.count_if(~F.col("in_file")).alias("table_rows"),
        )
        .groupBy(*SERIES_KEYS, "row_key")
        .agg(
            F.sum(file_rows).alias("file_rows"),
            F.sum(table_rows).alias("table_rows"),
            F.bool_or(file_rows != table_rows).alias("departs"),
            F.bool_and((file_rows > 0) & (table_rows > 0)).alias("same_rows"),
        )
        .filter("departs")
    )
    issue = (
        F.when(table_rows == 0, "missing")
        .when(file_rows == 0, "extra")
        .when(F.col("same_rows"), "repeated")
        .otherwise("different")
    )
    return join_lookup(
        mismatches_df, latest_scan.counts().select(*SERIES_KEYS), SERIES_KEYS, "semi"
    ).select(*SERIES_KEYS, "row_key", file_rows, table_rows, issue.alias("issue"))


def identify_loaded_deliveries(lake: Lake) -> DataFrame:
    """Match each table to a delivery by Jaccard similarity and count the newer deliveries."""
    delivery_scan = scan_files(lake.zones, lake.deliveries(ANALYTIC))
    row_cols = [*SERIES_KEYS, values.row_hash().alias("row_hash")]
    # Rows with a null path come from the warehouse table rather than a delivery.
    is_table_row = F.col("path").isNull()
    rows_df = delivery_scan.rows(lake.catalog).select(*row_cols, "path")
    rows_df = rows_df.unionByName(
        lake.warehouse_rows().select(*row_cols), allowMissingColumns=True
    )
    sizes_df = (
        delivery_scan.counts()
        .select(*SERIES_KEYS, "records")
        .union(count_warehouse_rows(lake.warehouse))
    )
    row_hash_window = Window.partitionBy(
        "row_hash.high", "row_hash.low", *SERIES_KEYS, "lane"
    )
    overlap_counts_df = checkpoint(
        repartition_salted(rows_df, sizes_df, SERIES_KEYS, "row_hash")
        .distinct()
        .withColumn("loaded", F.bool_or(is_table_row).over(row_hash_window))
        .groupBy(*SERIES_KEYS, "path")
        .agg(F.count("*").alias("file_rows"), F.count_if("loaded").alias("shared_rows"))
    )
    table_counts_df = overlap_counts_df.filter(is_table_row).select(
        *SERIES_KEYS, F.col("file_rows").alias("warehouse_count")
    )
    recency_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.desc("delivery_date"), F.desc("path")
    )
    shared_rows = F.col("shared_rows")
    candidates_df = (
        delivery_scan.counts()
        .join(overlap_counts_df.drop(*SERIES_KEYS), "path", "left")
        .fillna(0, ["file_rows", "shared_rows"])
        .join(table_counts_df, list(SERIES_KEYS))
        .select(
            *SERIES_KEYS,
            "path",
            shared_rows,
            (
                shared_rows
                / (F.col("file_rows") + F.col("warehouse_count") - shared_rows)
            ).alias("overlap"),
            (F.row_number().over(recency_window) - 1)
            .cast("bigint")
            .alias("deliveries_behind"),
        )
    )
    return top_n_per_group(
        candidates_df, SERIES_KEYS, [F.desc("overlap"), "deliveries_behind"]
    ).drop("place")
