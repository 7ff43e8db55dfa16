"""Reconcile error files with the data zones to find unexplained losses and leaked rejects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions import failures
from zonetally.functions.columns import typed_literal, coalesce_zero
from zonetally.lake import SERIES_KEYS, Lake
from zonetally.operators.skew import join_lookup
from zonetally.workspace import checkpoint
from zonetally.zones import ANALYTIC, HOPS, explode_hops, in_zone


def count_rejects_per_hop(lake: Lake, copies_df: DataFrame) -> DataFrame:
    """Count the records ``rejected`` with a known failure marker per ``path`` and ``hop``."""
    hop_by_reject_zone = typed_literal(
        {hop.reject_zone: hop.name for hop in HOPS}, "map<string, string>"
    )
    return (
        lake.reject_rows(copies_df)
        .filter(failures.record_has_marker())
        .groupBy("path", hop_by_reject_zone[F.col("zone")].alias("hop"))
        .agg(F.count("*").alias("rejected"))
    )


def losses_explained_by_rejects(lake: Lake) -> DataFrame:
    """Compare the number of records lost on each hop with the number of logged rejects."""
    copies_df = lake.copies()
    lost_count = F.col("upstream") - F.col("downstream")
    rejected_count = coalesce_zero("rejected")
    verdict = (
        F.when(lost_count > rejected_count, "silent_loss")
        .when(lost_count < rejected_count, "surplus")
        .when(lost_count == 0, "clean")
        .otherwise("explained")
    )
    return (
        lake.zone_counts(copies_df)
        .select("path", explode_hops("records"))
        .filter(lost_count.isNotNull())
        .join(count_rejects_per_hop(lake, copies_df), ["path", "hop"], "left")
        .select(
            "path",
            "hop",
            lost_count.alias("lost"),
            rejected_count.alias("rejected"),
            (lost_count - rejected_count).alias("unexplained"),
            verdict.alias("verdict"),
        )
    )


def find_leaked_rejects(lake: Lake) -> DataFrame:
    """Find rejected records that still appear in the file's ANALYTIC copy or in the warehouse."""
    copies_df = lake.copies()
    non_duplicate_markers = [
        marker
        for marker in failures.FAILURE_MARKERS
        if marker != failures.DUPLICATE_MARKER
    ]
    rejected_df = checkpoint(
        lake.reject_rows(copies_df)
        .filter(failures.record_has_marker(markers=non_duplicate_markers))
        .select("path", *SERIES_KEYS, "zone", "record_no", "row_key", "row_values")
    )
    affected_copies_df = copies_df.filter(in_zone(ANALYTIC)).join(
        rejected_df.select("path").distinct(), "path"
    )
    copy_join_keys = ["row_key", "path", "row_values"]
    table_join_keys = ["row_key", *SERIES_KEYS, "row_values"]
    analytic_counts_df = (
        lake.rows(affected_copies_df)
        .groupBy(*copy_join_keys)
        .agg(F.count("*").alias("analytic_rows"))
    )
    table_counts_df = (
        lake.warehouse_rows()
        .groupBy(*table_join_keys)
        .agg(F.count("*").alias("table_rows"))
    )
    leaked_df = (
        rejected_df.select(*copy_join_keys, *SERIES_KEYS)
        .distinct()
        .join(analytic_counts_df.hint("merge"), copy_join_keys, "left")
        .join(table_counts_df.hint("merge"), table_join_keys, "left")
        .select(*copy_join_keys, "analytic_rows", "table_rows")
        .dropna(how="all", subset=["analytic_rows", "table_rows"])
        .fillna(0)
    )
    return join_lookup(rejected_df, leaked_df, copy_join_keys).select(
        "path",
        F.col("zone").alias("reject_zone"),
        "record_no",
        "row_key",
        "analytic_rows",
        "table_rows",
    )
