"""Diagnose the likely root cause of each mismatch between the source, the zones and the warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.functions.columns import coalesce_zero
from zonetally.functions.values import row_hash
from zonetally.lake import SERIES_KEYS, Lake, count_warehouse_rows
from zonetally.operators import manifests
from zonetally.operators.scan import Scan, scan_files
from zonetally.operators.skew import repartition_salted
from zonetally.operators.warehouse import identify_loaded_deliveries
from zonetally.workspace import checkpoint
from zonetally.zones import (
    ANALYTIC,
    DATA_ZONES,
    HOPS,
    RAW,
    Hop,
    in_zone,
    pivot_by_zone,
    zone_column_name,
)

SOURCE_HOP = "SOURCE>RAW"
WAREHOUSE_HOP = "ANALYTIC>WAREHOUSE"
# Half the records of a double-loaded copy are duplicates; the lower threshold allows for lost records.
DUPLICATED_SHARE = 1 / 3
# Changed rows indicate shifted columns if the ratio of distinct moved values to those rows exceeds this.
SHIFTED_SHARE = 1 / 4
# A table whose overlap with every delivery is below this holds rows from another source.
MIN_OVERLAP = 1 / 10


def diagnose_discrepancies(lake: Lake) -> DataFrame:
    """Return one row per file and ``hop`` where the ``found`` records differ from the ``expected`` ones.

    From RAW onward, a mismatch is also reported when the counts match but the row contents differ.
    ``cause`` is the first matching explanation, and ``evidence`` gives the supporting details.
    """
    scan = scan_files(lake.zones, lake.copies())
    manifest_counts = manifests.source_counts(
        manifests.scan_manifests(lake.zones)
    ).select(F.col("data_path").alias("path"), "status", "source_count")
    latest_deliveries = lake.latest(ANALYTIC).select(
        *SERIES_KEYS, F.col("path").alias("latest_path")
    )
    loaded_deliveries = identify_loaded_deliveries(lake).withColumnRenamed(
        "path", "loaded_path"
    )
    table_stats = checkpoint(
        count_warehouse_rows(lake.warehouse)
        .join(latest_deliveries, list(SERIES_KEYS), "full")
        .join(loaded_deliveries, list(SERIES_KEYS), "left")
    )
    reconciled_count = F.when(
        F.col("raw_records") == F.col("source_count"), F.col("raw_records")
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    file_stats = checkpoint(
        scan.counts()
        .groupBy("path", *SERIES_KEYS)
        .agg(*pivot_by_zone("records"))
        .join(manifest_counts, "path", "left")
        .withColumn("usual_least", F.min(reconciled_count).over(series_window))
        .withColumn("usual_most", F.max(reconciled_count).over(series_window))
        .join(_compute_row_evidence(lake, scan), "path", "left")
    )
    changed_paths = file_stats.filter(
        F.greatest(*map(_is_mostly_unmatched, HOPS))
    ).select("path")
    findings = F.array(
        _diagnose_source_hop(),
        *map(_diagnose_zone_hop, HOPS),
        _diagnose_warehouse_hop(),
    )
    return (
        file_stats.join(
            _find_shifted_values(lake, scan.among(changed_paths)), "path", "left"
        )
        .join(table_stats, list(SERIES_KEYS), "left")
        .select("path", F.inline(findings))
        .filter(F.col("cause").isNotNull())
    )


def _compute_row_evidence(lake: Lake, scan: Scan) -> DataFrame:
    """Compare the rows of each file's zone copies and rejects on every hop.

    Rows are shuffled once, as hashes. Only keys of files salted across lanes need a second shuffle.
    """
    occurrence_cols = [
        "path",
        "row_key",
        row_hash().alias("row_hash"),
        "zone",
        "record_no",
    ]
    is_short = F.size("cells") < F.size("row_values")
    rejects = lake.reject_rows(scan.counts()).withColumn(
        "zone", F.concat("zone", F.lit("_out"))
    )
    rejects = checkpoint(rejects.select(*occurrence_cols))
    occurrences = (
        scan.rows(lake.catalog)
        .select(*occurrence_cols, is_short.alias("short"))
        .unionByName(rejects, allowMissingColumns=True)
    )
    sizes = (
        scan.counts().select("path", "records").union(rejects.select("path", F.lit(1)))
    )
    zone_labels = [*DATA_ZONES, *[f"{hop.reject_zone}_out" for hop in HOPS]]
    row_counts = (
        repartition_salted(occurrences, sizes, ["path"], "row_hash")
        .groupBy("path", "lane", "row_key", "row_hash")
        .agg(
            *[F.count_if(in_zone(label)).alias(label) for label in zone_labels],
            *[
                F.min(F.when(in_zone(zone), F.col("record_no"))).alias(f"first_{zone}")
                for zone in DATA_ZONES
            ],
            F.max(F.when(in_zone(RAW) & F.col("short"), F.col("record_no"))).alias(
                "last_short"
            ),
        )
    )
    last_short = F.max("last_short").alias("last_short")
    key_count = F.sum("keys")
    evidence_by_key = row_counts.groupBy("path", "lane", "row_key").agg(
        F.max(F.least(RAW, F.lit(1))).alias("keys"),
        last_short,
        *[_hop_evidence(hop).alias(hop.downstream) for hop in HOPS],
    )
    merge_exprs = [
        last_short,
        *[_merge_hop_evidence(hop).alias(hop.downstream) for hop in HOPS],
    ]
    cross_lane_key = F.when(F.col("lane").isNotNull(), F.col("row_key")).alias(
        "divided_key"
    )
    distinct_keys = F.when(F.isnull("divided_key"), key_count).otherwise(F.max("keys"))
    return (
        evidence_by_key.select("*", cross_lane_key)
        .groupBy("path", "divided_key")
        .agg(distinct_keys.alias("keys"), *merge_exprs)
        .groupBy("path")
        .agg(key_count.alias("distinct_raw_keys"), *merge_exprs)
    )


def _hop_evidence(hop: Hop) -> Column:
    """Count lost records as ``rejected`` or ``vanished``, and added ones as ``repeated`` or ``foreign``.

    ``last_kept`` is the highest upstream record number at which a row found downstream first occurs.
    """
    upstream = F.col(hop.upstream)
    downstream = F.col(hop.downstream)
    rejects = F.col(f"{hop.reject_zone}_out")
    lost = F.greatest(upstream - downstream, F.lit(0))
    added = F.greatest(downstream - upstream, F.lit(0))
    return F.struct(
        F.sum(F.least(lost, rejects)).alias("rejected"),
        F.sum(lost - F.least(lost, rejects)).alias("vanished"),
        F.sum(F.when(upstream > 0, added).otherwise(0)).alias("repeated"),
        F.sum(F.when(upstream == 0, added).otherwise(0)).alias("foreign"),
        coalesce_zero(
            F.max(F.when(downstream > 0, F.col(f"first_{hop.upstream}")))
        ).alias("last_kept"),
    )


def _merge_hop_evidence(hop: Hop) -> Column:
    """Return an aggregate expression that merges partial ``_hop_evidence`` results."""
    evidence = F.col(hop.downstream)
    count_fields = ("rejected", "vanished", "repeated", "foreign")
    sums = [F.sum(evidence[name]).alias(name) for name in count_fields]
    return F.struct(*sums, F.max(evidence["last_kept"]).alias("last_kept"))


def _is_mostly_unmatched(hop: Hop) -> Column:
    """Check whether most rows of the downstream copy have no upstream match."""
    return F.col(f"{hop.downstream}.foreign") * 2 > F.col(
        zone_column_name(hop.downstream, "records")
    )


def _find_shifted_values(lake: Lake, scan: Scan) -> DataFrame:
    """Count, per file and hop, the distinct values that reappear downstream only in different columns."""
    position_sets = [
        F.collect_set(F.when(in_zone(z), F.col("position"))).alias(z)
        for z in DATA_ZONES
    ]
    moved_counts = [
        F.count_if(
            (F.least(F.size(hop.upstream), F.size(hop.downstream)) > 0)
            & ~F.arrays_overlap(hop.upstream, hop.downstream)
        ).alias(zone_column_name(hop.downstream, "moved"))
        for hop in HOPS
    ]
    values = scan.values(lake.catalog).dropna(subset="value")
    return (
        values.groupBy("path", "value")
        .agg(*position_sets)
        .groupBy("path")
        .agg(*moved_counts)
    )


def _finding_struct(
    hop: str, expected: Column, found: Column, cause: Column, evidence: Column
) -> Column:
    return F.struct(
        F.lit(hop).alias("hop"),
        expected.alias("expected"),
        found.alias("found"),
        cause.alias("cause"),
        evidence.alias("evidence"),
    )


def _diagnose_source_hop() -> Column:
    """Diagnose mismatches between the manifest and RAW.

    An undersized file with a complete last record is compared with its series' reconciled counts.
    """
    source_count = F.col("source_count")
    raw_count = F.col("raw_records")

    def range_deviation(count: Column) -> Column:
        return F.greatest(
            F.col("usual_least") - count, count - F.col("usual_most"), F.lit(0)
        )

    cause = (
        F.when(raw_count.isNull() | (raw_count == source_count), None)
        .when(F.col("status").isNull(), "missing_manifest")
        .when(source_count.isNull(), "unusable_manifest")
        .when(
            (raw_count >= 2 * source_count)
            & (F.col("distinct_raw_keys") <= source_count),
            "double_load",
        )
        .when(
            (raw_count > source_count) & (F.col("distinct_raw_keys") <= source_count),
            "repeated_records",
        )
        .when(
            (raw_count < source_count)
            & ((raw_count == 0) | (F.col("last_short") == raw_count)),
            "cut_transfer",
        )
        .when(
            (raw_count > source_count)
            | (range_deviation(source_count) > 2 * range_deviation(raw_count)),
            "wrong_manifest",
        )
        .when(
            range_deviation(raw_count) > 2 * range_deviation(source_count),
            "cut_transfer",
        )
        .otherwise("cut_transfer_or_wrong_manifest")
    )
    evidence = F.format_string(
        "manifest %s, %d distinct keys, last record %s",
        F.coalesce("status", F.lit("absent")),
        coalesce_zero("distinct_raw_keys"),
        F.when(raw_count == 0, "absent")
        .when(F.col("last_short") == raw_count, "short")
        .otherwise("whole"),
    )
    return _finding_struct(SOURCE_HOP, source_count, raw_count, cause, evidence)


def _diagnose_zone_hop(hop: Hop) -> Column:
    upstream, downstream = [
        F.col(zone_column_name(zone, "records"))
        for zone in (hop.upstream, hop.downstream)
    ]
    rejected, dropped, duplicated, unmatched, last_kept = [
        coalesce_zero(f"{hop.downstream}.{name}")
        for name in ("rejected", "vanished", "repeated", "foreign", "last_kept")
    ]
    moved_values = F.col(zone_column_name(hop.downstream, "moved"))
    cause = (
        F.when(upstream.isNull(), F.when(downstream.isNotNull(), "bypassed_zone"))
        .when(downstream.isNull(), "missing_copy")
        .when(
            _is_mostly_unmatched(hop) & (moved_values > unmatched * SHIFTED_SHARE),
            "shifted_columns",
        )
        .when(duplicated > downstream * DUPLICATED_SHARE, "double_load")
        .when((dropped - unmatched).between(2, upstream - last_kept), "cut_transfer")
        .when(dropped > unmatched, "silent_loss")
        .when(unmatched > dropped, "added_records")
        .when(duplicated > 0, "repeated_records")
        .when(unmatched > rejected, "altered_values")
        .when(rejected > 0, "rejects")
    )
    evidence = F.format_string(
        "%d rejected, %d vanished, %d repeated, %d unknown upstream",
        rejected,
        dropped,
        duplicated,
        unmatched,
    )
    both_exist = upstream.isNotNull() & downstream.isNotNull()
    return _finding_struct(
        hop.name,
        upstream,
        downstream,
        cause,
        F.when(both_exist, evidence).otherwise("no copy"),
    )


def _diagnose_warehouse_hop() -> Column:
    """Diagnose mismatches between ANALYTIC and the warehouse.

    A table holds a single delivery, so older deliveries that differ from it are just ``superseded``.
    """
    analytic_count = F.col("analytic_records")
    table_count = coalesce_zero("warehouse_count")
    is_latest = F.col("path").eqNullSafe(F.col("latest_path"))
    rows_match = F.col("overlap") == 1
    cause = (
        F.when(analytic_count.isNull(), None)
        .when(~is_latest, F.when(table_count != analytic_count, "superseded"))
        .when(F.col("deliveries_behind") > 0, "stale_load")
        .when((table_count == analytic_count) & ((table_count == 0) | rows_match), None)
        .when(table_count == 0, "empty_load")
        .when(
            (table_count == analytic_count) & (F.col("overlap") < MIN_OVERLAP),
            "foreign_rows",
        )
        .when(table_count == analytic_count, "altered_values")
        .when(
            rows_match
            & (table_count - analytic_count > table_count * DUPLICATED_SHARE),
            "double_load",
        )
        .when(rows_match & (table_count > analytic_count), "repeated_records")
        .when(table_count < analytic_count, "incomplete_load")
        .otherwise("leftover_rows")
    )
    evidence = F.format_string("table overlaps %s by %.2f", "loaded_path", "overlap")
    evidence = F.when(F.col("overlap").isNull(), "no delivery loaded").otherwise(
        evidence
    )
    return _finding_struct(WAREHOUSE_HOP, analytic_count, table_count, cause, evidence)
