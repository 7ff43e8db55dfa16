"""Reconcile individual rows and keys across zones."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.functions import values
from zonetally.lake import SERIES_KEYS, Lake, filter_present_in_zones
from zonetally.operators.scan import Scan, scan_files
from zonetally.operators.skew import (
    top_n_per_group,
    join_lookup,
    prefilter_by_keys,
    with_running_totals,
)
from zonetally.workspace import checkpoint, checkpoint_with_metrics
from zonetally.zones import ANALYTIC, CERT, DATA_ZONES, HOPS, RAW, in_zone

_WAREHOUSE = "WAREHOUSE"


def find_lost_and_added_rows(lake: Lake) -> DataFrame:
    """Return the records lost or added on each hop, comparing the two copies as multisets.

    If a row occurs a times on one side and b < a times on the other, its last a - b records are
    unmatched. One aggregation yields these counts plus the first and last record number, which
    nearly always identifies every unmatched record. Only files where it does not are read again.
    """
    zone_mask = F.bit_or(_zone_bit("zone")).over(Window.partitionBy("path"))
    copies = lake.copies().select(
        "path", "zone", "table_name", zone_mask.alias("zones")
    )
    copies = scan_files(lake.zones, copies.filter(_has_copy(CERT)))
    row_count = F.col("held")
    matched_count = F.col("matched")
    needs_rescan = (row_count - matched_count > 1) & (row_count > 2)
    surplus_df, metrics = checkpoint_with_metrics(
        copies.rows(lake.catalog)
        .groupBy("path", "zones", "row_key", values.row_hash().alias("row_hash"))
        .agg(*[_occurrences(zone).alias(zone) for zone in DATA_ZONES])
        .select("path", "row_key", "row_hash", F.inline(F.array(*_hop_side_counts())))
        .filter(row_count > matched_count),
        beyond_ends=F.count_if(needs_rescan),
    )
    record_numbers = F.slice(
        F.array("last", "first"), 1, (row_count - matched_count).cast("int")
    )
    unmatched_df = surplus_df.filter(~needs_rescan).withColumn(
        "record_no", F.explode(record_numbers)
    )
    output_cols = ["path", "hop", "change", "record_no", "row_key"]
    if not metrics["beyond_ends"]:
        return unmatched_df.select(output_cols)
    rescanned_df = _find_surplus_records(lake, copies, surplus_df.filter(needs_rescan))
    return unmatched_df.select(output_cols).union(rescanned_df.select(output_cols))


def find_changed_values(lake: Lake) -> DataFrame:
    """Return the values that differ between the first RAW and first ANALYTIC row of each key."""
    changed_rows_df = (
        lake.rows(filter_present_in_zones(lake.copies(RAW, ANALYTIC), RAW, ANALYTIC))
        .groupBy("row_key", "path", "table_name")
        .agg(
            _first_value_in_zone(RAW, "row_values").alias("raw"),
            _first_value_in_zone(ANALYTIC, "row_values").alias("analytic"),
        )
        .filter(F.col("raw") != F.col("analytic"))
    )
    raw_value = F.col("raw")[F.col("position")]
    analytic_value = F.col("analytic")[F.col("position")]
    both_numeric = values.is_number(raw_value) & values.is_number(analytic_value)
    change_kind = (
        F.when(raw_value.isNull(), "filled")
        .when(analytic_value.isNull(), "nulled")
        .when(~both_numeric, "changed")
        .when(values.number(raw_value) == values.number(analytic_value), "reformatted")
        .otherwise("changed")
    )
    return (
        changed_rows_df.select("*", F.inline(lake.catalog.columns()))
        .filter(~raw_value.eqNullSafe(analytic_value))
        .select(
            "path",
            "row_key",
            "ordinal",
            "column_name",
            raw_value.alias("raw_value"),
            analytic_value.alias("analytic_value"),
            change_kind.alias("kind"),
        )
    )


def compute_key_funnel(lake: Lake) -> DataFrame:
    """Count the keys of each table's latest RAW delivery at each stage up to the warehouse."""
    latest_df = checkpoint(lake.latest(RAW).select(*SERIES_KEYS, "path"))
    zone_rows_df = lake.rows(lake.zones.objects.join(latest_df, "path"))
    warehouse_df = lake.warehouse_rows().withColumn("zone", F.lit(_WAREHOUSE))
    presence_cols = [*SERIES_KEYS, "row_key", "zone"]
    keys_df = (
        zone_rows_df.select(*presence_cols)
        .union(warehouse_df.select(*presence_cols))
        .groupBy(*SERIES_KEYS, "row_key")
        .agg(
            *[
                F.bool_or(in_zone(zone)).alias(zone)
                for zone in (*DATA_ZONES, _WAREHOUSE)
            ]
        )
        .filter(F.col(RAW))
    )
    in_cert_and_analytic = F.col(CERT) & F.col(ANALYTIC)
    funnel_df = keys_df.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("raw_keys"),
        F.count_if(CERT).alias("cert_keys"),
        F.count_if(in_cert_and_analytic).alias("analytic_keys"),
        F.count_if(in_cert_and_analytic & F.col(_WAREHOUSE)).alias("warehouse_keys"),
        F.count_if(~in_cert_and_analytic & F.col(_WAREHOUSE)).alias("bypassed_keys"),
    )
    return latest_df.join(funnel_df, list(SERIES_KEYS), "left").fillna(0)


def find_recovered_keys(lake: Lake) -> DataFrame:
    """For each key lost before ANALYTIC, find the next delivery in which it reached that zone."""
    deliveries_df = filter_present_in_zones(lake.deliveries(RAW, ANALYTIC), ANALYTIC)
    keys_df = (
        lake.rows(deliveries_df)
        .groupBy("row_key", *SERIES_KEYS, "delivery_date", "path")
        .agg(F.bool_or(in_zone(ANALYTIC)).alias("arrived"))
    )
    # Descending order gives an expanding window frame, which Spark evaluates in linear time.
    newest_first = Window.partitionBy("row_key", *SERIES_KEYS).orderBy(
        F.desc("delivery_date"), F.desc("path")
    )
    arrival = F.when(F.col("arrived"), F.struct("delivery_date", "path"))
    return (
        keys_df.withColumn(
            "recovery", F.last(arrival, ignorenulls=True).over(newest_first)
        )
        .filter(~F.col("arrived"))
        .select(
            "path",
            "row_key",
            F.col("recovery.path").alias("recovered_path"),
            F.datediff("recovery.delivery_date", "delivery_date").alias(
                "days_to_recover"
            ),
        )
    )


def find_silent_losses(lake: Lake) -> DataFrame:
    """Return the first RAW row of each key that neither reached ANALYTIC nor was rejected."""
    copies_df = checkpoint(filter_present_in_zones(lake.copies(RAW, ANALYTIC), RAW))
    raw_row = F.when(in_zone(RAW), F.struct("record_no", "row_values")).alias("row")
    rows_df = lake.rows(copies_df).select("row_key", "path", raw_row)
    rejected_df = lake.reject_rows(copies_df).select("row_key", "path")
    return (
        rows_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("row_key", "path")
        .agg(
            F.min("row").alias("row"),
            F.bool_and(F.col("row").isNotNull()).alias("only_raw"),
        )
        .filter("only_raw")
        .select("path", "row_key", "row.*")
    )


def sample_for_spot_check(lake: Lake, size: int = 20, seed: int = 0) -> DataFrame:
    """Take a deterministic uniform sample of each RAW copy and flag rows that reached ANALYTIC.

    Record numbers are sampled from the index, so only RAW blocks with a sampled record are read.
    """
    scan = scan_files(lake.zones, lake.copies(RAW, ANALYTIC))
    raw_scan = scan.where(in_zone(RAW))
    join_keys = ["path", "row_hash"]
    sort_hash = F.xxhash64(F.lit(seed), "path", "record_no")
    record_numbers_df = top_n_per_group(
        raw_scan.record_numbers(), ["path"], [sort_hash, "record_no"], size
    )
    record_numbers_df = record_numbers_df.groupBy("path").agg(
        F.collect_list("record_no").alias("drawn")
    )
    sample_df = checkpoint(
        raw_scan.among(record_numbers_df)
        .around("drawn")
        .rows(lake.catalog)
        .filter("array_contains(drawn, record_no)")
        .select("path", "record_no", "row_key", values.row_hash().alias("row_hash"))
    )
    analytic_df = scan.where(in_zone(ANALYTIC)).rows(lake.catalog)
    candidates_df = prefilter_by_keys(
        analytic_df.select("path", values.row_hash()).toDF(*join_keys),
        sample_df,
        join_keys,
    )
    candidates_df = candidates_df.distinct().withColumn("reached_analytic", F.lit(True))
    return (
        sample_df.join(candidates_df.hint("merge"), join_keys, "left")
        .fillna({"reached_analytic": False})
        .select("path", "record_no", "row_key", "reached_analytic")
    )


def _first_value_in_zone(zone: str, column: str) -> Column:
    return F.min_by(column, F.when(in_zone(zone), F.col("record_no")))


def _zone_bit(zone_sql: str) -> Column:
    return F.expr(f"shiftleft(1, int(array_position(array{DATA_ZONES}, {zone_sql})))")


def _has_copy(zone: str) -> Column:
    return F.col("zones").bitwiseAND(_zone_bit(f"'{zone}'")) != 0


def _occurrences(zone: str) -> Column:
    record_no = F.when(in_zone(zone), F.col("record_no"))
    return F.struct(
        F.count(record_no).alias("held"),
        F.min(record_no).alias("first"),
        F.max(record_no).alias("last"),
    )


def _hop_side_counts() -> Iterator[Column]:
    """Yield a struct per side of each hop: the row's occurrences and its count on the other side."""
    for hop in HOPS:
        sides = [hop.upstream, hop.downstream]
        for change, (zone, other_zone) in (("lost", sides), ("added", reversed(sides))):
            yield F.struct(
                F.lit(hop.name).alias("hop"),
                F.lit(change).alias("change"),
                F.lit(zone).alias("zone"),
                f"{zone}.*",
                F.when(_has_copy(other_zone), F.col(f"{other_zone}.held")).alias(
                    "matched"
                ),
            )


def _find_surplus_records(lake: Lake, scan: Scan, surplus_df: DataFrame) -> DataFrame:
    """Rescan the files to return every occurrence of each surplus row beyond its matched count."""
    rows_df = scan.among(surplus_df.select("path").distinct()).rows(lake.catalog)
    rows_df = rows_df.withColumn("row_hash", values.row_hash())
    join_keys = ["path", "zone", "row_hash"]
    records_df = join_lookup(
        rows_df.select(*join_keys, "record_no", F.lit(1).alias("seen")),
        surplus_df,
        join_keys,
    )
    ranked_df = with_running_totals(
        records_df, ["path", "hop", "change", "first"], ["record_no"], ["seen"]
    )
    return ranked_df.filter(F.col("seen_so_far") > F.col("matched"))
