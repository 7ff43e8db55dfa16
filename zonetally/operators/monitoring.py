"""Monitor feeds over time: record loss, volume anomalies, missing deliveries, latency and drift."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonetally.functions import paths, times
from zonetally.functions.columns import coalesce_zero
from zonetally.lake import SERIES_KEYS, Lake, filter_data_files, series_window
from zonetally.operators.skew import weighted_percentile, with_running_totals
from zonetally.zones import (
    ANALYTIC,
    DATA_ZONES,
    RAW,
    explode_hops,
    pivot_by_zone,
    zone_column_name,
)

DAILY = "DAILY"


def compute_loss_rollup(lake: Lake) -> DataFrame:
    """Roll up record counts and loss rates of RAW deliveries by dataset, table and month."""
    rollup_cols = ["dataset", "table_name", "month"]
    count_cols = [zone_column_name(zone, "records") for zone in DATA_ZONES]
    raw_count, cert_count, analytic_count = map(F.col, count_cols)
    return (
        lake.zone_counts(lake.deliveries())
        .filter(raw_count.isNotNull())
        .withColumns(
            {"dataset": paths.dataset(), "month": F.trunc("delivery_date", "month")}
        )
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("files"),
            F.count_if(cert_count.isNull() | analytic_count.isNull()).alias(
                "incomplete_files"
            ),
            *[F.sum(coalesce_zero(name)).alias(name) for name in count_cols],
        )
        .withColumn("loss_rate", F.try_divide(raw_count - analytic_count, raw_count))
        .select(
            "level", *rollup_cols, "files", "incomplete_files", *count_cols, "loss_rate"
        )
    )


def find_loss_streaks(lake: Lake, min_length: int = 3) -> DataFrame:
    """Find runs of consecutive RAW deliveries that all have fewer records in ANALYTIC."""
    lost_count = F.col("raw_records") - coalesce_zero("analytic_records")
    return (
        lake.zone_counts(lake.deliveries(RAW, ANALYTIC))
        .filter(F.col("raw_records").isNotNull())
        .withColumns(
            {
                "streak": F.count_if(lost_count <= 0).over(series_window()),
                "is_latest": F.lead("path").over(series_window()).isNull(),
            }
        )
        .filter(lost_count > 0)
        .groupBy(*SERIES_KEYS, "streak")
        .agg(
            F.min_by("path", F.struct("delivery_date", "path")).alias("first_path"),
            F.max_by("path", F.struct("delivery_date", "path")).alias("last_path"),
            F.count("*").alias("deliveries"),
            F.sum(lost_count).alias("records_lost"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .filter(F.col("deliveries") >= min_length)
        .drop("streak")
    )


def detect_volume_anomalies(
    lake: Lake, history: int = 5, min_history: int = 3, factor: float = 2.0
) -> DataFrame:
    """Compare each RAW delivery's record count with the rolling median of preceding deliveries."""
    record_count = F.col("records")
    baseline = F.col("baseline")
    trailing_window = series_window().rowsBetween(-history, -1)
    rolling_median = F.when(
        F.count("*").over(trailing_window) >= min_history,
        F.percentile(record_count, 0.5).over(trailing_window),
    )
    verdict = (
        F.when(record_count < baseline / factor, "low")
        .when(record_count > baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        lake.counts(lake.deliveries(RAW))
        .withColumn("baseline", rolling_median)
        .filter(baseline.isNotNull())
        .select("path", record_count, baseline, verdict.alias("verdict"))
    )


def find_missing_deliveries(lake: Lake, through: date) -> DataFrame:
    """Find days or months with no RAW delivery, from each table's first one up to ``through``."""
    feed_keys = ["market", "dataset"]
    table_keys = ["market", "dataset", "table_name"]
    cadence = lake.catalog.feeds()[F.col("dataset")]["cadence"]
    is_daily, day, period, step = cadence == DAILY, *map(
        F.col, ("delivery_date", "period", "step")
    )
    delivered_df = (
        lake.deliveries(RAW)
        .withColumn("dataset", paths.dataset())
        .filter(cadence.isNotNull())
        .groupBy(
            *table_keys,
            F.when(is_daily, day).otherwise(F.trunc(day, "month")).alias("period"),
        )
        .agg(F.max(day).alias("last_delivered"))
    )
    next_period = F.lead(period).over(Window.partitionBy(*table_keys).orderBy(period))
    gap_end = F.least(F.date_sub(next_period, 1), F.lit(through))
    gap_months = (
        (F.year(gap_end) - F.year(period)) * 12 + F.month(gap_end) - F.month(period)
    )
    missing_period = F.when(is_daily, F.date_add(period, step)).otherwise(
        F.add_months(period, step)
    )
    missing_df = (
        delivered_df.withColumn(
            "gap", F.when(is_daily, F.datediff(gap_end, period)).otherwise(gap_months)
        )
        .filter(F.col("gap") > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(1), "gap")))
        .withColumn("period", missing_period)
    )
    feed_periods_df = delivered_df.select(
        *feed_keys, period, F.lit(True).alias("others_arrived")
    ).distinct()
    return (
        missing_df.join(feed_periods_df, [*feed_keys, "period"], "left")
        .fillna({"others_arrived": False})
        .select(*table_keys, "period", "others_arrived", "last_delivered")
    )


def compute_hop_latency(objects_df: DataFrame) -> DataFrame:
    """Compute the latency of data files between consecutive zones, with exact percentiles."""
    group_cols = ["market", "dataset", "hop"]
    upstream = F.col("upstream")
    downstream = F.col("downstream")
    latency = F.when(
        downstream >= upstream, times.seconds_between(upstream, downstream)
    )
    histogram_df = (
        filter_data_files(objects_df)
        .groupBy("path")
        .agg(*pivot_by_zone("landed_at"))
        .select("path", explode_hops("landed_at"))
        .filter(upstream.isNotNull())
        .withColumns(
            {"market": paths.market(), "dataset": paths.dataset(), "wait": latency}
        )
        .groupBy(*group_cols, "wait")
        .agg(
            F.count("wait").alias("waits"),
            F.count("*").alias("files"),
            F.count_if(downstream.isNull()).alias("not_arrived"),
            F.count_if(downstream < upstream).alias("out_of_order"),
        )
    )
    return (
        with_running_totals(histogram_df, group_cols, ["wait"], ["waits"])
        .groupBy(*group_cols)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("files", "not_arrived", "out_of_order")
            ],
            weighted_percentile("wait", "waits", 50).alias("p50_seconds"),
            weighted_percentile("wait", "waits", 95).alias("p95_seconds"),
            F.max("wait").alias("max_seconds"),
        )
    )


def compute_distribution_drift(lake: Lake) -> DataFrame:
    """Compute each amount column's Kolmogorov-Smirnov distance between successive RAW deliveries."""
    deliveries_df = lake.deliveries(RAW).withColumns(
        {
            "sequence": F.row_number().over(series_window()),
            "previous_path": F.lag("path").over(series_window()),
            "has_next": F.lead("path").over(series_window()).isNotNull(),
        }
    )
    # A pair's id is its later delivery's sequence number; each amount belongs to up to two pairs.
    sequence = F.col("sequence")
    pair_id = F.col("pair")
    pair_ids = F.array(
        F.when(sequence > 1, sequence), F.when(F.col("has_next"), sequence + 1)
    )
    group_cols = [*SERIES_KEYS, "pair", "position"]
    histogram_df = (
        lake.amounts(deliveries_df)
        .withColumn("pair", F.explode(pair_ids))
        .filter(pair_id.isNotNull())
        .groupBy(*group_cols, "amount")
        .agg(
            F.count_if(pair_id == sequence).alias("new"),
            F.count_if(pair_id > sequence).alias("old"),
        )
    )
    new_cdf, old_cdf = [
        F.try_divide(f"{side}_so_far", f"{side}_total") for side in ("new", "old")
    ]
    distances_df = (
        with_running_totals(histogram_df, group_cols, ["amount"], ["new", "old"])
        .groupBy(*SERIES_KEYS, pair_id.alias("sequence"), "position")
        .agg(
            F.sum("new").alias("numbers"),
            F.sum("old").alias("previous_numbers"),
            F.max(F.abs(new_cdf - old_cdf)).alias("distance"),
        )
        .filter(F.col("distance").isNotNull())
    )
    return lake.catalog.describe(
        distances_df.join(deliveries_df, [*SERIES_KEYS, "sequence"])
    ).select(
        "path",
        "ordinal",
        "column_name",
        "previous_path",
        "numbers",
        "previous_numbers",
        "distance",
    )
