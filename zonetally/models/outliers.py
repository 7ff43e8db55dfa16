"""Rank deliveries by how far they deviate from the baseline of their series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.functions import times, values
from zonetally.functions.columns import coalesce_zero
from zonetally.lake import SERIES_KEYS, Lake
from zonetally.operators.scan import scan_files
from zonetally.operators.skew import join_lookup, with_running_totals
from zonetally.workspace import checkpoint
from zonetally.zones import RAW, in_zone, pivot_by_zone

# Lower bound on a feature's spread, so that a small change in a previously constant feature
# does not dominate the ranking.
MIN_SPREAD = 0.02
_EXACT_DECIMAL_TYPE = "decimal(20,9)"


def build_delivery_features(lake: Lake) -> DataFrame:
    """Return one row per RAW delivery and ``feature`` with a non-null ``value``."""
    scan = scan_files(lake.zones, lake.deliveries())
    numeric_values = F.zip_with(
        "row_values",
        "types",
        lambda value, dtype: F.when(
            dtype == values.NUMERIC, values.try_cast_decimal(value).cast("double")
        ),
    )
    row_total = F.aggregate(
        numeric_values, F.lit(0.0), lambda acc, x: acc + coalesce_zero(x)
    )
    content_stats = (
        scan.where(in_zone(RAW))
        .with_file_columns(types=lake.catalog.columns()["data_type"])
        .rows(lake.catalog)
        .groupBy("path")
        .agg(
            F.sum(F.size("row_values")).alias("values"),
            F.sum(F.size(F.filter("row_values", F.isnull))).alias("nulls"),
            F.try_avg(row_total.try_cast("decimal(30,4)")).alias("mean_amount"),
        )
    )
    reject_counts = (
        lake.reject_rows(scan.counts())
        .groupBy("path")
        .agg(F.count("*").alias("rejects"))
    )
    raw_count = F.col("raw_records")
    due_at = F.col("delivery_date").cast("timestamp_ntz")
    features = {
        "records": raw_count,
        "null_share": F.col("nulls") / F.col("values"),
        "mean_amount": F.col("mean_amount"),
        "loss_share": F.try_divide(
            raw_count - coalesce_zero("analytic_records"), raw_count
        ),
        "reject_share": F.try_divide(coalesce_zero("rejects"), raw_count),
        "arrival_hours": times.seconds_between(due_at, "raw_landed_at") / 3600,
        "transit_hours": times.seconds_between("raw_landed_at", "analytic_landed_at")
        / 3600,
    }
    feature_map = F.map_from_arrays(F.lit(list(features)), F.array(*features.values()))
    return (
        scan.counts()
        .groupBy("path", *SERIES_KEYS, "delivery_date")
        .agg(*pivot_by_zone("records"), *pivot_by_zone("landed_at"))
        .filter(raw_count.isNotNull())
        .join(content_stats, "path", "left")
        .join(reject_counts, "path", "left")
        .select(
            "path",
            *SERIES_KEYS,
            "delivery_date",
            F.explode(feature_map).alias("feature", "value"),
        )
        .dropna(subset="value")
    )


def score_outliers(features: DataFrame) -> DataFrame:
    """Return each delivery's outlier ``score`` and ``rank``, and its most anomalous feature.

    A feature's deviation is its log-scale distance from the series median, normalized by the mean
    of that distance over the table's deliveries in all markets. The score is the Euclidean norm
    of the deviations.
    """
    series_median = F.median("value").over(Window.partitionBy(*SERIES_KEYS, "feature"))
    distance = F.abs(_signed_log("value") - _signed_log("typical_value"))
    with_median = checkpoint(features.withColumn("typical_value", series_median))
    # Sum as decimals so that scores, and therefore ranks, are deterministic.
    spread = F.greatest(
        F.avg(distance.cast(_EXACT_DECIMAL_TYPE)).cast("double"), F.lit(MIN_SPREAD)
    )
    spreads = with_median.groupBy("table_name", "feature").agg(spread.alias("spread"))
    deviation = distance / F.col("spread")
    delivery_keys = ["path", *SERIES_KEYS, "delivery_date"]
    scored = (
        join_lookup(with_median, spreads, ["table_name", "feature"])
        .groupBy(*delivery_keys)
        .agg(
            F.sqrt(F.sum((deviation * deviation).cast("decimal(28,6)"))).alias("score"),
            F.max(F.struct(deviation, "feature", "value", "typical_value")).alias(
                "worst"
            ),
        )
        .withColumns({"descending": -F.col("score"), "deliveries": F.lit(1)})
    )
    return with_running_totals(
        scored, [], ["descending", "path"], ["deliveries"]
    ).select(
        *delivery_keys,
        "score",
        F.col("deliveries_so_far").alias("rank"),
        "worst.feature",
        "worst.value",
        "worst.typical_value",
    )


def _signed_log(col_name: str) -> Column:
    return F.signum(col_name) * F.log1p(F.abs(col_name))
