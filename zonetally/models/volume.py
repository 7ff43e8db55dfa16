"""Forecast a delivery's record count as a baseline for when its manifest is missing or wrong.

Feeds are snapshots that grow or shrink slowly, with an occasional empty or double-loaded file.
Several simple forecasters are backtested on all earlier deliveries, and the one with the lowest
error is selected for each table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.lake import SERIES_KEYS, Lake, series_window
from zonetally.operators.skew import join_lookup
from zonetally.zones import RAW

MIN_DELIVERIES = 4
# A delivery that deviates from the rolling median by more than this share is treated as an anomaly.
ANOMALY_SHARE = 0.25


def forecast_delivery_volume(lake: Lake) -> DataFrame:
    """Return the actual and predicted record counts for the latest RAW delivery of each series."""
    forecasts = (
        lake.counts(lake.deliveries(RAW))
        .withColumns(
            {
                "sequence": F.row_number().over(series_window()),
                "is_latest": F.lead("path").over(series_window()).isNull(),
                "forecasts": _candidate_forecasts(),
            }
        )
        .select("*", F.posexplode("forecasts").alias("forecaster", "forecast"))
    )
    relative_error = F.abs(F.col("forecast") - F.col("records")) / F.greatest(
        "records", F.lit(1)
    )
    # Cap the error so anomalies do not dominate, and use decimals so the selection is deterministic.
    capped_error = F.least(relative_error, F.lit(ANOMALY_SHARE)).cast("decimal(10,9)")
    best_forecasters = (
        forecasts.filter(~F.col("is_latest") & (F.col("sequence") > 1))
        .groupBy("table_name", "forecaster")
        .agg(F.sum(capped_error).alias("error"))
        .groupBy("table_name")
        .agg(F.min(F.struct("error", "forecaster"))["forecaster"].alias("forecaster"))
    )
    latest_forecasts = forecasts.filter(
        F.col("is_latest") & (F.col("sequence") >= MIN_DELIVERIES)
    )
    return join_lookup(
        latest_forecasts, best_forecasters, ["table_name", "forecaster"]
    ).select(
        *SERIES_KEYS,
        "path",
        F.col("records").alias("actual_records"),
        F.col("forecast").alias("predicted_records"),
    )


def _candidate_forecasts() -> Column:
    """Return an array with each forecaster's prediction, based only on earlier deliveries."""
    previous = F.lag("records").over(series_window()).cast("double")
    short_median, long_median = [
        F.percentile("records", 0.5).over(series_window().rowsBetween(-lookback, -1))
        for lookback in (3, 5)
    ]
    robust_previous = F.when(
        F.abs(previous - short_median) <= short_median * ANOMALY_SHARE, previous
    ).otherwise(short_median)
    return F.array(robust_previous, previous, short_median, long_median)
