"""Plans that compute estimates from sketches or from models trained on past deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.lake import series_window
from zonetally.models import outliers, reject_risk, routes, volume
from zonetally.operators import similarity, sketches
from zonetally.sinks import tables
from zonetally.sources.snapshot import read_lake, read_zones
from zonetally.workspace import checkpoint, new_folder_path
from zonetally.zones import RAW


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Estimate each zone's all-time distinct key count from one stored sketch per file copy."""
    sketches_df = sketches.build_key_sketches(read_lake(spark, data_dir))
    stored_df = tables.create_table(
        sketches_df, table or new_folder_path(spark, "key-sketches")
    )
    return sketches.estimate_distinct_keys(stored_df)


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of every amount column per zone to show how validation shifts them."""
    return sketches.estimate_column_quantiles(read_lake(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in each column, such as placeholders and defaults."""
    return sketches.find_frequent_values(read_lake(spark, data_dir))


def approx_lost_rows(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Use stored Bloom filters to find records that definitely never reached ANALYTIC."""
    lake = read_lake(spark, data_dir)
    filters_df = tables.create_table(
        sketches.build_bloom_filters(lake),
        table or new_folder_path(spark, "row-filters"),
    )
    return sketches.screen_for_losses(lake, filters_df)


def approx_similar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate RAW files, which may be misnamed, misplaced or barely changed."""
    return similarity.find_similar_files(read_zones(spark, data_dir))


def delivery_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the record count of each latest delivery from earlier deliveries."""
    return volume.forecast_delivery_volume(read_lake(spark, data_dir))


def route_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest target tables for unrouted files, based on the content of routed files."""
    return routes.suggest_routes(read_lake(spark, data_dir))


def record_reject_risk(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Train and store a model, then score each record of the latest deliveries for reject risk."""
    lake = read_lake(spark, data_dir)
    is_latest = F.col("is_latest")
    is_last_in_series = F.lead("path").over(series_window()).isNull()
    deliveries_df = checkpoint(
        lake.deliveries(RAW).withColumn("is_latest", is_last_in_series)
    )
    labeled_df = reject_risk.label_records(lake, deliveries_df)
    trained_model = reject_risk.train(labeled_df.filter(~is_latest), lake.catalog)
    stored_model = tables.create_table(
        trained_model, table or new_folder_path(spark, "reject-model")
    )
    return reject_risk.score(
        labeled_df.filter(is_latest), lake.catalog, stored_model, "rejected"
    )


def delivery_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank deliveries by an outlier score based on counts, nulls, totals, losses and timing."""
    return outliers.score_outliers(
        outliers.build_delivery_features(read_lake(spark, data_dir))
    )
