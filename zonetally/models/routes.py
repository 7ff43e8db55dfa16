"""Suggest a file's target table from its contents alone, using naive Bayes on its frequent features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions.columns import coalesce_zero
from zonetally.lake import Lake, filter_data_files, series_window
from zonetally.models.features import value_pattern
from zonetally.operators import routing
from zonetally.operators.scan import Scan, scan_files
from zonetally.operators.skew import join_lookup
from zonetally.workspace import checkpoint_with_metrics
from zonetally.zones import RAW, in_zone

# Minimum share of a file's records that must have a feature for it to be kept. This bounds the
# features per file by a multiple of its column count, regardless of its row count.
MIN_FEATURE_SHARE = 0.2
MIN_DELIVERIES = 3


def extract_file_features(scan: Scan) -> DataFrame:
    """Extract each non-empty file's frequent features as ``traits``: width, cell patterns and first words.

    A file with no frequent features gets an empty array.
    """

    def cell_features(cell: Column, position: Column) -> Column:
        first_word = F.regexp_extract(cell, r"\A\p{L}*", 0)
        return F.array(
            F.concat_ws("~", position, value_pattern(cell)),
            F.concat_ws("=", position, first_word),
        )

    width = F.array(F.size("cells").cast("string"))
    record_features = F.concat(width, F.flatten(F.transform("cells", cell_features)))
    exploded = scan.records().select("path", F.explode(record_features).alias("trait"))
    record_counts = scan.counts().filter("records > 0").select("path", "records")
    frequent_features = (
        join_lookup(exploded.groupBy("path", "trait").count(), record_counts, ["path"])
        .filter(F.col("count") >= F.col("records") * MIN_FEATURE_SHARE)
        .groupBy("path")
        .agg(F.collect_list("trait").alias("traits"))
    )
    features_or_empty = F.coalesce("traits", F.array()).alias("traits")
    return record_counts.join(frequent_features, "path", "left").select(
        "path", features_or_empty
    )


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on the output of ``extract_file_features``, labelled with ``true_table``."""
    stages = [
        StringIndexer(
            inputCol="true_table", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=1 << 14, binary=True
        ),
        NaiveBayes(smoothing=0.001),
    ]
    return Pipeline(stages=stages).fit(labelled)


def predict_tables(labelled: DataFrame, files: DataFrame) -> DataFrame:
    """Predict a ``suggested_table`` and ``confidence`` for each row from ``extract_file_features``.

    Naive Bayes is overconfident even for a file that resembles no table, so its probability is
    scaled by the share of the file's features seen in the predicted table's training files.
    """
    indexer, hashing_tf, classifier = train(labelled).stages
    predictions = classifier.transform(hashing_tf.transform(files)).select(
        *files.columns,
        F.lit(list(indexer.labels))[F.col("prediction").cast("int")].alias(
            "suggested_table"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
    )
    known_features = labelled.selectExpr(
        "true_table AS suggested_table", "explode(traits) AS trait"
    )
    known_features = known_features.distinct().withColumn("familiar", F.lit(1))
    exploded = predictions.withColumn("trait", F.explode_outer("traits")).drop("traits")
    return (
        join_lookup(exploded, known_features, ["suggested_table", "trait"], "left")
        .groupBy(*files.drop("traits").columns, "suggested_table")
        .agg(
            (F.max("probability") * F.avg(coalesce_zero("familiar"))).alias(
                "confidence"
            )
        )
    )


def suggest_routes(lake: Lake) -> DataFrame:
    """Suggest tables for unrouted RAW files, and for a holdout set used to evaluate the suggestions.

    The holdout set is the latest delivery of each series with at least ``MIN_DELIVERIES`` deliveries.
    """
    is_latest = F.lead("path").over(series_window()).isNull()
    is_holdout = is_latest & (F.row_number().over(series_window()) >= MIN_DELIVERIES)
    is_training = F.col("true_table").isNotNull() & ~F.col("held_out").eqNullSafe(True)
    files, metrics = checkpoint_with_metrics(
        extract_file_features(
            scan_files(
                lake.zones, filter_data_files(lake.zones.objects).filter(in_zone(RAW))
            )
        )
        .join(
            lake.deliveries(RAW).select("path", is_holdout.alias("held_out")),
            "path",
            "left",
        )
        .transform(routing.by_either, lake.catalog)
        .selectExpr("path", "traits", "held_out", "route.table AS true_table"),
        examples=F.count_if(is_training),
    )
    if metrics["examples"]:
        suggestions = predict_tables(
            files.filter(is_training), files.filter(~is_training)
        )
    else:
        default_cols = {
            "suggested_table": F.lit(None).cast("string"),
            "confidence": F.lit(0.0),
        }
        suggestions = files.withColumns(default_cols)
    return suggestions.select("path", "true_table", "suggested_table", "confidence")
