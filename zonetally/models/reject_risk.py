"""Infer the validator's undocumented rules from past rejects and score new records against them.

A single violation is enough to reject a record, so the model is a table of *signals*, such as
"plate looks like a-", each with the reject rate of the records that have it. A record's risk
is the maximum risk of its signals. The table can be read as a rule set, and training is
deterministic because it is based only on counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.catalog import Catalog
from zonetally.functions import values
from zonetally.lake import Lake
from zonetally.models.features import magnitude_bucket, value_pattern
from zonetally.operators.scan import scan_files
from zonetally.operators.skew import repartition_salted, join_lookup
from zonetally.operators.validation import flag_duplicate_keys
from zonetally.workspace import checkpoint, materialize_to_parquet

# Smoothing prior: a pseudo-count of accepted records that keeps rare signals from scoring high.
PRIOR_RECORDS = 3

_OBSERVATION_COLUMNS = ("table_name", "position", "value")


def label_records(lake: Lake, copies: DataFrame) -> DataFrame:
    """Label each row of the RAW ``copies`` as ``rejected`` if it matches one of its file's rejects."""
    rejects = lake.reject_rows(copies).select("path", "row_key", "row_values")
    return build_examples(lake, copies, checkpoint(rejects))


def build_examples(
    lake: Lake, copies: DataFrame, rejects: DataFrame | None = None
) -> DataFrame:
    """Convert the rows of ``copies`` into input for ``score``, labelled if ``rejects`` is given.

    A single shuffle co-locates each row with its rejects and, unless its file is salted across lanes,
    with the other rows of its key. The result is materialized because training and scoring both read it.
    """
    scan = scan_files(lake.zones, copies)
    partition_keys = ["row_key", "path", "lane"]
    rows = (
        scan.rows(lake.catalog)
        .withColumn("width", F.size("cells"))
        .drop("cells", "record")
    )
    sizes = scan.counts().select("path", "records")
    record_no = F.col("record_no")
    if rejects is None:
        rows = repartition_salted(rows, sizes, ["path"], "row_values")
    else:
        is_rejected = F.bool_or(record_no.isNull()).over(
            Window.partitionBy(*partition_keys, "row_values")
        )
        combined = rows.unionByName(rejects, allowMissingColumns=True)
        combined = repartition_salted(
            combined,
            sizes.union(rejects.select("path", F.lit(1))),
            ["path"],
            "row_values",
        )
        rows = combined.withColumn("rejected", is_rejected).filter(
            record_no.isNotNull()
        )
    is_duplicate_key = record_no > F.min(record_no).over(
        Window.partitionBy(*partition_keys)
    )
    materialized = materialize_to_parquet(
        rows.withColumn("repeats_key", is_duplicate_key), "examples"
    )
    salted_rows = flag_duplicate_keys(materialized.filter("lane IS NOT NULL"))
    return materialized.filter("lane IS NULL").unionByName(salted_rows).drop("lane")


def train(labelled: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the ``records`` count, ``rejected`` count and ``risk`` of each ``signal``.

    Fully rejected files are excluded because they carry no information about individual records.
    """
    rejected_files = (
        labelled.groupBy("path")
        .agg(F.bool_and("rejected").alias("whole"))
        .filter("whole")
    )
    # Values repeat across deliveries, so aggregate them before extracting signals.
    grouped = _explode_observations(
        join_lookup(labelled, rejected_files, ["path"], "anti")
    ).groupBy(*_OBSERVATION_COLUMNS)
    return (
        grouped.agg(
            F.count("*").alias("records"), F.count_if("rejected").alias("rejected")
        )
        .transform(_explode_signals, catalog)
        .groupBy("signal")
        .agg(F.sum("records").alias("records"), F.sum("rejected").alias("rejected"))
        .withColumn("risk", F.col("rejected") / (F.col("records") + PRIOR_RECORDS))
    )


def score(
    records: DataFrame, catalog: Catalog, model: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute the ``risk`` of each ``path`` and ``record_no`` in the output of ``build_examples``."""
    group_keys = ["path", "record_no", *passthrough_cols]
    signals = _explode_signals(_explode_observations(records), catalog).select(
        *group_keys, "signal"
    )
    risky_signals = model.filter(F.col("rejected") > 0).select("signal", "risk")
    return (
        join_lookup(signals, risky_signals, ["signal"], "left")
        .groupBy(*group_keys)
        .agg(F.coalesce(F.max("risk"), F.lit(0.0)).alias("risk"))
    )


def _explode_observations(records: DataFrame) -> DataFrame:
    """Explode into one row per ``position`` and ``value``, with record-level features after the last column."""
    surplus_feature = F.format_string(
        "%d surplus cells", F.col("width") - F.size("row_values")
    )
    duplicate_feature = F.when(F.col("repeats_key"), "key is repeated").otherwise(
        "key is new"
    )
    exploded = F.posexplode(
        F.concat("row_values", F.array(surplus_feature, duplicate_feature))
    )
    return records.select("*", exploded.alias("position", "value"))


def _explode_signals(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Explode observations into one row per ``signal``. Same-named columns share signals across tables."""
    value, column = F.col("value"), F.col("column")

    def column_signal(label: str, feature: Column) -> Column:
        return F.concat(column["column_name"], F.lit(label), feature.cast("string"))

    type_mismatch = F.concat(F.lit("value is no "), column["data_type"])
    value_signals = F.array(
        F.when(value.isNull() & column["required"], "required value is null"),
        F.when(
            value.isNotNull() & ~values.conforms_to_type(value, column["data_type"]),
            type_mismatch,
        ),
        column_signal(" looks like ", F.coalesce(value_pattern(value), F.lit("null"))),
        column_signal(" has magnitude ", magnitude_bucket(value)),
    )
    signals = F.when(column.isNull(), F.array(value)).otherwise(value_signals)
    return (
        observations.withColumn("column", F.get(catalog.columns(), F.col("position")))
        .withColumn("signal", F.explode(signals))
        .dropna(subset="signal")
    )
