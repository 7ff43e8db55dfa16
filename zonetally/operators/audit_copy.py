"""Sync and reconcile the warehouse copy of the audit log with its source database."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.operators.skew import with_running_totals, range_bucket

_CONTENT_COLUMNS = ("timestamp", "api_name", "payload")


def merge_log_and_copies(audit_log: DataFrame, copies: DataFrame) -> DataFrame:
    """Return one row per id with its upsert ``action``, using the log row or else the greatest copy."""
    action = (
        F.when(F.col("source").isNull(), "kept")
        .when(F.col("copies") == 0, "inserted")
        .when(_any_copy_differs(), "updated")
        .otherwise("unchanged")
    )
    merged = _aggregate_by_id(audit_log, copies).withColumn(
        "row", F.coalesce("source", "greatest_copy")
    )
    return merged.select("id", "row.*", action.alias("action"))


def reconcile_daily(audit_log: DataFrame, copies: DataFrame) -> DataFrame:
    """Count the missing, extra and changed ids and the duplicate rows in the copy, per day."""
    copy_count = F.col("copies")
    in_source = F.col("source").isNotNull()
    event_time = F.when(in_source, F.col("source.timestamp")).otherwise(
        F.col("first_copied")
    )
    return (
        _aggregate_by_id(audit_log, copies)
        .groupBy(event_time.cast("date").alias("day"))
        .agg(
            F.count_if(in_source).alias("source_ids"),
            F.sum(copy_count).alias("copy_rows"),
            F.count_if(copy_count == 0).alias("missing_ids"),
            F.count_if(~in_source).alias("extra_ids"),
            F.count_if(_any_copy_differs()).alias("changed_ids"),
            F.sum(F.greatest(copy_count - 1, F.lit(0))).alias("surplus_rows"),
        )
    )


def find_id_gaps(audit_log: DataFrame, copies: DataFrame) -> DataFrame:
    """Find gaps in the log's id sequence and count the ids in each that the copy can restore.

    Logged ids whose neighbours are both logged are dropped within each range bucket. Only the
    remaining ids, roughly as many as there are gaps, need a global ordering.
    """
    id_col = F.col("id")
    is_logged = F.col("logged") == 1
    ids = (
        audit_log.select("id", "timestamp", F.lit(1).alias("logged"))
        .unionByName(
            copies.select("id", F.lit(0).alias("logged")), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.max("timestamp").alias("timestamp"), F.max("logged").alias("logged"))
    )
    bucket_window = Window.partitionBy(range_bucket("id"), "logged").orderBy("id")
    candidate_ids = ids.withColumns(
        {
            "follows": is_logged
            & (id_col - F.lag(id_col).over(bucket_window)).eqNullSafe(1),
            "followed": is_logged
            & (F.lead(id_col).over(bucket_window) - id_col).eqNullSafe(1),
        }
    ).filter(~(F.col("follows") & F.col("followed")))
    # A gap is keyed by the rank of the logged id below it. Each logged id also ends the previous gap.
    rank, gap = F.col("logged_so_far"), F.col("gap")
    boundary = F.when(is_logged, F.struct("id", "timestamp", "followed"))
    return (
        with_running_totals(candidate_ids, [], ["id"], ["logged"])
        .withColumn("gap", F.explode(F.array(rank, F.when(is_logged, rank - 1))))
        .filter(gap.isNotNull())
        .groupBy(gap)
        .agg(
            F.min(boundary).alias("below"),
            F.max(boundary).alias("above"),
            F.count_if(~is_logged).alias("restorable_ids"),
        )
        .filter(
            ~F.col("below.followed")
            & (F.try_add("below.id", F.lit(1)) < F.col("above.id"))
        )
        .select(
            (F.col("below.id") + 1).alias("gap_start"),
            (F.col("above.id") - 1).alias("gap_end"),
            "restorable_ids",
            F.col("below.timestamp").alias("time_before"),
            F.col("above.timestamp").alias("time_after"),
        )
    )


def _aggregate_by_id(audit_log: DataFrame, copies: DataFrame) -> DataFrame:
    """Return each id's source row and its min and max copy, which show whether all copies are equal."""
    combined = audit_log.select(
        "id", F.struct(*_CONTENT_COLUMNS).alias("source")
    ).unionByName(
        copies.select("id", F.struct(*_CONTENT_COLUMNS).alias("copy")),
        allowMissingColumns=True,
    )
    return combined.groupBy("id").agg(
        F.max("source").alias("source"),
        F.count("copy").alias("copies"),
        F.min("copy").alias("least_copy"),
        F.max("copy").alias("greatest_copy"),
        F.min("copy.timestamp").alias("first_copied"),
    )


def _any_copy_differs() -> Column:
    source = F.col("source")
    return (F.col("least_copy") != source) | (F.col("greatest_copy") != source)
