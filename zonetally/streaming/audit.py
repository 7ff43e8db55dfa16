"""Streaming jobs over audit log rows: ``id``, ``timestamp``, ``api_name``, ``payload``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zonetally.functions import payloads, times
from zonetally.sinks.versioned import KeyedTable
from zonetally.sources.snapshot import AUDIT_SCHEMA
from zonetally.workspace import checkpoint_with_metrics

ALERT_MIN_FAILURES = 5
ALERT_FAILURE_SHARE = 0.25


def open_hourly_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = (
        "hour_start timestamp_ntz, api_name string, calls bigint, failures bigint,"
        " max_latency_ms bigint, alert boolean"
    )
    return KeyedTable(spark, root, schema, ["hour_start", "api_name"])


def watch_hourly(log: DataFrame, hours: KeyedTable) -> DataStreamWriter:
    """Upsert hourly call and failure counts per API, flagging hours that meet alert thresholds."""
    failures = F.col("failures")
    should_alert = (failures >= ALERT_MIN_FAILURES) & (
        failures > F.col("calls") * ALERT_FAILURE_SHARE
    )
    return (
        payloads.with_json(log.filter(F.col("timestamp").isNotNull()))
        .groupBy(times.truncate_to_hour("timestamp").alias("hour_start"), "api_name")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(payloads.is_failure()).alias("failures"),
            F.max(payloads.get_integer_field("latency_ms")).alias("max_latency_ms"),
        )
        .withColumn("alert", should_alert)
        .writeStream.outputMode("update")
        .foreachBatch(lambda updates_df, _: hours.upsert(updates_df))
    )


def open_deduplicated_table(spark: SparkSession, root: str) -> KeyedTable:
    key_cols = ["id", "timestamp", "api_name", "payload"]
    return KeyedTable(spark, root, f"{AUDIT_SCHEMA}, payload_valid boolean", key_cols)


def ingest_once(log: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Store each distinct row exactly once, however late its duplicates arrive.

    Rows are deduplicated against the target table, so no second copy of the log builds up in the
    state store. Each micro-batch reads only the stored row groups that overlap its id range.
    """

    def insert_new_rows(batch_df: DataFrame, _: int) -> None:
        deduped_df, id_range = checkpoint_with_metrics(
            batch_df.distinct(), low=F.min("id"), high=F.max("id")
        )
        existing_df = table.read().filter(
            F.col("id").between(id_range["low"], id_range["high"])
        )
        join_key = F.struct(*table.key).alias("row")
        new_df = (
            deduped_df.select(join_key)
            .join(existing_df.select(join_key).hint("merge"), "row", "anti")
            .select("row.*")
        )
        is_valid_json = F.when(F.col("payload").isNotNull(), F.col("json").isNotNull())
        table.insert(
            payloads.with_json(new_df).withColumn("payload_valid", is_valid_json)
        )

    return log.writeStream.foreachBatch(insert_new_rows)
