"""Plans that ingest the audit log, reconcile its warehouse copy and report on API calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally import jobs
from zonetally.functions import payloads, times
from zonetally.operators import audit_calls, audit_copy
from zonetally.sinks import tables
from zonetally.sinks.versioned import KeyedTable
from zonetally.sources.snapshot import AUDIT_SCHEMA, read_lake, read_table
from zonetally.workspace import new_folder_path

EXPORT_SCHEMA = "id bigint, iso_timestamp string, api_name string, payload string"


def audit_log_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append the audit log to the warehouse table and return the table with its JSON payloads."""
    folder = folder or new_folder_path(spark, "audit")
    jobs.run_audit_ingest(
        spark,
        _read_audit_log(spark, data_dir),
        f"{folder}/loaded",
        f"{folder}/quarantine",
    )
    payload_text = F.coalesce("payload_text", F.to_json("payload"))
    loaded_df = tables.read(spark, f"{folder}/loaded").withColumn(
        "payload", payload_text
    )
    return loaded_df.withColumn("payload_kind", payloads.kind("payload")).drop(
        "payload_text"
    )


def audit_log_merge(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Merge the audit log into the existing warehouse copy, keeping one current row per id."""
    root = table or new_folder_path(spark, "audit-merged")
    target = KeyedTable(spark, root, f"{AUDIT_SCHEMA}, action string", ["id"])
    existing_df = (
        target.read() if target.version else _read_audit_copies(spark, data_dir)
    )
    target.replace(
        audit_copy.merge_log_and_copies(_read_audit_log(spark, data_dir), existing_df)
    )
    return target.read()


def audit_json_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stage the audit log for bulk loading as JSON Lines with ISO-8601 timestamps."""
    folder = folder or new_folder_path(spark, "audit-export")
    iso_timestamp = times.format_iso_timestamp("timestamp").alias("iso_timestamp")
    export_df = _read_audit_log(spark, data_dir).select(
        "id", iso_timestamp, "api_name", "payload"
    )
    export_df.write.json(folder, ignoreNullFields=False)
    return spark.read.json(folder, EXPORT_SCHEMA, mode="FAILFAST")


def audit_copy_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the audit database with its warehouse copy by day."""
    return audit_copy.reconcile_daily(
        _read_audit_log(spark, data_dir), _read_audit_copies(spark, data_dir)
    )


def audit_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the audit log's ids and how much of each the warehouse copy could restore."""
    return audit_copy.find_id_gaps(
        _read_audit_log(spark, data_dir), _read_audit_copies(spark, data_dir)
    )


def audit_payload_fields(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Flatten the JSON payloads and write them to a typed table."""
    fields_df = audit_calls.extract_payload_fields(_read_audit_log(spark, data_dir))
    return tables.create_table(
        fields_df, table or new_folder_path(spark, "audit-fields")
    )


def audit_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each API's payload schema and report when each field first appeared."""
    return audit_calls.infer_payload_schema(_read_audit_log(spark, data_dir))


def audit_api_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily call, failure, client and latency metrics for each API."""
    return audit_calls.compute_daily_api_stats(_read_audit_log(spark, data_dir))


def audit_calls_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure a lossy delivery's impact by counting the calls made while it was the latest."""
    return audit_calls.count_calls_per_delivery(
        _read_audit_log(spark, data_dir), read_lake(spark, data_dir)
    )


def audit_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group calls with their retries to count logical requests and report their outcomes."""
    return audit_calls.resolve_retry_chains(_read_audit_log(spark, data_dir))


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_logs")


def _read_audit_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_copies")
