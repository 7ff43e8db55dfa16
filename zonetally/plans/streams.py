"""Plans that replay a snapshot table through a streaming job until all input is processed.

If ``folder`` is given, a plan stores its table and checkpoint there and resumes on the next run.
"""

from collections.abc import Callable
from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zonetally.lake import SERIES_KEYS
from zonetally.operators.ledger import Ledger
from zonetally.plans import SNAPSHOT_TIME
from zonetally.sinks.versioned import StoredWarehouse
from zonetally.sources.snapshot import read_lake, read_table
from zonetally.streaming import arrivals, audit, errors
from zonetally.streaming.replay import replay_as_stream, run_until_caught_up
from zonetally.workspace import new_folder_path, working_folder


def stream_reconcile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain one current row per file, updated whenever a copy or its manifest lands."""
    lake = read_lake(spark, data_dir)
    ledger = Ledger(spark, _resolve_table_path(spark, folder, "ledger"))
    job = partial(arrivals.reconcile_arrivals, open_lake=lambda: lake, ledger=ledger)
    _replay_as_stream(job, read_table(spark, data_dir, "zone_objects"), folder)
    count_cols = ["source_count", "raw_records", "cert_records", "analytic_records"]
    return ledger.read().select("path", *count_cols, "state", "last_landed_at")


def stream_snapshot_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refresh tables as ANALYTIC files land; a late-arriving file never replaces a newer one."""
    lake = read_lake(spark, data_dir)
    warehouse = StoredWarehouse(spark, _resolve_table_path(spark, folder, "warehouse"))
    job = partial(arrivals.load_snapshots, open_lake=lambda: lake, warehouse=warehouse)
    _replay_as_stream(job, read_table(spark, data_dir, "zone_objects"), folder)
    return warehouse.read().select(
        *SERIES_KEYS, "record_no", "path", F.col("cells").alias("row_values")
    )


def stream_hop_deadlines(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Return alerts for files that did not reach the next zone within six hours."""
    hop_table = arrivals.open_hop_table(
        spark, _resolve_table_path(spark, folder, "hops")
    )
    job = partial(arrivals.watch_deadlines, hops=hop_table)
    _replay_as_stream(job, read_table(spark, data_dir, "zone_objects"), folder)
    return arrivals.find_overdue_hops(hop_table, run_time)


def stream_error_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update failure counts per dataset and zone incrementally as reject lines arrive."""
    error_counts = errors.ErrorCounts(
        spark, _resolve_table_path(spark, folder, "error-counts")
    )
    job = partial(errors.count_errors, counts=error_counts)
    _replay_as_stream(job, read_table(spark, data_dir, "reject_lines"), folder)
    return error_counts.totals.read()


def stream_audit_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest and deduplicate audit rows so that each is stored exactly once."""
    table = audit.open_deduplicated_table(
        spark, _resolve_table_path(spark, folder, "audit-rows")
    )
    job = partial(audit.ingest_once, table=table)
    _replay_as_stream(job, read_table(spark, data_dir, "audit_copies"), folder)
    return table.read()


def stream_audit_hourly(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update hourly API failure metrics as audit rows arrive."""
    hourly_table = audit.open_hourly_table(
        spark, _resolve_table_path(spark, folder, "audit-hours")
    )
    job = partial(audit.watch_hourly, hours=hourly_table)
    _replay_as_stream(job, read_table(spark, data_dir, "audit_logs"), folder)
    return hourly_table.read()


def _resolve_table_path(spark: SparkSession, folder: str | None, name: str) -> str:
    return f"{folder}/{name}" if folder else new_folder_path(spark, name)


def _replay_as_stream(
    job: Callable[[DataFrame], DataStreamWriter], rows: DataFrame, folder: str | None
) -> None:
    with (
        nullcontext(folder) if folder else working_folder(rows.sparkSession, "replay")
    ) as root:
        run_until_caught_up(
            job(replay_as_stream(rows, f"{root}/source")), f"{root}/progress"
        )
