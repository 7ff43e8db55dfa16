"""Tests for crash recovery and out-of-order data in streaming jobs."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import LANDED_AT, assert_same_rows, car_path, get_manifest_path
from zonetally.operators.ledger import Ledger
from zonetally.plans import streams
from zonetally.sinks.versioned import StoredWarehouse
from zonetally.sources.snapshot import AUDIT_SCHEMA, LINES_SCHEMA, OBJECTS_SCHEMA
from zonetally.storage import HadoopPath
from zonetally.streaming import arrivals, audit, errors
from zonetally.streaming.replay import replay_as_stream, run_until_caught_up

HOUR = timedelta(hours=1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the source and runs a job until it catches up.

    With ``crash``, the job first fails right after publishing its first change, before Spark
    commits the micro-batch to the checkpoint, so the batch is replayed on restart.
    """
    source_dir = str(tmp_path / "source")
    checkpoint_dir = str(tmp_path / "progress")
    original_publish = HadoopPath.publish_text

    def publish_then_fail(path, text):
        original_publish(path, text)
        raise InterruptedError

    def append_and_run(job, schema: str, rows: list[tuple], crash: bool = False):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        writer = job(spark.readStream.schema(schema).parquet(source_dir))
        if crash:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(HadoopPath, "publish_text", publish_then_fail)
                run_until_caught_up(writer, checkpoint_dir)
        run_until_caught_up(writer, checkpoint_dir)

    return append_and_run


def test_replay_emits_all_rows_across_micro_batches(spark, tmp_path):
    batches = []
    stream_df = replay_as_stream(
        spark.range(100, numPartitions=8), str(tmp_path / "source"), batches=4
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    run_until_caught_up(writer, str(tmp_path / "progress"))
    assert len(batches) == 4
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))


def test_streaming_plan_resumes_from_existing_folder(spark, snapshot, tmp_path):
    snapshot.rows["audit_logs"] = [(1, LANDED_AT, "a", "{}")]
    args = (spark, snapshot.write(), str(tmp_path / "run"))
    assert [streams.stream_audit_hourly(*args).first().calls for _ in range(2)] == [
        1,
        1,
    ]
    assert (
        audit.open_hourly_table(spark, str(tmp_path / "run/audit-hours")).version == 1
    )


def test_manifest_can_arrive_before_data_file(spark, snapshot, deliver, tmp_path):
    snapshot.manifest(car_path(), 2)
    for zone, text in (
        ("RAW", "1\n2\n"),
        ("CERT", "1\n2\n"),
        ("ANALYTIC", "id\n1\n2\n"),
    ):
        snapshot.file(zone, car_path(), text)
    lake = snapshot.lake(spark)
    ledger = Ledger(spark, str(tmp_path / "ledger"))

    def job(stream_df):
        return arrivals.reconcile_arrivals(stream_df, lambda: lake, ledger)

    deliver(
        job, OBJECTS_SCHEMA, [(get_manifest_path(car_path()), "RAW", LANDED_AT + HOUR)]
    )
    assert ledger.read().collect() == []
    deliver(job, OBJECTS_SCHEMA, snapshot.rows["zone_objects"][1:], crash=True)
    actual = (
        ledger.read()
        .select("path", "source_count", "state", "last_landed_at")
        .collect()
    )
    assert_same_rows(actual, [(car_path(), 2, "balanced", LANDED_AT + HOUR)])


def test_stale_snapshot_is_ignored_and_newer_empty_snapshot_clears_rows(
    spark, snapshot, deliver, tmp_path
):
    snapshot.file("ANALYTIC", car_path(5, "north"), "id\n5\n5\n")
    snapshot.file("ANALYTIC", car_path(5, "south"), "id\n5\n")
    snapshot.file("ANALYTIC", car_path(4, "north"), "id\n4\n", LANDED_AT + HOUR)
    snapshot.file("ANALYTIC", car_path(6, "south"), "id\n")
    lake = snapshot.lake(spark)
    warehouse = StoredWarehouse(spark, str(tmp_path / "warehouse"))

    def job(stream_df):
        return arrivals.load_snapshots(stream_df, lambda: lake, warehouse)

    deliver(job, OBJECTS_SCHEMA, snapshot.rows["zone_objects"][:2], crash=True)
    deliver(job, OBJECTS_SCHEMA, snapshot.rows["zone_objects"][2:])
    actual = warehouse.read().select("path", "record_no").collect()
    assert_same_rows(actual, [(car_path(5), 1), (car_path(5), 2)])


def test_alert_is_retracted_when_later_batch_invalidates_it(spark, deliver, tmp_path):
    hop_table = arrivals.open_hop_table(spark, str(tmp_path / "hops"))

    def job(stream_df):
        return arrivals.watch_deadlines(stream_df, hop_table)

    def get_alerts(elapsed_hours: int):
        overdue_df = arrivals.find_overdue_hops(
            hop_table, LANDED_AT + elapsed_hours * HOUR
        )
        return dict(overdue_df.select("hop", "state").collect())

    deliver(
        job,
        OBJECTS_SCHEMA,
        [("a.csv", "RAW", LANDED_AT), ("a.csv", "ANALYTIC", LANDED_AT + 13 * HOUR)],
    )
    assert (get_alerts(6), get_alerts(20)) == ({}, {"RAW>CERT": "missing"})
    deliver(job, OBJECTS_SCHEMA, [("a.csv", "CERT", LANDED_AT + 6 * HOUR)], crash=True)
    assert get_alerts(20) == {"CERT>ANALYTIC": "late"}


def test_late_line_can_merge_two_records(spark, deliver, tmp_path):
    error_counts = errors.ErrorCounts(spark, str(tmp_path / "counts"))
    lines = ['1,"', "Failed null check", 'Failed null check"']
    rows = [
        ("m/CARS/a.csv", "RAW", line_no, line) for line_no, line in enumerate(lines)
    ]

    def job(stream_df):
        return errors.count_errors(stream_df, error_counts)

    deliver(job, LINES_SCHEMA, rows[1:])
    assert error_counts.totals.read().first()[3:] == (2, 2, 1)
    deliver(job, LINES_SCHEMA, rows[:1], crash=True)
    assert error_counts.totals.read().first()[3:] == (1, 1, 1)


def test_audit_rows_are_deduplicated(spark, deliver, tmp_path):
    table = audit.open_deduplicated_table(spark, str(tmp_path / "rows"))
    null_row = (1, None, None, None)
    valid_row = (1, LANDED_AT, "a", "{}")
    malformed_row = (2, LANDED_AT, "a", "{")

    def job(stream_df):
        return audit.ingest_once(stream_df, table)

    deliver(job, AUDIT_SCHEMA, [null_row, null_row, malformed_row], crash=True)
    deliver(job, AUDIT_SCHEMA, [null_row, valid_row])
    assert_same_rows(
        table.read().collect(),
        [(*null_row, None), (*valid_row, True), (*malformed_row, False)],
    )


def test_late_calls_are_counted_in_their_event_time_window(spark, deliver, tmp_path):
    hourly_table = audit.open_hourly_table(spark, str(tmp_path / "hours"))
    failed_call = (1, LANDED_AT, None, '{"status":500}')
    next_year = LANDED_AT + timedelta(days=365)

    def job(stream_df):
        return audit.watch_hourly(stream_df, hourly_table)

    deliver(
        job,
        AUDIT_SCHEMA,
        [failed_call] * 4 + [(2, next_year, None, '{"latency_ms":7}')],
    )
    deliver(job, AUDIT_SCHEMA, [failed_call], crash=True)
    expected = [(LANDED_AT, None, 5, 5, None, True), (next_year, None, 1, 0, 7, False)]
    assert_same_rows(hourly_table.read().collect(), expected)
