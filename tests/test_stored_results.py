"""Tests for the output and idempotency of jobs that persist their results."""

import csv
from datetime import timedelta

import pytest

from tests.support import LANDED_AT, assert_same_rows, car_path
from zonetally.operators import loading, redelivery
from zonetally.operators.ledger import Ledger
from zonetally.plans import audit, warehouse
from zonetally.sinks.tables import MissingTableError


def read_parts(folder) -> list[list[str]]:
    text = "".join(part.read_text() for part in sorted(folder.glob("*.csv")))
    return list(csv.reader(text.splitlines(keepends=True)))


def test_ledger_reprocesses_only_files_landed_since_last_run(spark, snapshot, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    for day in (1, 2):
        snapshot.file("RAW", car_path(day), "1\n")
    ledger.catch_up(snapshot.lake(spark), run=1)

    snapshot.rows["zone_objects"][1] = (
        car_path(2),
        "RAW",
        LANDED_AT + timedelta(days=1),
    )
    snapshot.rows["zone_lines"] += [(car_path(day), "RAW", 2, "2") for day in (1, 2)]
    for _ in range(2):
        ledger.catch_up(snapshot.lake(spark), run=2)
    actual = (
        ledger.read().select("path", "raw_records", "first_run", "last_run").collect()
    )
    assert_same_rows(actual, [(car_path(1), 1, 1, 1), (car_path(2), 2, 1, 2)])
    assert ledger.table.version == 2


def test_snapshot_reload_is_idempotent(spark, snapshot, tmp_path):
    snapshot.file("ANALYTIC", car_path(), "id\n1,a\n1,a\n")
    snapshot.loaded("north", "cars", [["1", "a"]])
    args = (spark, snapshot.write(), str(tmp_path / "warehouse"))
    results = [warehouse.warehouse_snapshot_reload(*args).first()[3:] for _ in range(2)]
    assert results == [("reloaded", 1, 2), ("unchanged", 2, 2)]


def test_batch_upsert_is_idempotent(spark, snapshot, tmp_path):
    snapshot.file("ANALYTIC", car_path(), "id\n1,a\n1,b\n")
    lake = snapshot.lake(spark)
    table = loading.open_keyed_warehouse(spark, str(tmp_path / "keyed"))
    for _ in range(2):
        loading.upsert_deliveries(lake, lake.deliveries("ANALYTIC"), table)
    assert (table.version, table.read().first().row_values) == (1, ["1", "a", None])


def test_audit_log_merge_is_idempotent(spark, snapshot, tmp_path):
    snapshot.rows["audit_logs"] = [(1, None, "a", "new")]
    purged_rows = [(2, None, "b", ""), (2, None, None, "z")]
    snapshot.rows["audit_copies"] = [(1, LANDED_AT, "a", "old"), *purged_rows]
    args = (spark, snapshot.write(), str(tmp_path / "merged"))
    for action in ("updated", "unchanged"):
        expected = [(1, None, "a", "new", action), (2, None, "b", "", "kept")]
        assert_same_rows(audit.audit_log_merge(*args).collect(), expected)


def test_certify_writes_valid_records_and_quarantines_invalid_ones(
    spark, snapshot, tmp_path
):
    snapshot.file("RAW", car_path(), '1,a,x\n1,"a\nb",2\n1,c,3\nNA,d,4\n2,"e,f"\n')
    redelivery.certify(
        snapshot.lake(spark), str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert read_parts(tmp_path / "good" / car_path()) == [["1", "a\nb", "2"]]
    assert read_parts(tmp_path / "bad" / car_path()) == [
        ["1", "type", "price", "1", "a", "x"],
        ["3", "duplicate", "", "1", "c", "3"],
        ["4", "required", "vehicle_id", "NA", "d", "4"],
        ["5", "width", "", "2", "e,f"],
    ]


def test_missing_typed_table_error_includes_table_name(spark, snapshot):
    with pytest.raises(MissingTableError, match="invoices"):
        warehouse.typed_table_control_totals(
            spark, snapshot.write(), ["datasets", "invoices"]
        )
