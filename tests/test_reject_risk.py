"""Tests for the labelled records used to train the rejection risk model."""

import pytest

from tests.support import car_path
from zonetally.models import reject_risk
from zonetally.operators import skew


@pytest.fixture
def lake(spark, snapshot, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    snapshot.file("RAW", car_path(), "1,a,5\n2,b,NA\n1,c,5\n2,b,\n3,d,7\n1,e,5\n")
    rejects = "2,b,,Failed null check\n" * 2 + "9,z,1,Failed null check\n"
    snapshot.lines(
        "reject_lines", "RAW", "north/CARS/DAILY/Errors/20250310_CAR.csv", rejects
    )
    return snapshot.lake(spark)


@pytest.mark.parametrize("lane_rows", [2, skew.LANE_ROWS])
def test_labels_and_duplicate_flags_are_independent_of_bucket_size(
    lake, monkeypatch, lane_rows
):
    monkeypatch.setattr(skew, "LANE_ROWS", lane_rows)
    rows = (
        reject_risk.label_records(lake, lake.copies("RAW"))
        .orderBy("record_no")
        .collect()
    )
    assert [row.record_no for row in rows] == [1, 2, 3, 4, 5, 6]
    assert [row.record_no for row in rows if row.rejected] == [2, 4]
    assert [row.record_no for row in rows if row.repeats_key] == [3, 4, 6]


def test_label_join_is_not_recomputed_on_reuse(lake, capsys):
    reject_risk.label_records(lake, lake.copies("RAW")).explain()
    assert "hashpartitioning" not in capsys.readouterr().out
