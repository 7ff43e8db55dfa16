"""Tests for control totals aggregated per block."""

from tests.support import assert_matches_sql, car_path
from zonetally.plans import losses


def test_block_totals_match_per_cell_totals_for_all_value_formats(spark, snapshot):
    # Synthetic cell values, some intentionally malformed.
    cells = [
        " 7 ",
        "+1",
        ".5",
        "5.",
        "1E2",
        "0.0000000005",
        "9" * 25,
        '"3"',
        '"NA"',
        '""',
        "1.2.3",
    ]
    cells += ['"4\n"', '"1""2"', '1"2"', " ", "-", "٣", "2024-01-01", "-0", "007"]
    for day, cell in enumerate(cells, start=1):
        snapshot.file("RAW", car_path(day), f"1,{cell}\n\n2,3.25\n")
        snapshot.file("ANALYTIC", car_path(day), f"\na,b,c\n{cell},1,2,x\n")
    snapshot.file("CERT", car_path(), " \n")
    data_dir = snapshot.write()
    assert_matches_sql(
        losses.control_totals(spark, data_dir).collect(), data_dir, "control_totals"
    )
