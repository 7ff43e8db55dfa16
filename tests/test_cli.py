"""Test the CLI against real directories and catalog tables."""

import json
from pathlib import Path

import pytest

from tests.support import car_path
from zonetally import cli
from zonetally.plans.registry import PLANS


@pytest.fixture(scope="module")
def config(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("live")
    file_contents = {
        f"RAW/{car_path()}": "1,2.5\r\n2,1\r\n",
        f"ANALYTIC/{car_path()}": "id,price\n1,2.5\n",
        "errors/north/CARS/DAILY/Errors/20250310_CAR.csv": "2,1,Failed Volume check\n",
    }
    for path, text in file_contents.items():
        (root / path).parent.mkdir(parents=True)
        (root / path).write_bytes(text.encode())
    spark.sql("CREATE DATABASE vehicles_north")
    spark.sql("SELECT 1 AS id, 2.5 AS price").write.saveAsTable("vehicles_north.cars")
    settings = json.loads(
        (Path(__file__).parents[1] / "examples" / "lake.json").read_text()
    )
    settings["zones"] = {zone: str(root / zone) for zone in settings["zones"]}
    settings["error_zones"] = {"RAW": str(root / "errors")}
    (root / "lake.json").write_text(json.dumps(settings))
    return ["--config", str(root / "lake.json")]


def test_reconcile_reads_columns_and_counts_from_warehouse(spark, config):
    cli.main(["reconcile", *config, "--table", "cli_report", "--create-table"])
    (row,) = spark.table("cli_report").collect()
    assert (row.raw_records, row.raw_column, row.warehouse_status) == (2, 2, "Match")
    assert dict(row.analytic_col_sums) == {"id": "1", "price": "2.5"}


def test_errors_command_writes_report(spark, config):
    cli.main(
        [
            "errors",
            *config,
            "--table",
            "cli_errors",
            "--run-time",
            "2025-01-02T03:04:05",
        ]
    )
    (row,) = spark.table("cli_errors").collect()
    assert (row.processed_time, row.failed_volume_check) == ("03:04-05", 1)


def test_runs_plan_on_captured_snapshot(spark, config, tmp_path):
    data_dir_args = ["--data-dir", str(tmp_path)]
    cli.main(["capture", *config, *data_dir_args])
    cli.main(["run", "warehouse_totals_check", *data_dir_args, "--table", "cli_totals"])
    rows = spark.table("cli_totals").collect()
    actual = {row.column_name: (row.table_total, row.status) for row in rows}
    assert actual == {"id": ("1", "Match"), "price": ("2.5", "Match")}


def test_lists_all_plans_with_descriptions(capsys):
    cli.main(["plans"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: plan.__doc__ for name, plan in PLANS.items()}
