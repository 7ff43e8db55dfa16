"""Reconcile CSV deliveries across lake zones and a warehouse."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from zonetally import jobs
from zonetally.functions import times
from zonetally.functions.failures import FAILURE_MARKERS
from zonetally.lake import Lake
from zonetally.plans.registry import PLANS
from zonetally.session import build_session
from zonetally.sinks import snapshot, tables
from zonetally.sources.configuration import open_error_zones, open_lake
from zonetally.sources.jdbc import AuditDatabase

VARIANTS = {
    "from-raw": jobs.FROM_RAW,
    "all-zones": jobs.ALL_ZONES,
    "exact-names": jobs.EXACT_NAMES,
    "latest-delivery": jobs.LATEST_DELIVERY,
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    options.command(options)


def reconcile(options: Namespace) -> None:
    """Append the reconciliation report of a live lake to a table."""
    lake = _open_lake_from_options(options)
    variant = VARIANTS[options.variant]
    variant = replace(
        variant, rules=replace(variant.rules, named_only=options.named_only)
    )
    if options.create_table and not tables.exists(lake.spark, options.table):
        tables.create(lake.spark, options.table, variant.schema)
    jobs.run_reconciliation(
        lake,
        options.table,
        options.run_time,
        variant,
        options.dataset,
        options.issue_table,
    )


def errors(options: Namespace) -> None:
    """Append the failure counts of a live lake's error files to a table."""
    folders = open_error_zones(build_session(), options.config, options.under)
    markers = options.marker or FAILURE_MARKERS
    jobs.run_error_report(
        folders, options.table, options.run_time, markers, options.dataset
    )


def audit(options: Namespace) -> None:
    """Append the audit log of the configured database to a table."""
    database = AuditDatabase(**options.config["audit_database"])
    jobs.run_audit_ingest(
        build_session(), database, options.table, options.quarantine_table
    )


def capture(options: Namespace) -> None:
    """Write a snapshot of a live lake."""
    snapshot.write_snapshot(_open_lake_from_options(options), options.data_dir)


def run(options: Namespace) -> None:
    """Run a plan on a snapshot, and show its result or store it as a new table."""
    result = PLANS[options.plan](build_session(), options.data_dir)
    if options.table:
        tables.create_table(result, options.table)
    else:
        result.show(truncate=False)


def plans(_: Namespace) -> None:
    """List the plans."""
    for name, plan in PLANS.items():
        print(f"{name:30}{plan.__doc__}")


def _open_lake_from_options(options: Namespace) -> Lake:
    return open_lake(build_session(), options.config, options.under)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="zonetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (reconcile, errors, audit, capture, run, plans):
        parsers[command] = subparsers.add_parser(command.__name__, help=command.__doc__)
        parsers[command].set_defaults(command=command)

    def option(
        commands: list[Callable], name: str, purpose: str, **settings: object
    ) -> None:
        for command in commands:
            parsers[command].add_argument(name, help=purpose, **settings)

    reports = [reconcile, errors]
    table = "a catalog table, or a Parquet folder if it contains a slash"
    option(
        [*reports, audit, capture],
        "--config",
        "a JSON file",
        type=_json_file,
        required=True,
    )
    option([*reports, audit], "--table", table, required=True)
    option(
        [*reports, capture], "--under", "only this subfolder of each zone", default=""
    )
    option(reports, "--dataset", "only this dataset; repeatable", action="append")
    option(
        reports,
        "--run-time",
        "ISO-8601",
        type=datetime.fromisoformat,
        default=times.utc_now(),
    )
    option(
        [reconcile],
        "--variant",
        "which files to take",
        choices=VARIANTS,
        default="from-raw",
    )
    option(
        [reconcile],
        "--named-only",
        "only files named after their dataset",
        action="store_true",
    )
    option(
        [reconcile],
        "--issue-table",
        "for skipped and incomplete files; else <table>_issues",
    )
    option(
        [reconcile],
        "--create-table",
        "create a missing report table",
        action="store_true",
    )
    option([errors], "--marker", "a phrase to count; repeatable", action="append")
    option([audit], "--quarantine-table", "for rows with invalid JSON", required=True)
    option([run], "plan", "see the command plans", choices=PLANS, metavar="plan")
    option([run, capture], "--data-dir", "the folder of the snapshot", required=True)
    option([run], "--table", table)
    return parser
