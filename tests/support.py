"""Test helpers for building small snapshots and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from zonetally.plans import sql
from zonetally.sources.snapshot import SCHEMAS, read_lake

LANDED_AT = datetime(2025, 3, 10, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def car_path(day: int = 10, market: str = "north") -> str:
    return f"{market}/CARS/DAILY/Files/202503{day:02d}/CAR.csv"


def get_manifest_path(path: str) -> str:
    return path.removesuffix(".csv") + ".metadata.csv"


class SnapshotBuilder:
    """Collects the rows of a snapshot's tables, as tuples in column order."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows = {name: [] for name in SCHEMAS}

    def feed(
        self, dataset: str, cadence: str, prefix: str, routes: dict, dated: bool = False
    ):
        self.rows["datasets"].append((dataset, cadence, prefix, dated))
        self.rows["prefix_routes"] += [
            (dataset, key, table) for key, table in routes.items()
        ]

    def table(self, name: str, *column_specs: str):
        """Add a table from ``<name> <type> [required] [key]`` specs, leaving gaps in ordinals."""
        for index, (column, data_type, *flags) in enumerate(
            map(str.split, column_specs)
        ):
            row = (
                name,
                2 * index + 1,
                column,
                data_type,
                "required" in flags,
                "key" in flags,
            )
            self.rows["warehouse_columns"].append(row)

    def file(
        self, zone: str, path: str, text: str, landed_at=LANDED_AT, line_numbers=None
    ):
        self.rows["zone_objects"].append((path, zone, landed_at))
        self.lines("zone_lines", zone, path, text, line_numbers)

    def manifest(self, path: str, total: object, landed_at=LANDED_AT):
        self.file(
            "RAW",
            get_manifest_path(path),
            f"Key,Value\nTotal Records,{total}\n",
            landed_at,
        )

    def lines(self, table: str, zone: str, path: str, text: str, line_numbers=None):
        numbered_lines = zip(line_numbers or count(1), text.split("\n")[:-1])
        self.rows[table] += [
            (path, zone, line_no, line) for line_no, line in numbered_lines
        ]

    def loaded(self, market: str, table: str, rows: Iterable[list]):
        self.rows["warehouse_rows"] += [(market, table, cells) for cells in rows]

    def write(self) -> str:
        self.folder.mkdir(exist_ok=True)
        for name, rows in self.rows.items():
            fields = [field.split() for field in SCHEMAS[name].split(",")]
            columns = {
                column: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
                for index, (column, data_type) in enumerate(fields)
            }
            pq.write_table(pa.table(columns), self.folder / f"{name}.parquet")
        return str(self.folder)

    def lake(self, spark):
        return read_lake(spark, self.write())


def run_duckdb_query(data_dir: str, query: str, describe: bool = False) -> list[tuple]:
    """Run a DuckDB query against a snapshot. The query can reference the shared CTEs."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.execute(
            "DESCRIBE " * describe + sql.prepend_shared_ctes(query)
        ).fetchall()


def assert_matches_sql(rows: list, data_dir: str, plan_name: str) -> None:
    """Assert that a plan's rows and column names match those of its reference SQL query."""
    columns = [
        column
        for column, *_ in run_duckdb_query(
            data_dir, sql.read_query(plan_name), describe=True
        )
    ]
    assert list(rows[0].asDict()) == columns
    assert_same_rows(rows, run_duckdb_query(data_dir, sql.read_query(plan_name)))


def to_multiset(rows: Iterable) -> Counter:
    """Normalize Spark or DuckDB rows to a multiset, rounding floats to nine significant digits."""
    return Counter(map(_normalize_value, rows))


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, absent: {missing[:3]}"


@contextmanager
def side_by_side(run: Callable, names: Iterable[str]) -> Iterator[dict[str, Future]]:
    """Call ``run`` concurrently for each name. Small Spark jobs mostly wait, so this saves minutes."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(run, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_params(request, param_name: str) -> list[str]:
    """Return a parameter's values across the selected tests in the requesting module."""
    items = [item for item in request.session.items if item.module is request.module]
    return [
        item.callspec.params[param_name] for item in items if hasattr(item, "callspec")
    ]


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )
