"""Generate a small synthetic data lake snapshot full of malformed data and edge cases."""

import json
from datetime import datetime, timedelta
from itertools import accumulate, count
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SnapshotBuilder, get_manifest_path

ID = "vehicle_id INTEGER required key"
CODE = "vehicle_code STRING required"
VALUATION_COLUMNS = (
    "reg_year INTEGER key",
    "plate STRING",
    "mileage INTEGER",
    "retail_value NUMERIC",
)
TABLES = {
    "car_values": (
        ID,
        CODE,
        *VALUATION_COLUMNS,
        "trade_value NUMERIC",
        "valued_on DATE",
        "remark STRING",
    ),
    "van_values": (
        ID,
        "remark STRING",
        CODE,
        *VALUATION_COLUMNS,
        "plate STRING",
        "valued_on DATE",
    ),
    "fleet_trims": (ID, CODE, "weight NUMERIC required"),
    "fleet_prices": (CODE, ID, "list STRING key", "price NUMERIC", "since TIME"),
    "notes": ("note STRING",),
}
SAMPLE_VALUES_BY_TYPE = {
    "INTEGER": [
        "0",
        "-1",
        " 7 ",
        "+3",
        "007",
        "1.0",
        "1e2",
        str(2**63),
        "x1",
        "٣",
        "\t4",
    ],
    "NUMERIC": [
        "1.50",
        "1.5",
        "-.5",
        "2.",
        "15E-1",
        " 3 ",
        "0.0000000005",
        "1,250",
        "inf",
        "5\n",
    ],
    "DATE": [
        "2024-02-29",
        "2025-02-29",
        "2025-3-1",
        " 2025-03-01",
        "0000-01-01",
        "1500-01-01",
    ],
    "STRING": [
        "UNKNOWN",
        "a,b",
        'a "b"',
        "a\n\nb",
        " ",
        "É",
        "🚐",
        "a|b",
        "\r",
        '"',
        "x" * 300,
    ],
}
NULL_SAMPLES = ["", "NA", "null", "#N/A N/A"]
ERROR_MESSAGES = [
    "Failed null check",
    "record 7: Failed CapId value; Failed null check, again Failed null check",
    "Failed unique check",
    'Failed Volume check\n  in step "x"',
    "Failed CapCode value",
    "FAILED_year  column\nvalue",
    "failed date format",
    "no reason",
]
MANIFEST_TEMPLATES = [
    "Key,Value\nTotal Records,{total}\nReplaces,{other}\n",
    "Key,Value\nReplaces,{other}\nTotal Records,{total}.0\nTotal Records,1\n",
    '\nValue,Note,Key,Key\nTotal Records,,x\n" {total} ",,Total Records\n',
    "Key,Value\nTotal Records,{total}\n",
    "Key,Value\nTotal Records,1e1\n",
    "Key,Value\nTotal Records\nTotal Records,3\nReplaces,{other}\n",
    "Key,Value\nTotal Records,9223372036854775808\n",
    "key,Value\nTotal Records,{total}\n",
    "",
]
PAYLOADS = [
    None,
    "",
    " null ",
    "true",
    "-1.5e3",
    '"{\\"status\\":500}"',
    '[{"status":500},[1,"2",null]]',
    '{"status":500} tail',
    '{"status":500},1',
    '{"status":500}]',
    '{"status":500,}',
    '{"status":NaN}',
    '{"status":500,"st\\u0061tus":500}',
    '{"status":500,"error":{"code":"E","code":"F"}}',
    '{"status":500.0,"latency_ms":"3","client":7,"error":{"code":5},"request":{"vehicle_ids":{}}}',
    '{"status":9223372036854775808,"latency_ms":1e2,"Client":"c","request":{"vehicle_ids":"1"}}',
    '\n{ "st\\u0061tus" : 404, "a.b": 1, "a": {"b": 2, "x\\":1, 2": "y\\\\", "": [":", {}]} }',
    '{"error":{"code":"E\\n1"},"request":{"vehicle_ids":[1,null,"x"]},"client":""}',
]


def build_snapshot(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    builder = SnapshotBuilder(output_dir)
    _add_catalog(builder)
    table_by_path = _get_data_file_tables()
    for path, table in table_by_path.items():
        _add_file(builder, rng, path, table, other=rng.choice(list(table_by_path)[:6]))
    builder.file("STAGING", next(iter(table_by_path)), "1,a\n")
    builder.file(
        "RAW", "north/VALS/MONTHLY/Files/20250101/orphan.metadata.csv", "Key,Value\n"
    )
    builder.lines(
        "zone_lines", "RAW", "north/VALS/MONTHLY/Files/20250401/VAL.csv", "1,unlisted\n"
    )
    for zone, path in [
        ("RAW", "x.csv"),
        ("CERT", "a/b.csv"),
        ("RAW", "a/b/20250230_x.csv"),
    ]:
        builder.lines(
            "reject_lines",
            zone,
            path,
            f'{ERROR_MESSAGES[0]}\n1,"{ERROR_MESSAGES[1]}"\n',
        )
    builder.loaded("west", "car_values", [["1", None], []])
    builder.loaded("north", "not_in_catalog", [["1"]])
    _add_audit_log(builder, rng)
    for rows in builder.rows.values():
        rng.shuffle(rows)
    data_dir = builder.write()
    typed_columns = {
        "n": [2**62, 2**62, None],
        "x": [nan, 1.5, -inf],
        "s": ["1", None, ""],
    }
    for name in ("orders", "lineitem", "customer", "events"):
        pq.write_table(pa.table(typed_columns), output_dir / f"{name}.parquet")
    return data_dir


def _add_catalog(builder: SnapshotBuilder) -> None:
    for name, columns in TABLES.items():
        builder.table(name, *columns)
    fleet_tables = {
        "Trim": "fleet_trims",
        "Price": "fleet_prices",
        "Axle": "fleet_axles",
    }
    builder.feed("FLEET", "DAILY", "FLEET_", fleet_tables, dated=True)
    builder.feed("VALS", "MONTHLY", "VAL", {"": "car_values", "van": "van_values"})
    builder.feed("FREE", "WEEKLY", "", {"notes": "notes"})
    builder.feed("SILENT", "DAILY", "S", {})
    builder.rows["prefix_routes"] *= 2
    key_by_name = {
        "VAL.csv": "Vans",
        "a b+c%20.csv": "Notes",
        "FLEET_Axle.csv": "Trims",
        "x.csv": "Lost",
    }
    table_by_key = {
        "Vans": "van_values",
        "Notes": "notes",
        "Trims": "fleet_trims",
        "Gone": "no_table",
    }
    builder.rows["name_keys"] += [*key_by_name.items(), ("gone.csv", "Gone")]
    builder.rows["key_tables"] += table_by_key.items()


def _get_data_file_tables() -> dict[str, str]:
    table_by_path = {}
    for market in ("north", "süd"):
        for folder in (
            "20241101",
            "20250105",
            "_again/20250105",
            "20250131",
            "20250601",
            "202503",
        ):
            table_by_path[f"{market}/VALS/MONTHLY/Files/{folder}/VAL.csv"] = (
                "car_values"
            )
        for day in (9, 10, 13, 14, 15, 19):
            for key, table in (("Trim", "fleet_trims"), ("Price", "fleet_prices")):
                table_by_path[
                    f"{market}/FLEET/DAILY/Files/202503{day:02d}/FLEET_{day}_{key}.csv"
                ] = table
    for day in range(1, 7):
        table_by_path[f"north/FREE/WEEKLY/Files/2025020{day}/notes.csv"] = "notes"
    return table_by_path | {
        "north/VALS/MONTHLY/Files/20250230/VALvanVAL.csv.csv": "van_values",
        "north/VALS/MONTHLY/Files/old_schema/20250201/VALvan.csv": "van_values",
        "north/VALS/MONTHLY/Files/20250201/VAL.schema.csv": "notes",
        "north/VALS/MONTHLY/Files/20250201/.VAL.csv": "notes",
        "north/VALS/MONTHLY/Files/20250201/VAL.CSV": "notes",
        "süd/VALS/MONTHLY/Files/VAL.csv": "car_values",
        "north/FLEET/DAILY/Files/20250311/FLEET_Axle.csv": "fleet_trims",
        "north/FLEET/DAILY/Files/20250311/FLEET_1_Axle.csv": "fleet_trims",
        "north/FLEET/DAILY/Files/20250312/FLEET_Price.csv": "fleet_prices",
        "north/OTHER/Files/Files/20250301/a b+c%20.csv": "notes",
        "north/x:[1].csv": "notes",
        "north/x.csv": "notes",
        "north/gone.csv": "notes",
        "VAL.csv": "van_values",
    }


def _add_file(
    builder: SnapshotBuilder, rng: Random, path: str, table: str, other: str
) -> None:
    columns = [column.split() for column in TABLES[table]]
    # Use only a few seeds so that deliveries overlap and some are exact duplicates.
    content_rng = Random(rng.choice([1, 1, 2, 3]))
    rows = [
        _random_row(content_rng, columns)
        for _ in range(rng.choice([0, 4, 12, 12, 12, 30]))
    ]
    rows += rows[:1] * rng.choice([0, 0, 0, 9])
    landed_at = datetime(2025, 3, 9) + timedelta(hours=rng.randrange(0, 300, 6))
    if rng.random() < 0.85:
        manifest = rng.choice(MANIFEST_TEMPLATES[:5] * 2 + MANIFEST_TEMPLATES).format(
            total=len(rows), other=other
        )
        delay = timedelta(days=rng.choice([0, 4]))
        builder.file("RAW", get_manifest_path(path), manifest, landed_at + delay)
    for zone, reject_zone in (("RAW", "RAW"), ("CERT", "CERTIFY"), ("ANALYTIC", None)):
        column_names = [name for name, *_ in columns]
        header = rng.choice(
            [column_names] * 4
            + [column_names[::-1], [" Vehicle_ID"], [*column_names, "x"]]
        )
        if rng.random() < 0.9:
            text = _text(rng, rows if reject_zone else [header, *rows])
            builder.file(
                zone,
                path,
                text if rng.random() < 0.97 else "",
                landed_at,
                _generate_line_numbers(rng),
            )
        landed_at += rng.choice(
            [timedelta(hours=6), timedelta(hours=7), timedelta(seconds=-0.5)]
        )
        landed_at += timedelta(seconds=rng.choice([0, 0, 1.7]))
        rejected_rows = [
            [*row, *rng.sample(ERROR_MESSAGES, 2)]
            for row in rows
            if rng.random() < 0.15
        ]
        prefix, separator, suffix = path.partition("/Files/")
        if reject_zone and separator:
            reject_path = f"{prefix}/Errors/{'_'.join(suffix.rsplit('/', 1))}"
            text = _text(rng, rejected_rows)
            builder.lines(
                "reject_lines",
                reject_zone,
                reject_path,
                text,
                _generate_line_numbers(rng),
            )
        if not reject_zone and rng.random() < 0.2:
            builder.loaded(path.split("/")[0], table, rows * rng.choice([1, 1, 2]))
        rows = _perturb_rows(rng, rows, columns)


def _random_row(rng: Random, columns: list[list[str]]) -> list[str]:
    cells = [_random_cell(rng, data_type) for _, data_type, *_ in columns]
    return rng.choice([cells] * 12 + [cells[:-1] or cells, [*cells, "surplus"]])


def _random_cell(rng: Random, data_type: str) -> str:
    if rng.random() < 0.25:
        return rng.choice(SAMPLE_VALUES_BY_TYPE.get(data_type, []) + NULL_SAMPLES)
    return "2025-03-01" if data_type == "DATE" else str(rng.randint(1, 14))


def _perturb_rows(
    rng: Random, rows: list[list[str]], columns: list[list[str]]
) -> list[list[str]]:
    if rng.random() < 0.3:
        return rows
    sampled_rows = [list(row) for row in rows if rng.random() < 0.85]
    for row in rng.sample(sampled_rows, len(sampled_rows) // 4):
        col_index = rng.randrange(min(len(row), len(columns)))
        row[col_index] = rng.choice(
            [_random_cell(rng, columns[col_index][1]), row[col_index] + ".0"]
        )
    return rng.choice(
        [
            sampled_rows,
            sampled_rows,
            sampled_rows[::-1],
            sampled_rows + sampled_rows[:2],
        ]
    )


def _text(rng: Random, rows: list[list[str]]) -> str:
    def format_cell(cell: str) -> str:
        should_quote = any(char in cell for char in ',"\n') or rng.random() < 0.1
        return '"' + cell.replace('"', '""') + '"' if should_quote else cell

    lines = [",".join(map(format_cell, row)) for row in rows]
    for bad_line, probability in (
        ("", 0.3),
        (" \t", 0.2),
        (",,", 0.1),
        ('1,a"b,c"d', 0.1),
        ('2,17"', 0.06),
    ):
        if rng.random() < probability:
            lines.insert(rng.randint(0, len(lines)), bad_line)
    return "".join(f"{line}\n" for line in lines)


def _generate_line_numbers(rng: Random):
    """Return an iterator of increasing line numbers with an arbitrary start and random gaps."""
    steps = (rng.choice([1, 1, 1, 2, 30, 5000]) for _ in count())
    return accumulate(steps, initial=rng.choice([1, 0, -70, 2**40]))


def _add_audit_log(builder: SnapshotBuilder, rng: Random) -> None:
    log_ids = [-(2**63), -5, *rng.sample(range(4000, 4300), 240), 2**63 - 1]
    for log_id in log_ids:
        fields = {
            "market": rng.choice(["north", "süd", "west"]),
            "table": rng.choice(list(TABLES)),
            "client": rng.choice(["a", "b", "c", None]),
            "status": rng.choice([200, 200, 400, 503, None]),
            "latency_ms": rng.randrange(20),
            "retry_of": log_id - rng.choice([1, 1, 1, 2, 0, -1, 10**6]),
        }
        payload = rng.choice(PAYLOADS) if rng.random() < 0.35 else json.dumps(fields)
        timestamp = datetime(2025, 3, 9) + timedelta(
            hours=rng.choice([2.5, 2.5, 2.5, 96, 282])
        )
        timestamp += timedelta(microseconds=rng.choice([0, 0, 1, 120000]))
        timestamp = rng.choice([timestamp] * 9 + [None])
        row = (log_id, timestamp, rng.choice(["a", " A", None]), payload)
        if abs(log_id) > 5000 or rng.random() < 0.9:
            builder.rows["audit_logs"].append(row)
        modified_row = rng.choice(
            [(log_id, None, *row[2:]), (*row[:3], None), (*row[:3], "{}")]
        )
        copies = rng.choice([[], [row], [row] * 3, [row, modified_row], [modified_row]])
        builder.rows["audit_copies"] += copies
