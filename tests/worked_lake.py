"""A synthetic lake small enough to verify each plan's expected output by hand.

It contains four deliveries of one table, from 14 to 20 March. A has one record rejected by
validation. B redelivers A, silently drops one record and reformats a price. C has an invalid
manifest and exists only in RAW. D has no manifest, a duplicate key and a rejected record that
still reached the downstream zones. The warehouse still holds B.
"""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SnapshotBuilder, get_manifest_path

A, B, C, D = [f"m/CAR/DAILY/Files/202503{day}/CAR.csv" for day in (14, 16, 17, 20)]
TRIMS = D.replace(".csv", "trims.csv")
PRICES = D.replace(".csv", "prices.csv")
UNROUTED_PATH = "m/CAR/other.csv"
ERRORS_A, ERRORS_D = [f"m/CAR/DAILY/Errors/202503{day}_CAR.csv" for day in (14, 20)]
NULL = "Failed null check"
CAP_ID = "Failed CapId value"
FIRST_HOP = "RAW>CERT"
SECOND_HOP = "CERT>ANALYTIC"
CALL = datetime(2025, 3, 14, 3)
RETRY = datetime(2025, 3, 14, 3, 30)

HEADER = "vehicle_id,vehicle_code,retail_value"
LATEST_RECORDS = "1,a,10 1,a,10 2,b,x 4,d,40"
# Maps each file path to its records in RAW, CERT and ANALYTIC.
FILES = {
    A: ("1,a,10 2,b,20 3,b,30", "1,a,10 2,b,20", f"{HEADER} 1,a,10 2,b,20"),
    B: ("3,b,30 1,a,10 2,b,20", "3,b,30 1,a,10 2,b,20", f"{HEADER} 3,b,30 1,a,10.0"),
    C: ("1,a,10", None, None),
    D: (LATEST_RECORDS, LATEST_RECORDS, f"vehicle_id,Vehicle_Code {LATEST_RECORDS}"),
    TRIMS: (None, "1", None),
    PRICES: (None, "1 9", None),
}


def march_date(day: int | None) -> date | None:
    return day and date(2025, 3, day)


def build_snapshot(folder: Path) -> str:
    builder = SnapshotBuilder(folder)
    routes = {"": "car_values", "trims": "car_trims", "prices": "car_prices"}
    builder.feed("CAR", "DAILY", "CAR", routes)
    builder.rows.update(
        name_keys=[("CARtrims.csv", "T")], key_tables=[("T", "car_trims")]
    )
    key_column = "vehicle_id INTEGER required key"
    builder.table(
        "car_values", key_column, "vehicle_code STRING", "retail_value NUMERIC"
    )
    builder.table("car_trims", key_column)
    builder.table("car_prices", key_column)
    manifest_totals = {A: "3", B: f"3\nReplaces,{A}", C: "x"}
    for path, zone_records in FILES.items():
        midnight = datetime.strptime(path.split("/")[-2], "%Y%m%d")
        landing_hours = {"RAW": 0, "CERT": 1, "ANALYTIC": 8 if path == D else 2}
        for zone, records in zip(landing_hours, zone_records):
            if records:
                landed_at = midnight + timedelta(hours=landing_hours[zone])
                builder.file(zone, path, records.replace(" ", "\n") + "\n", landed_at)
        if path in manifest_totals:
            manifest_text = f"Key,Value\nTotal Records,{manifest_totals[path]}\n"
            builder.file("RAW", get_manifest_path(path), manifest_text, midnight)
    builder.file("RAW", UNROUTED_PATH, "")
    builder.lines("reject_lines", "RAW", ERRORS_A, f"3,b,30,{NULL},{CAP_ID}\n")
    builder.lines(
        "reject_lines", "RAW", ERRORS_D, f"2,b,x,{NULL}\n4,d,40,failed_volume check\n"
    )
    builder.loaded("m", "car_values", [["3", "b", "30"], ["1", "a", "10.0"]])
    failed_payload = (
        '{"market":"m","table":"car_values","client":"c","status":500,"latency_ms":7}'
    )
    retry_payload = '{"retry_of":1,"status":200,"latency_ms":3}'
    first_call = (1, CALL, "a", failed_payload)
    builder.rows["audit_logs"] = [
        first_call,
        (2, RETRY, "a", retry_payload),
        (5, None, None, "{"),
    ]
    builder.rows["audit_copies"] = [
        first_call,
        first_call,
        (2, RETRY, "a", "[]"),
        (3, CALL, "a", "{}"),
    ]
    for table_name in ("orders", "lineitem", "customer", "events"):
        pq.write_table(pa.table({"n": [1, None, 2]}), folder / f"{table_name}.parquet")
    return builder.write()
