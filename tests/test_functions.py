"""Test column expressions on hand-picked inputs."""

from datetime import date, datetime
from decimal import Decimal
from operator import methodcaller

import pytest
from pyspark.sql import functions as F

from zonetally.catalog import Catalog, Dataset, TableColumn
from zonetally.functions import csv, failures, paths, payloads, times, values
from zonetally.operators import routing


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of a dict to its value."""

    def assert_expression(
        expression, cases: dict, schema="x string", prepare=lambda df: df
    ):
        df = prepare(spark.createDataFrame([(case,) for case in cases], schema))
        actual = [row[0] for row in df.select(expression).collect()]
        assert dict(zip(cases, actual)) == cases

    return assert_expression


def test_missing_path_segments_are_null(check):
    segments = F.array(
        paths.market(), paths.dataset(), paths.folder(), paths.filename()
    )
    cases = {"a/b/c/d": list("abcd"), "a/b": list("abab"), "a": ["a", None, None, "a"]}
    check(segments, cases | {"/a//b": ["", "a", "", "b"], "/": [""] * 4}, "path string")


def test_folder_date_is_not_validated_but_delivery_date_is(check):
    cases = {
        "20240229/f": ("2024-02-29", date(2024, 2, 29)),
        "20250229/f": ("2025-02-29", None),
        "202503/f": ("2025-03-", None),
        "20250301b/f": ("2025-03-01b", None),
        "f": (None, None),
    }
    check(F.struct(paths.folder_date(), paths.delivery_date()), cases, "path string")


def test_filename_date(check):
    cases = {"a/20250301_x.csv": date(2025, 3, 1), "20250301/x.csv": None}
    check(paths.filename_date(), cases, "path string")


def test_is_data_file_excludes_sidecars(check):
    cases = {
        "a.csv": True,
        "a.CSV": False,
        "aschema.csv": False,
        "metadata/a.csv": True,
    }
    check(paths.is_data_file(), cases, "path string")


def test_reject_path(check):
    cases = {
        "m/Files/20250301/a.csv": "m/Errors/20250301_a.csv",
        "m/Files/x/Files/y/$1.csv": "m/Errors/x/Files/y_$1.csv",
        "m/Files/a.csv": None,
    }
    check(paths.reject_path(), cases, "path string")


def test_parse_cells(check):
    cases = {
        '4,"x ""y"", z",': ["4", 'x "y", z', ""],
        ",,": ["", "", ""],
        ' "a" ,""': [' "a" ', ""],
        'a"b,c"d,e': ['a"b,c"d', "e"],
        '1,"': ["1", '"'],
        '"a\nb"': ["a\nb"],
    }
    check(csv.parse_cells("x"), cases)


def test_cell_with_many_quotes_does_not_overflow_stack(check):
    check(F.length(csv.parse_cells("x")[0]), {'"' + 'a""' * 200_000 + '"': 400_000})


def test_csv_records_round_trip(check):
    def format_and_split_records(df):
        text_df = df.withColumn("text", F.concat(csv.format_record("x"), F.lit("\n")))
        return text_df.withColumn("record", F.explode(csv.records("text")))

    rows = [("a", "b,c", 'd"e'), ("",), (" \t",), ("a\nb", "", "\r"), ('"',)]
    check(
        csv.parse_cells("record"),
        {row: list(row) for row in rows},
        "x array<string>",
        format_and_split_records,
    )


def test_number_parsing(check):
    cases = {
        " +.5 ": Decimal("0.5"),
        "5.e2": Decimal(500),
        "-0.0000000005": Decimal("-0.000000001"),
        "0e999": Decimal(0),
        "1e-999999999": Decimal(0),
        "9" * 29: Decimal("9" * 29),
        **dict.fromkeys(["1\n", "\t1", "٣", "1,0", "inf", "1d", ".", "1e"]),
    }
    check(values.number("x"), cases)


def test_decimal_overflow_fails_job(check):
    with pytest.raises(Exception, match="over 29 whole digits: 1e29"):
        check(values.number("x"), {"1e29": None})


def test_integer_parsing_and_bigint_cast(check):
    cases = {
        " -07 ": (-7, -7),
        "12.0": (None, 12),
        "1.2e1": (None, 12),
        "12.5": (None, None),
        str(2**63 - 1): (2**63 - 1, 2**63 - 1),
        str(2**63): (None, None),
        "1e40": (None, None),
    }
    check(F.struct(values.integer("x"), values.try_cast_bigint("x")), cases)


@pytest.mark.parametrize(
    "amounts, total",
    [
        (["1200"], "1200"),
        (["-1", ".5"], "-0.5"),
        (["x"], "0"),
        (["1e-9"], "0.000000001"),
    ],
)
def test_totals_are_formatted_as_plain_decimal_strings(spark, amounts, total):
    df = spark.createDataFrame([(amount,) for amount in amounts], "x string")
    assert df.agg(values.total(values.number("x"))).first()[0] == total


def test_marker_is_counted_once_per_cell_and_is_case_sensitive(check):
    marker = failures.FAILURE_MARKERS[0]
    cases = {(marker * 2,): 1, (marker, f"x {marker}"): 2, (marker.lower(),): 0}
    with_record = methodcaller("withColumn", "record", csv.format_record("cells"))
    check(failures.cells_with(marker), cases, "cells array<string>", with_record)


def test_iso_timestamp_omits_zero_fractional_seconds(check):
    cases = {
        datetime(2025, 3, 9, 2, 30): "2025-03-09T02:30:00",
        datetime(2025, 3, 9, 2, 30, 0, 120000): "2025-03-09T02:30:00.120000",
        None: None,
    }
    check(times.format_iso_timestamp("x"), cases, "x timestamp_ntz")


def test_converts_timezone_aware_timestamps_to_utc(check):
    cases = {
        "2025-11-02 01:30:00.000001-02:30": datetime(2025, 11, 2, 4, 0, 0, 1),
        None: None,
    }
    check(times.to_utc(F.col("x").cast("timestamp")), cases)


def test_payload_must_be_single_strict_json_value(check):
    valid = ["null", " 1 ", '"x"', '{"a":{"a":1}}', "[]"]
    invalid = [
        None,
        "",
        "1 2",
        "1,2",
        "1]",
        "{} x",
        "[1,]",
        "NaN",
        "01",
        '{"a":1,"\\u0061":2}',
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    check(F.col("json").isNotNull(), cases, "payload string", payloads.with_json)


def test_payloads_with_same_structure_have_same_shape(check):
    shape = '{"a 1":"","b":[0],"c":true}'
    cases = {
        '{"a 1":"x\\":","b":[1, -2e3],"c":true}': shape,
        '{"a 1":"","b":[7],"c":true}': shape,
    }
    check(payloads.shape("x"), cases)


@pytest.mark.parametrize("inline_entries", [0, 256])
def test_routing_with_inlined_or_joined_lookups(check, monkeypatch, inline_entries):
    monkeypatch.setattr(routing, "INLINE_ENTRIES", inline_entries)
    catalog = Catalog(
        datasets={
            "V": Dataset("V", "MONTHLY", "VAL"),
            "O": Dataset("O", "DAILY", "ORD_", True),
        },
        prefix_routes={"V": {"": "vals"}, "O": {"F": "ord_f", "X": "absent"}},
        name_keys={"VAL.csv": "F", "ORD_X.csv": "F"},
        key_tables={"F": "ord_f"},
        tables=dict.fromkeys(["vals", "ord_f"], (TableColumn(1, "id"),)),
    )
    cases = {
        "m/V/VAL.csv": ["vals", None],
        "m/V/VALVAL.csv.csv": ["vals", None],
        "m/O/ORD_2025-03-21_F.csv": ["ord_f", None],
        "m/O/ORD_X.csv": ["ord_f", None],
        "m/O/ORD_1_X.csv": [None, "missing_table"],
        "m/V/VAL1.csv": [None, "unknown_key"],
        "m/V/val.csv": [None, "wrong_prefix"],
        "m/W/ORD_F.csv": [None, "unknown_dataset"],
    }
    route = F.array("route.table", "route.problem")
    check(
        route,
        cases,
        "path string",
        lambda files_df: routing.by_either(files_df, catalog),
    )


def test_catalog_deduplicates_routes_and_rejects_conflicts():
    route = {"dataset": "V", "table_key": "", "table_name": "a"}
    assert Catalog.from_entries(prefix_routes=[route, route]).entries()[
        "prefix_routes"
    ] == [route]
    with pytest.raises(ValueError, match="Conflicting"):
        Catalog.from_entries(prefix_routes=[route, {**route, "table_name": "b"}])
