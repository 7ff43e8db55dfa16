"""Test plans with approximate results against exact values computed in DuckDB."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations
from math import sqrt
from statistics import mean, median

import pytest

from tests.support import run_duckdb_query, assert_same_rows, side_by_side
from zonetally.plans import sql
from zonetally.plans.registry import PLANS


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    test_names = {
        item.originalname
        for item in request.session.items
        if item.module is request.module
    }
    plan_names = [name for name in PLANS if f"test_{name}" in test_names]
    with side_by_side(
        lambda name: PLANS[name](spark, data_dir).collect(), plan_names
    ) as futures:
        yield futures


@pytest.fixture
def rows(request, results):
    """Return the result rows of the plan that the test is named after."""
    return results[request.node.originalname.removeprefix("test_")].result()


def index_by_key(rows, key_length: int) -> dict:
    indexed = {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}
    assert len(indexed) == len(rows)
    return indexed


def median_relative_error(forecasts) -> float:
    return median(
        abs(predicted - actual) / max(actual, 1) for *_, actual, predicted in forecasts
    )


def test_approx_distinct_keys(rows, data_dir):
    query = """
        SELECT zone, table_name, market, count(*), count(DISTINCT row_key)
        FROM copy_rows GROUP BY zone, table_name, ROLLUP (market)
    """
    actual = index_by_key(rows, 3)
    expected = index_by_key(run_duckdb_query(data_dir, query), 3)
    assert actual.keys() == expected.keys()
    for group, (record_count, key_count) in expected.items():
        assert actual[group] == (
            record_count,
            pytest.approx(key_count, rel=0.05, abs=2),
        )


def test_approx_column_quantiles(rows, data_dir):
    query = """
        SELECT zone, table_name, ordinal, column_name, list(as_number ORDER BY as_number)
        FROM copy_values WHERE data_type = 'NUMERIC' AND as_number IS NOT NULL GROUP BY ALL
    """
    expected = index_by_key(run_duckdb_query(data_dir, query), 3)
    assert set(index_by_key(rows, 4)) == {
        (*group, p) for group in expected for p in (1, 25, 50, 75, 99)
    }
    for row in rows:
        column_name, values = expected[row[:3]]
        ranks = [
            rank for rank, value in enumerate(values, 1) if float(value) == row.estimate
        ]
        assert (row.column_name, row.numbers) == (column_name, len(values))
        rank_error = min(abs(rank - len(values) * row.percent / 100) for rank in ranks)
        assert rank_error <= len(values) / 200 + 1


def test_approx_frequent_values(rows, data_dir):
    query = """
        SELECT table_name, ordinal, value, column_name,
            sum(count(*)) OVER (PARTITION BY table_name, ordinal), count(*)
        FROM copy_values WHERE zone = 'RAW' AND value IS NOT NULL GROUP BY 1, 2, 3, 4
    """
    actual = index_by_key(rows, 3)
    expected = index_by_key(run_duckdb_query(data_dir, query), 3)
    assert actual.keys() <= expected.keys()
    for key, (column_name, total, occurrences) in expected.items():
        if key in actual:
            assert occurrences >= total / 200
            assert actual[key] == (
                column_name,
                total,
                pytest.approx(occurrences, abs=total / 200),
            )
        else:
            assert occurrences < total / 100


def test_approx_lost_rows(rows, data_dir):
    query = """
        SELECT path, raw_records, count(record_no)
        FROM (SELECT path FROM copies WHERE zone = 'ANALYTIC') JOIN file_sizes USING (path)
        LEFT JOIN (
            SELECT * FROM copy_rows
            ANTI JOIN (SELECT * FROM copy_rows WHERE zone = 'ANALYTIC') USING (path, row_values)
            WHERE zone = 'RAW'
        ) USING (path)
        WHERE raw_records IS NOT NULL GROUP BY ALL
    """
    actual = index_by_key(rows, 2)
    expected = index_by_key(run_duckdb_query(data_dir, query), 2)
    assert actual.keys() == expected.keys()
    assert all(actual[key] <= lost for key, lost in expected.items())
    total_lost = sum(lost for (lost,) in expected.values())
    assert sum(row.lost_at_least for row in rows) == pytest.approx(
        total_lost, rel=0.02, abs=5
    )


def test_approx_similar_files(rows, data_dir):
    query = """
        SELECT path, list(DISTINCT to_json(cells)) FROM data_records
        SEMI JOIN data_files USING (zone, path) WHERE zone = 'RAW' GROUP BY path ORDER BY path
    """
    files = [
        (path, set(records)) for path, records in run_duckdb_query(data_dir, query)
    ]
    jaccard = {
        (p, q): len(a & b) / len(a | b) for (p, a), (q, b) in combinations(files, 2)
    }
    actual = index_by_key(rows, 2)
    assert all(
        pair in actual for pair, similarity in jaccard.items() if similarity == 1
    )
    assert (
        mean(
            pair in actual for pair, similarity in jaccard.items() if similarity >= 0.8
        )
        >= 0.95
    )
    for pair, (estimate,) in actual.items():
        assert jaccard[pair] >= 0.6
        assert estimate == pytest.approx(jaccard[pair], abs=0.15)


def test_spot_check_sample(rows, data_dir):
    query = """
        SELECT path, record_no, row_key, bool_or(zone = 'ANALYTIC') OVER equal_rows
        FROM copy_rows WINDOW equal_rows AS (PARTITION BY path, row_values) QUALIFY zone = 'RAW'
    """
    population = index_by_key(run_duckdb_query(data_dir, query), 2)
    sizes = Counter(path for path, _ in population)
    assert index_by_key(rows, 2).items() <= population.items()
    assert Counter(row.path for row in rows) == {
        path: min(n, 20) for path, n in sizes.items()
    }
    positions = [
        (row.record_no - 0.5) / sizes[row.path] for row in rows if sizes[row.path] > 20
    ]
    assert mean(positions) == pytest.approx(0.5, abs=1.5 / sqrt(len(positions)))


def test_content_fingerprints(rows, data_dir):
    query = """
        SELECT path, zone, table_name, count(record_no),
            to_json(list(row_values ORDER BY row_values))
        FROM copies LEFT JOIN copy_rows USING (zone, path, table_name) GROUP BY ALL
    """
    expected = index_by_key(run_duckdb_query(data_dir, query), 2)
    assert index_by_key(rows, 2).keys() == expected.keys()
    for row in rows:
        raw = expected.get((row.path, "RAW"))
        assert row[2:4] == expected[row[:2]][:2]
        assert row.same_as_raw == (raw and raw == expected[row[:2]])
    pairs = {((row.table_name, row.fingerprint), expected[row[:2]]) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(expected.values()))


def test_audit_log_ingest(rows, data_dir):
    query = """
        SELECT id, "timestamp", api_name, payload FROM calls
        WHERE payload IS NULL OR doc IS NOT NULL
    """
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    expected = index_by_key(run_duckdb_query(data_dir, query), 3)
    assert index_by_key(rows, 3).keys() == expected.keys()
    for row in rows:
        (payload,) = expected[row[:3]]
        if payload is None:
            assert row[3:] == (None, None)
        else:
            assert json.loads(row.payload) == json.loads(payload)
            assert row.payload_kind == json_types.get(
                type(json.loads(payload)), "number"
            )


def test_delivery_volume_forecast(rows, data_dir):
    query = """
        SELECT market, table_name, arg_max(path, sequence_no), arg_max(records, sequence_no),
            avg(records) FILTER (NOT is_latest)
        FROM deliveries JOIN sizes USING (zone, path)
        WHERE zone = 'RAW' GROUP BY ALL HAVING count(*) >= 4
    """
    mean_baseline = run_duckdb_query(data_dir, query)
    assert index_by_key(rows, 4).keys() == index_by_key(mean_baseline, 4).keys()
    assert all(row.predicted_records >= 0 for row in rows)
    assert len(rows) < 15 or median_relative_error(rows) < median_relative_error(
        mean_baseline
    )


def test_route_suggestions(rows, data_dir):
    query = """
        SELECT path, routes.table_name
        FROM sizes JOIN routes USING (path) LEFT JOIN deliveries USING (zone, path)
        WHERE zone = 'RAW' AND records > 0
            AND (routes.table_name IS NULL OR (is_latest AND sequence_no >= 3))
    """
    assert_same_rows([row[:2] for row in rows], run_duckdb_query(data_dir, query))
    assert all(row.suggested_table and 0 <= row.confidence <= 1 for row in rows)
    is_correct = [
        row.suggested_table == row.true_table for row in rows if row.true_table
    ]
    assert len(is_correct) < 20 or mean(is_correct) >= 0.85


def test_record_reject_risk(rows, data_dir):
    query = """
        SELECT path, record_no, (path, row_values) IN (SELECT (path, row_values) FROM reject_rows)
        FROM copy_rows JOIN deliveries USING (zone, path) WHERE zone = 'RAW' AND is_latest
    """
    expected = [(*row[:2], bool(row[2])) for row in run_duckdb_query(data_dir, query)]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.risk <= 1 for row in rows)
    paths_with_accepted_rows = {row.path for row in rows if not row.rejected}
    accepted_risks = sorted(row.risk for row in rows if not row.rejected)
    rejected_risks = [
        row.risk
        for row in rows
        if row.rejected and row.path in paths_with_accepted_rows
    ]
    ranks = [
        (bisect_left(accepted_risks, risk) + bisect_right(accepted_risks, risk)) / 2
        for risk in rejected_risks
    ]
    assert len(rejected_risks) < 100 or mean(ranks) / len(accepted_risks) >= 0.85


def test_delivery_outlier_scores(rows, data_dir):
    deliveries = run_duckdb_query(
        data_dir, "SELECT path FROM deliveries WHERE zone = 'RAW'"
    )
    assert_same_rows([row[:1] for row in rows], deliveries)
    ranked = sorted(rows, key=lambda row: (-row.score, row.path))
    assert [row.rank for row in ranked] == list(range(1, len(rows) + 1))


def test_discrepancy_root_causes(rows, data_dir):
    losses = run_duckdb_query(data_dir, sql.read_query("losses_explained_by_rejects"))
    diagnoses = index_by_key(rows, 2)
    for path, hop, lost_count, *_ in losses:
        if lost_count:
            expected_count, actual_count, *_ = diagnoses[path, hop]
            assert expected_count - actual_count == lost_count
