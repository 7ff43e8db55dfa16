"""Tests for synthetic payloads that exceed the limits of Spark's JSON parser and data type."""

import json
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from zonetally.functions import json_text
from zonetally.plans import audit

INEXACT_PAYLOADS = [
    "1e400",
    '{"a":1e-400}',
    '{"a":' + "1234567890" * 4 + "1}",
    '"\\ud800"',
    "[0.10, 2]",
]
OVER_LIMIT_PAYLOADS = [
    '{"x":' + "[" * 1100 + "]" * 1100 + ',"status":404}',
    '{"latency_ms":' + "7" * 5000 + ',"status":404}',
    '{"' + "n" * 60_000 + '":1,"status":404}',
]
MALFORMED_PAYLOADS = [
    OVER_LIMIT_PAYLOADS[0][:-1],
    OVER_LIMIT_PAYLOADS[0] + "1",
    OVER_LIMIT_PAYLOADS[0].replace("x", "status"),
]
TOKENS = [
    '"a"',
    '"\\u0061"',
    '"b"',
    '{"a":',
    ',"b":',
    *"{}[][]:,, 1",
    "01",
    "-1.5e3",
    "null",
    '"',
]


@pytest.fixture
def data_dir(snapshot):
    payloads = enumerate(INEXACT_PAYLOADS + OVER_LIMIT_PAYLOADS + MALFORMED_PAYLOADS)
    snapshot.rows["audit_logs"] = [
        (log_id, None, "api", payload) for log_id, payload in payloads
    ]
    return snapshot.write()


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(TOKENS), max_size=6).map("".join))
def test_strict_json_parser_matches_stdlib(text):
    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)

    for payload in (text, f"[{text}]", f'{{"a":{text}}}'):
        try:
            value = json.loads(
                payload,
                object_pairs_hook=reject_duplicate_keys,
                parse_float=lambda _: 0.5,
            )
            assert json_text.truncate_json(payload) == json.dumps(value)
        except ValueError:
            assert json_text.truncate_json(payload) is None


def test_ingest_preserves_payload_values(spark, data_dir):
    parse_exact = partial(json.loads, parse_float=Decimal, parse_int=Decimal)
    rows = sorted(audit.audit_log_ingest(spark, data_dir).collect())
    assert [parse_exact(row.payload) for row in rows[:5]] == list(
        map(parse_exact, INEXACT_PAYLOADS)
    )
    assert [row.payload for row in rows[5:]] == OVER_LIMIT_PAYLOADS
    assert [row.payload_kind for row in rows[:4]] == [
        "number",
        "object",
        "object",
        "string",
    ]


def test_payload_validity_is_independent_of_size(spark, data_dir):
    rows = sorted(audit.audit_payload_fields(spark, data_dir).collect())[5:]
    actual = [(row.payload_state, row.status, row.latency_ms) for row in rows]
    assert actual == [("object", 404, None)] * 3 + [("invalid", None, None)] * 3
    paths = {
        row.json_path for row in audit.audit_payload_schema(spark, data_dir).collect()
    }
    assert "$.x" + "[]" * 1099 in paths
