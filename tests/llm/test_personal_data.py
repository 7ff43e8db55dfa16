"""Test detection and redaction of PII and revealing terms. All personal data here is synthetic."""

import re
from functools import partial
from math import log
from random import Random

import pytest

from tests.llm import plain
from tests.support import assert_same_rows
from zonetally.llm.personal_data import (
    DisclosurePolicy,
    find_personal_data,
    find_revealing_terms,
    sanitise,
)
from zonetally.operators import skew

make_common_prose = partial(plain.prose, vocabulary=200)

EDGE_CASE_TEXTS = [
    "😀 a@b.co_c@d.org, x@y, @a.b é.b@c.d-e.",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 0001.2.3.255 99999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 0000, 000000000000",
    "+1 (202) 555-0100. +12345678 +4111111111111111 +000000000000 +1.2.3.4",
    "10.0.0.1@mail.example 1" + "0" * 5_000,
    "@" + "a" * 2_000,
    "a@b.co " * 5_000,
]
COOCCURRENCE_ROWS = [
    (
        n,
        f"{make_common_prose(n, 6)} Zorblat at ada@mail.example in Lokavia {make_common_prose(10 + n, 200)}",
    )
    for n in range(1, 9)
]
CORPUS = [
    *COOCCURRENCE_ROWS,
    (20, "Only ZORBLAT knows Lokavia. Copied repeatedly."),
    *[(30 + n, "Copied Quuxley: bob@mail.example") for n in range(9)],
    (40, "Repeatedly eve@mail.example " * 20),
    *[(50 + n, f"mail example {make_common_prose(50 + n, 300)}") for n in range(40)],
]


def test_pii_spans_match_reference_regexes(frame, capsys):
    fragments = ["1", "25", "0000", ".", ".", " ", "-", "+", "@", "a", "é", "(", "1.2."]
    fuzz_texts = ["".join(Random(n).choices(fragments, k=300)) for n in range(60)]
    rows = [
        *plain.EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS + fuzz_texts, 50),
        (50, EDGE_CASE_TEXTS[0]),
        (None, EDGE_CASE_TEXTS[1]),
    ]
    spans_df = find_personal_data(frame(rows, extra="spans key row kind"))
    entities = [
        (doc_id, [span for span in spans if span.kind != "term"])
        for doc_id, spans in spans_df.collect()
    ]
    assert_same_rows(
        entities, [(doc_id, plain.find_pii_spans(text)) for doc_id, text in rows]
    )
    spans_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_disclosure_is_pmi_normalised_by_entity_information_content(frame):
    def count_terms(rows: list[tuple]) -> int:
        return sum(len(re.findall("[A-Za-z]{3,}", text)) for _, text in rows)

    policy = DisclosurePolicy(threshold=0.9, context=10_000, min_texts=8)
    rows_by_term = {
        row.term: row for row in find_revealing_terms(frame(CORPUS), policy).collect()
    }
    information_content = -log(
        (count_terms(COOCCURRENCE_ROWS) - 3 * len(COOCCURRENCE_ROWS))
        / count_terms(CORPUS)
    )
    assert rows_by_term.keys() == {"zorblat", "zo*", "lokavia", "quuxley", "qu*"}
    assert rows_by_term["zorblat"].disclosure == pytest.approx(
        1 + log(8 / 9) / information_content
    )
    assert rows_by_term["quuxley"].disclosure == 1


@pytest.mark.parametrize("limit", [0, skew.BROADCAST_BYTES])
def test_entities_are_masked_and_terms_generalised_or_removed(
    frame, monkeypatch, limit
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    unchanged_rows = [*CORPUS[-40:], (93, "@" + "a" * 500_000 + "0" * 500_000)]
    edge_case_rows = [
        (None, None),
        (90, ""),
        (91, "😀 +000000000000 é 1.2.3.4"),
        (92, EDGE_CASE_TEXTS[-1]),
    ]
    docs_df = frame(
        [*CORPUS, unchanged_rows[-1], *edge_case_rows * 2], extra="spans row characters"
    )
    rows = sanitise(docs_df, DisclosurePolicy(threshold=0.95, min_texts=5)).collect()
    assert len(rows) == docs_df.count()
    assert {row[2:] for row in rows} == {("spans", "row", "characters")}
    text_by_id = {row.doc_id: row.text for row in rows}
    assert (
        text_by_id[1]
        == f"{make_common_prose(1, 6)}  at [EMAIL] in lo* {make_common_prose(11, 200)}"
    )
    assert text_by_id[20] == "Only  knows lo*. Copied repeatedly."
    assert text_by_id[30] == "Copied : [EMAIL]"
    expected = [None, "", "😀 [PHONE][CARD] é [IP]", "[EMAIL] " * 5_000]
    assert [text_by_id[doc_id] for doc_id, _ in edge_case_rows] == expected
    assert all(text_by_id[doc_id] == text for doc_id, text in unchanged_rows)
