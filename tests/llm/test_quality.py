"""Test quality metrics against a brute-force reference, and per-group outlier thresholds."""

from random import Random

import numpy as np
import pytest

from tests.llm import plain
from tests.support import assert_same_rows
from zonetally.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string"


def add_symbols(text: str) -> str:
    return text.replace(" ", " | ")


CLEAN_ROWS = [(100 + n, plain.prose(n, 80), "en", "web") for n in range(300)]
TABULAR_ROWS = [
    (500 + n, add_symbols(plain.prose(n, 80)), "xx", "tables") for n in range(100)
]
EXPECTED_OUTLIERS = {
    (900, add_symbols(plain.prose(1, 80)), "en", "web"): ["word_length", "symbols"],
    (901, plain.prose(2, 80).upper(), "en", "web"): ["capitals"],
    (902, add_symbols(plain.prose(3, 80)), "xx", None): [],
    (903, plain.prose(4, 80).upper(), None, None): ["capitals"],
    (904, plain.prose(5, 80) + " $5", None, "web"): [],
}


def test_counts_and_base_rules_match_reference(frame):
    fuzz_texts = [
        "".join(Random(n).choices(["a ", "é ", "\n", "#"], k=n * 9)) for n in range(30)
    ]
    boundary_texts = [
        plain.prose(0, 49),
        plain.prose(0, 50),
        plain.prose(0, 30) + " la" * 30,
    ]
    rows = [
        *plain.EDGE_CASE_ROWS,
        *enumerate([*fuzz_texts, *boundary_texts, boundary_texts[-1] + " la"], 50),
    ]
    docs_df = frame(
        [(*row, None, None) for row in rows], SCHEMA, "n_words kept counts key"
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    reference_counts = [(doc_id, *plain.quality_counts(text)) for doc_id, text in rows]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in reference_counts]
    assert_same_rows(
        quality.evaluate_quality(docs_df).select("doc_id", *columns).collect(), expected
    )


def test_outlier_thresholds_are_computed_per_group(frame):
    evaluated_df = quality.evaluate_quality(
        frame([*CLEAN_ROWS, *TABULAR_ROWS, *EXPECTED_OUTLIERS], SCHEMA)
    )
    rejected = {
        row.doc_id: row.outliers for row in evaluated_df.collect() if not row.kept
    }
    assert rejected == {
        row[0]: outliers for row, outliers in EXPECTED_OUTLIERS.items() if outliers
    }


def test_filters_rows_with_duplicate_ids_independently(frame):
    valid_rows = [*CLEAN_ROWS[:20], CLEAN_ROWS[0], (None, *CLEAN_ROWS[1][1:])]
    invalid_rows = [
        (100, CLEAN_ROWS[0][1].upper(), "en", "web"),
        (None, None, None, None),
    ]
    filtered_df = quality.drop_low_quality(
        frame(valid_rows + invalid_rows, SCHEMA, "row key")
    )
    assert_same_rows(
        filtered_df.collect(), [(*row, "row", "key") for row in valid_rows]
    )


def test_merged_sketches_approximate_full_dataset_quartiles(spark):
    word_lengths = np.arange(1000) * 7 % 1000 / 100 + 1
    count_exprs = [
        f"1 AS {name}" for name in ("n_symbols", "n_capitals", "n_lines", "n_dup_lines")
    ]
    metrics_df = spark.range(1000).selectExpr(
        *[
            "id",
            "'en' AS lang",
            "'web' AS source",
            "100 AS n_words",
            "0 AS n_repeat_words",
        ],
        *["id * 7 % 1000 + 100 AS word_chars", *count_exprs],
    )
    sketches = [
        quality.build_sketches(metrics_df.filter(predicate))
        for predicate in ("id < 100", "id >= 100")
    ]
    thresholds = (
        quality.compute_thresholds(sketches[0].union(sketches[1]), reach=0)
        .first()
        .limits
    )
    assert tuple(thresholds["word_length"]) == pytest.approx(
        np.quantile(word_lengths, [0.25, 0.75]), 0.012
    )


def test_handles_empty_input(frame):
    assert quality.evaluate_quality(frame([], SCHEMA)).collect() == []
