"""Test the pipeline and named queries on a synthetic corpus that exercises every stage."""

import os
from hashlib import sha256
from zlib import crc32

import duckdb
import pytest

import corpus_pipeline
from tests.llm.plain import prose
from tests.llm.test_url_filter import CASES, PAGES_SCHEMA
from tests.support import assert_same_rows
from zonetally.llm import queries, sql
from zonetally.workspace import materialize_to_parquet

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files"
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = {n: prose(n, 90) for n in range(20)} | {20: prose(20, 20_000)}
BAD_TEXTS = {
    30: None,
    31: "",
    32: prose(32, 90).upper(),
    40: CLEAN_TEXTS[1],
    41: CLEAN_TEXTS[2] + " more",
    50: f"{prose(50, 80)} {prose(99, 12)}",
    60: f"{prose(60, 50)} {prose(20, 30)} ada@mail.example",
}
ROWS = [
    (doc_id, text, "en", None, None)
    for doc_id, text in (CLEAN_TEXTS | BAD_TEXTS).items()
]


@pytest.fixture(scope="module")
def data_dir(frame, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": frame(ROWS, SCHEMA),
        "benchmark": frame(
            [(1, prose(99, 30)), (2, None)], "item_id long, text string"
        ),
        "pages": frame(enumerate(CASES), PAGES_SCHEMA),
        "labels": frame([(n, n % 2) for n in range(100)], "doc_id long, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_data(spark, frame, data_dir):
    edge_case_rows = [ROWS[0], (None, prose(70, 90), None, None, None), (None,) * 5]
    docs_df = frame(ROWS + edge_case_rows, SCHEMA, "row key kept length")
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir), name)
        rows_by_stage[name] = docs_df.collect()
    retained_ids = [*CLEAN_TEXTS, None, 60]
    expected = [
        [*retained_ids, 50, 40, 41, 0],
        [*retained_ids, 50],
        retained_ids,
        retained_ids,
    ]
    for rows, expected_ids in zip(rows_by_stage.values(), expected):
        assert_same_rows([row.doc_id for row in rows], expected_ids)
    text_by_id = {
        row.doc_id: row.text
        for row in rows_by_stage["personal_data"]
        if row.n_chars == len(row.text)
    }
    assert text_by_id == CLEAN_TEXTS | {
        None: prose(70, 90),
        60: BAD_TEXTS[60][:-16] + "[EMAIL]",
    }
    assert_same_rows(
        [row.doc_id for row in rows_by_stage["packing"] if row.piece == 0], retained_ids
    )


def test_empty_corpus_produces_no_sequences(spark, frame, tmp_path):
    frame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", ["contamination", "near_duplicates", "url_verdicts"])
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(
                f"{data_dir}/{table}.parquet/*.parquet"
            ).create_view(table)
        expected = connection.execute(sql.load_sql(name)).fetchall()
        expected_columns = [column for column, *_ in connection.description]
    result_df = getattr(queries, name)(spark, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected)


def test_personal_data_query_returns_counts_and_digests(spark, data_dir):
    actual = {
        row.doc_id: row[1:] for row in queries.personal_data(spark, data_dir).collect()
    }
    spans = f"email:{len(BAD_TEXTS[60]) - 16}:{len(BAD_TEXTS[60])}"
    assert actual[60] == (1, 0, 0, 0, sha256(spans.encode()).hexdigest(), spans)
    assert actual[30] == (0, 0, 0, 0, sha256().hexdigest(), "")


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, monkeypatch):
    def fake_train(_, labels):
        raise LookupError({row.doc_id for row in labels.collect()})

    monkeypatch.setattr(queries, "train_toxicity", fake_train)
    with pytest.raises(LookupError) as exc_info:
        queries.toxicity_scores(spark, data_dir)
    assert exc_info.value.args[0] == {
        n for n in range(100) if crc32(str(n).encode()) % 5
    }
