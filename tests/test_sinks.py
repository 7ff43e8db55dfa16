"""Tests for append-only tables, versioned tables and the shared folder."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from zonetally import workspace
from zonetally.operators.checks import CheckFailedError
from zonetally.sinks import tables, versioned
from zonetally.sinks.versioned import KeyedTable, StoredWarehouse
from zonetally.storage import HadoopPath

KEY_AMOUNT_SCHEMA = "key string, amount bigint"


@pytest.fixture(params=["folder", "catalog"])
def table(request, tmp_path):
    return str(tmp_path / "table") if request.param == "folder" else tmp_path.name


@pytest.fixture
def pairs(spark):
    return lambda **amounts: spark.createDataFrame(
        list(amounts.items()), KEY_AMOUNT_SCHEMA
    ).coalesce(1)


def test_append_creates_table_and_matches_columns_by_name(spark, table):
    tables.append(
        spark.sql("SELECT 1 AS amount, 'a' AS key, 0 AS other"),
        table,
        KEY_AMOUNT_SCHEMA,
    )
    tables.append(spark.sql("SELECT 2 AS amount, 'b' AS key"), table)
    assert tables.read(spark, table).dtypes == [("key", "string"), ("amount", "bigint")]
    assert dict(tables.read(spark, table).collect()) == {"a": 1, "b": 2}
    with pytest.raises(ValueError, match="other"):
        tables.append(spark.sql("SELECT 1 AS amount, 'a' AS key, 0 AS other"), table)


def test_append_raises_on_missing_table_when_creation_is_disabled(spark, table, pairs):
    with pytest.raises(tables.MissingTableError, match=table):
        tables.append(pairs(a=1), table, create_missing=False)


def test_upsert_replaces_by_key_and_compacts_layers(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 2)
    table = KeyedTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"])
    assert table.read().collect() == []
    table.upsert(pairs(a=1, b=1))
    table.upsert(pairs(b=None, c=2))
    table.upsert(pairs())
    assert (table.version, dict(table.read().collect())) == (
        2,
        {"a": 1, "b": None, "c": 2},
    )
    table.upsert(pairs(a=3))
    assert dict(table.read().collect()) == {"a": 3, "b": None, "c": 2}
    assert len(table.read().inputFiles()) == 1


def test_interrupted_commit_leaves_table_unchanged(spark, tmp_path, pairs, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"])
    table.upsert(pairs(a=1))
    monkeypatch.setattr(HadoopPath, "publish_text", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        table.replace(pairs(b=2))
    assert dict(table.read().collect()) == {"a": 1}


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    version_file = HadoopPath(spark, str(tmp_path / "1.json"))
    version_file.publish_text("first")
    with pytest.raises(FileExistsError):
        version_file.publish_text("second")
    assert version_file.read_text() == "first"


def test_load_with_row_count_mismatch_is_not_published(spark, snapshot, tmp_path):
    snapshot.loaded("north", "cars", [["1"], ["2"]])
    warehouse = StoredWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt(snapshot.lake(spark).warehouse)
    loads_df = warehouse.loads.read().selectExpr("*", "2 AS records")
    with pytest.raises(CheckFailedError):
        warehouse.replace(loads_df, warehouse.read().limit(1))
    assert warehouse.read().count() == 2


def make_fake_cluster_session(conf: dict):
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_folder_is_read_from_session_config():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_cluster_session({}))
