"""Test listing, reading and writing folders on a real filesystem."""

from pathlib import Path

import pytest
from zonetally.storage import Folder


def write_file(root, path: str, content: bytes = b"") -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(content)


@pytest.mark.parametrize("name", ["my lake", "100%20"])
def test_file_uris_are_percent_decoded_unless_hadoop_style(spark, tmp_path, name):
    write_file(tmp_path / name, "a.csv")
    for uri in (
        (tmp_path / name).as_uri(),
        f"file:{tmp_path}/{name}",
        f"{tmp_path}/{name}/",
    ):
        assert [entry.base_name for entry in Folder.at(spark, uri).entries()] == [
            "a.csv"
        ]


@pytest.mark.parametrize("uri", ["hdfs:/x", "dbfs:/x", "viewfs:/x", "wasb://store/x"])
def test_inaccessible_filesystem_does_not_fall_back_to_local_path(spark, uri):
    with pytest.raises(ValueError, match="cannot open"):
        Folder.at(spark, uri)


def test_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="leaves its folder"):
        Folder.at(spark, str(tmp_path)).locate("a/../../b.csv")
