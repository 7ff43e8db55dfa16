"""File system access through Arrow inside tasks, and through Hadoop on the driver."""

import os
import posixpath
import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes for remote storage to their Arrow equivalents.
_ARROW_SCHEMES = {
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


@dataclass(frozen=True)
class Folder:
    """A serializable folder handle that executor tasks use to list, read and write files."""

    filesystem: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, uri: str) -> "Folder":
        """Create a folder handle from a path or URI, resolved against Spark's default file system.

        A local folder must be mounted at the same path on every executor. Storage that Arrow
        cannot access raises ``ValueError``; it is never treated as a local path.
        """
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        default_fs = hadoop_fs.FileSystem.get(spark._jsc.hadoopConfiguration())
        qualified_path = hadoop_fs.Path(uri).makeQualified(
            default_fs.getUri(), default_fs.getWorkingDirectory()
        )
        parsed_uri = qualified_path.toUri()
        scheme = parsed_uri.getScheme()
        authority = parsed_uri.getAuthority()
        path = parsed_uri.getPath()
        if scheme == "file" and authority in (None, "localhost"):
            return cls(
                fs.LocalFileSystem(),
                _decode_file_path(path) if uri.startswith("file:") else path,
            )
        if scheme not in _ARROW_SCHEMES or not authority:
            raise ValueError(
                f"Tasks cannot open {uri}; name a bucket, name node or mounted folder"
            )
        filesystem, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES[scheme]}://{authority}{quote(path)}"
        )
        return cls(filesystem, root.rstrip("/"))

    def locate(self, path: str) -> str:
        """Resolve a relative path against the root, rejecting ``..`` path traversal."""
        if ".." in path.split("/"):
            raise ValueError(f"Path leaves its folder: {path}")
        return f"{self.root}/{path}" if path else self.root

    def entries(self, path: str = "", recursive: bool = False) -> list[fs.FileInfo]:
        """List the contents of a subfolder, or return an empty list if it does not exist."""
        selector = fs.FileSelector(
            self.locate(path), allow_not_found=True, recursive=recursive
        )
        return self.filesystem.get_file_info(selector)

    def open(self, path: str) -> NativeFile:
        """Open a file for random-access reads."""
        return self.filesystem.open_input_file(self.locate(path))

    def create(self, path: str) -> NativeFile:
        """Create a file for writing, with compression disabled regardless of its extension."""
        full_path = self.locate(path)
        self.filesystem.create_dir(posixpath.dirname(full_path))
        return self.filesystem.open_output_stream(full_path, compression=None)


def _decode_file_path(path: str) -> str:
    """Percent-decode a ``file:`` URI path unless it exists as is; Hadoop does not encode paths."""
    encoded_prefix = re.match(r".*%[^/]*", path, re.DOTALL)
    return (
        unquote(path)
        if encoded_prefix and not os.path.exists(encoded_prefix[0])
        else path
    )


class HadoopPath:
    """A path for small metadata operations, resolved the same way as in Spark reads and writes."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(uri)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def delete(self) -> None:
        self._filesystem.delete(self._path, True)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, which may be a glob."""
        matches = self._filesystem.globStatus(self._path) or []
        summaries = [
            self._filesystem.getContentSummary(match.getPath()) for match in matches
        ]
        return sum(summary.getLength() for summary in summaries)

    def last_match(self) -> str | None:
        """Return the last glob match in sort order, or None if nothing matches."""
        matches = self._filesystem.globStatus(self._path)
        return matches[-1].getPath().toString() if matches else None

    def read_text(self) -> str:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write the file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._filesystem.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())
