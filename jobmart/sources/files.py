"""File system utilities for any storage that Spark is configured to access."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, HadoopFileSystem, S3FileSystem
from pyspark.sql import SparkSession

# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}


class Folder:
    """A directory accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._root.getFileSystem(self._settings)

    @property
    def path(self) -> str:
        """The fully qualified path, which resolves identically in the catalog and on every executor."""
        return self._system.makeQualified(self._root).toString()

    def create(self) -> "Folder":
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._root)
        return self

    def for_tasks(self) -> "TaskFolder":
        """Return a serializable handle for Python tasks, with the session's endpoints and credentials."""
        uri = self._system.makeQualified(self._root).toUri()
        conf_pattern = {
            "s3a": r"^fs\.s3a\.",
            "hdfs": r"^d?fs\.",
            "viewfs": r"^d?fs\.",
        }.get(uri.getScheme())
        return TaskFolder(
            uri.toASCIIString(),
            dict(self._settings.getValByRegex(conf_pattern)) if conf_pattern else {},
        )

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the path of a temporary subdirectory and delete it recursively on exit."""
        temp_dir = self._entry(f"scratch-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._system.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file atomically. See `create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_name = f"_{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        destination = self._entry(name)
        if self._system.exists(destination) or not self._system.rename(
            self._entry(temp_name), destination
        ):
            raise FileExistsError(
                f"Cannot create {destination.toString()}; does it exist already?"
            )

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)


@dataclass(frozen=True)
class TaskFolder:
    """A serializable directory handle for tasks that need file names or formats Spark's writers cannot produce."""

    uri: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @contextmanager
    def write(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a hidden temporary file that replaces `name` on success."""
        fs, path = self.location
        temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        fs.move(temp_path, f"{path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, path = self.location
        return fs.open_input_file(f"{path}/{name}")

    @cached_property
    def location(self) -> tuple[FileSystem, str]:
        """The Arrow file system and the directory's path within it."""
        scheme, host, path, *_ = urlsplit(self.uri)
        if scheme == "s3a":
            options = {
                option: self.settings[key]
                for key, option in _S3_OPTIONS.items()
                if self.settings.get(key)
            }
            return S3FileSystem(**options), host + unquote(path)
        if scheme in ("hdfs", "viewfs"):
            return HadoopFileSystem(
                f"{scheme}://{host}", 0, extra_conf=dict(self.settings)
            ), unquote(path)
        return FileSystem.from_uri(self.uri)
