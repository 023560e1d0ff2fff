"""Small-file I/O and directory listings on the session's configured file system."""

import json
import sys
from datetime import datetime, timedelta
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from daybook.errors import ConcurrentCommitError, DaybookError

_EPOCH = datetime(1970, 1, 1)
# The JVM splits larger responses into two packets, and TCP delays the second by 40 ms.
_BYTES_PER_CALL = 4096


class Folder:
    """A local, HDFS or object store directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._root.getFileSystem(self._settings)

    def locate(self) -> str:
        """Return the fully qualified URI, independent of the working directory. The path must exist."""
        if not self._fs.exists(self._root):
            raise DaybookError(f"there is nothing at {self._root.toString()}")
        return self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding marker and hidden files; empty if the directory is missing."""
        return sorted(self._statuses(self._root))

    def change_times(self) -> dict[str, datetime]:
        """Map each entry in ``names`` to its latest UTC modification time, including direct children."""
        modification_times = {}
        for name, status in self._statuses(self._root).items():
            child_statuses = (
                [] if status.isFile() else self._statuses(status.getPath()).values()
            )
            latest_mtime_ms = max(
                entry.getModificationTime() for entry in (status, *child_statuses)
            )
            modification_times[name] = _EPOCH + timedelta(milliseconds=latest_mtime_ms)
        return modification_times

    def parts(self, name: str) -> list[str]:
        """List the named file, or the files in the named subdirectory, as paths relative to this directory."""
        child = self._child(name)
        return (
            [name]
            if self._fs.isFile(child)
            else [f"{name}/{part}" for part in self._statuses(child)]
        )

    def read_json(self, name: str) -> dict:
        """Read and parse a small JSON file."""
        try:
            return json.loads(self.head(name, sys.maxsize))
        except ValueError as error:
            raise DaybookError(
                f"{self._child(name).toString()} is not readable JSON: {error}"
            ) from error

    def head(self, name: str, max_bytes: int, unpack: bool = False) -> bytes:
        """Read up to ``max_bytes`` from the start of a file. ``unpack`` decompresses based on its extension."""
        path = self._child(name)
        codec = self._codecs.getCodec(path) if unpack else None
        stream, data = self._fs.open(path), bytearray()
        try:
            if codec is not None and self._fs.getFileStatus(path).getLen():
                stream = codec.createInputStream(stream)
            while chunk := stream.readNBytes(
                min(_BYTES_PER_CALL, max_bytes - len(data))
            ):
                data += chunk
            return bytes(data)
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._child(f"_{uuid4().hex}.tmp")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only for directories created by this run."""
        self._fs.deleteOnExit(self._root)

    def remove_now(self) -> None:
        """Delete the directory immediately. Use only for directories created by this run."""
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)

    @cached_property
    def _codecs(self) -> JavaObject:
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )

    def _child(self, name: str) -> JavaObject:
        # The "./" prefix prevents a colon in the name from being parsed as a URI scheme delimiter.
        return self._hadoop_path(self._root, f"./{name}")

    def _statuses(self, directory: JavaObject) -> dict[str, JavaObject]:
        if not self._fs.exists(directory):
            return {}
        status_by_name = {
            status.getPath().getName(): status
            for status in self._fs.listStatus(directory)
        }
        return {
            name: status
            for name, status in status_by_name.items()
            if not name.startswith(("_", "."))
        }


class VersionedDocument:
    """A JSON document stored as numbered files, where the highest number is the current version.

    Versions are immutable, so a failed write leaves the previous version intact. If two runs
    start from the same version, the second commit is rejected (optimistic concurrency control).
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._folder = Folder(spark, path)

    def latest(self) -> int:
        """Return the current version number, or 0 if no version exists."""
        return max(
            (int(name.removesuffix(".json")) for name in self._folder.names()),
            default=0,
        )

    def path_of(self, version: int) -> str:
        """Return the file path of the given version."""
        return f"{self._path}/{self._file_name(version)}"

    def read(self, version: int) -> dict:
        """Read the given version, returning an empty dict for version 0."""
        return self._folder.read_json(self._file_name(version)) if version else {}

    def write(self, version: int, content: dict) -> None:
        """Write a new version. Raise ``ConcurrentCommitError`` if it already exists."""
        try:
            self._folder.create_text(
                self._file_name(version), json.dumps(content, indent=2)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(f"another run has written {error}") from error

    @staticmethod
    def _file_name(version: int) -> str:
        return f"{version:08d}.json"
