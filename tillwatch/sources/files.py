"""Hadoop file system helpers for small files such as markers, reports and model artifacts."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

# Hadoop collapses repeated slashes, so this separator cannot occur in a path.
_PATH_LIST_SEPARATOR = "\n///\n"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is under ``folder``, comparing their fully qualified forms."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = get_fs_and_path(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString()

    return qualify_path(path).startswith(f"{qualify_path(folder).rstrip('/')}/")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Gold has one partition per hour, so fetch all paths as a single string to avoid a Py4J call per path.
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(children).mkString(
        _PATH_LIST_SEPARATOR
    )
    return sorted(
        child.rpartition("/")[2]
        for child in joined_paths.split(_PATH_LIST_SEPARATOR)
        if child
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read an entire file, raising ``ValueError`` if it is larger than ``max_bytes``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(f"{path} holds {size} bytes; the limit is {max_bytes}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file, creating parent directories as needed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON metadata file. Return ``None`` if it is missing, or ``{}`` if it is partially written."""
    try:
        return json.loads(read_bytes(spark, path, max_bytes=2**30))
    except FileNotFoundError:
        return None
    except json.JSONDecodeError:
        return {}


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Create or overwrite a small JSON metadata file."""
    write_bytes(spark, path, json.dumps(note).encode())


@dataclass(frozen=True)
class FileNameLog:
    """An append-only log of file names, stored as numbered JSON files. A partially written entry is overwritten."""

    spark: SparkSession
    folder: str

    def entries(self) -> list[list[str]]:
        """Return one list of file names per ``append`` call, oldest first."""
        records = (
            read_json_metadata(self.spark, f"{self.folder}/{name}")
            for name in child_names(self.spark, self.folder)
        )
        return [record["names"] for record in records if record]

    def names(self) -> list[str]:
        """Return all logged file names, oldest first."""
        return [name for entry in self.entries() for name in entry]

    def unseen(self, names: Iterable[str]) -> list[str]:
        """Return the given names that are not yet in the log."""
        seen = set(self.names())
        return [name for name in names if name not in seen]

    def append(self, names: list[str]) -> None:
        """Append file names as a single log entry."""
        write_note(
            self.spark,
            f"{self.folder}/{len(self.entries()) + 1:010d}.json",
            {"names": names},
        )
