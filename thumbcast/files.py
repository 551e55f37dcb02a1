"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = locate(spark, path)
    return str(fs.makeQualified(hadoop_path))


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_file(
    spark: SparkSession, pattern: str, suffixes: tuple[str, ...]
) -> str | None:
    """Search a path or glob recursively and return the first non-hidden file name ending in one of ``suffixes``."""
    fs, hadoop_path = locate(spark, pattern)
    for match in fs.globStatus(hadoop_path) or ():
        listing = fs.listFiles(match.getPath(), True)
        while listing.hasNext():
            name = listing.next().getPath().getName()
            if name.endswith(suffixes) and not name.startswith(("_", ".")):
                return name
    return None


def total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under a path or glob."""
    fs, hadoop_path = locate(spark, pattern)
    return sum(
        fs.getContentSummary(match.getPath()).getLength()
        for match in fs.globStatus(hadoop_path) or ()
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, hadoop_path = locate(spark, source)
    if exists(spark, target):
        raise FileExistsError(target)
    if not fs.rename(hadoop_path, locate(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON document."""
    write_bytes(spark, path, json.dumps(content, indent=2, ensure_ascii=False).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document."""
    return json.loads(read_bytes(spark, path))
