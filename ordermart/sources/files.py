"""File listing and small metadata file I/O on any file system that Spark is configured for."""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

PAGE_FILES = 100_000
COMMONS_COLLECTIONS_PACKAGE = "org.apache.commons.collections4"


class FileEntry(NamedTuple):
    """A file's relative path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_files(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """List files recursively, fetched in pages, including hidden files that Spark's readers skip."""
    file_system, root = _resolve(spark, folder)
    pending = [("", root)]
    iterator_utils = getattr(spark._jvm, f"{COMMONS_COLLECTIONS_PACKAGE}.IteratorUtils")
    while pending:
        prefix, parent = pending.pop()
        statuses = iterator_utils.toList(
            iterator_utils.getIterator(file_system.listStatus(parent))
        )
        for start in range(0, count := len(statuses), PAGE_FILES):
            page = statuses.subList(start, min(start + PAGE_FILES, count))
            getters = (
                "getPath.getName",
                "isDirectory",
                "getLen",
                "getModificationTime",
            )
            columns = (_map_getters(spark, page, getter) for getter in getters)
            for index, (name, is_folder, length, modified) in enumerate(
                zip(*columns), start
            ):
                if is_folder == "true":
                    pending.append((f"{prefix}{name}/", statuses[index].getPath()))
                else:
                    yield FileEntry(prefix + name, int(length), int(modified))


def walk(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the relative path of each file from `list_files`."""
    return (entry.path for entry in list_files(spark, folder))


def _map_getters(spark: SparkSession, objects, getters: str) -> list[str]:
    """Apply a getter chain to a Java list in bulk; one Py4J call per object is far slower."""
    for getter in getters.split("."):
        transformer = getattr(
            spark._jvm, f"{COMMONS_COLLECTIONS_PACKAGE}.TransformerUtils"
        ).invokerTransformer(getter)
        objects = getattr(
            spark._jvm, f"{COMMONS_COLLECTIONS_PACKAGE}.CollectionUtils"
        ).collect(objects, transformer)
    return (
        getattr(spark._jvm, "org.apache.hadoop.util.StringUtils")
        .join("/", objects)
        .split("/")
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Never overwrites an existing file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _resolve(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(target)
